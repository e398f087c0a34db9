"""Streaming jobs that incrementally update tables as files arrive in the input folders.

State bounded by a watermark is kept in Spark's state store. When lateness is unbounded, the state
would grow as large as the result, so the target table serves as the state and each micro-batch is
merged into it exactly once.
"""
