"""Batch jobs, one package per subject area.

In each package, ``jobs.py`` holds the entry points ``job(spark, input_dir, settings)``, the other
modules hold the DataFrame logic, and ``sql/`` defines each exact result in plain SQL.
"""
