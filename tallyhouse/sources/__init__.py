"""Data sources and sinks: input table definitions and warehouse tables."""
