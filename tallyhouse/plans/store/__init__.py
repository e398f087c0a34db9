"""Ingestion, corrections and data quality checks for the operational store."""
