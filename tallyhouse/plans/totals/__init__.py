"""Totals per user and calendar period, and their scheduled refresh."""
