"""Data quality checks. Their keys and limits come from the input table specs."""
