"""The raw layer: incoming operations and orders, cleaned according to the account rules."""
