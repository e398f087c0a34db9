"""Generic DataFrame operators with no account or ledger logic."""
