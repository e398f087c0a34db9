"""Models trained on account and ledger data."""
