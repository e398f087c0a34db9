"""Reconciliation of the source and target copies of the ledger."""
