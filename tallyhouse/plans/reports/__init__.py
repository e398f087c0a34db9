"""Reports on users, accounts and cash flows."""
