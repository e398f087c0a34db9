"""The Data Vault of users, logins, operations and orders."""
