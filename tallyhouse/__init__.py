"""Tallyhouse: a Spark data warehouse for trading accounts and their ledgers."""

from tallyhouse.settings import Settings
from tallyhouse.sources.table import Table
from tallyhouse.sources.views import register_views

__all__ = ["Settings", "Table", "register_views"]
