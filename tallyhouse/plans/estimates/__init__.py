"""Estimates with known error bounds, for queries whose exact result needs a large shuffle."""
