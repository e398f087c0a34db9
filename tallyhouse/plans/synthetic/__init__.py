"""Synthetic input tables of any size, for experiments and load tests."""
