"""Orderloom: load normalized order data into one nested warehouse table, and work with it."""

__version__ = "0.1.0"
