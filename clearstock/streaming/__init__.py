"""Streaming jobs over the arriving ledger."""
