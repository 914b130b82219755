"""Typed scans, loaders and stored tables."""
