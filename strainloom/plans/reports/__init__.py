"""Exact and approximate summary reports on the collection and its published data."""
