"""Stored-table workflows: warehouse layers, loads, refreshes and merges."""
