"""Exact search over embedding vectors."""
