"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a
``text`` column, treats null text as empty, and returns an empty result for empty input.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
