"""Spark data source for web archive (WARC) files."""
