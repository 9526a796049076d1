"""Data sources and sinks: record layouts, text files and line tables."""
