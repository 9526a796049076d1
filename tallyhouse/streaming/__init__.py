"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job takes a stream of archived lines and one folder for both its tables and its checkpoint.
When restarted on the same folder, it resumes with exactly-once semantics.
"""
