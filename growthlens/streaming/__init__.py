"""Structured Streaming jobs that keep clean tables and metrics current as
raw rows arrive.

Each job has a ``start_*`` function that starts the streaming query (with a
checkpoint, so a stopped job resumes without losing or repeating input) and
a ``*_table`` function that reads the job's current result.
"""
