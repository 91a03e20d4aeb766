"""Structured Streaming jobs.

Each has two parts: a function that builds a configured ``DataStreamWriter`` from any input stream, and
a ``stream_*`` job that replays a stored table through it and returns the resulting sink table.
"""
