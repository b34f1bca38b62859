"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job owns one directory, which holds its results and its checkpoint. When restarted on that
directory, it resumes from the checkpoint and processes its input exactly once.
"""
