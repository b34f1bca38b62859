"""Batch jobs that read input paths and persist their results.

Each job validates its arguments up front, never overwrites existing output, and publishes its
output only once it is complete. An interrupted job is safe to rerun.
"""
