"""Whole jobs: each takes (spark, base_dir) with the service's tables under base_dir.

These are the entry points a scheduler runs.  They read the stored tables,
compose operators, write what the job stores, and return the result.
"""
