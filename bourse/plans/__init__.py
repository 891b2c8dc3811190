"""Batch jobs and the named queries over stored tables."""
