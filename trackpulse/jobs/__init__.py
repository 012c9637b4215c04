"""Batch jobs that update the data at the given storage locations. All are safe to rerun."""
