"""Readers and writers for landed responses, CSV batches, keyed tables and the history."""
