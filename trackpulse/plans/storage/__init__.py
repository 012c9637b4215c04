"""Storage of the plays table, its CSV batches and its history."""
