"""Ingestion of landed API responses and raw posts into plays."""
