"""Ingestion monitoring and data quality checks for the plays table."""
