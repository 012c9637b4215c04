"""Exploratory queries for the data view and charts."""
