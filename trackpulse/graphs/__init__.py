"""Iterative graph algorithms over DataFrames."""
