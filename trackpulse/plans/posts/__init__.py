"""Filtering, cleaning and hashtag analysis of raw posts."""
