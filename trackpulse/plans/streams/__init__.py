"""Streaming jobs run by replaying stored tables."""
