"""Track and audio metric analytics over the full plays table."""
