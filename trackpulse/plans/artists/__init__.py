"""Artist analytics: plays, tracks and the collaboration graph."""
