"""Machine learning models for posts and tracks."""
