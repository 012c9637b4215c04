"""Turn social posts about music into a table of plays and analyse it with Apache Spark."""

from trackpulse.session import build_session, configure

__all__ = ["build_session", "configure"]
