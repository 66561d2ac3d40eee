"""Structured Streaming versions of the Bronze, Errors, Silver and Gold jobs."""

from feedforge.streaming.feed_stream import (
    FEED_SCHEMA,
    read_feed_stream,
    start_bronze_append,
    start_quarantine_append,
    start_silver_upsert,
    stored_silver,
)

__all__ = [
    "FEED_SCHEMA",
    "read_feed_stream",
    "start_bronze_append",
    "start_quarantine_append",
    "start_silver_upsert",
    "stored_silver",
]
