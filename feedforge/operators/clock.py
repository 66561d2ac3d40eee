"""The run clock: one audit time shared by every table a run writes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_started() -> datetime:
    """The current instant, in UTC, to stamp every row one run writes."""
    return datetime.now(timezone.utc)


def run_time_column(run_time: datetime | Column | None = None) -> Column:
    """A constant timestamp column for the run; the query start time when none is given."""
    if run_time is None:
        return F.current_timestamp()
    if isinstance(run_time, Column):
        return run_time
    return F.lit(run_time).cast("timestamp")
