"""Calendar truncation in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_hour(ts) -> Column:
    """The timestamp truncated to its UTC hour, by epoch arithmetic (no time-zone rule involved)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(3600)) * F.lit(3600))


def utc_month(spark: SparkSession, ts) -> Column:
    """The timestamp truncated to the first instant of its UTC calendar month.

    ``date_trunc`` works in the session time zone, so the instant is first
    shifted so that its session-zone fields read as UTC, truncated, and
    shifted back.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.from_utc_timestamp(F.date_trunc("month", F.to_utc_timestamp(c, tz)), tz)
