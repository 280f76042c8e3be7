"""Readers of the landed HR feeds and their arrival order.

The feeds land as Parquet tables, one row per record sent by the paged API.
Arrival order matters to every "last one wins" rule, so it is rebuilt from the
landing columns (extraction time, feed, page, position) and never from row ids
or file order.  A snapshot is the UTC date of a record's extraction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave.functions.times import instant

FEED_TABLES = (
    "staff_records",
    "absence_records",
    "vacation_records",
    "payslip_records",
    "payslip_lines",
    "org_units",
    "hiring_requests",
    "public_holidays",
    "downstream_dims",
)

# Leave feeds in the order the daily run requests them; any other feed comes after.
LEAVE_FEEDS = ("licences", "absences", "permissions")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def snapshot(ts: str | Column = "extracted_at") -> Column:
    """The extraction date of a record (UTC, given a UTC session)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def on_day(day, ts: str = "extracted_at") -> Column:
    """Rows extracted on the UTC date ``day``, as a range the Parquet reader can push down."""
    start = dt.datetime(day.year, day.month, day.day)
    return (F.col(ts) >= instant(start)) & (F.col(ts) < instant(start + dt.timedelta(days=1)))


def up_to_day(day, ts: str = "extracted_at") -> Column:
    """Rows extracted on or before the UTC date ``day`` (pushable range)."""
    end = dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)
    return F.col(ts) < instant(end)


def feed_rank(feed: str | Column = "feed") -> Column:
    """Licences 1, absences 2, permissions 3, any other feed 4."""
    f = F.col(feed) if isinstance(feed, str) else feed
    return (
        F.when(f == LEAVE_FEEDS[0], 1)
        .when(f == LEAVE_FEEDS[1], 2)
        .when(f == LEAVE_FEEDS[2], 3)
        .otherwise(4)
    )


def arrival_key(*cols: str) -> Column:
    """A sortable struct of the arrival columns, for max_by / windows."""
    return F.struct(*[F.col(c) for c in cols])


STAFF_ORDER = ("extracted_at", "page", "position")
ABSENCE_ORDER = ("extracted_at", "_feed_rank", "page", "position")
