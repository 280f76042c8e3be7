"""Literals of dates and times that mean the same on a machine in any time zone.

``F.lit`` reads a naive ``datetime`` in the time zone of the machine that runs Spark's driver, so
literals are written out as text instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(utc: dt.datetime) -> Column:
    """A point in time, given as naive UTC; for comparison with extraction times."""
    return F.expr(f"TIMESTAMP '{utc.isoformat(sep=' ')}+00:00'")


def run_time(moment: dt.datetime | None) -> Column:
    """A stored run time, which has no time zone."""
    if moment is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")
