"""Pairs of overlapping date intervals of the same key, without comparing all pairs of a key.

Two intervals overlap when the later of their first days lies in the other one.  So the join looks
for points in intervals.  An interval of fewer than ``2 ** level`` days touches at most two blocks of
that length; a point looks into its own block at each level that occurs.  Rows meet only within a
block, which spreads a key with very many rows over time, and a stray date far in the future costs
one more level instead of a row per day.  Spark's size estimate does not count the blocks a row
becomes, so the join asks for a merge join: a broadcast would gather them all in one process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _points_in_spans(points: DataFrame, spans: DataFrame, key: str, condition: str) -> DataFrame:
    """Join on the key and the block; ``points`` has ``_at``, ``spans`` has ``_first`` and ``_last`` (days as numbers)."""
    spans = spans.withColumn("_level", F.expr("length(bin(_last - _first))"))
    levels = [r["_level"] for r in spans.select("_level").distinct().collect()]
    blocks = "explode(array_distinct(array(shiftright(_first, _level), shiftright(_last, _level))))"
    points = points.withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    found = points.withColumn("_block", F.expr("shiftright(_at, _level)")).join(
        spans.withColumn("_block", F.expr(blocks)).hint("merge"), [key, "_level", "_block"]
    )
    return found.where(f"_at BETWEEN _first AND _last AND ({condition})")


def overlapping(
    left: DataFrame, right: DataFrame, key: str, left_span: tuple[Column, Column], right_span: tuple[Column, Column], condition: str = "true"
) -> DataFrame:
    """Rows of both sides with the same ``key`` and at least one common day that meet ``condition``.

    A span is a first and a last day, both included; rows whose span is null or ends before it
    begins have no partner.  Other columns must have different names on both sides.
    """
    columns = [key, *[c for c in left.columns + right.columns if c != key]]

    def with_days(rows: DataFrame, span: tuple[Column, Column], first: str, last: str) -> DataFrame:
        return rows.where(span[0] <= span[1]).withColumns({first: F.unix_date(span[0]), last: F.unix_date(span[1])})

    begins_inside = _points_in_spans(
        with_days(right, right_span, "_at", "_at_last").drop("_at_last"), with_days(left, left_span, "_first", "_last"), key, condition
    )
    begins_before = _points_in_spans(
        with_days(left, left_span, "_at", "_at_last").drop("_at_last"), with_days(right, right_span, "_first", "_last"), key, f"_at > _first AND ({condition})"
    )
    return begins_inside.select(*columns).unionByName(begins_before.select(*columns))
