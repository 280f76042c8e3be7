"""Arrival-order survivorship: last one wins, prefer active, keep all active.

All three are written as grouped aggregations (``max_by`` / ``max`` / ``min``)
rather than sorted windows.  Aggregations combine on the map side, so a key that
holds a third of all rows is reduced to one row per task before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffweave.functions import cleanse as C


def is_active_loose(status: str = "status") -> Column:
    """Status 'activo' after trimming, in any case."""
    return F.expr(f"coalesce(lower({C.strip_sql(status)}) = 'activo', false)")


def last_per_key(df: DataFrame, key: list[str], order: str | Column) -> DataFrame:
    """Keep the row with the greatest ``order`` per key (ties: any one of equals).

    ``order`` is a sortable column (usually the arrival struct).  Rows with a null
    key part are dropped.
    """
    o = F.col(order) if isinstance(order, str) else order
    cols = [c for c in df.columns]
    not_null = None
    for k in key:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        df.where(not_null)
        .groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), o).alias("_row"))
        .select("_row.*")
    )


def prioritize_active(
    df: DataFrame,
    group: list[str],
    order: str | Column,
    status: str = "status",
    active_value: str = "activo",
    inactive_value: str = "inactivo",
) -> DataFrame:
    """Per group keep every row whose status is exactly ``active_value``.

    A group with no such row keeps only its first row in ``order``, with status
    set to ``inactive_value``.  The group summary is an aggregation joined back on
    the group key, so a hot group is split by the adaptive skew join.  It may have as
    many rows as there are people, so it is merged rather than broadcast.
    """
    o = F.col(order) if isinstance(order, str) else order
    active = F.coalesce(F.col(status) == active_value, F.lit(False))
    tagged = df.withColumn("_active", active).withColumn("_order", o)
    summary = tagged.groupBy(*group).agg(
        F.max("_active").alias("_has_active"), F.min("_order").alias("_first")
    )
    joined = tagged.join(summary.hint("merge"), group, "inner")
    keep_active = F.col("_has_active") & F.col("_active")
    keep_first = ~F.col("_has_active") & (F.col("_order") == F.col("_first"))
    return (
        joined.where(keep_active | keep_first)
        .withColumn(status, F.when(F.col("_active"), F.col(status)).otherwise(F.lit(inactive_value)))
        .drop("_active", "_order", "_has_active", "_first")
    )


def prefer_active_then_highest(
    df: DataFrame, key: str, id_col: str = "id", status: str = "status"
) -> DataFrame:
    """One row per ``key``: an active row if any (loose match), then the highest id."""
    rank = F.struct(is_active_loose(status).alias("_a"), F.col(id_col).alias("_i"))
    cols = df.columns
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_row"))
        .select("_row.*")
    )
