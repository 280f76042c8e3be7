"""Exact "is there a later, contained interval" test without comparing pairs.

For every query interval ``q`` we need the greatest weight (arrival) among the
points ``p`` of the same key with ``p.start >= q.start`` and ``p.end <= q.end``.
A join on the key with that range as a residual would compare every pair of an
employee's rows, which is quadratic in the largest group.

Instead the first condition becomes a prefix condition on a small integer
(``x = max_start - start``), and each prefix ``[0, x]`` splits into at most one
dyadic block per bit level.  A point falls in exactly one block per level.  The
second condition is an order: within a block, points and queries are sorted by
their end, and a query takes the greatest weight up to its own.  Equal intervals
of a key are one row from the start, so a key with very many rows has no more of
them here than it has different intervals.  Work is linear in those intervals
times the number of bit levels, apart from sorting.  Spark's size estimate does
not follow these steps, so the join asks for a merge join: a broadcast would
gather all intervals in one process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _point_blocks(v: Column, bits: int) -> Column:
    """The block containing ``v`` at every level 0..bits."""
    return F.array(*[F.struct(F.lit(level).alias("l"), F.shiftright(v, level).alias("b")) for level in range(bits + 1)])


def _prefix_blocks(v: Column, bits: int) -> Column:
    """Dyadic blocks that tile ``[0, v]`` exactly (empty when ``v < 0``)."""
    y = v + 1
    parts = [
        F.when(
            (y > 0) & (F.shiftright(y, level) % 2 == 1),
            F.struct(F.lit(level).alias("l"), (F.shiftright(y, level) - 1).alias("b")),
        )
        for level in range(bits + 1)
    ]
    return F.filter(F.array(*parts), lambda s: s.isNotNull())


def _bits(span: int) -> int:
    return max(1, int(span).bit_length())


def later_contained_max(
    points: DataFrame,
    queries: DataFrame,
    key: str,
    start: str,
    end: str,
    weight: str,
    query_id: str,
) -> DataFrame:
    """(query_id, best): the greatest point weight contained in each query interval.

    Points and queries share the column names ``key``, ``start``, ``end`` (dates);
    ``weight`` is a point column, ``query_id`` a query column.  Rows with a null
    key or date never contain or are contained.  Queries with no contained point
    get a null ``best``.
    """
    interval = [F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(end).alias("_e")]
    complete = F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
    p = points.where(complete).groupBy(*interval).agg(F.max(weight).alias("_w"))
    q = queries.where(complete).select(*interval).distinct()
    starts = points.where(complete).select(start).unionByName(queries.where(complete).select(start))
    min_s, max_s = starts.agg(F.min(start), F.max(start)).first()
    if max_s is None:
        return queries.select(F.col(query_id).alias(query_id), F.lit(None).cast(points.schema[weight].dataType).alias("best"))
    bits = _bits((max_s - min_s).days)
    x = F.datediff(F.lit(max_s), F.col("_s"))
    held = p.select("_k", F.explode(_point_blocks(x, bits)).alias("_block"), "_e", "_w", F.lit(None).cast("date").alias("_s"))
    asked = q.select("_k", F.explode(_prefix_blocks(x, bits)).alias("_block"), "_e", F.lit(None).cast(points.schema[weight].dataType).alias("_w"), "_s")
    up_to_end = Window.partitionBy("_k", "_block").orderBy("_e").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        held.unionByName(asked)
        .withColumn("_best", F.max("_w").over(up_to_end))
        .where(F.col("_s").isNotNull() & F.col("_best").isNotNull())
        .groupBy("_k", "_s", "_e")
        .agg(F.max("_best").alias("best"))
    )
    return queries.select(F.col(query_id).alias("_q"), *interval).join(found.hint("merge"), ["_k", "_s", "_e"], "left").select(
        F.col("_q").alias(query_id), "best"
    )
