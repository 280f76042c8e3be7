"""Keyed merges of a deduplicated batch into a stored table.

One full outer join on the key decides, per key, whether the stored row stays,
is replaced or is inserted.  Sent nulls overwrite stored values: a matched key
takes the batch row as a whole.  The result carries ``_action`` ('insert',
'update' or null for untouched rows) so loads can count what they did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    columns: list[str],
    run_ts: Column,
    keep_from_target: dict[str, Column] | None = None,
    created_col: str | None = "created_at",
    updated_col: str | None = "updated_at",
) -> DataFrame:
    """Merge ``batch`` (one row per key) into ``target``.

    ``columns`` is the output column list.  ``created_col`` keeps the stored value
    on update and takes ``run_ts`` on insert; ``updated_col`` takes ``run_ts`` for
    every batch row.  ``keep_from_target`` maps a column to an expression over
    ``_t.<col>`` (stored) and ``_present`` (stored row exists) for columns the
    target owns, such as sent flags.
    """
    keep_from_target = keep_from_target or {}
    t = target.select(*[F.col(c) for c in columns]).withColumn("_in_t", F.lit(True)).alias("_t")
    b = batch.withColumn("_in_b", F.lit(True)).alias("_b")
    cond = [F.col(f"_t.{k}") == F.col(f"_b.{k}") for k in key]
    j = t.join(b, cond, "full_outer").withColumn("_run_ts", run_ts)
    in_b = "coalesce(_b._in_b, false)"
    in_t = "coalesce(_t._in_t, false)"
    out = []
    for c in columns:
        q = f"`{c}`"
        if c in key:
            e = F.expr(f"CASE WHEN {in_b} THEN _b.{q} ELSE _t.{q} END")
        elif c in keep_from_target:
            e = F.when(F.expr(in_b), keep_from_target[c]).otherwise(F.col(f"_t.{c}"))
        elif c == created_col:
            e = F.expr(f"CASE WHEN {in_b} AND {in_t} THEN _t.{q} WHEN {in_b} THEN _run_ts ELSE _t.{q} END")
        elif c == updated_col:
            e = F.expr(f"CASE WHEN {in_b} THEN _run_ts ELSE _t.{q} END")
        else:
            e = F.expr(f"CASE WHEN {in_b} THEN _b.{q} ELSE _t.{q} END")
        out.append(e.alias(c))
    action = F.expr(f"CASE WHEN {in_b} AND {in_t} THEN 'update' WHEN {in_b} THEN 'insert' END")
    return j.select(*out, action.alias("_action"))


def preserved_flag(name: str) -> Column:
    """A flag the target owns: false on insert, the stored value (null as false) on update."""
    return F.coalesce(F.col(f"_t.{name}"), F.lit(False))
