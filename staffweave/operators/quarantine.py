"""Row-level validation that diverts bad rows instead of failing a load.

Each rule is a boolean column that is true when the row breaks it.  All rules are
evaluated in one projection, collected with ``array_compact``; rows with no
error load, the others become quarantine records carrying the time, entity,
key, error text and the row as JSON, so they can be replayed later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.functions import cleanse as C


@dataclass(frozen=True)
class Rule:
    message: str
    broken: Column


def length_rules(limits: dict[str, int], present: list[str]) -> list[Rule]:
    """One rule per text column whose value may exceed its declared length."""
    return [
        Rule(f"{c} longer than {n}", C.too_long(c, n)) for c, n in limits.items() if c in present
    ]


def not_null_rules(cols: list[str]) -> list[Rule]:
    return [Rule(f"{c} is null", F.col(c).isNull()) for c in cols]


def with_errors(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``_errors``: the messages of every broken rule (empty when valid)."""
    if not rules:
        return df.withColumn("_errors", F.array().cast("array<string>"))
    checks = [F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.message)) for r in rules]
    return df.withColumn("_errors", F.array_compact(F.array(*checks)))


def split(
    df: DataFrame,
    rules: list[Rule],
    entity: str,
    key: Column,
    payload_cols: list[str],
    run_ts: Column,
    keep: tuple[Column, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``_errors``, quarantine records with the columns ``keep`` behind them)."""
    checked = with_errors(df, rules)
    valid = checked.where(F.size("_errors") == 0).drop("_errors")
    bad = checked.where(F.size("_errors") > 0).select(
        run_ts.cast("timestamp_ntz").alias("timestamp"),
        F.lit(entity).alias("entidad"),
        key.cast("string").alias("clave"),
        F.array_join("_errors", "; ").alias("error"),
        F.to_json(F.struct(*[F.col(c) for c in payload_cols])).alias("payload"),
        *keep,
    )
    return valid, bad


def empty(df_like: DataFrame) -> DataFrame:
    """An empty quarantine table on the same session."""
    return df_like.sparkSession.createDataFrame(
        [], schemas.struct_type(schemas.QUARANTINE)
    )
