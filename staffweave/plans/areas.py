"""Organisation units into the ``areas`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.functions.times import run_time
from staffweave.operators import quarantine as Q
from staffweave.operators.flatten import flatten_areas
from staffweave.operators.merge import upsert_by_key
from staffweave.operators.windows import last_per_key
from staffweave.sources import feeds

DEFAULT_RUN_TS = dt.datetime(2026, 12, 22, 0, 0, 0)

AREA_COLUMNS = schemas.names(schemas.AREAS)


def area_rules(present: list[str]) -> list[Q.Rule]:
    return Q.not_null_rules(["id"]) + Q.length_rules(schemas.length_limits(schemas.AREAS), present)


def validate_areas(units: DataFrame, run_ts: dt.datetime, keep: tuple[F.Column, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(units that load, with ``_arrival``, and quarantine records)."""
    flat = flatten_areas(units.withColumn("_arrival", feeds.arrival_key(*feeds.STAFF_ORDER)), "_arrival")
    cols = AREA_COLUMNS[:-2]
    return Q.split(flat, area_rules(cols), "areas", F.col("id"), cols, run_time(run_ts), keep)


def sync_areas(
    units: DataFrame, target: DataFrame | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> tuple[DataFrame, DataFrame]:
    """(areas table after the load, quarantined rows).

    All units load, active and inactive; values are copied as sent.  The last
    arriving valid row per id wins.  ``_action`` tells inserts from updates.
    """
    ts = run_time(run_ts)
    valid, bad = validate_areas(units, run_ts)
    batch = last_per_key(valid.select(*AREA_COLUMNS[:-2], "_arrival"), ["id"], "_arrival").drop("_arrival")
    if target is None:
        target = units.sparkSession.createDataFrame([], schemas.struct_type(schemas.AREAS))
    merged = upsert_by_key(target, batch, ["id"], AREA_COLUMNS, ts)
    return merged, bad


def area_sync(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The areas table loaded from the organisation-unit feed of ``folder``."""
    merged, _ = sync_areas(feeds.read(spark, folder, "org_units"), run_ts=run_ts)
    return merged.drop("_action")


def area_sync_df(units: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The areas table loaded from an organisation-unit feed DataFrame."""
    merged, _ = sync_areas(units, run_ts=run_ts)
    return merged.drop("_action")


def known_area_ids(areas: DataFrame) -> DataFrame:
    return areas.select(F.col("id").alias("_area_known")).distinct()
