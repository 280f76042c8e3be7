"""Payslip fetches applied as they land, each replacing its requested month.

A landed unit is one fetch: the header rows sharing a requested month and an
extraction time.  A micro-batch takes, per month, its newest fetch; if that is
newer than the fetch in force, the month's headers with their nested items are
written as one partition overwrite, so headers and items change together and
other months stay untouched.  A small state table keeps, per month, the fetch in
force and its counts; a replayed batch finds nothing newer and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave.plans import payroll as pay
from staffweave.sources.store import TableStore
from staffweave.streaming import landing

STATE = "payslip_months"


def fetch_key() -> F.Column:
    """A file-safe key that sorts fetches by extraction time."""
    return F.format_string("%020d_%s", F.unix_micros("extracted_at"), F.col("fetch_period"))


def land_fetches(headers: DataFrame, root: str) -> None:
    landing.land_units(headers.withColumn("_unit", fetch_key()), root, "_unit")


def payslip_batch(spark: SparkSession, store: TableStore, lines: DataFrame, root: str, schema, run_ts):
    def apply(batch: DataFrame, batch_id: int) -> None:
        last = batch.agg(F.max("unit")).collect()[0][0]
        if last is None:
            return
        units = landing.landed_units(spark, root).join(batch.select("unit"), "unit", "left_semi")
        rows = landing.unit_rows(spark, root, units, schema)
        newest = pay.newest_fetches(rows)
        state = store.read(STATE, None) if store.exists(STATE) else None
        if state is not None:
            held = state.select(F.col("fetch_period").alias("_p"), F.col("fetched_at").alias("_held"))
            newest = newest.join(held, newest["fetch_period"] == held["_p"], "left").where(
                F.col("_held").isNull() | (F.col("extracted_at") > F.col("_held"))
            ).drop("_p", "_held")
        periods = [row["fetch_period"] for row in newest.select("fetch_period").distinct().collect()]  # bounded by the calendar
        if not periods:
            return
        stored, bad, bad_items = pay.month_rows(newest, lines, run_ts)
        store.append_once("quarantine", bad.unionByName(bad_items), f"payslips {last}")
        pay.replace_months(store, stored)
        replaced = store.read_partitioned("payslips", pay.STORED_ROWS).where(F.col("fetch_period").isin(periods))
        update = replaced.groupBy("fetch_period").agg(
            F.count_if(F.col("kind") == "header").alias("headers"),
            F.count_if(F.col("kind") == "item").alias("items"),
            F.max(F.when(F.col("kind") == "fetch", F.col("extracted_at"))).alias("fetched_at"),
        )
        if state is None:
            merged = update
        else:
            merged = state.join(update.select("fetch_period"), "fetch_period", "left_anti").unionByName(update)
        store.write(STATE, merged, last)

    return apply


def run_payslip_stream(
    spark: SparkSession,
    headers: DataFrame,
    lines: DataFrame,
    root: str,
    units_per_batch: int | None = None,
    run_ts: dt.datetime = dt.datetime(2026, 12, 22),
    land: bool = True,
) -> DataFrame:
    """Land the fetches, stream them in, and return per month the fetch in force."""
    schema = headers.schema
    if land:
        land_fetches(headers, f"{root}/landing")
    store = TableStore(spark, f"{root}/store")
    fn = payslip_batch(spark, store, lines, f"{root}/landing", schema, run_ts)
    landing.run_until_idle(landing.ready_stream(spark, f"{root}/landing", units_per_batch), fn, f"{root}/checkpoint")
    state = TableStore(spark, f"{root}/store").read(STATE, None)
    return state.select(
        F.substring("fetch_period", 1, 4).cast("int").alias("anio"),
        F.substring("fetch_period", 6, 2).cast("int").alias("mes"),
        "headers",
        "items",
        "fetched_at",
    )
