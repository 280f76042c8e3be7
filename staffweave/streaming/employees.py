"""Staff extracts applied as they land, resumable after a stop.

Each landed unit is one complete extract (one extraction date).  A micro-batch
applies its extracts in date order with the same load as the batch job,
including the guarded soft delete, so the final table equals one uninterrupted
run whatever the batch boundaries.  The employees table records the last
extract it absorbed; a replayed micro-batch skips extracts already applied, so
nothing is applied twice, and only complete extracts ever reach the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffweave.plans.employees import EmployeeLoad
from staffweave.sources import feeds
from staffweave.sources.store import TableStore
from staffweave.streaming import landing


def land_extracts(staff: DataFrame, root: str) -> None:
    """Land every extract of ``staff`` as one unit keyed by its date."""
    return landing.land_units(staff.withColumn("_unit", feeds.snapshot()), root, "_unit")


def employee_batch(spark: SparkSession, store: TableStore, areas: DataFrame, root: str, schema):
    def apply(batch: DataFrame, batch_id: int) -> None:
        units, newest = landing.pending_units(spark, root, batch, store.tag("employees"))
        if newest is None:
            return
        rows = landing.unit_rows(spark, root, units, schema)
        EmployeeLoad(spark, store, rows, areas, soft_delete=True).run()

    return apply


def run_employee_stream(
    spark: SparkSession,
    staff: DataFrame,
    areas: DataFrame,
    root: str,
    units_per_batch: int | None = 1,
    land: bool = True,
) -> DataFrame:
    """Land the extracts (unless already landed), stream them in, return the table."""
    schema = staff.schema
    if land:
        land_extracts(staff, f"{root}/landing")
    store = TableStore(spark, f"{root}/store")
    fn = employee_batch(spark, store, areas, f"{root}/landing", schema)
    stream = landing.ready_stream(spark, f"{root}/landing", units_per_batch)
    landing.run_until_idle(stream, fn, f"{root}/checkpoint")
    return TableStore(spark, f"{root}/store").read("employees")
