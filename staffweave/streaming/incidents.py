"""Leave runs consolidated as they land, resumable after a stop.

A landed unit is one day of leave runs (every feed extracted that day).  Each
micro-batch normalises its rows, keeps known employees, quarantines rule
breakers and supersedes against the surviving incidents of earlier batches: a
row of the batch may remove an earlier incident it lies inside, and never one
that arrived after it.  Because every row of a later batch arrived after every
row of an earlier one, this equals the consolidation of the whole feed at once.
The state records the last day absorbed, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave.functions.times import run_time
from staffweave.operators import quarantine as Q
from staffweave.plans import incidents as inc
from staffweave.sources import feeds
from staffweave.sources.store import TableStore
from staffweave.streaming import landing

STATE = "incidents_state"


def land_runs(absences: DataFrame, root: str) -> None:
    """Land every day of leave runs as one unit keyed by its date."""
    return landing.land_units(absences.withColumn("_unit", feeds.snapshot()), root, "_unit")


def incident_batch(spark: SparkSession, store: TableStore, employee_ids: DataFrame, root: str, schema):
    def apply(batch: DataFrame, batch_id: int) -> None:
        units, newest = landing.pending_units(spark, root, batch, store.tag(STATE))
        if newest is None:
            return
        rows = landing.unit_rows(spark, root, units, schema)
        run_ts = dt.datetime.fromisoformat(newest)
        flagged = inc.mark_known(inc.normalized(rows), employee_ids)
        known = flagged.where("known").drop("known")
        valid, bad = Q.split(
            known,
            inc.incident_rules(),
            "consolidado_incidencias",
            F.col("id"),
            [c for c in known.columns if not c.startswith("_")],
            run_time(run_ts),
        )
        prior = store.read(STATE, None) if store.exists(STATE) else None
        survivors = inc.supersede(valid, prior)
        store.append_once("quarantine", bad, f"incidents {newest}")
        store.write(STATE, survivors, newest)

    return apply


def run_incident_stream(
    spark: SparkSession,
    absences: DataFrame,
    employee_ids: DataFrame,
    root: str,
    units_per_batch: int | None = None,
    land: bool = True,
) -> DataFrame:
    """Land the runs (unless already landed), stream them in, return the incident table."""
    schema = absences.schema
    if land:
        land_runs(absences, f"{root}/landing")
    store = TableStore(spark, f"{root}/store")
    ids = store.write("known_employees", employee_ids.select("id").distinct())
    fn = incident_batch(spark, store, ids, f"{root}/landing", schema)
    landing.run_until_idle(landing.ready_stream(spark, f"{root}/landing", units_per_batch), fn, f"{root}/checkpoint")
    final = TableStore(spark, f"{root}/store")
    if not final.exists(STATE):
        return spark.createDataFrame([], inc.schemas.struct_type(inc.schemas.INCIDENTS))
    return inc.incident_table(final.read(STATE, None))
