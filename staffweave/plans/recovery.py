"""Rows that a load could not process are parked in the quarantine and loaded from there later.

A parked row keeps everything its feed sent, arrival columns included, so a recovery applies the
entity's own rules in arrival order and ends with the table of a load that was never interrupted.

Rows that broke a rule can be replayed once a newer batch holds them corrected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave import schemas
from staffweave.functions.times import run_time
from staffweave.operators import quarantine as Q
from staffweave.operators.flatten import flatten_areas
from staffweave.operators.merge import upsert_by_key
from staffweave.operators.windows import last_per_key
from staffweave.plans import areas as area_plan
from staffweave.plans import incidents as inc
from staffweave.plans import loads
from staffweave.sources import feeds

QUARANTINE_COLUMNS = schemas.names(schemas.QUARANTINE)
#: JSON would cut times to milliseconds otherwise, and with them the arrival order.
_TIMES = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
ARRIVAL = ("extracted_at", "page", "position")


def park(rows: DataFrame, entity: str, moment: dt.datetime) -> DataFrame:
    """Quarantine records of feed rows that were not processed."""
    return rows.select(
        run_time(moment).alias("timestamp"),
        F.lit(entity).alias("entidad"),
        F.col("id").cast("string").alias("clave"),
        F.lit("not processed").alias("error"),
        F.to_json(F.struct(*rows.columns), _TIMES).alias("payload"),
    )


def _recover(
    parked: DataFrame, sent: T.StructType, merge, arrival: tuple[str, ...]
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """(table afterwards, records that stay, counts) of one entity's parked rows.

    ``merge`` takes the sent rows and returns the new table, the quarantine records of rule breakers
    with their arrival columns, and how many rows were skipped.
    """
    rows = parked.withColumn("_sent", F.from_json("payload", sent, _TIMES)).checkpoint()
    table, bad, skipped = merge(rows.select("_sent.*"))
    errors = bad.select(F.struct(*arrival).alias("_key"), F.col("error").alias("_error")).checkpoint()
    stay = rows.withColumn("_key", F.struct(*[F.col(f"_sent.{c}") for c in arrival])).join(errors.distinct().hint("merge"), "_key")
    retried, failed = rows.count(), errors.count()
    counts = {"retried": retried, "recovered": retried - failed - skipped, "failed": failed, "skipped": skipped}
    return table, stay.withColumn("error", F.col("_error")).select(*QUARANTINE_COLUMNS), counts


def recover_areas(parked: DataFrame, sent: T.StructType, table: DataFrame, run_ts: dt.datetime):
    """Parked organisation units into the areas table."""

    def merge(units: DataFrame):
        _, bad = area_plan.validate_areas(units, run_ts, tuple(F.col(f"_arrival.{c}").alias(c) for c in ARRIVAL))
        return area_plan.sync_areas(units, table, run_ts)[0].drop("_action"), bad, 0

    return _recover(parked, sent, merge, ARRIVAL)


def recover_vacations(parked: DataFrame, sent: T.StructType, table: DataFrame, as_of: dt.date):
    """Parked vacation requests into the vacations table."""

    def merge(requests: DataFrame):
        _, bad = loads.validate_vacations(requests, loads.midnight(as_of), keep_bad=tuple(map(F.col, ARRIVAL)))
        return loads.sync_vacations(requests, table, as_of)[0].drop("_action"), bad, 0

    return _recover(parked, sent, merge, ARRIVAL)


def recover_incidents(parked: DataFrame, sent: T.StructType, consolidated: DataFrame, employee_ids: DataFrame, run_ts: dt.datetime):
    """Parked incidents into the consolidated table (with arrival), where they supersede earlier ones.

    Rows without ids or of unknown employees are skipped.
    """
    arrival = ("feed", *ARRIVAL)

    def merge(absences: DataFrame):
        valid, bad, _, known = inc.loadable(absences, employee_ids, run_ts, tuple(map(F.col, arrival)))
        return inc.supersede(valid, consolidated), bad, absences.count() - known.count()

    return _recover(parked, sent, merge, arrival)


def recover_all(wh, store, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Load what lies unprocessed in the quarantine of ``store``; one row of counts per entity.

    The tables ``areas``, ``vacations`` and ``incidents_consolidated`` of ``store`` are replaced first
    and the quarantine last, so a recovery that stops halfway is repeated with the same result.
    """
    quarantine = store.read("quarantine")
    parked = lambda entity: quarantine.where(F.col("entidad") == entity)
    sent = lambda feed: wh.feed(feed).schema
    done = {
        "areas": ("areas", *recover_areas(parked("areas"), sent("org_units"), store.read("areas"), run_ts)),
        "vacations": ("vacations", *recover_vacations(parked("vacations"), sent("vacation_records"), store.read("vacations"), as_of)),
        "consolidado_incidencias": (
            "incidents_consolidated",
            *recover_incidents(
                parked("consolidado_incidencias"), sent("absence_records"), store.read("incidents_consolidated", None), wh.employees_synced().select("id"), run_ts
            ),
        ),
    }
    left = quarantine.where(~F.col("entidad").isin(*done))
    rows = []
    for entity, (name, table, stay, counts) in done.items():
        rows.append((entity, *[counts[c] for c in ("retried", "recovered", "failed", "skipped")], store.write(name, table).count()))
        left = left.unionByName(stay)
    store.write("consolidado_incidencias", inc.incident_table(store.read("incidents_consolidated", None)))
    store.write("quarantine", left)
    return wh.spark.createDataFrame(rows, "entity string, retried bigint, recovered bigint, failed bigint, skipped bigint, table_rows bigint")


# -- replay of corrected rows ------------------------------------------------------------


def _upsert_newest(table: DataFrame, valid: DataFrame, columns: list[str], run_ts: dt.datetime) -> DataFrame:
    newest = last_per_key(valid.select(*columns[:-2], "_arrival"), ["id"], "_arrival").drop("_arrival")
    return upsert_by_key(table, newest, ["id"], columns, run_time(run_ts)).drop("_action")


def _valid_areas(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    flat = flatten_areas(rows.withColumn("_arrival", feeds.arrival_key(*feeds.STAFF_ORDER)), "_arrival", "_row")
    return Q.with_errors(flat, area_plan.area_rules(area_plan.AREA_COLUMNS[:-2])).where("size(_errors) = 0")


def _valid_vacations(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return loads.validate_vacations(rows, run_ts, keep=("_row",))[0]


def _valid_incidents(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    ordered = rows.withColumn("_feed_rank", feeds.feed_rank()).withColumn("_arrival", feeds.arrival_key(*feeds.ABSENCE_ORDER))
    return Q.with_errors(ordered, inc.incident_rules()).where("size(_errors) = 0")


#: Per entity: the rows that keep its rules, and its table with them.
REPLAYS = {
    "areas": (_valid_areas, lambda table, valid, run_ts: _upsert_newest(table, valid, area_plan.AREA_COLUMNS, run_ts)),
    "vacations": (_valid_vacations, lambda table, valid, run_ts: _upsert_newest(table, valid, loads.VACATION_COLUMNS, run_ts)),
    "consolidado_incidencias": (_valid_incidents, lambda table, valid, run_ts: inc.supersede(valid, table)),
}


def _payload_schema(entity: str, table: DataFrame) -> T.StructType:
    if entity == "vacations":
        return loads.VACATION_RAW
    sent = T.StructType([f for f in table.schema if not f.name.startswith("_")])
    if entity == "areas":
        sent.add("extracted_at", "timestamp").add("page", "integer").add("position", "integer")
    return sent


def replay_quarantine(
    quarantine: DataFrame, entity: str, table: DataFrame, run_ts: dt.datetime, limit: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Retry the newest quarantined batch of ``entity``: areas, vacations or consolidado_incidencias.

    Returns (entity table with recovered rows, remaining quarantine, one row with the numbers of
    retried, recovered and failed rows).  Only the batch with the greatest timestamp is retried, or its
    first ``limit`` rows in arrival order; all other rows and those that fail stay quarantined.
    The table of incidents is the consolidated one with its arrival columns.
    """
    if entity not in REPLAYS:
        raise ValueError(f"no replay rule for entity {entity}")
    check, merge = REPLAYS[entity]
    newest = quarantine.where(F.col("entidad") == entity).agg(F.max("timestamp")).first()[0]
    in_batch = F.coalesce((F.col("entidad") == entity) & (F.col("timestamp") == run_time(newest)), F.lit(False))
    sent = F.from_json("payload", _payload_schema(entity, table))
    batch = quarantine.where(in_batch).withColumns({"_sent": sent, "_row": F.monotonically_increasing_id()}).checkpoint()
    tried = batch
    if limit is not None:
        tried = batch.orderBy(*[f"_sent.{c}" for c in ARRIVAL], F.col("clave").try_cast("long"), "_row").limit(limit)
    valid = check(tried.select("_row", "_sent.*"), run_ts).checkpoint()
    recovered = valid.select("_row", F.lit(True).alias("_recovered"))
    stay = batch.join(recovered, "_row", "left_anti").select(*quarantine.columns)
    counts = tried.join(recovered, "_row", "left").agg(F.count(F.lit(1)).alias("retried"), F.count("_recovered").alias("recovered"))
    return (
        merge(table, valid, run_ts),
        quarantine.where(~in_batch).unionByName(stay),
        counts.select(F.lit(entity).alias("entity"), "retried", "recovered", (F.col("retried") - F.col("recovered")).alias("failed")),
    )
