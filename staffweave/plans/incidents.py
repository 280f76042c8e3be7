"""The three leave feeds into the consolidated incident table.

Rows of the licence, absence and permission feeds are normalised to one shape,
kept only when their employee is known, validated, and then consolidated: the
last arriving version of each incident id survives unless a later incident of
the same employee lies inside its interval, which marks it as a superseded
("ghost") record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.functions import cleanse as C
from staffweave.functions.times import run_time
from staffweave.operators import quarantine as Q
from staffweave.operators.dominance import later_contained_max
from staffweave.operators.flatten import normalize_incidents
from staffweave.operators.intervals import overlapping
from staffweave.operators.ordering import global_rank
from staffweave.operators.windows import last_per_key
from staffweave.sources import feeds

INCIDENT_COLUMNS = schemas.names(schemas.INCIDENTS)
DEFAULT_AS_OF = dt.date(2026, 12, 22)


def normalized(absences: DataFrame) -> DataFrame:
    """Normalised incidents with their arrival struct (time, feed rank, page, position)."""
    n = normalize_incidents(absences)
    return n.withColumn("_feed_rank", feeds.feed_rank()).withColumn(
        "_arrival", feeds.arrival_key(*feeds.ABSENCE_ORDER)
    )


def clean_dates(absences: DataFrame) -> DataFrame:
    """The feed's date and timestamp text read as dates and local timestamps."""
    return absences.select(
        "feed",
        "id",
        "extracted_at",
        "page",
        "position",
        C.clean_date("start_date").alias("start_date"),
        C.clean_date("end_date").alias("end_date"),
        *[C.clean_timestamp(c).alias(c) for c in ("created_at", "requested_at", "approved_at")],
    )


def incident_duration(absences: DataFrame) -> DataFrame:
    """Inclusive length of each distinct (id, start, end) interval with both dates."""
    n = normalize_incidents(absences).where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return (
        n.select("id", "start_date", "end_date")
        .distinct()
        .withColumn("dias_duracion", C.inclusive_days("start_date", "end_date"))
    )


def union_incident_feeds(absences: DataFrame) -> DataFrame:
    """Every feed row with its 1-based arrival rank; duplicates and null ids kept."""
    ordered = absences.withColumn("_feed_rank", feeds.feed_rank())
    ranked = global_rank(ordered, ["extracted_at", "_feed_rank", "page", "position"], "arrival")
    return ranked.select("arrival", "feed", "id", "employee_id", "extracted_at", "page", "position")


def mark_known(incidents: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Flag each incident whose employee id is a known id (any status)."""
    known = employee_ids.select(F.col("id").alias("_known_id")).distinct()
    j = incidents.join(known.hint("merge"), incidents["employee_id"] == known["_known_id"], "left")
    return j.withColumn("known", F.col("_known_id").isNotNull()).drop("_known_id")


def supersede(batch: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Last version per id, minus versions that a later row of the employee contains.

    ``batch`` holds every normalised row (repeats included) with ``_arrival``;
    ``prior`` optionally holds surviving rows of earlier batches.  Equal intervals
    count as containment; null dates never contain or are contained.  The batch
    and the last versions are each used twice, so both are checkpointed to the
    shared folder rather than recomputed.
    """
    batch = batch.checkpoint(eager=True)
    pool = batch if prior is None else prior.unionByName(batch.select(*prior.columns))
    last = last_per_key(pool, ["id"], "_arrival").checkpoint(eager=True)
    best = later_contained_max(batch, last, "employee_id", "start_date", "end_date", "_arrival", "id")
    return (
        last.join(best.hint("merge"), "id", "left")
        .where(F.col("best").isNull() | (F.col("best") <= F.col("_arrival")))
        .drop("best")
    )


def incident_rules() -> list[Q.Rule]:
    return Q.not_null_rules(["id"]) + Q.length_rules(schemas.length_limits(schemas.INCIDENTS), INCIDENT_COLUMNS)


def loadable(
    absences: DataFrame, employee_ids: DataFrame, run_ts: dt.datetime, keep: tuple[F.Column, ...] = ()
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(rows that load, quarantine records, skipped rows, known rows), all with ``_arrival``.

    The normalised rows, flagged known or not, are checkpointed once: the load,
    the skipped rows and the counters all read them.
    """
    flagged = mark_known(normalized(absences), employee_ids).checkpoint(eager=True)
    known = flagged.where("known").drop("known")
    skipped = flagged.where(~F.col("known")).drop("known")
    payload = [c for c in known.columns if not c.startswith("_")]
    valid, bad = Q.split(known, incident_rules(), "consolidado_incidencias", F.col("id"), payload, run_time(run_ts), keep)
    return valid, bad, skipped, known


def consolidate(
    absences: DataFrame, employee_ids: DataFrame, run_ts: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(consolidated incidents with ``_arrival``, quarantine records, skipped rows, known rows)."""
    valid, bad, skipped, known = loadable(absences, employee_ids, run_ts)
    return supersede(valid), bad, skipped, known


def supersession_log(rows: DataFrame) -> DataFrame:
    """Which row replaced each superseded version of an incident, and when.

    ``rows`` are all rows that load, with ``_arrival``.  A version stands until the next row of its id
    arrives.  It is superseded by the first row of another incident of the employee that arrives
    meanwhile and lies within its interval.  ``returned`` tells that its id arrived again later.
    A row that was delivered twice counts once.
    """
    key = ["feed", "extracted_at", "page", "position"]
    values = ["id", "employee_id", "start_date", "end_date"]
    next_arrival = F.lead("_arrival").over(Window.partitionBy("id").orderBy("_arrival"))
    dated = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    versions = rows.dropDuplicates(key).select(*key, *values, "_arrival", next_arrival.alias("_until")).where(dated)
    later = versions.select("employee_id", *[F.col(c).alias(f"_by_{c}") for c in ("id", "start_date", "end_date", "_arrival")])
    # Sent intervals may end before they begin, so they are searched by their earlier and later date.
    span = lambda a, b: (F.least(a, b), F.greatest(a, b))
    inside = (
        "_by_id <> id AND _by__arrival > _arrival AND (_until IS NULL OR _by__arrival < _until) "
        "AND start_date <= _by_start_date AND end_date >= _by_end_date"
    )
    pairs = overlapping(versions, later, "employee_id", span("start_date", "end_date"), span("_by_start_date", "_by_end_date"), inside)
    first = pairs.groupBy(*key, *values, "_until").agg(F.min(F.struct("_by__arrival", "_by_id")).alias("_by"))
    return first.select(
        *key,
        *values,
        F.col("_by._by_id").alias("superseded_by"),
        F.col("_by._by__arrival.extracted_at").alias("superseded_at"),
        F.col("_until").isNotNull().alias("returned"),
    )


def incident_table(consolidated: DataFrame) -> DataFrame:
    return consolidated.select(*INCIDENT_COLUMNS)


def lookback_windows(absences: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Normalised incidents whose interval meets ``[as_of - days, as_of]``."""
    n = normalize_incidents(absences)
    return n.where(
        (F.col("start_date") <= F.lit(as_of)) & (F.col("end_date") >= F.date_sub(F.lit(as_of), days))
    )
