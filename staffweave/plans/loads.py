"""Loads of vacations, recruiting processes, job history and contract alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave import schemas
from staffweave.functions import cleanse as C
from staffweave.functions.times import run_time
from staffweave.operators import quarantine as Q
from staffweave.operators.flatten import explode_jobs
from staffweave.operators.merge import preserved_flag, upsert_by_key
from staffweave.operators.windows import is_active_loose, last_per_key, prefer_active_then_highest
from staffweave.sources import feeds

DEFAULT_AS_OF = dt.date(2026, 12, 22)


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


# -- vacations ---------------------------------------------------------------

VACATION_COLUMNS = schemas.names(schemas.VACATIONS)
VACATION_RAW = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("id", "employee_id")]
    + [
        T.StructField(c, T.StringType())
        for c in ("working_days", "workday_stage", "type", "status", "start_date", "end_date")
    ]
    + [
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def vacation_window(vacations: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Requests whose end date is later than ``as_of - 91`` days, as the daily run asks."""
    return vacations.where(C.clean_date("end_date") > F.date_sub(F.lit(as_of), 91))


def vacation_rules() -> list[Q.Rule]:
    rules = [
        Q.Rule("start_date unreadable", C.clean_date("start_date").isNull()),
        Q.Rule("end_date unreadable", C.clean_date("end_date").isNull()),
        Q.Rule("id is null", F.col("id").isNull()),
    ]
    return rules + Q.length_rules({"workday_stage": 50, "type": 50, "status": 50}, ["workday_stage", "type", "status"])


def validate_vacations(
    raw: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = (), keep_bad: tuple[F.Column, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows with ``_arrival``, quarantine records), with further columns of the source rows."""
    ts = run_time(run_ts)
    payload = [c for c in VACATION_RAW.fieldNames() if c in raw.columns]
    valid, bad = Q.split(raw, vacation_rules(), "vacations", F.col("id"), payload, ts, keep_bad)
    typed = valid.select(
        *keep,
        "id",
        "employee_id",
        C.lenient_int("working_days").alias("working_days"),
        "workday_stage",
        "type",
        "status",
        C.clean_date("start_date").alias("start_date"),
        C.clean_date("end_date").alias("end_date"),
        feeds.arrival_key(*feeds.STAFF_ORDER).alias("_arrival"),
    )
    return typed, bad


def sync_vacations(
    vacations: DataFrame,
    target: DataFrame | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(vacations table with ``_action``, quarantine records)."""
    run_ts = run_ts or midnight(as_of)
    typed, bad = validate_vacations(vacation_window(vacations, as_of), run_ts)
    batch = last_per_key(typed, ["id"], "_arrival").drop("_arrival")
    if target is None:
        target = vacations.sparkSession.createDataFrame([], schemas.struct_type(schemas.VACATIONS))
    merged = upsert_by_key(target, batch, ["id"], VACATION_COLUMNS, run_time(run_ts))
    return merged, bad


# -- recruiting ----------------------------------------------------------------

SELECTION_COLUMNS = schemas.names(schemas.SELECTION_PROCESSES)


def flatten_selection_processes(requests: DataFrame) -> DataFrame:
    """Recruiting record to the stored shape; ids read from four nullable structs."""
    return requests.select(
        F.col("id").alias("id_proceso"),
        F.col("name").alias("name_role"),
        F.col("area.id").alias("area_id"),
        F.col("company.id").alias("company_id"),
        "workday",
        C.lenient_decimal("hours_by_week", 5, 2).alias("hours_by_week"),
        C.flag_any_case("article_22").alias("article_22"),
        "status",
        C.clean_date("start_date").alias("start_date"),
        C.clean_date("end_date").alias("end_date"),
        C.strip("created_at").try_cast("timestamp").alias("created_at"),
        F.col("supervisor.id").alias("supervisor_id"),
        F.col("recruiter.id").alias("recruiter_id"),
        F.struct("extracted_at", "_metadata.file_path", "_metadata.row_index").alias("_arrival"),
        *[F.col(c).alias(f"_raw_{c}") for c in ("name", "workday", "status")],
    )


def sync_selection_processes(
    requests: DataFrame, target: DataFrame | None = None, run_ts: dt.datetime = dt.datetime(2026, 12, 22)
) -> tuple[DataFrame | None, DataFrame]:
    """(selection_processes table with ``_action``, quarantine); (None, ...) on an empty feed.

    Arrival order is the extraction time, then the order of rows in the landed
    file (Parquet's row index), which is how the API listed them.
    """
    if requests.isEmpty():
        return None, Q.empty(requests)
    ts = run_time(run_ts)
    flat = flatten_selection_processes(requests)
    rules = Q.not_null_rules(["id_proceso"]) + [
        Q.Rule(f"{c} longer than 255", C.too_long(f"_raw_{c}", 255)) for c in ("name", "workday", "status")
    ]
    payload = [c for c in flat.columns if not c.startswith("_")]
    valid, bad = Q.split(flat, rules, "selection_processes", F.col("id_proceso"), payload, ts)
    batch = last_per_key(valid, ["id_proceso"], "_arrival").select(*SELECTION_COLUMNS[:-1])
    if target is None:
        target = requests.sparkSession.createDataFrame([], schemas.struct_type(schemas.SELECTION_PROCESSES))
    merged = upsert_by_key(
        target, batch, ["id_proceso"], SELECTION_COLUMNS, ts, created_col=None, updated_col="fecha_actualizacion"
    )
    return merged, bad


# -- job history ------------------------------------------------------------------


def current_employee_per_person(snapshot: DataFrame) -> DataFrame:
    """Per person, the active hire with the highest id, else the highest id overall."""
    rows = snapshot.where(F.col("person_id").isNotNull()).select(
        "person_id", "id", is_active_loose("status").alias("active")
    )
    rank = F.struct("active", "id")
    return rows.groupBy("person_id").agg(
        F.max_by("id", rank).alias("employee_id"), F.max_by("active", rank).alias("active")
    )


def explode_job_history(snapshot: DataFrame) -> DataFrame:
    """One row per job id of the snapshot's records; later entries override earlier ones."""
    jobs = explode_jobs(snapshot)
    return last_per_key(jobs, ["job_id"], "_arrival")


def remap_job_history(jobs: DataFrame, owners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(jobs with ``owner_id`` and ``boss_id`` as current employee ids, dropped jobs).

    Person ids become the chosen employee id of that person; a job whose person
    has none is dropped, an unknown manager becomes null.
    """
    own = owners.select(F.col("person_id").alias("_op"), F.col("employee_id").alias("owner_id"))
    boss = owners.select(F.col("person_id").alias("_bp"), F.col("employee_id").alias("boss_id"))
    with_owner = jobs.join(own.hint("merge"), jobs["person_id"] == own["_op"], "left")
    dropped = with_owner.where(F.col("owner_id").isNull()).drop("_op", "owner_id")
    kept = with_owner.where(F.col("owner_id").isNotNull()).drop("_op")
    kept = kept.join(boss.hint("merge"), kept["boss_person_id"] == boss["_bp"], "left").drop("_bp")
    return kept, dropped


JOB_COLUMNS = schemas.names(schemas.JOB_HISTORY)


def job_history_rows(remapped: DataFrame, run_ts: dt.datetime) -> DataFrame:
    ts = run_time(run_ts)
    return remapped.select(
        "job_id",
        F.col("owner_id").alias("person_id"),
        "boss_id",
        F.substring("rut", 1, 20).alias("rut"),
        F.substring("boss_rut", 1, 20).alias("boss_rut"),
        "name_role",
        C.lenient_float("base_wage").alias("base_wage"),
        C.clean_date("start_date").alias("start_date"),
        C.clean_date("end_date").alias("end_date"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


# -- contract alerts --------------------------------------------------------------

ALERT_COLUMNS = schemas.names(schemas.CONTRACT_ALERTS)
SECOND_TERM = ("SEGUNDO_PLAZO", "Renovacion a segundo plazo")
PERMANENT = ("INDEFINIDO", "Paso a contrato indefinido")


def classify_contract_alerts(employees: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fixed-term contracts due for a second term or for becoming permanent."""
    def norm(c: str) -> F.Column:
        return F.lower(C.strip(c))

    qualifies = (
        (norm("status") == "activo")
        & (norm("payment_method") == "transferencia bancaria")
        & (norm("contract_type") == "fijo")
        & F.col("active_since").isNotNull()
        & F.col("contract_finishing_date_1").isNotNull()
    )
    second = F.coalesce(F.col("contract_finishing_date_2") > F.col("contract_finishing_date_1"), F.lit(False))
    return employees.where(qualifies).select(
        "*",
        F.when(second, SECOND_TERM[0]).otherwise(PERMANENT[0]).alias("alert_type"),
        F.when(second, SECOND_TERM[1]).otherwise(PERMANENT[1]).alias("alert_reason"),
        F.col("contract_finishing_date_1").alias("alert_date"),
        F.datediff(F.lit(as_of), F.col("contract_finishing_date_1")).cast("int").alias("expiration"),
        F.datediff(F.lit(as_of), F.col("active_since")).cast("int").alias("days_since_start"),
    )


def manager_lookup(employees: DataFrame) -> DataFrame:
    """One employee row per raw rut: an active one first, then the highest id."""
    return prefer_active_then_highest(
        employees.select("id", "rut", "status", "first_name", "full_name", "email", "rut_boss"), "rut"
    )


def boss_chain(employees: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """Each employee with the first name and email of the manager and the manager's manager.

    Managers are looked up by raw rut among ``everyone`` (default: ``employees``),
    in any status.  That list has a row per rut, so it is merged rather than broadcast.
    """
    look = manager_lookup(everyone if everyone is not None else employees)
    b1 = look.select(
        F.col("rut").alias("_b1_rut"),
        F.col("first_name").alias("boss_name"),
        F.col("email").alias("boss_email"),
        F.col("rut_boss").alias("_b1_boss"),
    )
    b2 = look.select(
        F.col("rut").alias("_b2_rut"),
        F.col("first_name").alias("boss_of_boss_name"),
        F.col("email").alias("boss_of_boss_email"),
    )
    j = employees.join(b1.hint("merge"), employees["rut_boss"] == b1["_b1_rut"], "left")
    j = j.join(b2.hint("merge"), j["_b1_boss"] == b2["_b2_rut"], "left")
    return j.drop("_b1_rut", "_b1_boss", "_b2_rut")


def refresh_contract_alerts(
    employees: DataFrame, prior: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """(contract_alerts after the refresh, orphan alerts removed).

    New alerts start with both sent flags false; refreshed ones keep their flags
    (null as false) and ``created_at``.  Alerts that stop qualifying stay as they
    were; alerts whose employee no longer exists are removed.
    """
    spark = employees.sparkSession
    if prior is None:
        prior = spark.createDataFrame([], schemas.struct_type(schemas.CONTRACT_ALERTS))
    alerts = boss_chain(classify_contract_alerts(employees, as_of), employees).select(
        F.col("id").alias("employee_id"),
        "rut",
        F.col("full_name").alias("employee_name"),
        F.col("name_role").alias("employee_role"),
        "email",
        F.col("contract_type").alias("employee_contract_type"),
        F.col("active_since").alias("employee_start_date"),
        "alert_type",
        "alert_date",
        "alert_reason",
        "expiration",
        "days_since_start",
        "boss_name",
        "boss_email",
        "boss_of_boss_name",
        "boss_of_boss_email",
    )
    ts = run_time(midnight(as_of))
    merged = upsert_by_key(
        prior,
        alerts,
        ["employee_id"],
        ALERT_COLUMNS,
        ts,
        keep_from_target={
            "first_alert_sent": preserved_flag("first_alert_sent"),
            "second_alert_sent": preserved_flag("second_alert_sent"),
        },
    )
    kept, removed = purge_orphan_alerts(merged, employees)
    return kept, removed


def due_notices(alerts: DataFrame, as_of: dt.date) -> DataFrame:
    """The alerts with the notice that each is due after the refresh of ``as_of``, which then counts as sent.

    ``notice`` is 1 for an alert refreshed on that date without a notice so far, 2 for one with only
    the first, and null otherwise.
    """
    refreshed = F.col("updated_at") == run_time(midnight(as_of))
    notice = F.when(refreshed & ~F.col("first_alert_sent"), 1).when(refreshed & ~F.col("second_alert_sent"), 2)
    return alerts.withColumn("notice", notice).withColumns(
        {
            "first_alert_sent": F.col("first_alert_sent") | F.coalesce(F.col("notice") == 1, F.lit(False)),
            "second_alert_sent": F.col("second_alert_sent") | F.coalesce(F.col("notice") == 2, F.lit(False)),
        }
    )


def purge_orphan_alerts(alerts: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(alerts whose employee exists in any status, alerts removed as orphans)."""
    ids = employees.select(F.col("id").alias("_eid")).distinct()
    kept = alerts.join(ids.hint("merge"), alerts["employee_id"] == ids["_eid"], "left_semi")
    removed = alerts.join(ids.hint("merge"), alerts["employee_id"] == ids["_eid"], "left_anti")
    return kept, removed
