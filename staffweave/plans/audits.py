"""Jobs that keep a trail: what changed from load to load, who was told, and what was rejected.

Each takes a Spark session and a landing folder and returns a DataFrame, like those of ``jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.plans import areas as area_plan
from staffweave.plans import downstream as ds
from staffweave.plans import employees as emp
from staffweave.plans import history
from staffweave.plans import incidents as inc
from staffweave.plans import loads
from staffweave.plans import payroll as pay
from staffweave.plans import reports as rep
from staffweave.plans.warehouse import DEFAULT_AS_OF, DEFAULT_RUN_TS, Warehouse, open_warehouse
from staffweave.sources.store import TableStore

ERRORS = [c for c in schemas.QUARANTINE if c.name in ("entidad", "clave")] + [
    schemas.Col("extracted_at", "timestamp"),
    schemas.Col("page", "int"),
    schemas.Col("position", "int"),
    schemas.Col("error", "string"),
    schemas.Col("payload", "string"),
]


def incident_supersession_log(spark: SparkSession, folder: str) -> DataFrame:
    """Which later incident replaced each superseded incident version."""
    wh = open_warehouse(spark, folder)
    valid, *_ = inc.loadable(wh.feed("absence_records"), wh.employees_synced().select("id"), DEFAULT_RUN_TS)
    return wh.publish("incident_supersessions", inc.supersession_log(valid.checkpoint()))


def employee_sync_history(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table as every staff extract left it, one partition per extract.

    Only extracts without a partition are written; those of earlier extracts stay as they are.
    """
    wh = open_warehouse(spark, folder)
    schema = schemas.struct_type([schemas.Col("snapshot", "date"), *schemas.EMPLOYEES])
    held = {row["snapshot"] for row in wh.store.read_partitioned("employee_history", schema).select("snapshot").distinct().collect()}
    missing = [day for day in wh.staff_days() if day not in held]
    if missing:
        tables = history.snapshots(wh.employee_versions(), missing)
        wh.store.replace_partitions("employee_history", tables.hint("rebalance", "snapshot"), ["snapshot"])
    return wh.store.read_partitioned("employee_history", schema).select(*schema.names)


def _pending(wh: Warehouse, store: TableStore, table: str) -> list[dt.date]:
    """Staff extracts that ``table`` has not taken in yet; its versions are tagged with their dates."""
    done = store.tag(table)
    return [day for day in wh.staff_days() if done is None or str(day) > done]


def contract_alert_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The contract alerts to mail after each staff extract; every employee gets each notice once.

    An extract's notices are one partition, written before the alerts that count them as sent.  A
    run that stops in between writes the same partition again.
    """
    wh = open_warehouse(spark, folder)
    store = TableStore(spark, f"{wh.store.root}/alert_notices")
    for day in _pending(wh, store, "contract_alerts"):
        kept, _ = loads.refresh_contract_alerts(history.employees_at(wh.employee_versions(), day), store.read("contract_alerts"), day)
        alerts = loads.due_notices(kept, day).checkpoint()
        due = alerts.where("notice IS NOT NULL").select(F.lit(day).alias("snapshot"), "employee_id", "notice", "alert_type", "alert_date", "boss_email")
        store.replace_partitions("notices", due, ["snapshot"])
        store.write("contract_alerts", alerts.select(*loads.ALERT_COLUMNS), str(day))
    columns = "snapshot date, employee_id bigint, notice int, alert_type string, alert_date date, boss_email string"
    return store.read_partitioned("notices", spark.createDataFrame([], columns).schema).select("snapshot", "employee_id", "notice", "alert_type", "alert_date", "boss_email")


def personnel_store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone in the downstream store after a publish per staff extract, and who is no longer carried."""
    wh = open_warehouse(spark, folder)
    store = TableStore(spark, f"{wh.store.root}/personnel_publishes")
    areas = wh.areas()
    keys, _ = ds.assign_surrogate_keys(ds.distinct_org_dimension(areas), wh.feed("downstream_dims"))
    keys = keys.checkpoint()
    for day in _pending(wh, store, "personal"):
        carried, _ = ds.remap_personnel_keys(ds.personnel_extract(history.employees_at(wh.employee_versions(), day), areas), keys)
        rows = ds.personnel_rows(carried)
        empty = spark.createDataFrame([], rows.schema.add("first_published", "date").add("last_published", "date"))
        target = store.read("personal", None) if store.exists("personal") else empty
        store.write("personal", ds.upsert_dated(target, rows, day), str(day))
    newest = dt.date.fromisoformat(store.tag("personal"))
    return store.read("personal", None).withColumn("current", F.col("last_published") == F.lit(newest))


def rejected_rows(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every source row that the employee, area, vacation and incident loads reject, with where it stood."""
    arrival = ("extracted_at", "page", "position")
    plain = tuple(F.col(c) for c in arrival)
    packed = tuple(F.col(f"_arrival.{c}").alias(c) for c in arrival)
    staged = emp.stage_all(wh.feed("staff_records"), wh.areas())
    requests = loads.vacation_window(wh.feed("vacation_records"), as_of)
    vacation_key = F.coalesce(F.get_json_object("payload", "$.employee_id"), F.col("clave"))
    found = {
        "employees": emp.quarantine_records(staged, packed),
        "areas": area_plan.validate_areas(wh.feed("org_units"), run_ts, packed)[1],
        "vacations": loads.validate_vacations(requests, run_ts, keep_bad=plain)[1].withColumn("clave", vacation_key),
        "consolidado_incidencias": inc.loadable(wh.feed("absence_records"), wh.employees_synced().select("id"), run_ts, plain)[1],
    }
    columns = schemas.names(ERRORS)
    parts = [rows.withColumn("entidad", F.lit(entity)).select(*columns) for entity, rows in found.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def load_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that the loads reject, in one table that a rerun adds nothing to.

    Only rows that the log doesn't hold yet are added, as many copies as are missing.
    """
    wh = open_warehouse(spark, folder)
    schema = schemas.struct_type(ERRORS)
    held = wh.store.read_batches("load_errors", schema)
    missing = rejected_rows(wh).exceptAll(held).checkpoint()
    if not missing.isEmpty():
        wh.store.append_once("load_errors", missing, wh.landed)
    return wh.store.read_batches("load_errors", schema)


def payslip_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Payslips added, removed or changed by each further fetch of a month."""
    return pay.payslip_revisions(open_warehouse(spark, folder).feed("payslip_records"))


def vacation_leave_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Approved vacations that overlap an approved leave of the same employee."""
    wh = open_warehouse(spark, folder)
    typed, _ = loads.validate_vacations(wh.feed("vacation_records"), DEFAULT_RUN_TS)
    return rep.vacation_leave_conflicts(loads.last_per_key(typed, ["id"], "_arrival"), wh.incidents())


def staff_turnover_monthly(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly headcount, hires, leavers and turnover per company."""
    wh = open_warehouse(spark, folder)
    return rep.staff_turnover_monthly(wh.employees(), wh.areas(), as_of)
