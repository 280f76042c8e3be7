"""Runnable jobs: each takes a Spark session and a landing folder, returns a DataFrame.

Every job reads the landed feeds of ``folder`` (or tables the warehouse built
from them) and leaves its result as a lazy DataFrame; writing or collecting it
is up to the caller.  Defaults (``as_of`` 2026-12-22 and its midnight as the run
time) are the daily run's date; every job also accepts its own parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.functions import cleanse as C
from staffweave.functions.times import run_time
from staffweave.operators.flatten import (
    explode_settlement_items as _explode_items,
    flatten_employees as _flatten_employees,
    flatten_settlements as _flatten_settlements,
    normalize_incidents as _normalize_incidents,
)
from staffweave.operators.windows import last_per_key, prioritize_active as _prioritize
from staffweave.plans import downstream as ds
from staffweave.plans import employees as emp
from staffweave.plans import hierarchy as hier
from staffweave.plans import incidents as inc
from staffweave.plans import loads
from staffweave.plans import payroll as pay
from staffweave.plans import reports as rep
from staffweave.plans.daily import daily_hr_run as run_daily
from staffweave.plans.tables import ensure_tables as ensure_all
from staffweave.plans.warehouse import Warehouse, open_warehouse
from staffweave.sources import feeds
from staffweave.sources.pages import scan_api_pages as scan_pages
from staffweave.streaming.employees import run_employee_stream
from staffweave.streaming.incidents import run_incident_stream
from staffweave.streaming.payslips import run_payslip_stream

AS_OF = dt.date(2026, 12, 22)
RUN_TS = dt.datetime(2026, 12, 22)


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return open_warehouse(spark, folder)


# -- cleansing ---------------------------------------------------------------


def clean_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Payslip headers' numeric text as numbers: lenient integers and floats."""
    h = _wh(spark, folder).feed("payslip_records")
    return h.select(
        "record_id",
        C.lenient_int("year").alias("year"),
        C.lenient_int("month").alias("month"),
        *[C.lenient_float(raw).alias(raw) for raw, _ in schemas.MEASURES],
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Staff text fields stripped, '' and '-' nulled, cut to the column's length."""
    s = _wh(spark, folder).feed("staff_records")
    cuts = {"rut": 20, "account_number": None, "email": 255, "phone": 50, "bank": 100, "status": 50}
    return s.select("extracted_at", "page", "position", *[C.clean_text(c, n).alias(c) for c, n in cuts.items()])


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The absence feed's date and timestamp text read as dates and local timestamps."""
    return inc.clean_dates(_wh(spark, folder).feed("absence_records"))


def normalize_national_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw national id with its match key."""
    s = _wh(spark, folder).feed("staff_records")
    return s.where(F.col("rut").isNotNull()).select("rut").distinct().select(
        "rut", C.normalize_national_id("rut").alias("rut_norm")
    )


def incident_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Inclusive day length of each incident interval."""
    return inc.incident_duration(_wh(spark, folder).feed("absence_records"))


# -- staff survivorship ----------------------------------------------------------


def _valid_accounts(staff: DataFrame) -> DataFrame:
    return staff.withColumn("account_number", C.clean_text("account_number")).where(
        F.col("account_number").isNotNull()
    )


def filter_valid_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Staff records with a usable bank account number (trimmed)."""
    s = _valid_accounts(_wh(spark, folder).feed("staff_records"))
    return s.select("extracted_at", "page", "position", "id", "rut", "account_number")


def prioritize_active(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot and person key: every active record, or the first one forced inactive."""
    s = _valid_accounts(_wh(spark, folder).feed("staff_records"))
    s = s.withColumn("snapshot", feeds.snapshot()).withColumn("person_key", emp.person_key())
    s = s.withColumn("_arrival", F.struct("page", "position"))
    kept = _prioritize(s, ["snapshot", "person_key"], "_arrival")
    return kept.select("snapshot", "page", "position", "id", "person_key", "status")


def _newest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return emp.newest_extract(_wh(spark, folder).feed("staff_records"))


def current_employee_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """One current employee id per person in the newest snapshot."""
    return loads.current_employee_per_person(_newest_snapshot(spark, folder))


def dedupe_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The last arriving staff record per raw national id across all snapshots."""
    s = _wh(spark, folder).feed("staff_records").withColumn("_arrival", feeds.arrival_key(*feeds.STAFF_ORDER))
    last = last_per_key(s.select("rut", "id", "person_id", "status", "extracted_at", "_arrival"), ["rut"], "_arrival")
    return last.drop("_arrival")


def null_dangling_area(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff record with its area id nulled when no organisation unit has it."""
    wh = _wh(spark, folder)
    s = wh.feed("staff_records")
    units = wh.feed("org_units").where(F.col("id").isNotNull()).select(F.col("id").alias("_known")).distinct()
    j = s.select("extracted_at", "page", "position", "id", F.col("current_job.area_id").alias("area_id_sent"))
    j = j.join(units, j["area_id_sent"] == units["_known"], "left")
    wh.record("null_dangling_area", areas_nulled=j.where(F.col("area_id_sent").isNotNull() & F.col("_known").isNull()).count())
    return j.select(
        "extracted_at",
        "page",
        "position",
        "id",
        "area_id_sent",
        F.col("_known").alias("area_id"),
        (F.col("area_id_sent").isNotNull() & F.col("_known").isNull()).alias("dangling"),
    )


# -- loads -------------------------------------------------------------------------


def area_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The areas table loaded from the organisation-unit feed."""
    return _wh(spark, folder).areas()


def employee_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after applying every weekly extract in date order."""
    return _wh(spark, folder).employees_synced()


def _before_newest(wh: Warehouse) -> tuple[emp.EmployeeLoad, DataFrame, DataFrame, dt.date]:
    """(load, table after every extract before the newest, newest extract, its date)."""
    load = wh.employee_load(False)
    days = [d for d, _ in load.extracts()]
    newest = days[-1]
    if len(days) > 1:
        stored = wh.employees_through(days[-2])
    else:
        stored = spark_empty_employees(wh)
    return load, stored, load.extract(newest), newest


def spark_empty_employees(wh: Warehouse) -> DataFrame:
    return wh.spark.createDataFrame([], schemas.struct_type(schemas.EMPLOYEES))


def find_absent_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Stored employees the newest snapshot no longer lists, by id and normalised rut."""
    _, stored, snap, _ = _before_newest(_wh(spark, folder))
    return emp.absent_employees(stored, snap).select("id", "rut")


def deletion_guard(spark: SparkSession, folder: str, threshold: str = "0.30") -> DataFrame:
    """Whether the soft delete may run, with the counts it is decided on."""
    _, stored, snap, _ = _before_newest(_wh(spark, folder))
    g = emp.decide(emp.guard_counts(stored, snap), threshold)
    return spark.createDataFrame(
        [(g["population"], g["candidates"], g["snapshot_rows"], g["ratio"], g["allowed"])],
        "population bigint, candidates bigint, snapshot_rows bigint, ratio double, allowed boolean",
    )


def _soft_delete(wh: Warehouse) -> tuple[DataFrame, DataFrame, dict]:
    """(table after the soft delete of the newest extract, deleted (id, rut), guard)."""
    load, stored, snap, newest = _before_newest(wh)
    run_ts = dict(load.extracts())[newest]
    guard = emp.evaluate_guard(stored, snap)
    if guard["allowed"] and guard["candidates"] > 0:
        doomed = emp.absent_employees(stored, snap).select(F.col("id").alias("_doomed"), F.lit(True).alias("_deleted"))
        out = emp.mark_deleted(stored, doomed, run_time(run_ts))
        deleted = out.where("_deleted").select("id", "rut")
        return out.drop("_deleted"), deleted, guard
    return stored, stored.where(F.lit(False)).select("id", "rut"), guard


def employee_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after marking the newest extract's absentees as deleted."""
    wh = _wh(spark, folder)
    out, deleted, guard = _soft_delete(wh)
    wh.record("employee_soft_delete", allowed=guard["allowed"], candidates=guard["candidates"])
    wh.publish("deleted_employees", deleted)
    return wh.publish("employees_after_soft_delete", out.select(*emp.EMP_COLUMNS))


def deleted_digest(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """The first ``top`` soft-deleted employees by id, with the total and the overflow."""
    _, deleted, guard = _soft_delete(_wh(spark, folder))
    total = guard["candidates"] if guard["allowed"] else 0
    first = deleted.orderBy("id").limit(top)
    return first.select(
        F.row_number().over(Window.orderBy("id")).cast("int").alias("rank"),
        "id",
        "rut",
        F.lit(total).cast("long").alias("total"),
        F.lit(max(0, total - top)).cast("long").alias("overflow"),
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff snapshot loaded: received, dropped, quarantined, area-nulled, inserted, updated."""
    wh = _wh(spark, folder)
    return emp.audit_all(wh.feed("staff_records"), wh.areas())


def resumable_employee_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after every extract applied as it lands, with soft deletes."""
    wh = _wh(spark, folder)
    table = run_employee_stream(spark, wh.feed("staff_records"), wh.areas(), wh.store.root + "/stream_employees")
    return table.select(
        "id", "person_id", "rut", "status", "full_name", "area_id", "active_since", "active_until",
        "account_number", "created_at", "updated_at",
    )


def incidents_known_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Each normalised incident flagged by whether its employee is a known staff id."""
    wh = _wh(spark, folder)
    n = _normalize_incidents(wh.feed("absence_records"))
    known = inc.mark_known(n, wh.feed("staff_records").select("id"))
    wh.record("incidents_known_employee", skipped=known.where(~F.col("known")).count())
    return known.select("id", "employee_id", "feed", "extracted_at", "page", "position", "known")


def supersede_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Last version of each incident, minus those a later incident of the employee contains."""
    wh = _wh(spark, folder)
    n = inc.normalized(wh.feed("absence_records"))
    kept = wh.publish("supersede_incidents", inc.supersede(n))
    wh.record("supersede_incidents", superseded=n.select("id").distinct().count() - kept.count())
    return kept.select("id", "employee_id", "start_date", "end_date", "status", "type_permission", "days_count")


def incident_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated incident table of the three leave feeds (written as consolidado_incidencias)."""
    wh = _wh(spark, folder)
    wh.incidents()
    return wh.store.read("consolidado_incidencias")


def resumable_incident_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated incident table built by a resumable stream over the leave runs."""
    wh = _wh(spark, folder)
    return run_incident_stream(
        spark, wh.feed("absence_records"), wh.employees_synced().select("id"), wh.store.root + "/stream_incidents"
    )


def vacation_sync(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The vacations table loaded from the open vacation requests."""
    wh = _wh(spark, folder)
    merged, bad = loads.sync_vacations(wh.feed("vacation_records"), as_of=as_of)
    wh.quarantine(bad, f"vacations {as_of}")
    return wh.publish("vacations", merged.drop("_action"))


def recruiting_sync(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The selection_processes table loaded from the recruiting feed."""
    wh = _wh(spark, folder)
    merged, bad = loads.sync_selection_processes(wh.feed("hiring_requests"), run_ts=run_ts)
    if merged is None:
        return wh.store.read("selection_processes")
    wh.quarantine(bad, f"selection processes {run_ts}")
    return wh.publish("selection_processes", merged.drop("_action"))


def explode_job_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job id of the newest snapshot, current job first, then past jobs."""
    return loads.explode_job_history(_newest_snapshot(spark, folder)).drop("_arrival")


def remap_job_history(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs of the newest snapshot owned by current employee ids, with manager ids."""
    wh = _wh(spark, folder)
    snap = _newest_snapshot(spark, folder)
    kept, dropped = loads.remap_job_history(loads.explode_job_history(snap), loads.current_employee_per_person(snap))
    wh.record("remap_job_history", dropped_unknown_owner=dropped.count())
    return kept.select("job_id", "owner_id", "boss_id")


def job_history_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The job_history table built from the newest extract."""
    wh = _wh(spark, folder)
    snap = _newest_snapshot(spark, folder)
    run_ts = snap.agg(F.min("extracted_at").cast("timestamp_ntz")).collect()[0][0]
    kept, dropped = loads.remap_job_history(loads.explode_job_history(snap), loads.current_employee_per_person(snap))
    wh.record("job_history_sync", dropped_unknown_owner=dropped.count())
    return wh.publish("job_history", loads.job_history_rows(kept, run_ts))


def classify_contract_alerts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Fixed-term contracts due for a second term or for becoming permanent."""
    a = loads.classify_contract_alerts(_wh(spark, folder).employees_synced(), as_of)
    return a.select(F.col("id").alias("employee_id"), "alert_type", "alert_reason", "alert_date", "expiration", "days_since_start")


def boss_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee with the first name and email of manager and manager's manager."""
    e = _wh(spark, folder).employees_synced()
    return loads.boss_chain(e).select(
        F.col("id").alias("employee_id"), "boss_name", "boss_email", "boss_of_boss_name", "boss_of_boss_email"
    )


def contract_alert_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, prior: DataFrame | None = None) -> DataFrame:
    """The contract_alerts table refreshed from the employees table, on top of ``prior`` (none by default)."""
    wh = _wh(spark, folder)
    kept, removed = loads.refresh_contract_alerts(wh.employees_synced(), prior, as_of)
    wh.record("contract_alert_refresh", orphans_removed=removed.count())
    return wh.publish("contract_alerts", kept.select(*loads.ALERT_COLUMNS))


def absenteeism_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tenure and absence days per person, recomputed in full."""
    wh = _wh(spark, folder)
    return wh.publish("reporte_ausentismo_empleados", rep.absenteeism_report(wh.employees_synced(), wh.incidents(), as_of))


# -- downstream ----------------------------------------------------------------------


def distinct_org_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Area, sub-area and company of every named area."""
    return ds.distinct_org_dimension(_wh(spark, folder).areas())


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Downstream ids for every source area, sub-area and company, new names created."""
    wh = _wh(spark, folder)
    dims = wh.feed("downstream_dims")
    keys, created = ds.assign_surrogate_keys(ds.distinct_org_dimension(wh.areas()), dims)
    keys = wh.publish("surrogate_keys", keys)
    wh.publish("downstream_dims", dims.unionByName(created))
    return keys


def personnel_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with sub-area and company, fit for the downstream personnel store."""
    wh = _wh(spark, folder)
    return ds.personnel_extract(wh.employees(), wh.areas())


def remap_personnel_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The personnel extract with downstream ids; rows with an unmapped id are skipped."""
    wh = _wh(spark, folder)
    keys, _ = ds.assign_surrogate_keys(ds.distinct_org_dimension(wh.areas()), wh.feed("downstream_dims"))
    ok, skipped = ds.remap_personnel_keys(ds.personnel_extract(wh.employees(), wh.areas()), keys)
    wh.record("remap_personnel_keys", skipped=skipped.count())
    return ok.select("employee_id", "rut", "area_id", "subarea_id", "empresa_id", "activo", "mapped")


def personnel_publish(spark: SparkSession, folder: str, target: DataFrame | None = None) -> DataFrame:
    """The downstream personnel table after publishing by rut into ``target`` (empty by default)."""
    wh = _wh(spark, folder)
    dims = wh.feed("downstream_dims")
    keys, created = ds.assign_surrogate_keys(ds.distinct_org_dimension(wh.areas()), dims)
    wh.publish("downstream_dims_published", dims.unionByName(created))
    ok, skipped = ds.remap_personnel_keys(ds.personnel_extract(wh.employees_synced(), wh.areas()), keys)
    wh.record("personnel_publish", skipped_unmapped=skipped.count())
    rows = ds.personnel_rows(ok)
    return wh.publish("personal", rows if target is None else ds.upsert_personnel(target, rows))


# -- payroll -----------------------------------------------------------------------


def flatten_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Each payslip header row flattened into period fields, measures and payload."""
    return _flatten_settlements(_wh(spark, folder).feed("payslip_records"))


def explode_settlement_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payslip line of a known header, with typed amounts and flags."""
    wh = _wh(spark, folder)
    return _explode_items(wh.feed("payslip_records"), wh.feed("payslip_lines"))


def payslip_month_load(
    spark: SparkSession, folder: str, year: int | None = None, month: int | None = None, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """One month's payslip headers replaced by its newest fetch (items alongside)."""
    wh = _wh(spark, folder)
    if year is None or month is None:
        year, month = pay.previous_month(AS_OF)
    period = pay.period_text(year, month)
    headers = wh.feed("payslip_records").where(F.col("fetch_period") == period)
    table = pay.load_newest_fetches(wh.store, headers, wh.feed("payslip_lines"), run_ts, again=True)
    return pay.headers_of(table.where(F.col("fetch_period") == period)).drop("record_id")


def _payslips(wh: Warehouse, start: dt.date = dt.date(2019, 1, 1), as_of: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """(months from ``start`` through that of ``as_of``, their rows in the payslip table)."""
    months = pay.month_calendar(wh.spark, start, as_of)
    wanted = F.col("fetch_period").between(f"{start:%Y-%m}", f"{as_of:%Y-%m}")
    table = pay.load_newest_fetches(wh.store, wh.feed("payslip_records").where(wanted), wh.feed("payslip_lines"), RUN_TS)
    return months, table.where(wanted)


def payslip_backfill(spark: SparkSession, folder: str, start: dt.date = dt.date(2019, 1, 1), as_of: dt.date = AS_OF) -> DataFrame:
    """Per month from ``start``: loaded, empty or failed, with header and item counts."""
    months, table = _payslips(_wh(spark, folder), start, as_of)
    return pay.backfill_report(table, months)


def employee_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and net pay per employee and month with area and cost centre."""
    wh = _wh(spark, folder)
    _, table = _payslips(wh)
    return pay.employee_costs(pay.headers_of(table), wh.employees_synced(), wh.areas())


def payroll_concept_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payroll totals per company and pay concept."""
    wh = _wh(spark, folder)
    _, table = _payslips(wh)
    return pay.payroll_concept_totals(table, wh.employees(), wh.areas())


# -- reports -------------------------------------------------------------------------


def _kpi_inputs(spark: SparkSession, folder: str):
    wh = _wh(spark, folder)
    return wh.employees(), wh.areas(), wh.incidents(), wh.feed("public_holidays")


def kpi_absence_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly absence KPIs per area."""
    wh = _wh(spark, folder)
    return wh.publish("kpi_inasistencias_mensual", rep.kpi_absence_monthly(spark, *_kpi_inputs(spark, folder), as_of=as_of))


def kpi_absence_weekly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Weekly absence KPIs per area."""
    wh = _wh(spark, folder)
    return wh.publish("kpi_inasistencias_semanal", rep.kpi_absence_weekly(spark, *_kpi_inputs(spark, folder), as_of=as_of))


def absence_people_approx(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approximate distinct absent people per month and area."""
    return rep.absence_people_approx(spark, *_kpi_inputs(spark, folder), as_of=as_of)


def boss_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Each active employee with the direct manager's name and email."""
    return rep.boss_per_employee(_wh(spark, folder).employees())


def postnatal_returns(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Post-natal leaves ending within three days of ``as_of``."""
    wh = _wh(spark, folder)
    return rep.postnatal_returns(wh.incidents(), wh.employees(), as_of)


def parental_leave_current(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Parental leaves in force on ``as_of``."""
    wh = _wh(spark, folder)
    return rep.parental_leave_current(wh.incidents(), wh.employees(), as_of)


def bonus_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Active operational staff eligible for the good-practice bonus."""
    wh = _wh(spark, folder)
    return rep.bonus_eligibility(wh.employees(), wh.areas())


def incident_listing(spark: SparkSession, folder: str) -> DataFrame:
    """All consolidated incidents with the employee's tidied name, newest first."""
    wh = _wh(spark, folder)
    return rep.incident_listing(wh.incidents(), wh.employees())


def cost_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct company, area, sub-area, cost centre and role of active staff."""
    wh = _wh(spark, folder)
    return rep.cost_dimensions(wh.employees(), wh.areas())


def managers_direct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Active managers with their number of direct reports."""
    return rep.managers_direct_reports(_wh(spark, folder).employees())


def management_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with each direct and indirect manager and the levels between."""
    wh = _wh(spark, folder)
    return hier.management_hierarchy(wh.employees(), wh.store)


def manager_cycle_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose chain of managers leads back to themselves."""
    wh = _wh(spark, folder)
    return hier.manager_cycle_detection(wh.employees(), wh.store)


def span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    """Per active manager: direct and total reports and the deepest level."""
    wh = _wh(spark, folder)
    return hier.span_of_control(wh.employees(), wh.store)


# -- flatteners ---------------------------------------------------------------------


def flatten_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff record as one flat, textual employee row."""
    return _flatten_employees(_wh(spark, folder).feed("staff_records"))


def normalize_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every leave feed row in one incident shape."""
    return _normalize_incidents(_wh(spark, folder).feed("absence_records"))


def union_incident_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every leave feed row with its 1-based arrival rank."""
    return inc.union_incident_feeds(_wh(spark, folder).feed("absence_records"))


def lookback_windows(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Normalised incidents meeting the last ``days`` days before ``as_of``."""
    return inc.lookback_windows(_wh(spark, folder).feed("absence_records"), as_of, days)


# -- incremental streams ----------------------------------------------------------


def payslip_stream_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the payslip fetch in force after streaming every fetch in."""
    wh = _wh(spark, folder)
    return run_payslip_stream(
        spark, wh.feed("payslip_records"), wh.feed("payslip_lines"), wh.store.root + "/stream_payslips"
    )


# -- whole runs ----------------------------------------------------------------------


def daily_hr_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The weekday run over ``folder``: one row per written table with its row count."""
    return run_daily(spark, _wh(spark, folder), as_of)


def scan_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Records of the landed API page envelopes under ``path``."""
    return scan_pages(spark, path)


def ensure_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create or evolve the stored tables at ``location`` and list their columns."""
    return ensure_all(spark, location)
