"""Jobs behind the checks that payroll and HR make before they pay, settle or report.

Each takes a Spark session and a landing folder and returns a DataFrame, like those of ``jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staffweave.functions import cleanse as C
from staffweave.plans import employees as emp
from staffweave.plans import hierarchy, leave, loads
from staffweave.plans import payroll as pay
from staffweave.plans import payroll_runs as runs
from staffweave.plans.warehouse import DEFAULT_AS_OF, DEFAULT_RUN_TS, Warehouse, open_warehouse
from staffweave.sources.store import TableStore


def _after_runs(wh: Warehouse, first_run: dt.date = runs.FIRST_RUN, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The payslip table after all payroll runs from ``first_run`` through ``as_of``.

    Only the last fetch of a month that a run asked for is loaded: it replaces those of earlier runs.
    """
    store = TableStore(wh.spark, f"{wh.store.root}/payroll_runs_{first_run}_{as_of}")
    fetched = runs.requested(wh.feed("payslip_records"), runs.run_requests(wh.spark, first_run, as_of)).drop("run_date")
    return pay.load_newest_fetches(store, fetched, wh.feed("payslip_lines"), DEFAULT_RUN_TS)


def monthly_payroll_run(spark: SparkSession, folder: str, first_run: dt.date = runs.FIRST_RUN, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What each payroll run loaded; the payslip table, employee costs and hierarchy are brought up to the last run.

    Runs that are due together are caught up in one job, so tables that a later run would replace
    at once are not written in between.
    """
    wh = open_warehouse(spark, folder)
    headers = pay.headers_of(_after_runs(wh, first_run, as_of))
    wh.publish("employee_costs", pay.employee_costs(headers, wh.employees_synced(), wh.areas()))
    wh.publish("management_hierarchy", hierarchy.management_hierarchy(wh.employees(), wh.store))
    return runs.run_report(wh.feed("payslip_records"), wh.feed("payslip_lines"), runs.run_requests(spark, first_run, as_of))


def payslip_reconciliation(spark: SparkSession, folder: str, tolerance: float = 1) -> DataFrame:
    """Each payslip in force checked against its own items."""
    wh = open_warehouse(spark, folder)
    wanted = f"fetch_period BETWEEN '{runs.HISTORY_START:%Y-%m}' AND '{DEFAULT_AS_OF:%Y-%m}'"
    table = pay.load_newest_fetches(wh.store, wh.feed("payslip_records").where(wanted), wh.feed("payslip_lines"), DEFAULT_RUN_TS)
    return runs.payslip_reconciliation(table.where(wanted), tolerance)


def net_pay_swings(spark: SparkSession, folder: str, threshold: float = 20) -> DataFrame:
    """Employees whose net pay jumped or fell against the month before, with the item behind it."""
    return runs.net_pay_swings(_after_runs(open_warehouse(spark, folder)), threshold)


def labour_cost_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly labour cost per area, charged to where each employee worked in that month."""
    wh = open_warehouse(spark, folder)
    jobs = loads.explode_job_history(emp.newest_extract(wh.feed("staff_records"))).withColumn("start_date", C.clean_date("start_date"))
    return runs.labour_cost_by_area(_after_runs(wh), jobs, wh.areas())


def payroll_roster_gaps(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Who was employed but not paid in a month, and who was paid without being employed."""
    wh = open_warehouse(spark, folder)
    return runs.payroll_roster_gaps(_after_runs(wh), leave.newest_staff(wh.feed("staff_records")), as_of)


def absence_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping and back-to-back incidents of each employee as continuous absences."""
    return leave.absence_spells(open_warehouse(spark, folder).incidents())


def _vacations(wh: Warehouse) -> DataFrame:
    """The last valid version of every vacation request."""
    typed, _ = loads.validate_vacations(wh.feed("vacation_records"), DEFAULT_RUN_TS)
    return loads.last_per_key(typed, ["id"], "_arrival")


def vacation_balance(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Vacation days requested, approved and taken per employee and year."""
    return leave.vacation_balance(_vacations(open_warehouse(spark, folder)), as_of)


def vacation_approval_times(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How long each manager takes to approve vacation requests, and which still wait."""
    wh = open_warehouse(spark, folder)
    return leave.vacation_approval_times(wh.feed("vacation_records"), leave.newest_staff(wh.feed("staff_records")), as_of)


def severance_drafts(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, yearly_days: int = 15) -> DataFrame:
    """The severance record of everyone who left: service time, pay, manager and vacation days still owed."""
    wh = open_warehouse(spark, folder)
    staff = leave.newest_staff(wh.feed("staff_records"))
    return leave.severance_drafts(staff, runs.usual_extras(_after_runs(wh)), leave.vacation_balance(_vacations(wh), as_of), as_of, yearly_days)
