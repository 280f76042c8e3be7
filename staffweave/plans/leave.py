"""Continuous absences, vacation balances and approval times, and the severance drafts that need them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffweave.functions import cleanse as C
from staffweave.operators.flatten import flatten_employees
from staffweave.operators.windows import last_per_key
from staffweave.plans.payroll_runs import tidy
from staffweave.plans.reports import manager_of
from staffweave.sources import feeds

DEFAULT_AS_OF = dt.date(2026, 12, 22)


def newest_staff(staff: DataFrame) -> DataFrame:
    """Each id's last arriving staff record, flattened, with typed first and last day."""
    flat = flatten_employees(staff).withColumn("_arrival", feeds.arrival_key(*feeds.STAFF_ORDER))
    newest = last_per_key(flat, ["id"], "_arrival").drop("_arrival")
    return newest.withColumns({c: C.clean_date(c) for c in ("active_since", "active_until")})


def absence_spells(incidents: DataFrame) -> DataFrame:
    """Longest runs of days that each lie in at least one of the employee's incidents.

    Incidents are first reduced to one row per employee and first day, so a window never holds more
    rows than there are days, however many incidents an employee id has.
    """
    starts = (
        incidents.where("employee_id IS NOT NULL AND start_date <= end_date")
        .groupBy("employee_id", "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("incidents"))
    )
    by_day = Window.partitionBy("employee_id").orderBy("start_date")
    covered = F.max("end_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_date") > F.date_add("_covered", 1), F.lit(True))
    numbered = starts.withColumn("_covered", covered).withColumn("_spell", F.sum(begins.cast("int")).over(by_day))
    spells = numbered.groupBy("employee_id", "_spell").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("incidents").alias("incidents")
    )
    return spells.select("employee_id", "start_date", "end_date", C.inclusive_days("start_date", "end_date").alias("days"), "incidents")


def vacation_balance(vacations: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days requested, approved and taken per employee and the year in which a vacation starts."""
    days = F.coalesce("working_days", F.lit(0))
    approved = tidy("status") == "aprobada"
    total = lambda condition: F.coalesce(F.sum(F.when(condition, days)), F.lit(0)).cast("long")
    return vacations.where("employee_id IS NOT NULL").groupBy("employee_id", F.year("start_date").alias("anio")).agg(
        F.count(F.lit(1)).alias("requests"),
        total(F.lit(True)).alias("days_requested"),
        total(approved).alias("days_approved"),
        total(approved & (F.col("end_date") <= F.lit(as_of))).alias("days_taken"),
    )


def vacation_approval_times(requests: DataFrame, staff: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How long requests waited for each manager's approval, from the days on which the feed showed them.

    ``staff`` has one row per ``id`` with ``rut_boss``.  The median is over requests that arrived
    before they were approved.
    """
    rows = requests.where("id IS NOT NULL").select(
        "id", "employee_id", tidy("status").alias("_status"), F.to_date("extracted_at").alias("_day"), feeds.arrival_key(*feeds.STAFF_ORDER).alias("_arrival")
    )
    each = rows.groupBy("id").agg(
        F.min("_day").alias("_asked"),
        F.min(F.when(F.col("_status") == "aprobada", F.col("_day"))).alias("_approved"),
        F.min_by("_status", "_arrival").alias("_first"),
        F.max_by("_status", "_arrival").alias("_last"),
        F.max_by("employee_id", "_arrival").alias("employee_id"),
    )
    managers = staff.select(F.col("id").alias("employee_id"), C.normalize_national_id("rut_boss").alias("rut_boss"))
    waited = F.col("_approved").isNotNull() & ~F.col("_first").eqNullSafe(F.lit("aprobada"))
    pending = F.coalesce(F.col("_last") == "pendiente", F.lit(False))
    return each.join(managers, "employee_id", "left").groupBy("rut_boss").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_approved").alias("approved"),
        F.count_if(waited).alias("waited"),
        F.count_if(pending).alias("pending"),
        F.median(F.when(waited, F.datediff("_approved", "_asked"))).alias("median_days"),
        F.max(F.when(pending, F.datediff(F.lit(as_of), "_asked"))).alias("oldest_pending_days"),
    )


def severance_drafts(staff: DataFrame, extras: DataFrame, balance: DataFrame, as_of: dt.date = DEFAULT_AS_OF, yearly_days: int = 15) -> DataFrame:
    """One severance record per person who left by ``as_of``.

    ``staff`` comes from ``newest_staff``, ``extras`` has the usual bonus and transport pay and ``balance``
    the vacation days approved, both per ``employee_id``.
    """
    bosses = manager_of(staff).select(F.col("rut").alias("rut_boss"), F.col("full_name").alias("nombre_jefe"))
    approved = balance.groupBy("employee_id").agg(F.sum("days_approved").alias("_approved"))
    years = (F.datediff("active_until", "active_since") + 1) / F.lit(365.0)
    left = staff.where((F.col("active_since") <= F.col("active_until")) & (F.col("active_until") <= F.lit(as_of)))
    left = left.withColumnRenamed("id", "employee_id").withColumn("duracion_empresa", years)
    joined = left.join(extras, "employee_id", "left").join(approved, "employee_id", "left").join(bosses, "rut_boss", "left")
    return joined.select(
        "employee_id",
        F.col("full_name").alias("nombre_trabajador"),
        F.col("rut").alias("rut_trabajador"),
        F.col("name_role").alias("cargo"),
        F.col("active_since").alias("fecha_ingreso"),
        F.col("active_until").alias("fecha_salida"),
        "duracion_empresa",
        F.col("termination_reason").alias("causal"),
        C.lenient_float("base_wage").alias("sueldo_base"),
        "bonificaciones_mensuales",
        "movilizacion",
        "nombre_jefe",
        F.col("rut_boss").alias("rut_jefe"),
        (yearly_days * F.col("duracion_empresa") - F.coalesce("_approved", F.lit(0))).alias("vacaciones_pendientes"),
    )
