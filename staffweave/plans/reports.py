"""Absence reports and the listings the HR team reads from the stored tables.

Spark underestimates tables read from a few compressed columns.  Joins with one row per employee or
incident on both sides therefore ask for a merge join: a broadcast would gather all of them in one process.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffweave.functions import cleanse as C
from staffweave.functions.times import run_time
from staffweave.operators.intervals import overlapping
from staffweave.operators.windows import is_active_loose, prefer_active_then_highest

DEFAULT_AS_OF = dt.date(2026, 12, 22)
KPI_START = dt.date(2019, 1, 1)


def midnight(d: dt.date) -> Column:
    return run_time(dt.datetime(d.year, d.month, d.day))


# -- absenteeism per person ---------------------------------------------------------


def absenteeism_report(employees: DataFrame, incidents: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days employed, elapsed working days and absence days per (rut, full name, start date).

    Incidents are summed per employee before the join, so an employee with very
    many incidents costs one row in the join.  Overlapping incidents count twice.
    """
    per_emp = incidents.groupBy("employee_id").agg(
        F.sum(
            F.when(
                F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
                C.inclusive_days("start_date", "end_date"),
            ).otherwise(F.coalesce("days_count", F.lit(0)))
        ).alias("_total"),
        F.sum("days_count").alias("_working"),
    )
    e = employees.where(F.col("rut").isNotNull()).select("id", "rut", "full_name", "active_since")
    j = e.join(per_emp.hint("merge"), e["id"] == per_emp["employee_id"], "left")
    grouped = j.groupBy("rut", "full_name", "active_since").agg(
        F.coalesce(F.sum("_total"), F.lit(0)).alias("dias_totales_ausentismo"),
        F.coalesce(F.sum("_working"), F.lit(0)).alias("dias_totales_habiles_ausentismo"),
    )
    d = F.datediff(F.lit(as_of), F.coalesce(F.col("active_since"), F.lit(as_of)))
    ts = midnight(as_of)
    return grouped.select(
        "rut",
        "full_name",
        "active_since",
        F.greatest(F.lit(0), d).cast("int").alias("dias_corridos_contratado"),
        F.greatest(F.lit(0), F.floor(d * 5 / 7)).cast("int").alias("dias_habiles_transcurridos"),
        F.col("dias_totales_ausentismo").cast("int").alias("dias_totales_ausentismo"),
        F.col("dias_totales_habiles_ausentismo").cast("int").alias("dias_totales_habiles_ausentismo"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


# -- calendar and KPI helpers --------------------------------------------------------


def calendar(spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame) -> DataFrame:
    """One row per day of ``[start, end]`` with its month, week and working-day flag.

    Its size is fixed by the date range, not by the data, so joining it by
    broadcast is safe.  Working days are Monday to Friday, less national holidays
    (those without a region).
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    national = holidays.where(F.col("region").isNull()).select(F.col("holiday_date").alias("_h")).distinct()
    return (
        days.join(F.broadcast(national), days["day"] == national["_h"], "left")
        .select(
            "day",
            F.trunc("day", "month").alias("mes"),
            F.date_trunc("week", "day").cast("date").alias("semana"),
            ((F.dayofweek("day").between(2, 6)) & F.col("_h").isNull()).alias("working"),
        )
    )


def round_pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` rounded half up to two decimals, exactly; null on a zero divisor.

    Integer arithmetic: cents = floor((num * 20000 + den) / (2 * den)).
    """
    x = num.cast("long") * F.lit(20000) + den.cast("long")
    y = den.cast("long") * F.lit(2)
    cents = ((x - F.pmod(x, y)) / y).cast("long")
    return F.when(den != 0, (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)"))


def _named_areas(areas: DataFrame) -> DataFrame:
    return areas.where(F.col("name").isNotNull() & (F.col("name") != "")).select(
        F.col("id").alias("_aid"), F.col("name").alias("area"), F.col("cost_center").alias("_acc")
    )


def area_cost_centres(areas: DataFrame) -> DataFrame:
    """Least cost centre among the areas of each name."""
    return _named_areas(areas).groupBy("area").agg(F.min("_acc").alias("cost_center"))


def _period_start(day: Column, grain: str) -> Column:
    return F.trunc(day, "month") if grain == "month" else F.date_trunc("week", day).cast("date")


def _period_step(grain: str) -> Column:
    return F.expr("interval 1 month") if grain == "month" else F.expr("interval 7 days")


def staffed_intervals(employees: DataFrame, areas: DataFrame, start: dt.date, end: dt.date, grain: str) -> DataFrame:
    """(employee_id, area, first, last): the periods that each employee's interval meets, within the range."""
    first = _period_start(F.lit(start), grain)
    last = _period_start(F.lit(end), grain)
    e = employees.where(F.col("active_since").isNotNull()).join(
        _named_areas(areas), F.col("area_id") == F.col("_aid"), "inner"
    )
    lo = F.greatest(_period_start(F.col("active_since"), grain), first)
    hi = F.least(_period_start(F.coalesce(F.col("active_until"), F.lit(end)), grain), last)
    return e.where(lo <= hi).select(F.col("id").alias("employee_id"), "area", lo.alias("first"), hi.alias("last"))


def headcount(staffed: DataFrame, grain: str) -> DataFrame:
    """Employees per period and area; the expansion into periods is counted before it is shuffled."""
    periods = staffed.select("area", F.explode(F.sequence("first", "last", _period_step(grain))).alias("period"))
    return periods.groupBy("period", "area").agg(F.count(F.lit(1)).cast("int").alias("headcount"))


def in_staffed_period(absent: DataFrame, staffed: DataFrame) -> DataFrame:
    """Rows of (employee_id, period, ...) in which the employee is part of the headcount, with the area."""
    return absent.join(staffed.hint("merge"), "employee_id").where(F.col("period").between(F.col("first"), F.col("last")))


def absent_days(incidents: DataFrame, cal: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct (employee_id, working day) inside an incident interval, within the range.

    Intervals are clipped to the report range before they are expanded, and the
    calendar, whose size is fixed by the range, is broadcast.
    """
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.col("end_date"), F.lit(end))
    days = incidents.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (lo <= hi)
    ).select("employee_id", F.explode(F.sequence(lo, hi)).alias("day"))
    working = cal.where("working").select(F.col("day").alias("_d"), "mes", "semana")
    return days.join(F.broadcast(working), days["day"] == working["_d"], "inner").select(
        "employee_id", "day", "mes", "semana"
    ).distinct()


def _kpi(
    spark: SparkSession,
    employees: DataFrame,
    areas: DataFrame,
    incidents: DataFrame,
    holidays: DataFrame,
    start: dt.date,
    end: dt.date,
    grain: str,
) -> DataFrame:
    cal = calendar(spark, start, end, holidays)
    pcol = "mes" if grain == "month" else "semana"
    working_per_period = cal.groupBy(F.col(pcol).alias("period")).agg(
        F.count_if("working").cast("int").alias("working_days")
    )
    staffed = staffed_intervals(employees, areas, start, end, grain)
    lost = absent_days(incidents, cal, start, end).select("employee_id", F.col(pcol).alias("period"), "day")
    lost_per = lost.groupBy("employee_id", "period").agg(F.count(F.lit(1)).alias("_days"))
    absent = in_staffed_period(lost_per, staffed).groupBy("period", "area").agg(
        F.count(F.lit(1)).alias("absent"), F.sum("_days").alias("days_lost")
    )
    per_area = headcount(staffed, grain).join(absent, ["period", "area"], "left").select(
        "period", "area", "headcount", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("absent", "days_lost")]
    )
    return per_area.join(F.broadcast(working_per_period), "period", "left").join(
        area_cost_centres(areas), "area", "left"
    )


def kpi_absence_monthly(
    spark: SparkSession,
    employees: DataFrame,
    areas: DataFrame,
    incidents: DataFrame,
    holidays: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = KPI_START,
) -> DataFrame:
    """Monthly headcount, working days, capacity, people absent, days lost and percentages per area."""
    end = (as_of.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    k = _kpi(spark, employees, areas, incidents, holidays, start.replace(day=1), end, "month")
    capacity = F.col("headcount") * F.col("working_days")
    return k.select(
        F.col("period").alias("mes"),
        "area",
        F.date_format("period", "yyyy-MM").alias("periodo"),
        "cost_center",
        F.col("headcount").alias("dotacion_teorica"),
        F.col("working_days").alias("dias_habiles_mes"),
        capacity.cast("int").alias("dias_habiles_dotacion"),
        F.col("absent").alias("personas_con_inasistencia"),
        F.col("days_lost").alias("dias_totales_inasistencia"),
        round_pct(F.col("absent"), F.col("headcount")).alias("pct_dotacion_afectada"),
        round_pct(F.col("days_lost"), capacity).alias("pct_dias_perdidos"),
    )


def kpi_absence_weekly(
    spark: SparkSession,
    employees: DataFrame,
    areas: DataFrame,
    incidents: DataFrame,
    holidays: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = KPI_START,
) -> DataFrame:
    """Weekly (Monday to Sunday) absence KPIs per area, with people present."""
    first = start - dt.timedelta(days=start.weekday())
    last = as_of - dt.timedelta(days=as_of.weekday()) + dt.timedelta(days=6)
    k = _kpi(spark, employees, areas, incidents, holidays, first, last, "week")
    capacity = F.col("headcount") * F.col("working_days")
    present = F.col("headcount") - F.col("absent")
    return k.select(
        F.col("period").alias("semana_inicio"),
        "area",
        F.date_add("period", 6).alias("semana_fin"),
        (F.floor((F.dayofmonth("period") - 1) / 7) + 1).cast("int").alias("semana_del_mes"),
        "cost_center",
        F.col("headcount").alias("dotacion_teorica"),
        F.col("working_days").alias("dias_habiles_semana"),
        F.col("absent").alias("personas_ausentes"),
        F.col("days_lost").alias("dias_ausencia"),
        present.cast("int").alias("personas_presentes"),
        round_pct(F.col("absent"), F.col("headcount")).alias("pct_ausente"),
        round_pct(present, F.col("headcount")).alias("pct_presente"),
        round_pct(F.col("days_lost"), capacity).alias("pct_dias_perdidos"),
    )


def absence_people_approx(
    spark: SparkSession,
    employees: DataFrame,
    areas: DataFrame,
    incidents: DataFrame,
    holidays: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = KPI_START,
    log_buckets: int = 14,
) -> DataFrame:
    """Approximate distinct absent people per month and area, from mergeable sketches.

    Incidents are expanded into months, not days: an incident counts in a month
    when its clipped interval holds a working day, found from a running count of
    working days in the (range-bounded) calendar.  Each month and area gets one
    HyperLogLog sketch of the people in those rows, however often they appear;
    headcount is exact.
    """
    end = (as_of.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    begin = start.replace(day=1)
    cal = calendar(spark, begin, end, holidays)
    idx = cal.select(
        "day", F.sum(F.col("working").cast("int")).over(Window.orderBy("day")).alias("_wd")
    )
    lo = F.greatest(F.col("start_date"), F.lit(begin))
    hi = F.least(F.col("end_date"), F.lit(end))
    months = incidents.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (lo <= hi)).select(
        "employee_id", lo.alias("_lo"), hi.alias("_hi"), F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month"))).alias("period")
    )
    clip_lo = F.greatest("_lo", "period")
    clip_hi = F.least("_hi", F.last_day("period"))
    m = months.select("employee_id", "period", clip_lo.alias("_a"), clip_hi.alias("_b"))
    before = idx.select(F.date_add("day", 1).alias("_a"), F.col("_wd").alias("_wa"))
    upto = idx.select(F.col("day").alias("_b"), F.col("_wd").alias("_wb"))
    m = m.join(F.broadcast(before), "_a", "left").join(F.broadcast(upto), "_b", "left")
    absent = m.where(F.col("_wb") - F.coalesce(F.col("_wa"), F.lit(0)) > 0).select("employee_id", "period")
    staffed = staffed_intervals(employees, areas, begin, end, "month")
    sketches = in_staffed_period(absent, staffed).groupBy("period", "area").agg(F.hll_sketch_agg("employee_id", log_buckets).alias("people"))
    return headcount(staffed, "month").join(sketches, ["period", "area"], "left").select(
        F.col("period").alias("mes"),
        "area",
        F.col("headcount").alias("dotacion_teorica"),
        F.coalesce(F.hll_sketch_estimate("people"), F.lit(0)).cast("double").alias("personas_aprox"),
    )


# -- listings ------------------------------------------------------------------------


def manager_of(employees: DataFrame) -> DataFrame:
    """(rut, manager fields) lookup: one row per raw rut, active first, then highest id."""
    return prefer_active_then_highest(employees.select("id", "rut", "status", "full_name", "email"), "rut")


def boss_per_employee(employees: DataFrame) -> DataFrame:
    """Each active employee with the direct manager's full name and email."""
    look = manager_of(employees).select(
        F.col("rut").alias("_mrut"), F.col("full_name").alias("boss_full_name"), F.col("email").alias("boss_email")
    )
    active = employees.where(is_active_loose("status"))
    return active.join(look, active["rut_boss"] == look["_mrut"], "left").select(
        F.col("id").alias("employee_id"), "rut", "full_name", "rut_boss", "boss_full_name", "boss_email"
    )


def _with_employee_name(incidents: DataFrame, employees: DataFrame, how: str = "left") -> DataFrame:
    e = employees.select(F.col("id").alias("_eid"), "full_name")
    return incidents.join(e.hint("merge"), incidents["employee_id"] == e["_eid"], how).drop("_eid")


LEAVE_COLUMNS = ("id", "employee_id", "full_name", "type_permission", "start_date", "end_date")


def postnatal_returns(incidents: DataFrame, employees: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Post-natal leaves ending no later than three days after ``as_of``."""
    due = incidents.where(
        F.col("type_permission").contains("Post Natal")
        & F.col("end_date").isNotNull()
        & (F.col("end_date") <= F.date_add(F.lit(as_of), 3))
    )
    return _with_employee_name(due, employees).select(*LEAVE_COLUMNS)


# Leave type words of the parental-leave listing, matched ignoring case.
PARENTAL_WORDS = ("parental", "pre natal", "post natal", "niño")


def parental_leave_current(incidents: DataFrame, employees: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Parental, pre-natal, post-natal and sick-child leaves in force on ``as_of``."""
    t = F.lower(F.col("type_permission"))
    word = None
    for w in PARENTAL_WORDS:
        c = t.contains(w)
        word = c if word is None else word | c
    live = incidents.where(
        word & (F.col("start_date") <= F.lit(as_of)) & (F.col("end_date") >= F.lit(as_of))
    )
    return _with_employee_name(live, employees).select(*LEAVE_COLUMNS)


# Role words of operational staff and the division left out of the good-practice bonus.
BONUS_ROLE_WORDS = ("operario", "bodega", "peoneta", "chofer")
BONUS_EXCLUDED_DIVISION = "Congelados"


def bonus_eligibility(
    employees: DataFrame,
    areas: DataFrame,
    role_words: tuple[str, ...] = BONUS_ROLE_WORDS,
    excluded_division: str = BONUS_EXCLUDED_DIVISION,
) -> DataFrame:
    """Active operational staff outside one division, with manager, company and area."""
    role = F.lower(F.col("name_role"))
    word = None
    for w in role_words:
        c = role.contains(w.lower())
        word = c if word is None else word | c
    a = areas.select(
        F.col("id").alias("_aid"),
        F.col("first_level_name").alias("empresa"),
        F.col("name").alias("area"),
        F.col("second_level_name").alias("_division"),
    )
    e = employees.where(is_active_loose("status") & word)
    j = e.join(a, e["area_id"] == a["_aid"], "inner").where(
        F.coalesce(F.lower(C.strip("_division")) != excluded_division.lower(), F.lit(True))
    )
    look = manager_of(employees).select(F.col("rut").alias("_mrut"), F.col("full_name").alias("boss_full_name"))
    j = j.join(look, j["rut_boss"] == look["_mrut"], "left")
    return j.select(
        F.col("id").alias("employee_id"), "rut", "full_name", "name_role", "empresa", "area", "boss_full_name"
    )


def tidy_name(c: str) -> Column:
    """Trimmed, inner white space collapsed, each word capitalised."""
    return F.expr(f"initcap(regexp_replace({C.strip_sql(c)}, '[\\\\s\\\\p{{Z}}]+', ' '))")


def incident_listing(incidents: DataFrame, employees: DataFrame) -> DataFrame:
    """Incidents of existing employees with a tidied name, newest start first."""
    e = employees.select(F.col("id").alias("_eid"), tidy_name("full_name").alias("nombre"))
    j = incidents.join(e.hint("merge"), incidents["employee_id"] == e["_eid"], "inner")
    return j.select(
        "id", "employee_id", "nombre", "type_permission", "status", "start_date", "end_date", "days_count"
    ).orderBy(F.col("start_date").desc_nulls_last())


def cost_dimensions(employees: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct company, area, sub-area, cost centre and role of active staff."""
    a = areas.select(
        F.col("id").alias("_aid"),
        F.col("first_level_name").alias("empresa"),
        F.col("name").alias("area"),
        F.col("second_level_name").alias("subarea"),
    )
    e = employees.where(is_active_loose("status"))
    return (
        e.join(a, e["area_id"] == a["_aid"], "inner")
        .select("empresa", "area", "subarea", F.col("cost_center").alias("centro_costo"), F.col("name_role").alias("cargo"))
        .distinct()
    )


def managers_direct_reports(employees: DataFrame) -> DataFrame:
    """Active managers with their number of active direct reports."""
    active = employees.where(is_active_loose("status"))
    reports = active.where(F.col("rut_boss").isNotNull()).groupBy(F.col("rut_boss").alias("rut")).agg(
        F.count(F.lit(1)).alias("subordinados_directos")
    )
    names = active.where(F.col("rut").isNotNull()).groupBy("rut").agg(F.max_by("full_name", "id").alias("full_name"))
    return names.join(reports, "rut", "inner").select("rut", "full_name", "subordinados_directos")


def contacts_by_id_list(employees: DataFrame, ruts: DataFrame) -> DataFrame:
    """Names and emails of employees whose raw rut is on the list (a one-column ``rut`` table)."""
    wanted = ruts.select(F.col("rut").alias("_r")).distinct()
    return employees.join(wanted, employees["rut"] == wanted["_r"], "left_semi").select(
        F.col("id").alias("employee_id"), "rut", "full_name", "email", "personal_email"
    )


def vacation_leave_conflicts(vacations: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each approved vacation with each approved leave of the employee that shares a day with it."""
    approved = F.expr(f"lower({C.strip_sql('status')}) = 'aprobada'")
    v = vacations.where(approved).select("employee_id", F.col("id").alias("vacation_id"), F.col("start_date").alias("_vs"), F.col("end_date").alias("_ve"))
    i = incidents.where(approved).select(
        "employee_id", F.col("id").alias("incident_id"), "type_permission", F.col("start_date").alias("_is"), F.col("end_date").alias("_ie")
    )
    pairs = overlapping(v, i, "employee_id", (F.col("_vs"), F.col("_ve")), (F.col("_is"), F.col("_ie")))
    return pairs.withColumns({"overlap_start": F.greatest("_vs", "_is"), "overlap_end": F.least("_ve", "_ie")}).select(
        "vacation_id",
        "incident_id",
        "employee_id",
        "type_permission",
        "overlap_start",
        "overlap_end",
        C.inclusive_days("overlap_start", "overlap_end").cast("int").alias("days"),
    )


def staff_turnover_monthly(employees: DataFrame, areas: DataFrame, as_of: dt.date = DEFAULT_AS_OF, start: dt.date = KPI_START) -> DataFrame:
    """Headcount at the start and end of each month per company, with hires, leavers and turnover.

    Each hire is two events, an entry and an exit.  They are counted per month, those before ``start``
    in one month of their own, and headcount is the running sum; no row is made per employee and month.
    """
    first, last = start.replace(day=1), as_of.replace(day=1)
    company = areas.select(F.col("id").alias("area_id"), F.col("first_level_id").alias("empresa_id"))
    hired = employees.where("active_since IS NOT NULL AND (active_until IS NULL OR active_until >= active_since)")
    earlier = F.lit(first - dt.timedelta(days=1)).cast("date")
    month = lambda c: F.when(F.col(c) < F.lit(first), earlier).otherwise(F.trunc(c, "month"))
    events = F.array(
        F.struct(month("active_since").alias("mes"), F.lit(1).alias("hires"), F.lit(0).alias("leavers")),
        F.struct(month("active_until").alias("mes"), F.lit(0).alias("hires"), F.lit(1).alias("leavers")),
    )
    counted = (
        hired.join(company, "area_id", "left")
        .select("empresa_id", F.explode(events).alias("_e"))
        .where(F.col("_e.mes") <= F.lit(last))
        .groupBy("empresa_id", F.col("_e.mes").alias("mes"))
        .agg(F.sum("_e.hires").alias("hires"), F.sum("_e.leavers").alias("leavers"))
        .checkpoint()
    )
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    nothing = counted.select("empresa_id").distinct().select("empresa_id", months.alias("mes"), F.lit(0).alias("hires"), F.lit(0).alias("leavers"))
    per_month = counted.unionByName(nothing).groupBy("empresa_id", "mes").agg(F.sum("hires").alias("hires"), F.sum("leavers").alias("leavers"))
    before = Window.partitionBy("empresa_id").orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("hires") - F.col("leavers")).over(before), F.lit(0))
    return (
        per_month.withColumn("opening", opening)
        .withColumn("closing", F.expr("opening + hires - leavers"))
        .where((F.col("mes") >= F.lit(first)) & (F.col("opening") + F.col("hires") > 0))
        .select(
            "mes", "empresa_id", "opening", "hires", "leavers", "closing",
            round_pct(F.col("leavers") * 2, F.col("opening") + F.col("closing")).alias("turnover_pct"),
        )
    )
