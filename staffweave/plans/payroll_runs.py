"""The payroll runs of each month, and what payroll and HR check in the payslips they leave.

All functions work on the payslip table of ``payroll``, where a month's header and item rows lie side
by side.  Employee and month are grouped in one pass over both kinds of rows, so payslips and their
items are never joined again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffweave.functions import cleanse as C
from staffweave.operators import quarantine as Q
from staffweave.operators.flatten import flatten_settlements
from staffweave.plans import payroll as pay

HISTORY_START = dt.date(2019, 1, 1)
FIRST_RUN = dt.date(2026, 6, 2)
RUN_DAYS = (1, 5, 20)
MONTH = ("employee_id", "anio", "mes")


def tidy(c: str) -> Column:
    """Text as types and statuses are compared: stripped and in lower case."""
    return F.lower(C.strip(c))


def exact(amount: Column | str) -> Column:
    """Sum over decimal values; null when there is no amount."""
    return F.sum((F.col(amount) if isinstance(amount, str) else amount).cast("decimal(38,6)"))


def of_items(*types: str) -> Column:
    """The amount of an item row of one of ``types``, null in all other rows."""
    return F.when((F.col("kind") == "item") & tidy("item_type").isin(*types), F.col("amount"))


def of_headers(measure: str) -> Column:
    """A measure of a header row, null in all other rows."""
    return F.when(F.col("kind") == "header", F.col(measure))


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


# -- runs ------------------------------------------------------------------------------


def run_requests(spark: SparkSession, first_run: dt.date = FIRST_RUN, as_of: dt.date = pay.DEFAULT_AS_OF) -> DataFrame:
    """The months that each run asks for: the first all since 2019, those of days 1, 5 and 20 the month before."""
    history = pay.month_calendar(spark, HISTORY_START, first_run).withColumn("run_date", F.lit(first_run))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_run), F.lit(max(first_run, as_of)))).alias("run_date"))
    days = days.where((F.col("run_date") > F.lit(first_run)) & F.dayofmonth("run_date").isin(*RUN_DAYS))
    asked = F.add_months("run_date", -1)
    later = days.select(F.year(asked).alias("anio"), F.month(asked).alias("mes"), F.date_format(asked, "yyyy-MM").alias("fetch_period"), "run_date")
    return history.unionByName(later)


def requested(headers: DataFrame, requests: DataFrame) -> DataFrame:
    """Header rows that a run of their UTC date asked for, with its ``run_date``."""
    asked = requests.select("run_date", "fetch_period")
    return headers.withColumn("run_date", F.to_date("extracted_at")).join(asked, ["run_date", "fetch_period"], "left_semi")


def run_report(headers: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per run and month asked for: what was loaded, and the table's size and costs after the run.

    A month without a fetch on the day of the run stays as the run before left it.  The windows go
    over one row per run and month.
    """
    run = ["run_date", "fetch_period"]
    asked = requested(headers, requests)
    newest = asked.groupBy(*run).agg(F.max("extracted_at").alias("extracted_at"))
    flat = flatten_settlements(asked.join(F.broadcast(newest), [*run, "extracted_at"], "left_semi"), *run)
    checked = Q.with_errors(flat, [pay.wrong_period_rule()]).withColumn("_ok", F.size("_errors") == 0)
    items = lines.groupBy("record_id").agg(F.count(F.lit(1)).alias("_items"))
    paid = F.col("_ok") & F.col("employee_id").isNotNull()
    fetched = checked.join(items, "record_id", "left").groupBy(*run).agg(
        F.count_if("_ok").alias("headers"),
        F.sum(F.when(F.col("_ok"), F.col("_items"))).alias("items"),
        F.count_if(~F.col("_ok")).alias("quarantined"),
        *[exact(F.when(paid, F.col(m))).cast("double").alias(m) for m in ("ingreso_bruto", "ingreso_neto")],
    )
    month = Window.partitionBy("fetch_period").orderBy("run_date")
    state = F.when(F.col("headers").isNotNull(), F.struct("headers", "ingreso_bruto", "ingreso_neto"))
    after = requests.join(fetched, run, "left").withColumn("_after", F.last(state, ignorenulls=True).over(month))
    stored = or_zero("_after.headers")
    after = after.withColumn("_more", stored - or_zero(F.lag(stored).over(month)))
    return after.select(
        "run_date",
        "anio",
        "mes",
        F.when(F.col("headers") > 0, "ok").when(F.col("headers").isNull(), "empty").otherwise("error").alias("status"),
        *[or_zero(c).cast("long").alias(c) for c in ("headers", "items", "quarantined")],
        F.sum("_more").over(Window.orderBy("run_date").rangeBetween(Window.unboundedPreceding, 0)).cast("long").alias("table_headers"),
        "_after.ingreso_bruto",
        "_after.ingreso_neto",
    )


# -- checks ----------------------------------------------------------------------------


def payslip_reconciliation(stored: DataFrame, tolerance: float = 1) -> DataFrame:
    """Each payslip's gross and net pay beside the sums of its items; balanced if both differ by ``tolerance`` at most."""
    head = ("anio", "mes", "liquidacion_id", "employee_id")
    sums = stored.where(F.col("kind").isin("header", "item")).groupBy("record_id").agg(
        *[F.max(of_headers(c)).alias(c) for c in head],
        exact(of_headers("ingreso_bruto")).alias("gross_header"),
        exact(of_items("haber")).alias("gross_items"),
        exact(of_headers("liquido_a_pagar")).alias("net_header"),
        exact(of_items("haber", "descuento")).alias("net_items"),
    )
    close = lambda pair: F.abs(F.col(f"{pair}_header") - F.col(f"{pair}_items")) <= F.lit(str(tolerance)).cast("decimal(38,6)")
    amounts = ("gross_header", "gross_items", "net_header", "net_items")
    return sums.select(
        "record_id", *head, *[F.col(c).cast("double").alias(c) for c in amounts], F.coalesce(close("gross") & close("net"), F.lit(False)).alias("balanced")
    )


def net_pay_swings(stored: DataFrame, threshold: float = 20) -> DataFrame:
    """Employees whose net pay moved by more than ``threshold`` percent within a month, and the item behind it.

    Only neighbouring calendar months with amounts are compared.  The item is the code of earnings and
    deductions whose sum moved most, the least code among equals.
    """
    rows = stored.where("employee_id IS NOT NULL AND anio IS NOT NULL").withColumn("_month", F.expr("anio * 12 + mes - 1"))
    key = ["employee_id", "_month"]
    small = lambda c: F.col(c).try_cast("decimal(24,6)")
    net = rows.groupBy(*key).agg(exact(of_headers("liquido_a_pagar")).alias("_net")).where("_net IS NOT NULL")
    before = Window.partitionBy("employee_id").orderBy("_month")
    moved = (
        net.withColumns({"_last": F.lag("_month").over(before), "_before": F.lag("_net").over(before)})
        .where("_last = _month - 1")
        .where(F.abs(F.col("_net") - F.col("_before")) * 100 > F.abs("_before") * F.lit(str(threshold)).cast("decimal(9,4)"))
    )
    percent = F.expr("try_divide(_change * 100, abs(_base))")
    moved = moved.withColumns({"_change": small("_net") - small("_before"), "_base": small("_before")}).select(
        *key, "_before", "_net", F.round(percent, 2).try_cast("decimal(18,2)").alias("change_pct")
    )
    amount = of_items("haber", "descuento")
    counted = (F.col("kind") == "item") & tidy("item_type").isin("haber", "descuento") & F.col("item_code").isNotNull()
    codes = rows.where(counted).groupBy(*key, "item_code").agg(or_zero(exact(amount)).alias("_sum"))
    sides = F.array(F.struct(F.col("_month").alias("at"), F.col("_sum").alias("part")), F.struct((F.col("_month") + 1).alias("at"), (-F.col("_sum")).alias("part")))
    changes = codes.select("employee_id", "item_code", F.explode(sides).alias("_side")).select("employee_id", F.col("_side.at").alias("_month"), "item_code", "_side.part")
    top = (
        changes.join(moved.select(*key), key, "left_semi")
        .groupBy(*key, "item_code")
        .agg(F.sum("part").alias("_moved"))
        .groupBy(*key)
        .agg(F.min_by(F.struct("item_code", "_moved"), F.struct(-F.abs("_moved"), "item_code")).alias("_top"))
    )
    return moved.join(top, key, "left").select(
        "employee_id",
        F.expr("CAST(_month DIV 12 AS INT)").alias("anio"),
        F.expr("CAST(_month % 12 + 1 AS INT)").alias("mes"),
        F.col("_before").cast("double").alias("net_before"),
        F.col("_net").cast("double").alias("net_after"),
        "change_pct",
        "_top.item_code",
        F.col("_top._moved").cast("double").alias("item_change"),
    )


def labour_cost_by_area(stored: DataFrame, jobs: DataFrame, areas: DataFrame) -> DataFrame:
    """Gross pay and employer contributions per month and the area of the job held at the month's end.

    ``jobs`` has ``employee_id``, ``job_id``, ``area_id`` and ``start_date``.  The job is the last one
    started by then, so leavers keep theirs.  Employees without a job in a known area share the null area.
    Pay and jobs are merged, not broadcast, as both have rows for each employee.
    """
    costs = stored.where("kind IN ('header', 'item') AND employee_id IS NOT NULL").groupBy(*MONTH).agg(
        or_zero(exact(of_headers("ingreso_bruto"))).alias("_gross"), or_zero(exact(of_items("aporte"))).alias("_aportes")
    )
    started = jobs.select(F.col("employee_id"), "job_id", "area_id", "start_date").where("start_date IS NOT NULL")
    month_end = F.expr("last_day(make_date(anio, mes, 1))")
    held = (
        costs.select(*MONTH)
        .join(started.hint("merge"), "employee_id")
        .where(F.col("start_date") <= month_end)
        .groupBy(*MONTH)
        .agg(F.max_by("area_id", F.struct("start_date", "job_id")).alias("_area"))
    )
    known = areas.select(F.col("id").alias("area_id"), F.col("name").alias("area_name"))
    placed = costs.join(held.hint("merge"), list(MONTH), "left").join(known, F.col("_area") == F.col("area_id"), "left")
    return placed.groupBy("anio", "mes", "area_id").agg(
        F.max("area_name").alias("area_name"),
        F.count(F.lit(1)).alias("employees"),
        F.sum("_gross").cast("double").alias("ingreso_bruto"),
        F.sum("_aportes").cast("double").alias("aportes"),
        (F.sum("_gross") + F.sum("_aportes")).cast("double").alias("costo_total"),
    )


def payroll_roster_gaps(stored: DataFrame, staff: DataFrame, as_of: dt.date = pay.DEFAULT_AS_OF) -> DataFrame:
    """Months in which someone was employed but not paid, or paid without being employed or known.

    ``staff`` has one row per ``id`` with the dates ``active_since`` and ``active_until``.  People without
    a first day can't be judged and are left out.  The last month is the one before that of ``as_of``.
    """
    last = dt.date(*pay.previous_month(as_of), 1)
    people = staff.select(F.col("id").alias("employee_id"), "active_since", F.coalesce("active_until", F.lit(dt.date(9999, 12, 31))).alias("_until"))
    employed = people.where("active_since <= _until").select(
        "employee_id",
        F.greatest(F.trunc("active_since", "month"), F.lit(HISTORY_START)).alias("_first"),
        F.least(F.trunc("_until", "month"), F.lit(last)).alias("_last"),
    )
    months = employed.where("_first <= _last").select("employee_id", F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("mes"))
    paid = (
        stored.where("kind = 'header' AND employee_id IS NOT NULL")
        .groupBy("employee_id", F.expr("make_date(anio, mes, 1)").alias("mes"))
        .agg(F.count(F.lit(1)).alias("payslips"), exact("liquido_a_pagar").cast("double").alias("net_pay"))
        .where(F.col("mes").between(F.lit(HISTORY_START), F.lit(last)))
    )
    unpaid = months.join(paid, ["employee_id", "mes"], "left_anti").select(
        "employee_id", "mes", F.lit("unpaid").alias("problem"), F.lit(0).cast("long").alias("payslips"), F.lit(None).cast("double").alias("net_pay")
    )
    judged = paid.join(people.withColumn("_known", F.lit(True)), "employee_id", "left")
    at_work = F.expr("active_since <= _until AND trunc(active_since, 'month') <= mes AND _until >= mes")
    problem = F.when(F.col("_known").isNull(), "unknown").when(F.col("active_since").isNotNull() & ~at_work, "not_employed")
    return unpaid.unionByName(judged.withColumn("problem", problem).where("problem IS NOT NULL").select(*unpaid.columns))


def usual_extras(stored: DataFrame, months: int = 3) -> DataFrame:
    """Per employee: monthly bonus and transport pay, averaged over the newest ``months`` with a payslip."""
    extra = lambda subtype: or_zero(exact(F.when(tidy("subtype") == subtype, of_items("haber"))))
    per_month = stored.where("kind IN ('header', 'item') AND employee_id IS NOT NULL").groupBy(*MONTH).agg(
        extra("bono").alias("_bonus"), extra("movilizacion").alias("_transport")
    )
    newest = F.row_number().over(Window.partitionBy("employee_id").orderBy(F.desc("anio"), F.desc("mes")))
    average = lambda c: F.sum(c).cast("double") / F.count(F.lit(1))
    return per_month.withColumn("_n", newest).where(F.col("_n") <= months).groupBy("employee_id").agg(
        average("_bonus").alias("bonificaciones_mensuales"), average("_transport").alias("movilizacion")
    )
