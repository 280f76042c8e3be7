"""Monthly payslips: replace a month with its newest fetch, backfill, costs.

A month's headers and their items are stored together in one table partitioned
by the requested month: header rows and item rows side by side, told apart by
``kind``.  Replacing a month is then a single dynamic partition overwrite, so
headers and items can never be out of step, other months are never touched, and
no payslip's items are ever gathered into one row.  Headers whose own period does
not match the requested month are quarantined with their items.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffweave import schemas, session
from staffweave.functions.times import run_time
from staffweave.operators import quarantine as Q
from staffweave.operators.flatten import ITEM_COLUMNS, explode_settlement_items, flatten_settlements

HEADER_COLUMNS = ["record_id"] + schemas.names(schemas.SETTLEMENTS)
#: Header, item and fetch rows of the payslip table, side by side.
STORED_ROWS = (
    "kind string, fetch_period string, extracted_at timestamp, record_id bigint, liquidacion_id bigint, employee_id bigint, "
    "rut string, periodo string, anio int, mes int, pay_period date, "
    + "".join(f"{stored} double, " for _, stored in schemas.MEASURES)
    + "cerrada boolean, raw_payload string, created_at timestamp_ntz, line_no int, item_type string, income_type string, "
    "subtype string, name string, amount double, taxable boolean, imponible double, anticipo double, credit_type string, "
    "institution string, description string, code string, item_code string, quarantined bigint"
)
DEFAULT_AS_OF = dt.date(2026, 12, 22)


def previous_month(as_of: dt.date) -> tuple[int, int]:
    """The last closed month before ``as_of`` (January rolls back to December)."""
    first = as_of.replace(day=1) - dt.timedelta(days=1)
    return first.year, first.month


def period_text(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def newest_fetches(headers: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Header rows of each requested month's newest fetch (optionally only ``periods``).

    There is one newest fetch per month, so their list is broadcast and the headers stay where they are.
    """
    h = headers if periods is None else headers.join(periods, "fetch_period", "left_semi")
    newest = h.groupBy("fetch_period").agg(F.max("extracted_at").alias("_newest"))
    return h.join(F.broadcast(newest), (h["fetch_period"] == newest["fetch_period"]) & (h["extracted_at"] == newest["_newest"]), "left_semi")


def wrong_period_rule() -> Q.Rule:
    requested = F.format_string("%04d-%02d", F.col("anio"), F.col("mes"))
    return Q.Rule("period differs from the requested month", F.coalesce(requested != F.col("fetch_period"), F.lit(True)))


def split_wrong_period(checked: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(headers whose period is the requested month, quarantine records for the rest).

    ``checked`` carries ``_errors`` from the period rule.  The flattened headers
    feed both the header rows and the item join, so they are stored in the
    shared folder once instead of being parsed again for each use.
    """
    payload = ["record_id", "fetch_period", "liquidacion_id", "employee_id", "rut", "anio", "mes", "raw_payload"]
    ts = run_time(run_ts)
    good = checked.where(F.size("_errors") == 0).drop("_errors")
    bad = checked.where(F.size("_errors") > 0).select(
        ts.alias("timestamp"),
        F.lit("settlements").alias("entidad"),
        F.col("record_id").cast("string").alias("clave"),
        F.array_join("_errors", "; ").alias("error"),
        F.to_json(F.struct(*payload)).alias("payload"),
    )
    return good, bad


def _stored_once(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as compressed columns to the shared folder and read back, for use by several writes."""
    path = session.new_workspace(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def month_rows(
    headers: DataFrame, lines: DataFrame, run_ts: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stored month rows, quarantined headers, quarantined items).

    ``headers`` must already be restricted to the fetches to load.  Item rows
    carry their header's requested month, period and employee.  Each fetched
    month also has one row of kind 'fetch' with the fetch's time and the number
    of headers it lost to quarantine, so that a month is replaced even by a fetch
    without a single valid header.  Headers meet their items in one join, whose result
    is stored: the valid items go to the table, the others to the quarantine.
    """
    flat = flatten_settlements(headers, "fetch_period", "extracted_at")
    checked = _stored_once(Q.with_errors(flat, [wrong_period_rule()]), "payslip-headers")
    good, bad = split_wrong_period(checked, run_ts)
    ts = run_time(run_ts)
    head = good.select(
        F.lit("header").alias("kind"), *[F.col(c) for c in good.columns], ts.alias("created_at")
    )
    carry = ("fetch_period", "anio", "mes")
    owners = checked.select("record_id", "liquidacion_id", "employee_id", "rut", *carry, (F.size("_errors") == 0).alias("_valid"))
    items = _stored_once(explode_settlement_items(owners, lines, (*carry, "_valid")), "payslip-items")
    item_rows = items.where("_valid").select(F.lit("item").alias("kind"), *ITEM_COLUMNS, *carry, ts.alias("created_at"))
    fetches = checked.groupBy("fetch_period").agg(
        F.lit("fetch").alias("kind"),
        F.max("extracted_at").alias("extracted_at"),
        F.count_if(F.size("_errors") > 0).alias("quarantined"),
        F.first(ts).alias("created_at"),
    )
    stored = head.unionByName(item_rows, allowMissingColumns=True).unionByName(fetches, allowMissingColumns=True)
    bad_items = items.where("NOT _valid").select(
        ts.alias("timestamp"),
        F.lit("settlement_items").alias("entidad"),
        F.col("record_id").cast("string").alias("clave"),
        F.lit("header is quarantined").alias("error"),
        F.to_json(F.struct(*ITEM_COLUMNS)).alias("payload"),
    )
    return stored, bad, bad_items


def headers_of(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("kind") == "header").select(*HEADER_COLUMNS)


def items_of(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("kind") == "item").select(*ITEM_COLUMNS, F.col("created_at").alias("create_at"))


def replace_months(store, stored: DataFrame) -> None:
    """Write the given months, each as a whole partition of the payslip table."""
    store.replace_partitions("payslips", stored, ["fetch_period"])


def load_newest_fetches(store, headers: DataFrame, lines: DataFrame, run_ts: dt.datetime, again: bool = False) -> DataFrame:
    """Bring the payslip table up to the newest fetch of every month in ``headers``; returns the table.

    Months whose newest fetch is in force already are only loaded once more with ``again``.  Headers of
    another period and their items go to the quarantine.
    """
    held = store.read_partitioned("payslips", STORED_ROWS).where("kind = 'fetch'").select("fetch_period", F.col("extracted_at").alias("_held"))
    newest = headers.groupBy("fetch_period").agg(F.max("extracted_at").alias("_newest"))
    due = newest.join(held, "fetch_period", "left").where(F.lit(again) | F.expr("_held is null or _newest > _held"))
    due = sorted((row["fetch_period"], str(row["_newest"])) for row in due.select("fetch_period", "_newest").collect())  # bounded by the calendar
    periods = [period for period, _ in due]
    if periods:
        fetch = newest_fetches(headers.where(F.col("fetch_period").isin(periods)))
        stored, bad, bad_items = month_rows(fetch, lines, run_ts)
        store.append_once("quarantine", bad.unionByName(bad_items), f"payslips {due}")
        replace_months(store, stored)
    return store.read_partitioned("payslips", STORED_ROWS)


def month_calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month from ``start`` through ``end``, generated by Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)), F.expr("interval 1 month"))).alias("m")
    ).select(
        F.year("m").alias("anio"), F.month("m").alias("mes"), F.date_format("m", "yyyy-MM").alias("fetch_period")
    )


def backfill_report(stored: DataFrame, months: DataFrame) -> DataFrame:
    """Per month: 'ok' with loaded headers, 'empty' with no fetch, 'error' when all were quarantined."""
    loaded = stored.groupBy("fetch_period").agg(
        F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "item").alias("items"),
        F.sum("quarantined").alias("quarantined"),
    )
    status = F.when(F.col("headers") > 0, "ok").when(F.col("headers").isNull(), "empty").otherwise("error")
    return months.join(loaded, "fetch_period", "left").select(
        "anio", "mes", status.alias("status"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("headers", "items", "quarantined")]
    )


def exact_sum(c: str) -> F.Column:
    """Sum over decimal values, returned as double; null when every value is null."""
    return F.sum(F.col(c).cast("decimal(38,6)")).cast("double")


def employee_costs(headers: DataFrame, employees: DataFrame, areas: DataFrame) -> DataFrame:
    """Gross and net pay per employee and month, with area and cost centre.

    Employees are merged, not broadcast, as both sides have rows for each of them.
    """
    h = headers.where(F.col("employee_id").isNotNull() & F.col("anio").isNotNull() & F.col("mes").isNotNull())
    per = h.groupBy("employee_id", "anio", "mes").agg(
        F.count(F.lit(1)).alias("payslips"), exact_sum("ingreso_bruto").alias("ingreso_bruto"), exact_sum("ingreso_neto").alias("ingreso_neto")
    )
    e = employees.select(F.col("id").alias("_eid"), F.col("area_id").alias("_earea"), F.col("cost_center").alias("_ecc"))
    a = areas.select(F.col("id").alias("_aid"), F.col("name").alias("area_name"))
    j = per.join(e.hint("merge"), per["employee_id"] == e["_eid"], "left").join(a, F.col("_earea") == a["_aid"], "left")
    return j.select(
        "employee_id",
        "anio",
        "mes",
        "payslips",
        "ingreso_bruto",
        "ingreso_neto",
        F.when(F.col("_eid").isNotNull() & F.col("_aid").isNotNull(), F.col("_earea")).alias("area_id"),
        F.when(F.col("_eid").isNotNull() & F.col("_aid").isNotNull(), F.col("area_name")).alias("area_name"),
        F.when(F.col("_eid").isNotNull() & F.col("_aid").isNotNull(), F.col("_ecc")).alias("cost_center"),
    )


def payroll_concept_totals(stored: DataFrame, employees: DataFrame, areas: DataFrame) -> DataFrame:
    """Monthly totals per company and pay concept from the items of the payslips in force.

    Items are first aggregated per (month, employee, concept), which reduces the
    hot base-salary concept on the map side, and only then joined to the small
    per-employee company lookup.
    """
    items = stored.where(F.col("kind") == "item").select("anio", "mes", "employee_id", "item_code", "amount")
    per_emp = items.groupBy("anio", "mes", "employee_id", "item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("amount").cast("decimal(38,6)")).alias("amount"),
    )
    company = employees.select(F.col("id").alias("_eid"), F.col("area_id").alias("_area")).join(
        areas.select(F.col("id").alias("_aid"), F.col("first_level_id").alias("empresa_id")),
        F.col("_area") == F.col("_aid"),
        "inner",
    ).select("_eid", "empresa_id")
    j = per_emp.join(company, per_emp["employee_id"] == company["_eid"], "left")
    return j.groupBy("anio", "mes", "empresa_id", "item_code").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count_distinct("employee_id").cast("long").alias("employees"),
        F.sum("amount").cast("double").alias("amount"),
    )


def payslip_revisions(headers: DataFrame) -> DataFrame:
    """What each fetch of a month added, removed or changed against the fetch before it.

    Every payslip of a fetch is sent to its own fetch and to the next one, where both sides meet in
    one aggregation.  There is one fetch per requested month and day, so the list of fetches is small.
    Of a payslip that repeats within a fetch, the highest record id counts.
    """
    fetch = ["fetch_period", "extracted_at"]
    order = Window.partitionBy("fetch_period").orderBy("extracted_at")
    fetches = headers.select(*fetch).distinct().select(
        *fetch, F.lag("extracted_at").over(order).isNotNull().alias("_has_earlier"), F.lead("extracted_at").over(order).alias("_next")
    )
    measures = [stored for _, stored in schemas.MEASURES]
    flat = flatten_settlements(headers.where("liquidacion_id IS NOT NULL"), *fetch)
    sent = flat.groupBy(*fetch, "liquidacion_id").agg(F.max_by(F.struct(*measures), "record_id").alias("_sent"))
    sides = F.array(
        F.struct(F.when(F.col("_has_earlier"), F.col("extracted_at")).alias("at"), F.lit("after").alias("side")),
        F.struct(F.col("_next").alias("at"), F.lit("before").alias("side")),
    )
    met = (
        sent.join(fetches, fetch)
        .select("fetch_period", "liquidacion_id", "_sent", F.explode(sides).alias("_to"))
        .where("_to.at IS NOT NULL")
        .groupBy("fetch_period", F.col("_to.at").alias("fetched_at"), "liquidacion_id")
        .agg(*[F.max(F.when(F.col("_to.side") == side, F.col("_sent"))).alias(side) for side in ("before", "after")])
    )
    differing = reduce(add, [(~F.col(f"before.{m}").eqNullSafe(F.col(f"after.{m}"))).cast("int") for m in measures])
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(differing > 0, "changed")
    return met.withColumn("change", change).where("change IS NOT NULL").select(
        "fetch_period",
        "fetched_at",
        "liquidacion_id",
        "change",
        F.when(F.col("change") == "changed", differing).alias("changed_measures"),
        F.col("before.liquido_a_pagar").alias("net_before"),
        F.col("after.liquido_a_pagar").alias("net_after"),
    )
