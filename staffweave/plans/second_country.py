"""The area, employee and payslip loads of a second country.

The second country's feeds have the same shape, except that people are keyed by
``document_number`` instead of the national id ``rut``.  The loads are the same
jobs with a column mapping: the document number plays the role of the national
id on the way in (matching, survivorship, soft deletes) and is named back on the
way out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave.plans import areas as area_plan
from staffweave.plans import payroll as pay
from staffweave.plans.employees import EmployeeLoad
from staffweave.sources.store import TableStore

ID_COLUMN = "document_number"


def _to_rut(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumnRenamed(id_col, "rut") if id_col in df.columns else df


def _from_rut(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumnRenamed("rut", id_col) if "rut" in df.columns else df


def second_country_load(
    spark: SparkSession,
    store: TableStore,
    units: DataFrame,
    staff: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    id_col: str = ID_COLUMN,
    as_of: dt.date = dt.date(2026, 12, 22),
) -> dict[str, DataFrame]:
    """Load areas, employees (with soft deletes) and every payslip month; return the tables."""
    areas = store.write("areas", area_plan.area_sync_df(units))
    load = EmployeeLoad(spark, store, _to_rut(staff, id_col), areas, soft_delete=True, table="employees")
    employees = load.run()
    months = pay.month_calendar(spark, dt.date(2019, 1, 1), as_of)
    fetch = pay.newest_fetches(_to_rut(headers, id_col).join(months.select("fetch_period"), "fetch_period", "left_semi"))
    stored, bad, _ = pay.month_rows(fetch, lines, dt.datetime(as_of.year, as_of.month, as_of.day))
    pay.replace_months(store, stored)
    table = store.read_partitioned("payslips", stored.schema)
    return {
        "areas": areas,
        "employees": _from_rut(employees, id_col),
        "settlements": _from_rut(pay.headers_of(table), id_col),
        "settlement_items": _from_rut(pay.items_of(table), id_col),
        "quarantine": bad,
    }


def summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
