"""Rows per employee or incident are merged on both sides, never gathered in one process for a broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave.operators.flatten import explode_settlement_items
from staffweave.plans import employees as emp
from staffweave.plans import loads, payroll, payroll_runs, recovery
from staffweave.plans import reports as rep
from staffweave.schemas import MEASURES

EMPLOYEES = """SELECT id, id AS person_id, string(id) AS rut, string(id + 1) AS rut_boss, 'activo' AS status, 'Ana Soto' AS full_name,
    'Ana' AS first_name, 'a@b.test' AS email, date'2024-01-01' AS active_since FROM range(1, 4)"""
INCIDENTS = """SELECT id, id AS employee_id, 'Post Natal parental' AS type_permission, 'aprobada' AS status, 3 AS days_count,
    date'2026-12-20' AS start_date, date'2026-12-22' AS end_date FROM range(1, 3)"""


def recovered(spark, _):
    parked = spark.sql("SELECT current_timestamp() AS timestamp, 'x' AS entidad, string(id) AS clave, '' AS error, '{\"id\": 1}' AS payload FROM range(2)")
    merge = lambda rows: (rows, rows.select("id", F.lit("too long").alias("error")), 0)
    return recovery._recover(parked, T.StructType().add("id", "long"), merge, ("id",))[1]


def audit(spark, _):
    staff = spark.sql("SELECT id, '1' AS account_number, timestamp'2026-12-01' AS extracted_at FROM range(3)")
    staged = "SELECT id, date'2026-12-01' AS snapshot, array() AS _errors, false AS _area_nulled, id AS _arrival FROM range(3)"
    return emp.audit_of(staff, spark.sql(staged)).select("inserted")


def staffed(spark, grain):
    period = f"SELECT id AS employee_id, date(date_trunc('{grain}', date'2026-12-20')) AS period FROM range(1, 3)"
    interval = "SELECT id AS employee_id, 'Bodega' AS area, date'2026-01-01' AS first, date'2026-12-31' AS last FROM range(1, 4)"
    return rep.in_staffed_period(spark.sql(period), spark.sql(interval))


def payslip_items(spark, _):
    headers = spark.sql("SELECT id AS record_id, id AS liquidacion_id, id AS employee_id, string(id) AS rut FROM range(3)")
    texts = ("type", "income_type", "subtype", "name", "amount", "taxable", "imponible", "anticipo", "credit_type", "institution", "description", "code", "item_code")
    lines = spark.range(4).select(F.col("id").alias("record_id"), F.lit(1).alias("line_no"), *[F.lit("1").alias(c) for c in texts])
    return explode_settlement_items(headers, lines)


def paid(spark):
    measures = ", ".join(f"1D AS {stored}" for _, stored in MEASURES)
    return spark.sql(f"SELECT 'header' AS kind, id AS employee_id, 2026 AS anio, 1 AS mes, {measures}, '' AS item_type, 0D AS amount FROM range(1, 4)")


def employee_costs(spark, _):
    staff = spark.sql("SELECT id, 7L AS area_id, 'C1' AS cost_center FROM range(1, 3)")
    return payroll.employee_costs(paid(spark), staff, spark.sql("SELECT 7L AS id, 'Bodega' AS name"))


def labour_cost(spark, _):
    jobs = spark.sql("SELECT id AS employee_id, id AS job_id, 7L AS area_id, date'2020-01-01' AS start_date FROM range(1, 3)")
    return payroll_runs.labour_cost_by_area(paid(spark), jobs, spark.sql("SELECT 7L AS id, 'Bodega' AS name"))


people = lambda spark: spark.sql(EMPLOYEES)
leaves = lambda spark: spark.sql(INCIDENTS)
CASES = {
    "employee load audit": (audit, None, 1),
    "absenteeism report": (lambda s, _: rep.absenteeism_report(people(s), leaves(s)), None, 3),
    "absent employees": (lambda s, _: emp.absent_employees(people(s), people(s).where("id < 3")), None, 1),
    "managers": (lambda s, _: loads.boss_chain(people(s)), None, 3),
    "incident listing": (lambda s, _: rep.incident_listing(leaves(s), people(s)), None, 2),
    "recovered rows": (recovered, None, 2),
    "monthly absences": (staffed, "month", 2),
    "weekly absences": (staffed, "week", 2),
    "parental leaves": (lambda s, _: rep.parental_leave_current(leaves(s), people(s)), None, 2),
    "postnatal returns": (lambda s, _: rep.postnatal_returns(leaves(s), people(s)), None, 2),
    "payslip items": (payslip_items, None, 3),
    "employee costs": (employee_costs, None, 3),
    "labour cost by area": (labour_cost, None, 2),
}
#: Queries that also join lists without people, and how the joins with people are told from those.
PEOPLE_KEYS = {"employee load audit": "[id#", "employee costs": "[employee_id#", "labour cost by area": "[employee_id#"}


@pytest.mark.parametrize("case", CASES)
def test_no_broadcast_of_people(spark, case):
    build, grain, rows = CASES[case]
    found = build(spark, grain)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    if case in PEOPLE_KEYS:
        joins = [line for line in joins if PEOPLE_KEYS[case] in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert found.count() == rows
