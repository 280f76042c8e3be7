"""Physical plans: no Python evaluation and no nested-loop joins in the main jobs."""

from __future__ import annotations

import pytest

from staffweave.plans import jobs

JOBS = [
    "employee_sync",
    "incident_sync",
    "supersede_incidents",
    "absenteeism_report",
    "kpi_absence_monthly",
    "payroll_concept_totals",
    "explode_settlement_items",
    "boss_chain",
    "personnel_publish",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text, f"{name} plan contains {node}"


def test_day_filter_reaches_the_scan(spark, data_root):
    df = jobs.current_employee_per_person(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(extracted_at), GreaterThanOrEqual(extracted_at" in text
