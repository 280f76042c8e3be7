"""Jobs compared with their DuckDB statement on the small and the odd tables."""

from __future__ import annotations

import pytest

from staffweave.plans import jobs, oracles

from conftest import assert_same_rows, duck

CASES = {
    "clean_numbers": (jobs.clean_numbers, oracles.CLEAN_NUMBERS_SQL),
    "clean_text": (jobs.clean_text, oracles.CLEAN_TEXT_SQL),
    "normalize_national_id": (jobs.normalize_national_id, oracles.NORMALIZE_NATIONAL_ID_SQL),
    "filter_valid_accounts": (jobs.filter_valid_accounts, oracles.FILTER_VALID_ACCOUNTS_SQL),
    "current_employee_per_person": (jobs.current_employee_per_person, oracles.CURRENT_EMPLOYEE_PER_PERSON_SQL),
    "dedupe_last_wins": (jobs.dedupe_last_wins, oracles.DEDUPE_LAST_WINS_SQL),
    "null_dangling_area": (jobs.null_dangling_area, oracles.NULL_DANGLING_AREA_SQL),
    "area_sync": (jobs.area_sync, oracles.AREA_SYNC_SQL),
    "distinct_org_dimension": (jobs.distinct_org_dimension, oracles.DISTINCT_ORG_DIMENSION_SQL),
    "incident_duration": (jobs.incident_duration, oracles.INCIDENT_DURATION_SQL),
    "normalize_incidents": (jobs.normalize_incidents, oracles.NORMALIZE_INCIDENTS_SQL),
    "lookback_windows": (jobs.lookback_windows, oracles.LOOKBACK_WINDOWS_SQL),
    "supersede_incidents": (jobs.supersede_incidents, oracles.SUPERSEDE_INCIDENTS_SQL),
    "incidents_known_employee": (jobs.incidents_known_employee, oracles.INCIDENTS_KNOWN_EMPLOYEE_SQL),
    "prioritize_active": (jobs.prioritize_active, oracles.PRIORITIZE_ACTIVE_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), duck(path), sql)

CHAINED = {
    "employee_sync": (jobs.employee_sync, oracles.EMPLOYEE_SYNC_SQL),
    "incident_sync": (jobs.incident_sync, oracles.INCIDENT_SYNC_SQL),
    "absenteeism_report": (jobs.absenteeism_report, oracles.ABSENTEEISM_REPORT_SQL),
    "payslip_backfill": (jobs.payslip_backfill, oracles.PAYSLIP_BACKFILL_SQL),
    "employee_costs": (jobs.employee_costs, oracles.EMPLOYEE_COSTS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CHAINED))
def test_loaded_tables_match_sql(spark, data_root, folder, name):
    job, sql = CHAINED[name]
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), duck(path), sql)
