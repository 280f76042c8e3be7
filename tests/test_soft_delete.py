"""Which stored employees a staff extract leaves out, and when they may be marked as deleted."""

from __future__ import annotations

import pytest

from staffweave.plans import employees as emp


def table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, rut string, status string")


def absent_ids(spark, stored, extract):
    return sorted(r.id for r in emp.absent_employees(table(spark, stored), table(spark, extract)).collect())


def test_a_rehire_counts_as_present_for_all_her_hires(spark):
    stored = [(41, "8.330.127-4", "inactivo"), (57, "8330127-4", "activo"), (58, "15.902.006-K", "activo")]
    assert absent_ids(spark, stored, [(73, " 8330127-4", "activo")]) == [58]


def test_without_a_national_id_only_the_hire_id_counts(spark):
    stored = [(41, None, "activo"), (42, "-", "activo"), (43, None, "activo")]
    assert absent_ids(spark, stored, [(43, "1-9", "activo"), (99, None, "activo")]) == [41, 42]


def test_deleted_rows_and_rows_without_status_are_no_candidates(spark):
    stored = [(1, "101-1", "eliminado"), (2, "102-2", None), (3, "103-3", "licencia")]
    assert absent_ids(spark, stored, []) == [3]


@pytest.mark.parametrize(
    "population, candidates, rows, allowed",
    [(1000, 299, 701, True), (1000, 300, 700, True), (1000, 301, 699, False), (7, 2, 5, True), (7, 3, 4, False), (25, 0, 0, False), (0, 0, 3, True)],
)
def test_share_that_blocks_the_deletion(population, candidates, rows, allowed):
    assert emp.decide({"population": population, "candidates": candidates, "snapshot_rows": rows})["allowed"] is allowed


def test_guard_counts_what_it_decides_on(spark):
    stored = [(i, f"{i}-5", "activo") for i in range(300, 340)]
    guard = emp.evaluate_guard(table(spark, stored), table(spark, stored[11:]))
    assert (guard["population"], guard["candidates"], guard["snapshot_rows"], guard["allowed"]) == (40, 11, 29, True)
