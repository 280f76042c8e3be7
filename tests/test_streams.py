"""A stream that stops and resumes, or uses other batch sizes, ends with the batch result."""

from __future__ import annotations

from staffweave.plans import incidents as inc
from staffweave.plans.warehouse import Warehouse
from staffweave.session import new_workspace
from staffweave.streaming.incidents import run_incident_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incident_stream_equals_batch_after_restart(spark, data_root):
    folder = f"{data_root}/odd"
    wh = Warehouse(spark, folder)
    absences = wh.feed("absence_records")
    ids = wh.employees_synced().select("id")
    batch = rows(wh.incidents())
    root = new_workspace(spark, "test-stream")
    first_days = absences.where("to_date(extracted_at) < date'2022-01-01'")
    run_incident_stream(spark, first_days, ids, root, units_per_batch=50)
    resumed = run_incident_stream(spark, absences, ids, root, units_per_batch=200)
    assert rows(resumed) == batch
    other = run_incident_stream(spark, absences, ids, new_workspace(spark, "test-stream2"))
    assert rows(other) == batch
    assert rows(inc.incident_table(wh.incidents_consolidated())) == batch


def test_employee_stream_equals_batch_after_restart(spark, data_root):
    from staffweave.plans import employees as emp
    from staffweave.streaming.employees import run_employee_stream

    folder = f"{data_root}/odd"
    wh = Warehouse(spark, folder)
    staff = wh.feed("staff_records")
    batch = rows(wh.employees().select(*emp.EMP_COLUMNS))
    root = new_workspace(spark, "test-emp-stream")
    first_two = staff.where("to_date(extracted_at) < date'2026-12-15'")
    run_employee_stream(spark, first_two, wh.areas(), root, units_per_batch=1)
    resumed = run_employee_stream(spark, staff, wh.areas(), root, units_per_batch=2)
    assert rows(resumed.select(*emp.EMP_COLUMNS)) == batch
