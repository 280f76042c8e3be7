"""The one-pass employee load equals applying the extracts one by one."""

from __future__ import annotations

import pytest

from staffweave import schemas
from staffweave.plans import areas as area_plan
from staffweave.plans import employees as emp
from staffweave.plans.warehouse import Warehouse
from staffweave.session import new_workspace
from staffweave.sources import feeds
from staffweave.sources.store import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_set_form_equals_sequential(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    staff = feeds.read(spark, path, "staff_records")
    areas = area_plan.area_sync(spark, path)
    store = TableStore(spark, new_workspace(spark, "test-emp"))
    load = emp.EmployeeLoad(spark, store, staff, areas, soft_delete=False, table="employees_seq")
    sequential = load.run().select(*emp.EMP_COLUMNS)
    assert rows(emp.sync_all(staff, areas).select(*emp.EMP_COLUMNS)) == rows(sequential)
    days = [d for d, _ in load.extracts()]
    if len(days) > 1:
        assert rows(emp.sync_all(staff, areas, days[-2]).select(*emp.EMP_COLUMNS)) == rows(load.as_of_extract(days[-2]))


def test_soft_delete_marks_only_absentees(spark, data_root):
    path = f"{data_root}/odd"
    staff = feeds.read(spark, path, "staff_records")
    areas = area_plan.area_sync(spark, path)
    store = TableStore(spark, new_workspace(spark, "test-emp-del"))
    with_del = emp.EmployeeLoad(spark, store, staff, areas, soft_delete=True, table="employees").run()
    plain = emp.sync_all(staff, areas)
    a = {r.id: r.status for r in with_del.collect()}
    b = {r.id: r.status for r in plain.collect()}
    assert set(a) == set(b)
    changed = {i for i in a if a[i] != b[i]}
    assert all(a[i] == "eliminado" for i in changed)


def test_every_staff_row_is_accounted_for(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/odd")
    staff = wh.feed("staff_records")
    loaded = wh.employees_synced()
    audit = wh.store.read("employee_load_audit", None).collect()
    assert sum(r.received for r in audit) == staff.count()
    held = wh.store.read_batches("quarantine", schemas.struct_type(schemas.QUARANTINE)).where("entidad = 'employees'")
    assert held.count() == sum(r.quarantined for r in audit) > 0
    assert sum(r.inserted for r in audit) == loaded.count()
    wh.employees_synced()
    assert held.count() == sum(r.quarantined for r in audit)
