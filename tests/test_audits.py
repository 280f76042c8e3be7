"""The jobs that keep a trail, on rows made up for the tests and against plain sequential programs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from staffweave import schemas, session
from staffweave.operators.intervals import overlapping
from staffweave.plans import downstream, history, incidents, loads, payroll, recovery, reports
from staffweave.sources.store import TableStore

DAY = dt.timedelta(days=1)
D = dt.date


# -- intervals -------------------------------------------------------------------------


def random_spans(rng, n):
    """Spans of two keys: short and long ones, reversed ones, ones without an end, and stray dates."""
    out = []
    for i in range(n):
        first = D(2024, 1, 1) + DAY * rng.randint(0, 60)
        last = rng.choice([first + DAY * rng.randint(-2, 12), first + DAY * rng.randint(20, 90), None, D(2999, 12, 31), first])
        out.append((i, rng.choice([1, 1, 1, 2, None]), first, last))
    return out


def test_overlapping_equals_all_pairs(spark):
    rng = random.Random(4)
    a, b = random_spans(rng, 90), random_spans(rng, 90)
    left = spark.createDataFrame(a, "a int, k int, af date, al date")
    right = spark.createDataFrame(b, "b int, k int, bf date, bl date")
    found = overlapping(left, right, "k", (F.col("af"), F.col("al")), (F.col("bf"), F.col("bl")))
    ok = lambda s: s[3] is not None and s[2] <= s[3]
    want = [(x[0], y[0]) for x in a for y in b if x[1] is not None and x[1] == y[1] and ok(x) and ok(y) and x[2] <= y[3] and y[2] <= x[3]]
    assert sorted((r.a, r.b) for r in found.collect()) == sorted(want)
    assert overlapping(left.limit(0), right, "k", (F.col("af"), F.col("al")), (F.col("bf"), F.col("bl"))).count() == 0


# -- superseded incidents ------------------------------------------------------------------


def test_supersession_log_equals_a_sequential_search(spark):
    rng = random.Random(9)
    rows = []
    for n in range(220):
        first = D(2024, 1, 1) + DAY * rng.randint(0, 40)
        span = (first if rng.random() > 0.05 else None, first + DAY * rng.randint(-1, 12))
        rows.append(("licences", dt.datetime(2024, 5, 1, 12) + DAY * (n // 3), 0, n % 3, rng.randint(1, 60), rng.randint(1, 4), *span))
    rows += rows[50:60]  # delivered twice
    frame = spark.createDataFrame(rows, "feed string, extracted_at timestamp, page int, position int, id bigint, employee_id bigint, start_date date, end_date date")
    frame = frame.withColumn("_arrival", F.struct("extracted_at", "page", "position"))
    rows = rows[:220]
    want = set()
    for n, (*_, iid, employee, start, end) in enumerate(rows):
        for later in rows[n + 1 :]:
            if later[4] == iid:
                break
            if later[5] == employee and None not in (start, end, later[6], later[7]) and start <= later[6] and end >= later[7]:
                want.add((n, later[4], any(r[4] == iid for r in rows[n + 1 :])))
                break
    place = {(r[1].date(), r[3]): n for n, r in enumerate(rows)}
    found = incidents.supersession_log(frame).collect()
    assert {(place[r.extracted_at.date(), r.position], r.superseded_by, r.returned) for r in found} == want and len(found) == len(want)
    left = {r.id for r in incidents.supersede(frame).select("id").collect()}
    assert {r.id for r in found if not r.returned} == {r[4] for r in rows} - left


# -- employees over time ---------------------------------------------------------------------


@pytest.fixture(scope="module")
def versions(spark):
    days = [D(2026, 1, 6), D(2026, 1, 13), D(2026, 1, 20)]
    sent = {1: "abc", 2: "a-c", 3: "-b-"}  # the name sent with each extract; - where the employee isn't loaded
    base = spark.createDataFrame([], schemas.struct_type(schemas.EMPLOYEES)).schema
    rows = []
    for iid, names in sent.items():
        for day, name in zip(days, names):
            if name != "-":
                values = {"id": iid, "full_name": name}
                rows.append((*[values.get(c) for c in base.names[:-2]], day, dt.datetime(day.year, day.month, day.day, 2)))
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.fields[:-2])
    return days, history.employee_versions(spark.createDataFrame(rows, f"{kind}, snapshot date, _run_ts timestamp_ntz")).cache()


def test_every_past_table_is_a_filter(versions):
    days, table = versions
    names = lambda df: {r.id: (r.full_name, r.created_at.day, r.updated_at.day) for r in df.collect()}
    want = [{1: ("a", 6, 6), 2: ("a", 6, 6)}, {1: ("b", 6, 13), 2: ("a", 6, 6), 3: ("b", 13, 13)}, {1: ("c", 6, 20), 2: ("c", 6, 20), 3: ("b", 13, 13)}]
    every = history.snapshots(table, days)
    for day, expected in zip(days, want):
        assert names(history.employees_at(table, day)) == expected
        assert names(every.where(F.col("snapshot") == F.lit(day)).drop("snapshot")) == expected
    assert history.employees_at(table, D(2025, 1, 1)).count() == 0


def test_each_notice_comes_once_and_in_order(spark):
    days = [D(2026, 1, 6) + 7 * DAY * i for i in range(5)]
    qualifies = {1: [1, 1, 1, 1, 1], 2: [0, 1, 0, 0, 1], 3: [1, 0, 0, 0, 0]}
    alerts = spark.createDataFrame([], schemas.struct_type(schemas.CONTRACT_ALERTS))
    notices = []
    for n, day in enumerate(days):
        held = {r.employee_id: (r.first_alert_sent, r.second_alert_sent, r.updated_at) for r in alerts.collect()}
        for employee, when in qualifies.items():
            if when[n]:
                held[employee] = (*held.get(employee, (False, False))[:2], loads.midnight(day))
        refreshed = spark.createDataFrame([(k, *v) for k, v in held.items()], "employee_id bigint, first_alert_sent boolean, second_alert_sent boolean, updated_at timestamp_ntz")
        alerts = loads.due_notices(refreshed, day)
        notices += [(r.employee_id, n, r.notice) for r in alerts.where("notice is not null").collect()]
    assert sorted(notices) == [(1, 0, 1), (1, 1, 2), (2, 1, 1), (2, 4, 2), (3, 0, 1)]


def test_publishes_keep_those_no_longer_carried(spark):
    rows = lambda *ruts: spark.createDataFrame([(r, n) for r, n in ruts], "rut string, cargo string")
    target = spark.createDataFrame([], "rut string, cargo string, first_published date, last_published date")
    one, two = D(2026, 1, 6), D(2026, 1, 13)
    target = downstream.upsert_dated(target, rows(("1-9", "Jefe"), ("2-7", "Chofer")), one)
    target = downstream.upsert_dated(target, rows(("1-9", None), ("3-5", "Chofer")), two)
    assert sorted(map(tuple, target.collect())) == [("1-9", None, one, two), ("2-7", "Chofer", one, one), ("3-5", "Chofer", two, two)]


# -- payslips, vacations, turnover ---------------------------------------------------------------


def test_payslip_revisions(spark, data_root):
    schema = spark.read.parquet(f"{data_root}/sf0.001/payslip_records.parquet").schema

    def sent(record, payslip, day, net, base="5"):
        values = {"record_id": record, "liquidacion_id": payslip, "liquid_reach": net, "taxable_base": base, "fetch_period": "2026-01", "extracted_at": dt.datetime(2026, 2, day, 12)}
        return tuple(values.get(c) for c in schema.names)

    rows = [sent(1, 7, 1, "100"), sent(2, 8, 1, "50"), sent(3, 9, 1, "x"), sent(4, None, 1, "1")]
    rows += [sent(5, 7, 5, "100.0"), sent(6, 8, 5, "1"), sent(7, 8, 5, "60", "6"), sent(8, 10, 5, "70")]
    rows += [sent(9, 7, 20, "100"), sent(10, 8, 20, "60", "6"), sent(11, 10, 20, "70")]
    found = payroll.payslip_revisions(spark.createDataFrame(rows, schema)).orderBy("fetched_at", "liquidacion_id").collect()
    assert [(r.fetched_at.day, *r[2:]) for r in found] == [(5, 8, "changed", 2, 50.0, 60.0), (5, 9, "removed", None, None, None), (5, 10, "added", None, None, 70.0)]


def test_vacations_during_leave(spark):
    schema = "id bigint, employee_id bigint, status string, type_permission string, start_date date, end_date date"
    vacations = [(1, 5, " Aprobada", None, D(2026, 1, 1), D(2026, 1, 10)), (2, 5, "rechazada", None, D(2026, 1, 1), D(2026, 1, 10)), (3, 6, "aprobada", None, D(2026, 1, 1), D(2026, 1, 2))]
    leaves = [(8, 5, "aprobada", "L", D(2026, 1, 10), D(2026, 2, 1)), (9, 5, "aprobada", "P", D(2025, 12, 1), D(2026, 3, 1)), (10, 5, "aprobada", "L", D(2026, 1, 11), D(2026, 1, 12)), (11, 6, "aprobada", "L", D(2026, 1, 2), D(2026, 1, 1))]
    found = reports.vacation_leave_conflicts(spark.createDataFrame(vacations, schema), spark.createDataFrame(leaves, schema))
    assert sorted(map(tuple, found.collect())) == [
        (1, 8, 5, "L", D(2026, 1, 10), D(2026, 1, 10), 1),
        (1, 9, 5, "P", D(2026, 1, 1), D(2026, 1, 10), 10),
    ]


def test_turnover_equals_a_count_per_month(spark):
    rng = random.Random(3)
    people = []
    for _ in range(120):
        since = D(2025, 1, 1) + DAY * rng.randint(-200, 200)
        people.append((rng.choice([1, 2, 3, None]), rng.choice([since, since, since, None]), rng.choice([None, since + DAY * rng.randint(-5, 300)])))
    areas = spark.createDataFrame([(1, 10), (2, 20)], "id bigint, first_level_id bigint")
    employees = spark.createDataFrame(people, "area_id bigint, active_since date, active_until date")
    found = {(r.mes, r.empresa_id): tuple(r)[2:6] for r in reports.staff_turnover_monthly(employees, areas, D(2025, 6, 15), D(2025, 1, 1)).collect()}
    want = {}
    for company in (10, 20, None):
        own = [(s, u) for a, s, u in people if {1: 10, 2: 20}.get(a) == company and s and (u is None or u >= s)]
        for month in range(1, 7):
            first, following = D(2025, month, 1), D(2025, month + 1, 1)
            opening = sum(s < first and (u is None or u >= first) for s, u in own)
            hires, leavers = sum(first <= s < following for s, _ in own), sum(u is not None and first <= u < following for _, u in own)
            if opening + hires:
                want[first, company] = (opening, hires, leavers, opening + hires - leavers)
    assert found == want


# -- quarantine -------------------------------------------------------------------------------------


def test_a_batch_is_added_once(spark):
    store = TableStore(spark, session.new_workspace(spark, "batches"))
    rows = spark.createDataFrame([(1,), (1,)], "n int")
    assert store.read_batches("log", rows.schema).count() == 0
    for batch in ("a", "a", "b"):
        store.append_once("log", rows, batch)
    again = TableStore(spark, store.root)
    again.append_once("log", rows, "b")
    assert again.read_batches("log", rows.schema).count() == 4


def test_recovered_incidents_equal_an_uninterrupted_load(spark, data_root):
    absences = spark.read.parquet(f"{data_root}/sf0.01/absence_records.parquet").where("employee_id % 3 = 0 OR id IS NULL OR id = 0")
    staff = absences.where("employee_id % 2 = 0").select(F.col("employee_id").alias("id")).distinct()
    blanked = F.when(F.col("position") == 3, F.lit(None).cast("bigint")).otherwise(F.col("id"))
    absences = absences.withColumn("id", blanked).cache()
    moment = dt.datetime(2026, 12, 22)
    lost = F.col("extracted_at") >= F.lit("2024-01-01").cast("timestamp")
    before = incidents.consolidate(absences.where(~lost), staff, moment)[0].checkpoint()
    parked = recovery.park(absences.where(lost), "consolidado_incidencias", moment)
    table, stay, counts = recovery.recover_incidents(parked, absences.schema, before, staff, moment)
    whole = incidents.incident_table(incidents.consolidate(absences, staff, moment)[0])
    table = incidents.incident_table(table).checkpoint()
    assert table.count() > before.count() and table.exceptAll(whole).count() == 0 and whole.exceptAll(table).count() == 0
    assert counts["retried"] == parked.count() == counts["recovered"] + counts["failed"] + counts["skipped"]
    assert counts["skipped"] > 0 and stay.count() == counts["failed"]


def test_bad_units_stay_parked(spark, data_root):
    units = spark.read.parquet(f"{data_root}/sf0.001/org_units.parquet").limit(4)
    units = units.withColumn("city", F.when(F.col("position") % 2 == 0, F.repeat(F.lit("x"), 101)).otherwise(F.col("city"))).cache()
    moment = dt.datetime(2026, 12, 22)
    parked = recovery.park(units.unionByName(units), "areas", moment)
    empty = spark.createDataFrame([], schemas.struct_type(schemas.AREAS))
    table, stay, counts = recovery.recover_areas(parked, units.schema, empty, moment)
    bad = units.where("length(city) = 101").count()
    assert counts == {"retried": 8, "recovered": 8 - 2 * bad, "failed": 2 * bad, "skipped": 0}
    assert stay.count() == 2 * bad > 0 and table.count() == units.where("length(city) < 101").select("id").distinct().count()
    assert {r.error for r in stay.collect()} == {"city longer than 100"}
