"""Checks of payroll and leave, on rows made up for the tests and against plain sequential programs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.plans import leave, payroll
from staffweave.plans import payroll_runs as runs
from staffweave.sources.store import TableStore

D = dt.date
DAY = dt.timedelta(days=1)


def rows_of(spark, columns: str, rows: list[dict]):
    """Rows with the given values; all other columns are null."""
    names = spark.createDataFrame([], columns).schema.names
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], columns)


def header(record, employee, year, month, gross=None, net=None):
    return {"kind": "header", "record_id": record, "liquidacion_id": record, "employee_id": employee, "anio": year, "mes": month, "ingreso_bruto": gross, "liquido_a_pagar": net}


def item(record, employee, year, month, kind, code, amount, subtype=None):
    return {"kind": "item", "record_id": record, "employee_id": employee, "anio": year, "mes": month, "item_type": kind, "item_code": code, "amount": amount, "subtype": subtype}


def results(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# -- payroll -----------------------------------------------------------------------------


def test_payslips_balance_within_the_tolerance(spark):
    rows = [
        header(1, 7, 2026, 1, 100.0, 80.0), item(1, 7, 2026, 1, " Haber", "H", 100.5), item(1, 7, 2026, 1, "descuento", "D", -19.5), item(1, 7, 2026, 1, "aporte", "A", 9.0),
        header(2, 7, 2026, 1, 100.0, 80.0), item(2, 7, 2026, 1, "haber", "H", 101.01), item(2, 7, 2026, 1, "descuento", "D", -21.01),
        header(3, None, 2026, 1, None, 5.0), item(3, None, 2026, 1, "haber", "H", None),
    ]
    got = runs.payslip_reconciliation(rows_of(spark, payroll.STORED_ROWS, rows))
    short = got.select("record_id", "gross_items", "net_items", "balanced")
    assert results(short) == [(1, 100.5, 81.0, True), (2, 101.01, 80.0, False), (3, None, None, False)]
    assert runs.payslip_reconciliation(rows_of(spark, payroll.STORED_ROWS, [])).count() == 0


def test_net_pay_swings_equal_a_sequential_comparison(spark):
    rng = random.Random(3)
    rows, net, codes, record = [], defaultdict(Decimal), defaultdict(Counter), 0
    for employee in range(1, 9):
        for n in range(2024 * 12 + 8, 2024 * 12 + 17):
            year, month = n // 12, n % 12 + 1
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                record += 1
                amount = rng.choice([None, 0.0, -50.0, 100.0, 110.25, 120.0, 131.5])
                rows.append(header(record, employee, year, month, None, amount))
                if amount is not None:
                    net[employee, n] += Decimal(str(amount))
                for _ in range(rng.randint(0, 3)):
                    kind, code, paid = rng.choice(["haber", "DESCUENTO ", "aporte"]), rng.choice(["a", "b", "c", None]), rng.choice([1.0, 2.5, -2.5, None])
                    rows.append(item(record, employee, year, month, kind, code, paid))
                    if kind != "aporte" and code:
                        codes[employee, n][code] += paid or 0
    want = []
    for (employee, n), after in net.items():
        before = net.get((employee, n - 1))
        if before is None or abs(after - before) <= abs(before) * Decimal("0.2"):
            continue
        share = ((after - before) / abs(before) * 100).quantize(Decimal("0.01"), ROUND_HALF_UP) if before else None
        now, then = codes[employee, n], codes[employee, n - 1]
        moved = sorted((-abs(now[c] - then[c]), c, now[c] - then[c]) for c in now.keys() | then.keys())
        want.append((employee, n // 12, n % 12 + 1, float(before), float(after), share, *(moved[0][1:] if moved else (None, None))))
    got = results(runs.net_pay_swings(rows_of(spark, payroll.STORED_ROWS, rows)))
    assert got == sorted(want, key=repr) and len(got) > 10


def test_labour_cost_stays_with_the_area_of_the_month(spark):
    rows = [
        header(1, 7, 2026, 1, 100.0), item(1, 7, 2026, 1, "Aporte ", "A", 5.0), header(2, 7, 2026, 2, 100.0), header(3, 7, 2026, 2, None),
        header(4, 8, 2026, 1, 50.0), header(5, 9, 2026, 1, 10.0), header(6, None, 2026, 1, 1000.0),
    ]
    jobs = [(7, 1, 10, D(2025, 1, 1)), (7, 2, 20, D(2026, 2, 28)), (7, 3, 30, D(2026, 3, 1)), (7, 4, 30, None), (8, 5, 99, D(2025, 1, 1)), (9, 6, 10, D(2026, 2, 1))]
    areas = spark.createDataFrame([(10, "North"), (20, "South"), (30, "West")], "id bigint, name string")
    got = runs.labour_cost_by_area(rows_of(spark, payroll.STORED_ROWS, rows), spark.createDataFrame(jobs, "employee_id bigint, job_id bigint, area_id bigint, start_date date"), areas)
    assert results(got) == [
        (2026, 1, 10, "North", 1, 100.0, 5.0, 105.0),
        (2026, 1, None, None, 2, 60.0, 0.0, 60.0),
        (2026, 2, 20, "South", 1, 100.0, 0.0, 100.0),
    ]


def test_roster_gaps_tell_unpaid_from_wrongly_paid(spark):
    staff = [
        (1, D(2026, 1, 31), D(2026, 3, 1)), (2, D(2026, 2, 5), None), (3, None, None), (4, D(2026, 3, 9), D(2026, 3, 8)), (5, D(2011, 1, 1), D(2019, 1, 1)),
    ]
    paid = [header(1, 1, 2026, 1, None, 5.0), header(2, 1, 2026, 4, None, 6.0), header(3, 1, 2026, 4, None, None), header(4, 3, 2026, 1), header(5, 4, 2026, 3), header(6, 6, 2026, 2), header(7, 6, 2026, 5)]
    got = runs.payroll_roster_gaps(rows_of(spark, payroll.STORED_ROWS, paid), spark.createDataFrame(staff, "id bigint, active_since date, active_until date"), D(2026, 5, 10))
    unpaid = [(1, D(2026, 2, 1)), (1, D(2026, 3, 1)), (2, D(2026, 2, 1)), (2, D(2026, 3, 1)), (2, D(2026, 4, 1)), (5, D(2019, 1, 1))]
    want = [(*key, "unpaid", 0, None) for key in unpaid] + [(1, D(2026, 4, 1), "not_employed", 2, 6.0), (4, D(2026, 3, 1), "not_employed", 1, None), (6, D(2026, 2, 1), "unknown", 1, None)]
    assert results(got) == sorted(want, key=repr)


def test_payroll_runs_replace_only_what_they_fetch(spark, data_root, tmp_path):
    feed = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").schema
    at = lambda *moment: dt.datetime(*moment, tzinfo=dt.timezone.utc)
    sent = [  # record, extraction, requested month, month in the header, gross pay
        (1, at(2026, 6, 2, 1), "2026-04", "4", "100"), (2, at(2026, 6, 2, 1), "2026-05", "5", "200"), (3, at(2026, 6, 2, 2), "2026-05", "5", "210"),
        (4, at(2026, 6, 3, 1), "2026-05", "5", "999"),  # no run on that day
        (5, at(2026, 6, 5, 1), "2026-05", "5", "220"), (6, at(2026, 6, 5, 1), "2026-05", "5", "230"), (7, at(2026, 6, 5, 1), "2026-05", "4", "240"),
        (8, at(2026, 6, 5, 1), "2026-04", "4", "999"),  # not the month before
    ]
    gross = next(raw for raw, stored in schemas.MEASURES if stored == "ingreso_bruto")
    types = {f.name: f.dataType for f in feed("payslip_records")}
    columns = {"record_id": 0, "liquidacion_id": 0, "extracted_at": 1, "fetch_period": 2, "month": 3, gross: 4}
    rows = spark.createDataFrame(sent, "a bigint, b timestamp, c string, d string, e string")
    value = lambda c: F.lit(7) if c == "employee_id" else F.lit("2026") if c == "year" else F.col("abcde"[columns[c]]) if c in columns else F.lit(None)
    headers = rows.select(*[value(c).cast(kind).alias(c) for c, kind in types.items()])
    lines = rows_of(spark, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in feed("payslip_lines")), [{"record_id": r, "line_no": n} for r in (3, 5, 7) for n in (1, 2)])
    requests = runs.run_requests(spark, as_of=D(2026, 6, 20))
    report = [tuple(r) for r in runs.run_report(headers, lines, requests).where("anio = 2026 AND mes IN (4, 5)").orderBy("run_date", "mes").collect()]
    assert [row[:9] for row in report] == [
        (D(2026, 6, 2), 2026, 4, "ok", 1, 0, 0, 2, 100.0),
        (D(2026, 6, 2), 2026, 5, "ok", 1, 2, 0, 2, 210.0),
        (D(2026, 6, 5), 2026, 5, "ok", 2, 2, 1, 3, 450.0),
        (D(2026, 6, 20), 2026, 5, "empty", 0, 0, 0, 3, 450.0),
    ]
    table = payroll.load_newest_fetches(TableStore(spark, str(tmp_path)), runs.requested(headers, requests).drop("run_date"), lines, dt.datetime(2026, 6, 20))
    assert results(payroll.headers_of(table).select("record_id")) == [(1,), (5,), (6,)]


# -- leave -------------------------------------------------------------------------------


def test_absence_spells_cover_exactly_the_absent_days(spark):
    rng = random.Random(8)
    spans = []
    for _ in range(150):
        first = D(2024, 2, 1) + DAY * rng.randint(0, 200)
        spans.append((rng.choice([1, 2, 3]), rng.choice([first] * 9 + [None]), first + DAY * rng.randint(-1, 6)))
    got = leave.absence_spells(spark.createDataFrame(spans, "employee_id bigint, start_date date, end_date date")).collect()
    absent = {(e, a + DAY * n) for e, a, b in spans if a for n in range((b - a).days + 1)}
    assert {(r.employee_id, r.start_date + DAY * n) for r in got for n in range(r.days)} == absent and sum(r.days for r in got) == len(absent)
    assert not any((r.employee_id, r.start_date - DAY) in absent or (r.employee_id, r.end_date + DAY) in absent for r in got)
    assert sum(r.incidents for r in got) == sum(1 for _, a, b in spans if a and a <= b)


def test_vacation_balance_counts_days_by_status(spark):
    rows = [
        (1, "Aprobada ", 5, D(2026, 12, 1), D(2026, 12, 5)), (1, "aprobada", 3, D(2026, 12, 30), D(2027, 1, 2)), (1, "rechazada", 4, D(2026, 1, 1), D(2026, 1, 4)),
        (1, None, None, D(2027, 1, 1), D(2027, 1, 4)), (None, "aprobada", 9, D(2026, 1, 1), D(2026, 1, 4)),
    ]
    got = leave.vacation_balance(spark.createDataFrame(rows, "employee_id bigint, status string, working_days int, start_date date, end_date date"))
    assert results(got) == [(1, 2026, 3, 12, 8, 5), (1, 2027, 1, 0, 0, 0)]


def test_approval_times_follow_each_request_over_the_feed(spark):
    rng = random.Random(5)
    rows = []
    for day in range(40):
        for position in range(4):
            rows.append((rng.randint(1, 25), rng.choice([1, 2, 3, None]), rng.choice(["pendiente", "Pendiente ", "aprobada", "anulada", None]), dt.datetime(2026, 5, 1, 9, tzinfo=dt.timezone.utc) + DAY * day, 0, position))
    staff = {1: "5.000-K", 2: "5000-k", 3: None}
    as_of, of = D(2026, 7, 1), defaultdict(list)
    tidy = lambda s: s.strip().lower() if s else None
    for request in range(1, 26):
        mine = [r for r in rows if r[0] == request]
        if mine:
            approved = next((r[3].date() for r in mine if tidy(r[2]) == "aprobada"), None)
            asked = mine[0][3].date()
            waited = (approved - asked).days if approved and tidy(mine[0][2]) != "aprobada" else None
            of["5000-k" if mine[-1][1] in (1, 2) else None].append((approved, waited, (as_of - asked).days if tidy(mine[-1][2]) == "pendiente" else None))
    want = []
    for boss, each in of.items():
        waits, open_days = [w for _, w, _ in each if w is not None], [p for *_, p in each if p is not None]
        want.append((boss, len(each), sum(a is not None for a, *_ in each), len(waits), len(open_days), float(median(waits)) if waits else None, max(open_days, default=None)))
    feed = spark.createDataFrame(rows, "id bigint, employee_id bigint, status string, extracted_at timestamp, page int, position int")
    got = leave.vacation_approval_times(feed, spark.createDataFrame(list(staff.items()), "id bigint, rut_boss string"), as_of)
    assert results(got) == sorted(want, key=repr)


def test_severance_takes_the_newest_paid_months(spark):
    rows = [header(n, 1, 2026, n) for n in (1, 2, 3, 5)]
    rows += [item(n, 1, 2026, n, "haber", "B", amount, " Bono") for n, amount in ((1, 900.0), (2, 30.0), (5, 60.0))] + [item(5, 1, 2026, 5, "descuento", "B", 7.0, "bono")]
    extras = runs.usual_extras(rows_of(spark, payroll.STORED_ROWS, rows))
    columns = "id bigint, rut string, full_name string, email string, status string, name_role string, rut_boss string, base_wage string, termination_reason string, active_since date, active_until date"
    person = lambda i, first, last, boss=None: {"id": i, "rut": f"r{i}", "full_name": f"Person {i}", "active_since": first, "active_until": last, "rut_boss": boss, "base_wage": "500"}
    staff = rows_of(spark, columns, [person(1, D(2025, 1, 1), D(2025, 12, 31), "r2"), person(2, D(2025, 1, 1), None), person(3, D(2025, 1, 2), D(2025, 1, 1)), person(4, D(2026, 1, 1), D(2027, 1, 1)), person(5, D(2026, 3, 1), D(2026, 3, 1))])
    balance = spark.createDataFrame([(1, 2025, 4), (1, 2026, 2)], "employee_id bigint, anio int, days_approved bigint")
    got = leave.severance_drafts(staff, extras, balance).select("employee_id", "duracion_empresa", "sueldo_base", "bonificaciones_mensuales", "movilizacion", "nombre_jefe", "vacaciones_pendientes")
    assert results(got) == [(1, 1.0, 500.0, 30.0, 0.0, "Person 2", 9.0), (5, 1 / 365, 500.0, None, None, None, 15 / 365)]
