"""Monthly absence KPIs against a day-by-day brute force over the same inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from staffweave.plans import reports as rep
from staffweave.plans.warehouse import Warehouse


def months(start: dt.date, end: dt.date):
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        first = dt.date(y, m, 1)
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        yield first, nxt - dt.timedelta(days=1)
        y, m = nxt.year, nxt.month


def pct(n, d):
    if d == 0:
        return None
    return (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute(employees, areas, incidents, holidays, as_of):
    named = {a.id: a.name for a in areas if a.name not in (None, "")}
    cc = defaultdict(list)
    for a in areas:
        if a.name not in (None, "") and a.cost_center is not None:
            cc[a.name].append(a.cost_center)
    national = {h.holiday_date for h in holidays if h.region is None}
    by_emp = defaultdict(list)
    for i in incidents:
        if i.start_date and i.end_date:
            by_emp[i.employee_id].append((i.start_date, i.end_date))
    out = {}
    for first, last in months(dt.date(2019, 1, 1), as_of):
        days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
        working = [d for d in days if d.weekday() < 5 and d not in national]
        groups = defaultdict(list)
        for e in employees:
            if e.area_id in named and e.active_since and e.active_since <= last and (e.active_until is None or e.active_until >= first):
                groups[named[e.area_id]].append(e.id)
        for area, ids in groups.items():
            lost = 0
            absent = 0
            for eid in ids:
                n = sum(1 for d in working if any(s <= d <= t for s, t in by_emp.get(eid, [])))
                lost += n
                absent += n > 0
            head = len(ids)
            out[(first, area)] = (
                min(cc[area]) if cc[area] else None, head, len(working), head * len(working), absent, lost,
                pct(absent, head), pct(lost, head * len(working)),
            )
    return out


def test_monthly_kpi_matches_brute_force(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.001")
    emp, areas, inc, hol = wh.employees(), wh.areas(), wh.incidents(), wh.feed("public_holidays")
    as_of = dt.date(2026, 12, 22)
    got = {
        (r.mes, r.area): (
            r.cost_center, r.dotacion_teorica, r.dias_habiles_mes, r.dias_habiles_dotacion,
            r.personas_con_inasistencia, r.dias_totales_inasistencia, r.pct_dotacion_afectada, r.pct_dias_perdidos,
        )
        for r in rep.kpi_absence_monthly(spark, emp, areas, inc, hol, as_of).collect()
    }
    want = brute(emp.collect(), areas.collect(), inc.collect(), hol.collect(), as_of)
    assert got == want
    approx = {(r.mes, r.area): r.personas_aprox for r in rep.absence_people_approx(spark, emp, areas, inc, hol, as_of).collect()}
    assert set(approx) == set(want)
    for k, v in want.items():
        exact = v[4]
        assert abs(approx[k] - exact) <= (1 if exact < 20 else 0.05 * exact)
        if exact == 0:
            assert approx[k] == 0
