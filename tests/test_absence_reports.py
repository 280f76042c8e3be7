"""Absence KPIs worked out by hand for two made-up employees of one area.

The first works from 5 January 2026 on and is absent from Monday 2 to Wednesday 4 February; the
second leaves on 1 February, so her absence in March no longer counts.  3 February is a holiday.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from staffweave.plans import reports


@pytest.fixture(scope="module")
def inputs(spark):
    day = lambda month, d, year=2026: dt.date(year, month, d)
    employees = [(1, 7, day(1, 5), None), (2, 7, day(1, 5, 2025), day(2, 1)), (3, 8, day(1, 1), None), (4, 7, None, None)]
    return (
        spark.createDataFrame(employees, "id long, area_id long, active_since date, active_until date"),
        spark.createDataFrame([(7, "Workshop", "CC1"), (8, None, "CC2")], "id long, name string, cost_center string"),
        spark.createDataFrame([(1, day(2, 2), day(2, 4)), (1, day(2, 4), day(2, 4)), (2, day(3, 2), day(3, 4))], "employee_id long, start_date date, end_date date"),
        spark.createDataFrame([(day(2, 3), None), (day(2, 4), "North")], "holiday_date date, region string"),
    )


def test_months(spark, inputs):
    rows = reports.kpi_absence_monthly(spark, *inputs, as_of=dt.date(2026, 3, 10), start=dt.date(2026, 1, 1)).orderBy("mes").collect()
    found = [(r.periodo, r.area, r.dotacion_teorica, r.dias_habiles_mes, r.personas_con_inasistencia, r.dias_totales_inasistencia, r.pct_dotacion_afectada) for r in rows]
    assert found == [
        ("2026-01", "Workshop", 2, 22, 0, 0, Decimal("0.00")),
        ("2026-02", "Workshop", 2, 19, 1, 2, Decimal("50.00")),
        ("2026-03", "Workshop", 1, 22, 0, 0, Decimal("0.00")),
    ]


def test_weeks(spark, inputs):
    rows = reports.kpi_absence_weekly(spark, *inputs, as_of=dt.date(2026, 3, 10), start=dt.date(2026, 1, 1)).collect()
    week = next(r for r in rows if r.semana_inicio == dt.date(2026, 2, 2))
    assert (week.semana_fin, week.dotacion_teorica, week.dias_habiles_semana, week.personas_ausentes, week.dias_ausencia) == (dt.date(2026, 2, 8), 1, 4, 1, 2)
    assert sum(r.personas_ausentes for r in rows) == 1


def test_sketched_people(spark, inputs):
    rows = reports.absence_people_approx(spark, *inputs, as_of=dt.date(2026, 3, 10), start=dt.date(2026, 1, 1)).orderBy("mes").collect()
    assert [(r.dotacion_teorica, r.personas_aprox) for r in rows] == [(2, 0.0), (2, 1.0), (1, 0.0)]
