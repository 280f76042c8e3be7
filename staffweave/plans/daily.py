"""The weekday run: every load in dependency order, then the reports.

Areas load first (employees need them), then the staff extract with its guarded
soft delete, then vacations, incidents, contract alerts, the downstream
personnel sync and the job history, and finally the absence reports, which are
recomputed whole.  Each result is written as a table of the run's store, on top
of what the last run left: alerts keep their sent flags, vacations and personnel
are upserted, downstream ids stay, and rejected vacations go to the quarantine.
The run returns one row per written table with its row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave.plans import downstream as ds
from staffweave.plans import loads
from staffweave.plans import reports as rep
from staffweave.plans.warehouse import Warehouse


def daily_hr_run(spark: SparkSession, wh: Warehouse, as_of: dt.date = dt.date(2026, 12, 22)) -> DataFrame:
    store = wh.store
    run_ts = dt.datetime(as_of.year, as_of.month, as_of.day)
    written: list[tuple[str, str]] = []

    def keep(step: str, name: str, df: DataFrame) -> DataFrame:
        out = store.write(f"daily_{name}", df)
        written.append((step, name))
        return out

    areas = keep("areas", "areas", wh.areas())
    employees = keep("employees", "employees", wh.employees())
    def last_run(name: str) -> DataFrame | None:
        return store.read(f"daily_{name}", None) if store.exists(f"daily_{name}") else None

    vac, vac_bad = loads.sync_vacations(wh.feed("vacation_records"), last_run("vacations"), as_of, run_ts)
    wh.quarantine(vac_bad, f"vacations {as_of}")
    keep("vacations", "vacations", vac.drop("_action"))
    incidents = keep("incidents", "consolidado_incidencias", wh.incidents())
    alerts, _ = loads.refresh_contract_alerts(employees, last_run("contract_alerts"), as_of)
    keep("alerts", "contract_alerts", alerts.select(*loads.ALERT_COLUMNS))
    dims = last_run("downstream_dims")
    dims = wh.feed("downstream_dims") if dims is None else dims
    keys, created = ds.assign_surrogate_keys(ds.distinct_org_dimension(areas), dims)
    keep("downstream", "downstream_dims", dims.unionByName(created))
    ok, _ = ds.remap_personnel_keys(ds.personnel_extract(employees, areas), keys)
    rows, held = ds.personnel_rows(ok), last_run("personal")
    keep("downstream", "personal", rows if held is None else ds.upsert_personnel(held, rows))
    newest = wh.feed("staff_records").where(
        F.to_date("extracted_at") == wh.feed("staff_records").agg(F.max(F.to_date("extracted_at"))).collect()[0][0]
    )
    jobs_kept, _ = loads.remap_job_history(loads.explode_job_history(newest), loads.current_employee_per_person(newest))
    keep("job history", "job_history", loads.job_history_rows(jobs_kept, run_ts))
    keep("reports", "reporte_ausentismo_empleados", rep.absenteeism_report(employees, incidents, as_of))
    holidays = wh.feed("public_holidays")
    keep("reports", "kpi_inasistencias_mensual", rep.kpi_absence_monthly(spark, employees, areas, incidents, holidays, as_of))
    keep("reports", "kpi_inasistencias_semanal", rep.kpi_absence_weekly(spark, employees, areas, incidents, holidays, as_of))
    parts = [
        store.read(f"daily_{name}", None).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.lit(name).alias("table_name"), "rows"
        )
        for i, (step, name) in enumerate(written, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
