"""Two daily runs in one session: the second builds on the first and sees new rows."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from staffweave.plans import jobs
from staffweave.plans.warehouse import open_warehouse


def test_second_day_keeps_flags_and_sees_new_rows(spark, data_root, tmp_path):
    folder = str(tmp_path / "landed")
    shutil.copytree(f"{data_root}/odd", folder, ignore=shutil.ignore_patterns("documents*", "pages*", "embeddings*", "lineitem*", "orders*", "events*"), copy_function=shutil.copyfile)
    first = {r.table_name: r.rows for r in jobs.daily_hr_run(spark, folder, dt.date(2026, 12, 21)).collect()}
    store = open_warehouse(spark, folder).store
    alerts = store.read("daily_contract_alerts", None)
    assert first["contract_alerts"] == alerts.count() > 0
    store.write("daily_contract_alerts", alerts.withColumn("first_alert_sent", F.lit(True)))
    units = spark.read.parquet(f"{folder}/org_units.parquet")
    added = units.limit(1).withColumn("id", F.lit(987654).cast("long"))
    new = str(tmp_path / "units")
    units.unionByName(added).coalesce(1).write.parquet(new)
    shutil.copyfile(next((tmp_path / "units").glob("part-*.parquet")), f"{folder}/org_units.parquet")
    second = {r.table_name: r.rows for r in jobs.daily_hr_run(spark, folder, dt.date(2026, 12, 22)).collect()}
    assert second["areas"] == first["areas"] + 1
    assert second["personal"] >= first["personal"]
    assert store.read("daily_contract_alerts", None).where("first_alert_sent").count() >= first["contract_alerts"] * 0.9
