"""Results don't depend on the time zone of the machine that runs Spark's driver."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from staffweave.plans import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate())
for job in (jobs.current_employee_per_person, jobs.deletion_guard, jobs.area_sync):
    rows = job(spark, sys.argv[1])
    rows = rows.select(*[rows[c].cast("string") for c in rows.columns])
    print("ROWS", sorted(map(str, rows.collect())))
"""


def results(zone: str, folder: str) -> list[str]:
    done = subprocess.run([sys.executable, "-c", SCRIPT, folder], env=os.environ | {"TZ": zone, "PYTHONPATH": os.getcwd()}, capture_output=True, text=True, check=True)
    return [line for line in done.stdout.splitlines() if line.startswith("ROWS")]


def test_results_behind_utc_equal_those_in_utc(data_root):
    folder = f"{data_root}/sf0.001"
    behind = results("America/Santiago", folder)
    assert len(behind) == 3 and "Row(" in behind[0]
    assert behind == results("UTC", folder)
