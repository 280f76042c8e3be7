"""The stored tables of one landing folder, loaded once and then read by reports.

The daily run lands each feed into its table once; every report reads the
tables, as a data team's dashboards read the warehouse.  ``Warehouse`` builds a
table when it is asked for, writes it to the store (which also cuts the lineage)
and serves the written copy until the files in the landing folder change.  One
warehouse exists per Spark application and landing folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave import schemas, session
from staffweave.plans import areas as area_plan
from staffweave.plans import employees as emp
from staffweave.plans import history
from staffweave.plans import incidents as inc
from staffweave.sources import feeds
from staffweave.sources.store import TableStore

DEFAULT_AS_OF = dt.date(2026, 12, 22)
DEFAULT_RUN_TS = dt.datetime(2026, 12, 22, 0, 0, 0)


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark = session.prepare(spark)
        self.folder = folder
        self.store = TableStore(spark, root or session.new_workspace(spark, "warehouse"))
        self.landed = self._landed_files()

    def _landed_files(self) -> str:
        """A fingerprint of the landing folder: names, sizes and times of its files."""
        paths = [f"{self.folder.rstrip('/')}/{name}.parquet" for name in feeds.FEED_TABLES]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        n, mixed = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        return f"{n}:{mixed}"

    def refresh(self) -> None:
        """Look at the landing folder again; tables built from older files are rebuilt when next read."""
        self.landed = self._landed_files()

    def _is_current(self, name: str) -> bool:
        return self.store.exists(name) and self.store.tag(name) == self.landed

    def feed(self, name: str) -> DataFrame:
        return feeds.read(self.spark, self.folder, name)

    def _cached(self, name: str, build) -> DataFrame:
        if not self._is_current(name):
            self.store.write(name, build(), self.landed)
        return self.store.read(name) if name in schemas.STORED_TABLES else self.store.read(name, None)

    # -- side effects of the loads -----------------------------------------
    def publish(self, table: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace ``table`` as a whole with ``df`` (a new committed version) and return it."""
        return self.store.write(table, df, tag)

    def quarantine(self, records: DataFrame, load: str) -> None:
        """Add a load's quarantine records (time, entity, key, error, payload), once per landed data."""
        self.store.append_once("quarantine", records.select(*schemas.names(schemas.QUARANTINE)), f"{load}:{self.landed}")

    def record(self, job: str, **counts: int) -> dict[str, int]:
        """Keep a job's counters (rows skipped, superseded, ...) in the ``job_counts`` table."""
        rows = [(job, k, int(v)) for k, v in counts.items()]
        df = self.spark.createDataFrame(rows, "job string, counter string, value bigint")
        self.store.append("job_counts", df)
        return counts

    # -- landed tables ----------------------------------------------------
    def areas(self) -> DataFrame:
        def build():
            merged, bad = area_plan.sync_areas(self.feed("org_units"))
            self.quarantine(bad, "areas")
            return merged

        if not self._is_current("areas"):
            table = self.store.write("areas_load", build())
            actions = table.groupBy().agg(
                F.count_if(F.col("_action") == "insert").alias("i"), F.count_if(F.col("_action") == "update").alias("u")
            ).collect()[0]
            self.record("area_sync", inserted=actions["i"], updated=actions["u"])
            self.store.write("areas", table.drop("_action"), self.landed)
        return self.store.read("areas")

    def employee_load(self, soft_delete: bool) -> emp.EmployeeLoad:
        table = "employees" if soft_delete else "employees_synced"
        return emp.EmployeeLoad(
            self.spark, self.store, self.feed("staff_records"), self.areas(), soft_delete=soft_delete, table=table
        )

    def employees_synced(self) -> DataFrame:
        """employee_sync over every extract (no soft deletes), in one pass.

        Rows that break a column rule are quarantined, and ``employee_load_audit``
        gets what became of each extract's rows.
        """

        def build():
            staff = self.feed("staff_records")
            staged = emp.stage_all(staff, self.areas()).checkpoint(eager=True)
            self.quarantine(emp.quarantine_records(staged), "employees")
            self.store.write("employee_load_audit", emp.audit_of(staff, staged))
            return emp.table_after(emp.last_loaded(staged))

        return self._cached("employees_synced", build).select(*emp.EMP_COLUMNS)

    def staff_days(self) -> list[dt.date]:
        """The dates of all staff extracts in order."""
        return [row["snapshot"] for row in emp.extract_runs(self.feed("staff_records")).orderBy("snapshot").collect()]

    def employee_versions(self) -> DataFrame:
        """Every version of every employee row with the extracts it held for, without soft deletes."""
        build = lambda: history.employee_versions(emp.loaded_per_extract(self.feed("staff_records"), self.areas()))
        return self._cached("employee_versions", build)

    def employees_through(self, day) -> DataFrame:
        """employee_sync over the extracts up to ``day``."""
        name = f"employees_synced_{day.isoformat()}"
        return self._cached(name, lambda: emp.sync_all(self.feed("staff_records"), self.areas(), day)).select(
            *emp.EMP_COLUMNS
        )

    def employees(self) -> DataFrame:
        """The employees table after every extract with soft deletes (the streamed table)."""
        load = self.employee_load(True)
        load.run()
        return self.store.read("employees", self._employee_schema())

    def _employee_schema(self):
        return schemas.struct_type(schemas.EMPLOYEES)

    def incidents_consolidated(self) -> DataFrame:
        """The consolidated incident table (with arrival), known employees of employee_sync.

        Rule breakers are quarantined, and the rows skipped for an unknown
        employee and the versions superseded are counted.
        """
        if not self._is_current("incidents_consolidated"):
            # Soft deletes mark employees but keep their rows, so both employee tables know the same ids.
            staff = self.employees() if self.store.exists("employees") else self.employees_synced()
            table, bad, skipped, known = inc.consolidate(self.feed("absence_records"), staff.select("id"), DEFAULT_RUN_TS)
            self.quarantine(bad, "incidents")
            table = self.store.write("incidents_consolidated", table, self.landed)
            self.record(
                "incident_sync",
                skipped_unknown_employee=skipped.count(),
                superseded=known.select("id").distinct().count() - table.count(),
            )
            self.store.write("consolidado_incidencias", inc.incident_table(table))
        return self.store.read("incidents_consolidated", None)

    def incidents(self) -> DataFrame:
        return inc.incident_table(self.incidents_consolidated())


_OPEN: dict[tuple[str, str], Warehouse] = {}


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of ``folder`` in this Spark application (created on first use)."""
    key = (spark.sparkContext.applicationId, folder)
    if key in _OPEN:
        _OPEN[key].refresh()
    else:
        _OPEN[key] = Warehouse(spark, folder)
    return _OPEN[key]


def forget_warehouses() -> None:
    """Drop the per-application warehouses, so the next job lands its tables again."""
    _OPEN.clear()
