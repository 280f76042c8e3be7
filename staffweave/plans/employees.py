"""Weekly staff extracts into the ``employees`` table, with guarded soft deletes.

An extract is every staff record of one extraction date.  Each is applied in
date order:

1. flatten the nested record and trim the bank account; rows without a usable
   account are dropped;
2. per person key (raw rut, else the account) keep every row that is exactly
   'activo', or else only the first arriving row, forced to 'inactivo';
3. null an ``area_id`` the areas table does not know;
4. type the values and divert rows that break a column rule to quarantine;
5. upsert by hire id, the last arriving row winning; sent nulls overwrite.

With soft deletes on, stored rows that the extract no longer lists (by id and by
normalised national id) are marked 'eliminado', unless the extract is empty or
they exceed 30 percent of the live population.

Each step writes a new version of the table, which is both the durable result
and the lineage cut for the next extract.  A rerun skips extracts the table has
already absorbed, so a stopped run resumes without applying anything twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.functions import cleanse as C
from staffweave.functions.times import run_time
from staffweave.operators.flatten import EMPLOYEE_DATE_FIELDS, flatten_employees
from staffweave.operators.merge import upsert_by_key
from staffweave.operators.windows import last_per_key, prioritize_active
from staffweave.plans import areas as area_plan
from staffweave.sources import feeds
from staffweave.sources.store import TableStore

EMP_COLUMNS = schemas.names(schemas.EMPLOYEES)
TEXT_LIMITS = schemas.length_limits(schemas.EMPLOYEES)
DELETED = "eliminado"
DEFAULT_THRESHOLD = Decimal("0.30")


def person_key() -> F.Column:
    """The raw rut, or the account number when the rut is null or ''."""
    rut = F.col("rut")
    return F.when(rut.isNull() | (rut == ""), F.col("account_number")).otherwise(rut)


def stage_extract(extract: DataFrame, area_ids: DataFrame) -> DataFrame:
    """Steps 1 to 4 for one extract: the rows that reach the load, with their errors.

    ``_errors`` lists broken column rules (empty for loadable rows) and
    ``_area_nulled`` marks a sent area the areas table does not know.  The steps
    are written as a few wide projections, which keeps planning cheap.
    """
    flat = flatten_employees(extract)
    flat = flat.select(
        *[F.col(c) for c in flat.columns if c != "account_number"],
        C.clean_text("account_number").alias("account_number"),
        feeds.snapshot().alias("snapshot"),
        F.struct("extracted_at", "page", "position").alias("_arrival"),
    ).where(F.col("account_number").isNotNull())
    flat = flat.withColumn("_person_key", person_key())
    kept = prioritize_active(flat, ["snapshot", "_person_key"], "_arrival")
    with_area = kept.join(area_ids, kept["area_id"] == area_ids["_area_known"], "left")
    known = F.col("_area_known").isNotNull()
    typed = {c: C.clean_date(c) for c in EMPLOYEE_DATE_FIELDS}
    typed["base_wage"] = C.lenient_int("base_wage")
    typed["retired"] = C.flag_any_case("retired")
    typed["area_id"] = F.when(known, F.col("area_id"))
    out = with_area.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in with_area.columns if c != "_area_known"],
        *[F.col(c).alias(f"_raw_{c}") for c in EMPLOYEE_DATE_FIELDS],
        (F.col("area_id").isNotNull() & ~known).alias("_area_nulled"),
        F.expr(employee_errors_sql()).alias("_errors"),
    )
    return out


def employee_errors_sql() -> str:
    """All employee column rules as one array expression over the sent values."""
    checks = [f"CASE WHEN NOT {C.is_blank_sql(c)} AND ({C.clean_date_sql(c)}) IS NULL THEN '{c} unreadable' END" for c in EMPLOYEE_DATE_FIELDS]
    checks += [f"CASE WHEN {c} IS NULL THEN '{c} is null' END" for c in ("id", "person_id", "full_name")]
    checks += [f"CASE WHEN {C.too_long_sql(c, n)} THEN '{c} longer than {n}' END" for c, n in TEXT_LIMITS.items()]
    return "array_compact(array(" + ", ".join(checks) + "))"


@dataclass
class ExtractRun:
    snapshot: dt.date
    run_ts: dt.datetime
    table_version: int
    guard: dict | None = None


@dataclass
class EmployeeLoad:
    """Applies staff extracts to the employees table of a store."""

    spark: SparkSession
    store: TableStore
    staff: DataFrame
    areas: DataFrame
    soft_delete: bool = False
    threshold: Decimal = DEFAULT_THRESHOLD
    table: str = "employees"
    runs: list[ExtractRun] = field(default_factory=list)
    _loaded: DataFrame | None = field(default=None, repr=False)

    def extracts(self) -> list[tuple[dt.date, dt.datetime]]:
        """Extraction dates in order, each with its run time (first extraction instant)."""
        rows = (
            self.staff.groupBy(feeds.snapshot().alias("d"))
            .agg(F.min("extracted_at").cast("timestamp_ntz").alias("ts"))
            .orderBy("d")
            .collect()
        )
        return [(r["d"], r["ts"]) for r in rows]

    def __post_init__(self):
        if not self.store.exists("areas"):
            self.areas = self.store.write("areas", self.areas)
        else:
            self.areas = self.store.read("areas")

    def extract(self, day: dt.date) -> DataFrame:
        return self.staff.where(feeds.on_day(day))

    def staged(self, day: dt.date) -> DataFrame:
        """The rows of one extract that reach the load, with their errors (deterministic)."""
        return stage_extract(self.extract(day), area_plan.known_area_ids(self.areas))

    def loaded(self) -> DataFrame:
        """The row each pending extract loads per id, staged for all of them in one pass.

        Checkpointed once, so applying the extracts one by one does not stage the
        feed again for each of them.
        """
        if self._loaded is None:
            self._loaded = loaded_per_extract(self.staff, self.areas).checkpoint(eager=True)
        return self._loaded

    def current(self) -> DataFrame:
        return self.store.read(self.table, schemas.struct_type(schemas.EMPLOYEES))

    def applied_through(self) -> dt.date | None:
        tag = self.store.tag(self.table)
        return dt.date.fromisoformat(tag) if tag else None

    def run(self, through: dt.date | None = None, before: dt.date | None = None) -> DataFrame:
        """Apply every pending extract up to ``through`` (or strictly before ``before``)."""
        done = self.applied_through()
        for day, ts in self.extracts():
            if done is not None and day <= done:
                continue
            if through is not None and day > through:
                break
            if before is not None and day >= before:
                break
            self.apply(day, ts)
        return self.current()

    def apply(self, day: dt.date, run_ts: dt.datetime) -> ExtractRun:
        """Apply one complete extract (steps 1 to 5, then the soft delete)."""
        ts = run_time(run_ts)
        extract = self.extract(day)
        batch = self.loaded().where(F.col("snapshot") == F.lit(day))
        state = self.current()
        merged = upsert_by_key(state, batch.select(*EMP_COLUMNS[:-2]), ["id"], EMP_COLUMNS, ts)
        guard = None
        if self.soft_delete:
            guard = evaluate_guard(state, extract, self.threshold)
            if guard["allowed"] and guard["candidates"] > 0:
                doomed = absent_employees(state, extract).select(
                    F.col("id").alias("_doomed"), F.lit(True).alias("_deleted")
                )
                merged = mark_deleted(merged, doomed, ts)
        if "_deleted" not in merged.columns:
            merged = merged.withColumn("_deleted", F.lit(False))
        self.store.write(self.table, merged, str(day))
        run = ExtractRun(day, run_ts, self.store.version(self.table), guard)
        self.runs.append(run)
        return run

    def history(self) -> list[ExtractRun]:
        """The extracts this table has absorbed, read from the store's commit log."""
        times = dict(self.extracts())
        out = []
        for version, tag in self.store.history(self.table):
            if tag is None:
                continue
            day = dt.date.fromisoformat(tag)
            out.append(ExtractRun(day, times.get(day), version))
        return out

    def as_of_extract(self, day: dt.date) -> DataFrame:
        """The table as it stood after the extract of ``day`` (empty before the first)."""
        versions = [r.table_version for r in self.history() if r.snapshot <= day]
        if not versions:
            return self.store.read("__none__", schemas.struct_type(schemas.EMPLOYEES))
        return self.store.read_version(self.table, versions[-1], schemas.struct_type(schemas.EMPLOYEES))


def mark_deleted(table: DataFrame, doomed: DataFrame, run_ts: F.Column) -> DataFrame:
    """Set status 'eliminado' and stamp ``updated_at`` on the doomed ids."""
    j = table.join(doomed.hint("merge"), table["id"] == doomed["_doomed"], "left")
    hit = F.coalesce(F.col("_deleted"), F.lit(False))
    return j.select(
        *[
            F.when(hit, F.lit(DELETED)).otherwise(F.col(c)).alias(c)
            if c == "status"
            else F.when(hit, run_ts).otherwise(F.col(c)).alias(c)
            if c == "updated_at"
            else F.col(c)
            for c in table.columns
        ],
        hit.alias("_deleted"),
    )


def live_population(stored: DataFrame) -> DataFrame:
    """Stored rows whose status is neither null nor 'eliminado'."""
    return stored.where(F.col("status").isNotNull() & (F.col("status") != DELETED))


def absent_employees(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Live stored rows that the snapshot lists neither by id nor by normalised rut.

    Two anti joins; a null normalised rut never matches, so such rows stay
    candidates when their id is missing.  A snapshot lists everyone employed, so
    its ids and ruts are merged with the stored rows rather than broadcast.
    """
    snap_ids = snapshot.select(F.col("id").alias("_sid")).distinct()
    snap_ruts = (
        snapshot.select(C.normalize_national_id("rut").alias("_srut")).where(F.col("_srut").isNotNull()).distinct()
    )
    pop = live_population(stored).withColumn("_rut_norm", C.normalize_national_id("rut"))
    by_id = pop.join(snap_ids.hint("merge"), pop["id"] == snap_ids["_sid"], "left_anti")
    return by_id.join(snap_ruts.hint("merge"), by_id["_rut_norm"] == snap_ruts["_srut"], "left_anti").drop("_rut_norm")


def guard_counts(stored: DataFrame, snapshot: DataFrame) -> dict:
    """Population, candidates and snapshot size, fetched together as three rows."""
    def count(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("k"), "n")

    rows = (
        count(live_population(stored), "population")
        .unionByName(count(absent_employees(stored, snapshot), "candidates"))
        .unionByName(count(snapshot, "snapshot_rows"))
        .collect()
    )
    return {r["k"]: r["n"] for r in rows}


def decide(counts: dict, threshold: Decimal | float | str = DEFAULT_THRESHOLD) -> dict:
    """The guard: block on an empty snapshot or more candidates than the threshold allows.

    Exact rational arithmetic, so exactly the threshold proceeds.
    """
    t = Fraction(str(threshold))
    pop, cand, snap = counts["population"], counts["candidates"], counts["snapshot_rows"]
    allowed = snap > 0 and Fraction(cand) <= t * pop
    ratio = None if pop == 0 else cand / pop
    return {**counts, "ratio": ratio, "allowed": allowed}


def evaluate_guard(stored: DataFrame, snapshot: DataFrame, threshold=DEFAULT_THRESHOLD) -> dict:
    return decide(guard_counts(stored, snapshot), threshold)


def newest_extract(staff: DataFrame) -> DataFrame:
    newest = staff.agg(F.max(feeds.snapshot()).alias("d")).collect()[0]["d"]
    return staff.where(feeds.on_day(newest))


# -- query entry points ------------------------------------------------------


# -- set form of the load without soft deletes --------------------------------------


def extract_runs(staff: DataFrame) -> DataFrame:
    """(snapshot, run_ts): one row per extract, its first extraction instant."""
    return staff.groupBy(feeds.snapshot().alias("snapshot")).agg(
        F.min("extracted_at").cast("timestamp_ntz").alias("_run_ts")
    )


def stage_all(staff: DataFrame, areas: DataFrame, through: dt.date | None = None) -> DataFrame:
    """The staged rows of every extract (up to ``through``), with their run times and errors.

    All extracts are staged in one pass: the prefer-active rule already groups by extract.
    """
    rows = staff if through is None else staff.where(feeds.up_to_day(through))
    staged = stage_extract(rows, area_plan.known_area_ids(areas))
    return staged.join(F.broadcast(extract_runs(rows)), "snapshot")


def last_loaded(staged: DataFrame) -> DataFrame:
    """The row each extract loads per hire id: its last valid arrival."""
    return last_per_key(staged.where(F.size("_errors") == 0), ["snapshot", "id"], "_arrival")


def loaded_per_extract(staff: DataFrame, areas: DataFrame, through: dt.date | None = None) -> DataFrame:
    """The row each extract loads per hire id (steps 1 to 4, then last arrival in the extract)."""
    return last_loaded(stage_all(staff, areas, through))


def quarantine_records(staged: DataFrame, keep: tuple[F.Column, ...] = ()) -> DataFrame:
    """The staged rows that break a column rule, with their values as sent and the columns ``keep``."""
    sent = [F.col(f"_raw_{c}").alias(c) if c in EMPLOYEE_DATE_FIELDS else F.col(c) for c in staged.columns if not c.startswith("_")]
    return staged.where(F.size("_errors") > 0).select(
        F.col("_run_ts").alias("timestamp"),
        F.lit("employees").alias("entidad"),
        F.col("id").cast("string").alias("clave"),
        F.array_join("_errors", "; ").alias("error"),
        F.to_json(F.struct(*sent)).alias("payload"),
        *keep,
    )


def sync_all(staff: DataFrame, areas: DataFrame, through: dt.date | None = None) -> DataFrame:
    """The employees table after every extract (up to ``through``), without soft deletes.

    Applying the extracts one by one leaves, per id, the row of the last extract
    that loaded it, created when it was first loaded and updated when it was last
    loaded; that is one aggregation over every extract's loaded rows, so a replay
    of any number of extracts is a single pass.  The extract list (``extract_runs``)
    has one row per extraction date, a size fixed by the calendar, so it is
    broadcast.
    """
    return table_after(loaded_per_extract(staff, areas, through))


def table_after(per: DataFrame) -> DataFrame:
    """The employees table that the loaded rows of all extracts leave behind."""
    cols = EMP_COLUMNS[:-2]
    final = per.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), "_arrival").alias("_row"),
        F.min("_run_ts").alias("created_at"),
        F.max("_run_ts").alias("updated_at"),
    )
    return final.select("_row.*", "created_at", "updated_at")


def audit_all(staff: DataFrame, areas: DataFrame) -> DataFrame:
    """Per extract: received, dropped, quarantined, area-nulled, inserted and updated."""
    return audit_of(staff, stage_all(staff, areas).checkpoint(eager=True))


def audit_of(staff: DataFrame, staged: DataFrame) -> DataFrame:
    """The counters of ``audit_all``, from rows that are staged already."""
    snap = feeds.snapshot()
    received = staff.groupBy(snap.alias("snapshot")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(C.clean_text("account_number").isNull()).alias("dropped_no_account"),
    )
    quarantined = staged.groupBy("snapshot").agg(F.count_if(F.size("_errors") > 0).alias("quarantined"))
    per = last_loaded(staged)
    first = per.groupBy("id").agg(F.min("snapshot").alias("_first"))
    loads = per.join(first.hint("merge"), "id").groupBy("snapshot").agg(
        F.count_if("_area_nulled").alias("areas_nulled"),
        F.count_if(F.col("snapshot") == F.col("_first")).alias("inserted"),
        F.count_if(F.col("snapshot") > F.col("_first")).alias("updated"),
    )
    out = received.join(quarantined, "snapshot", "left").join(loads, "snapshot", "left")
    return out.select(
        "snapshot",
        "received",
        "dropped_no_account",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("quarantined", "areas_nulled", "inserted", "updated")],
    )
