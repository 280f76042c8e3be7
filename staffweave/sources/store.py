"""A folder of stored tables with atomic, versioned replacement.

Parquet has no ``MERGE`` or ``DELETE``, so a changed table is written as a new
version folder of its own (never over an existing one) and only then recorded
in a small commit log.  Readers take the
newest committed version, so a half-written version is never seen and a job that
dies mid-write leaves the previous table in force.  Writing a version is also how
the iterative jobs cut their lineage.

Month-partitioned facts use ``replace_partitions`` instead: Spark's dynamic
partition overwrite swaps only the partitions present in the written data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave import schemas

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("path", T.StringType(), True),
    ]
)


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[str, tuple[int, str | None, str]] | None = None

    # -- commit log -------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _load_log(self) -> dict[str, tuple[int, str | None]]:
        if self._log is None:
            self._log = {}
            try:
                rows = (
                    self.spark.read.schema(_LOG_SCHEMA)
                    .parquet(self._log_path())
                    .groupBy("table_name")
                    .agg(F.max_by(F.struct("version", "tag", "path"), "version").alias("v"))
                    .collect()
                )
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            for r in rows:
                self._log[r["table_name"]] = (r["v"]["version"], r["v"]["tag"], r["v"]["path"])
        return self._log

    def version(self, name: str) -> int | None:
        entry = self._load_log().get(name)
        return entry[0] if entry else None

    def tag(self, name: str) -> str | None:
        """The tag recorded with the newest version (e.g. the last applied extract)."""
        entry = self._load_log().get(name)
        return entry[1] if entry else None

    def history(self, name: str) -> list[tuple[int, str | None]]:
        """Every committed (version, tag) of ``name``, oldest first."""
        return [(v, t) for v, t, _ in self._history(name)]

    def _history(self, name: str) -> list[tuple[int, str | None, str]]:
        try:
            rows = (
                self.spark.read.schema(_LOG_SCHEMA)
                .parquet(self._log_path())
                .where(F.col("table_name") == name)
                .select("version", "tag", "path")
                .orderBy("version")
                .collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return []
        return [(r["version"], r["tag"], r["path"]) for r in rows]

    def read_version(self, name: str, version: int, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name, version))

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def path(self, name: str, version: int) -> str:
        """The folder of a committed version (each write goes to a folder of its own)."""
        entry = self._load_log().get(name)
        if entry is not None and entry[0] == version:
            return entry[2]
        for v, _, p in self._history(name):
            if v == version:
                return p
        raise KeyError(f"{name} has no committed version {version}")

    # -- reads and writes -------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version, or an empty table of the declared schema."""
        v = self.version(name)
        if schema is None and name in schemas.STORED_TABLES:
            schema = schemas.struct_type(schemas.STORED_TABLES[name])
        if v is None:
            if schema is None:
                raise KeyError(f"table {name} does not exist in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name, v))

    def write(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        v = (self.version(name) or 0) + 1
        path = f"{self.root}/{name}/v={v:08d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        row = [(name, v, tag, dt.datetime.now(dt.timezone.utc), path)]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._log_path()
        )
        self._load_log()[name] = (v, tag, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table that only grows, as new files beside the old ones."""
        df.write.mode("append").parquet(f"{self.root}/{name}")

    def append_once(self, name: str, df: DataFrame, batch: str) -> None:
        """Add the rows of a named batch, unless that batch is in the table already.

        The rows go to a folder of their own that counts only once the commit log names it, so
        neither a rerun nor a stop between the two writes can add them twice.
        """
        if any(tag == batch for _, tag in self.history(name)):
            return
        self.write(name, df, batch)

    def read_batches(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of all batches of a table filled by ``append_once``."""
        paths = [path for _, _, path in self._history(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- partitioned facts ------------------------------------------------
    def partitioned_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace_partitions(self, name: str, df: DataFrame, by: list[str]) -> None:
        """Overwrite exactly the partitions of ``by`` present in ``df``."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(self.partitioned_path(name))
        )

    def read_partitioned(self, name: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.partitioned_path(name))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)
