"""Creating the stored tables and adding columns an older table lacks.

Tables live as Parquet folders ``<location>/<table>``.  An absent table is
created empty with its declared schema.  A table that exists keeps its files:
a missing column is added by writing one empty file that carries the full
declared schema, so readers that merge file schemas see the new column, null in
the old rows, and no existing value is rewritten.  Running it again finds
nothing to add and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staffweave import schemas


def _exists(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A stored table read with merged file schemas."""
    return spark.read.option("mergeSchema", "true").parquet(f"{location}/{name}")


def ensure_tables(spark: SparkSession, location: str, tables: dict | None = None) -> DataFrame:
    """Create absent tables, add missing columns, and list the resulting schemas."""
    tables = tables or schemas.STORED_TABLES
    out = []
    for name, cols in tables.items():
        path = f"{location}/{name}"
        declared = schemas.struct_type(cols)
        current = _exists(spark, path)
        if current is None:
            spark.createDataFrame([], declared).write.mode("errorifexists").parquet(path)
        else:
            have = {f.name for f in current.fields}
            if any(c.name not in have for c in cols):
                spark.createDataFrame([], declared).coalesce(1).write.mode("append").parquet(path)
        merged = _exists(spark, path) or declared
        nullable = {c.name: c.nullable for c in cols}
        for f in merged.fields:
            out.append((name, f.name, f.dataType.simpleString(), nullable.get(f.name, True)))
    return spark.createDataFrame(out, "table_name string, column_name string, data_type string, nullable boolean")
