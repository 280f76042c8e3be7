"""Landed API page envelopes into ordered records.

The HR API answers each page request with ``{"data": [...], "pagination":
{...}}``.  Landed pages are text files with one envelope per line, under a
``snapshot=<date>`` folder per extraction.  Each envelope is parsed with a
declared schema in fail-fast mode, so a malformed page fails the read instead
of silently shrinking the extract, and ``posexplode`` turns ``data`` into one
row per record with its 0-based position.  Records stay JSON text; flattening
them is the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("data", T.ArrayType(T.StringType())),
        T.StructField(
            "pagination",
            T.StructType(
                [
                    T.StructField("page", T.IntegerType()),
                    T.StructField("total_pages", T.IntegerType()),
                    T.StructField("next", T.StringType()),
                ]
            ),
        ),
    ]
)


def parse_envelopes(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Parse envelope text; any line that is not a valid envelope fails the job."""
    return lines.withColumn("_env", F.from_json(F.col(text_col), ENVELOPE, {"mode": "FAILFAST"}))


def records(envelopes: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``data``: page, 0-based position and the record's JSON."""
    return envelopes.select(
        *keep,
        F.col("_env.pagination.page").alias("page"),
        F.posexplode(F.col("_env.data")).alias("position", "record"),
    )


def scan_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Records of every landed envelope under ``path`` (``snapshot=<date>`` folders)."""
    lines = spark.read.text(path).withColumn("snapshot", F.col("snapshot").cast("date"))
    return records(parse_envelopes(lines), "snapshot").select("snapshot", "page", "position", "record")
