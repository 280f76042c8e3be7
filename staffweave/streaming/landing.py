"""Landing folders for incremental feeds, read back as a Structured Stream.

A feed is landed one unit at a time (a staff extract, a day of leave runs, a
payslip fetch).  Each landing writes its rows to a folder of its own,
``data/attempt=<id>/unit=<key>``, and only then a marker per unit that names
this attempt.  Readers take the attempt a marker names and nothing else, so rows
of a landing that stopped before its markers are never seen, and landing again
can't double them.  The stream reads the markers, and its checkpoint records
which were processed, so a restart resumes after the last finished unit.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType([T.StructField("unit", T.StringType(), False), T.StructField("attempt", T.StringType(), False)])


def write_attempt(df: DataFrame, root: str, key_col: str) -> str:
    """Write the units of ``df`` that have no marker yet; returns the attempt's name."""
    attempt = uuid.uuid4().hex
    keyed = df.withColumn("unit", F.col(key_col).cast("string")).drop(key_col)
    keyed = keyed.join(landed_units(df.sparkSession, root).select("unit"), "unit", "left_anti")
    keyed.write.partitionBy("unit").parquet(f"{root}/data/attempt={attempt}")
    return attempt


def mark_ready(spark: SparkSession, root: str, attempt: str) -> None:
    """Write the markers of an attempt whose data is complete, one file per unit."""
    rows = spark.read.schema("unit string").parquet(f"{root}/data/attempt={attempt}")
    markers = rows.distinct().select("unit", F.lit(attempt).alias("attempt"), F.col("unit").alias("_part"))
    markers.write.mode("append").partitionBy("_part").json(f"{root}/ready")


def land_units(df: DataFrame, root: str, key_col: str) -> None:
    """Land every unit of ``df`` (one per distinct ``key_col`` text) not landed before.

    A repeated landing adds nothing, and no file is ever replaced.
    """
    mark_ready(df.sparkSession, root, write_attempt(df, root, key_col))


def landed_units(spark: SparkSession, root: str) -> DataFrame:
    """The units with a ready marker under ``root``, each with the attempt that holds it."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(f"{root}/ready/_part=*/*.json")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        markers = spark.createDataFrame([], MARKER_SCHEMA)
    return markers.groupBy("unit").agg(F.min("attempt").alias("attempt"))


def ready_stream(spark: SparkSession, root: str, units_per_batch: int | None = None) -> DataFrame:
    """The stream of ready markers, one row per landed unit."""
    reader = spark.readStream.schema(MARKER_SCHEMA)
    if units_per_batch:
        reader = reader.option("maxFilesPerTrigger", units_per_batch)
    return reader.json(f"{root}/ready/_part=*/*.json")


def pending_units(spark: SparkSession, root: str, batch: DataFrame, done: str | None) -> tuple[DataFrame, str | None]:
    """Landed units after ``done`` up to the newest unit of ``batch``, and the newest of them.

    Markers may reach the stream in any order; a unit's marker is written only
    after its data, so every unit up to the batch's newest is complete.  Taking
    them all makes the result independent of marker order.
    """
    newest = batch.agg(F.max("unit")).collect()[0][0]
    units = landed_units(spark, root).where(F.col("unit") <= F.lit(newest))
    if done is not None:
        units = units.where(F.col("unit") > F.lit(done))
        newest = newest if newest is not None and newest > done else None
    return units, newest


def unit_rows(spark: SparkSession, root: str, units: DataFrame, schema: T.StructType) -> DataFrame:
    """The landed rows of ``units``; other partitions are pruned when the join runs."""
    landed = T.StructType([*schema.fields, *MARKER_SCHEMA.fields])
    rows = spark.read.schema(landed).parquet(f"{root}/data")
    return rows.join(units.select("unit", "attempt"), ["unit", "attempt"], "left_semi").select(*schema.fieldNames())


def run_until_idle(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    """Process every ready unit with ``batch_fn`` and stop (trigger ``availableNow``)."""
    q = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
