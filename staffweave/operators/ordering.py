"""A dense 1-based rank over a whole table, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-partitioned and sorted by the order columns, each row
takes its position inside its partition, and a partition's offset is the row
count of the partitions before it.  The per-partition counts are one row per
partition, a bound fixed by the partition count, so joining them back is a
broadcast of a proven size.  The sorted table is checkpointed first so the
counts and the positions come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    located = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    return (
        located.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
