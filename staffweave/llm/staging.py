"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staffweave import session


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and return it read back.

    The written table cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = session.new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
