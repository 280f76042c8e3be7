"""The employees table as it stood after every staff extract.

Each row an extract loads replaces that of its id, so an employee's rows are versions, each valid
from the extract that loaded it until the next one that does.  Any past state is a filter on these
intervals; nothing is replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffweave.plans.employees import EMP_COLUMNS


def employee_versions(loaded: DataFrame) -> DataFrame:
    """Versions with ``valid_from`` and ``valid_until`` (null: still valid), from the row each extract loads per id."""
    own = Window.partitionBy("id")
    return loaded.select(
        *EMP_COLUMNS[:-2],
        F.min("_run_ts").over(own).alias("created_at"),
        F.col("_run_ts").alias("updated_at"),
        F.col("snapshot").alias("valid_from"),
        F.lead("snapshot").over(own.orderBy("snapshot")).alias("valid_until"),
    )


def employees_at(versions: DataFrame, day: dt.date) -> DataFrame:
    """The employees table after the extract of ``day``."""
    on = F.lit(day)
    return versions.where((F.col("valid_from") <= on) & (F.col("valid_until").isNull() | (F.col("valid_until") > on))).select(*EMP_COLUMNS)


def snapshots(versions: DataFrame, days: list[dt.date]) -> DataFrame:
    """The whole employees table once for each of ``days``."""
    held = F.filter(
        F.array(*[F.lit(day) for day in days]).cast("array<date>"),
        lambda day: (day >= F.col("valid_from")) & (F.col("valid_until").isNull() | (day < F.col("valid_until"))),
    )
    return versions.select(F.explode(held).alias("snapshot"), *EMP_COLUMNS)
