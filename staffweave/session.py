"""Session settings the jobs rely on, and where they keep their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings whose defaults would change results.

    The feeds' timestamps are UTC instants, and a snapshot is the UTC date of its
    extraction, so the session time zone is UTC.  Adaptive execution re-plans
    joins and coalesces small shuffle partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir``; jobs that cut lineage by
    writing a table put it there, so a lost executor never takes state with it.
    Only a session that runs in one process may leave it unset: it then gets a
    temporary folder.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="staffweave-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/staffweave/{label}-{uuid.uuid4().hex[:12]}"
