"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, readable by the whole cluster.

    Only a local session may leave it unset; it then gets a new temporary folder, which
    the setting keeps for the session's later jobs.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a folder that all executors share")
    root = tempfile.mkdtemp(prefix="contentlake-checkpoints-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one, for the tables of one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Date and weekday semantics of the jobs are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Landed JSON may repeat a key; the last value counts, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast-hint ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the side is
    returned unhinted, so the planner (with AQE) picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")
