"""Intermediate tables of multi-step operators, kept in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_KEY, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of a few megabytes, however long the texts are.

    By default a batch may have 10,000 rows. Workers live on between jobs and keep the
    memory of their largest batch.
    """
    spark.conf.set(BATCH_KEY, str(BATCH_BYTES))


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset; it then gets a new temporary folder, which
    the setting keeps for the session's later jobs.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a folder that all executors share")
    root = tempfile.mkdtemp(prefix="contentlake-checkpoints-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


class Workspace:
    """Tables written by one run of an operator, in a folder of their own.

    Writing a step and reading it back cuts lineage: an executor lost later costs only
    the tasks that read the table, never the steps before it. A step's shuffle files are
    deleted as soon as its table is written, so disk use does not add up over the steps.
    """

    def __init__(self, spark: SparkSession):
        use_small_batches(spark)
        self.spark = spark
        self.folder = f"{shared_folder(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        before = self.spark.conf.get(CLEANUP_KEY)
        self.spark.conf.set(CLEANUP_KEY, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(CLEANUP_KEY, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and that no later step reads."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
