"""Stored Parquet tables of the workloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.session import accept_repeated_keys, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    accept_repeated_keys(spark)
    return spark.read.parquet(table_path(folder, name))


def read_with_line_id(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table and add ``line_id``: a stable, unique id per stored row.

    The id is two hashes of the file path (96 bits, so distinct files do not share a
    prefix in practice) and the row's index inside that file. It comes from file
    metadata: no shuffle and no nondeterministic expression, so recomputing a partition
    after an executor loss yields the same ids, and filters still push down to the scan.
    """
    return spark.read.parquet(path).withColumn("line_id", line_id())


def line_id() -> Column:
    """Row id of a row read from a Parquet file (batch or streaming file source)."""
    file_path = F.col("_metadata.file_path")
    return F.concat_ws(
        "-",
        F.lower(F.hex(F.xxhash64(file_path))),
        F.lower(F.hex(F.hash(file_path))),
        F.col("_metadata.row_index").cast("string"),
    )
