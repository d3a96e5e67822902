"""Readers and writers of landed files: trending CSVs, category JSON, article CSV
exports and PDF documents.

Landed CSVs can hold quoted fields with embedded newlines, so they are read with
``multiLine`` (one task per file); :func:`land_trending_csv` converts them to Parquet
once, and every job afterwards reads the splittable Parquet table. Single files too large for
one task have :func:`read_large_trending_csv`.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentlake.plans.trending import TRENDING_FIELDS
from contentlake.sources.large_csv import csv_records, numbered_records

# The eleven fields of a trending line, read by position; typing is the jobs' work.
TRENDING_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRENDING_FIELDS])
ARTICLE_CSV_COLUMNS = ["title", "url", "source", "author", "published_date", "description", "content"]


def _relative(path: Column, base: str | None) -> Column:
    """Path relative to ``base`` (the landing root's parent), or as stored."""
    if not base:
        return path
    prefix = base.rstrip("/") + "/"
    return F.when(path.contains(prefix), F.substring_index(path, prefix, -1)).otherwise(path)


# Read marker for a quoted empty field, so that "" stays '' while an empty unquoted
# field stays NULL.
_EMPTY = "\u0002"
_RECORD_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": _EMPTY, "multiLine": "true", "mode": "PERMISSIVE"}


def _csv(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .option("mode", "PERMISSIVE")
    )


def _restore_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def read_trending_csv(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """Landed trending CSV lines: the eleven fields by position as text (the header
    line is skipped, its names ignored), plus ``source_file`` relative to ``base``."""
    df = _csv(spark).schema(TRENDING_CSV_SCHEMA).option("enforceSchema", True).option("pathGlobFilter", "*.csv").csv(paths)
    return _restore_empty(df.withColumn("source_file", _relative(F.col("_metadata.file_path"), base)), TRENDING_FIELDS)


def read_large_trending_csv(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """The rows of :func:`read_trending_csv`, with each file read by many tasks.

    For files of many gigabytes; their quotes must be balanced.
    """
    schema = ", ".join(f"{c} string" for c in TRENDING_FIELDS)
    data = csv_records(spark, paths).where("block > 0 OR no > 0")
    fields = data.select(F.from_csv("text", schema, _RECORD_OPTIONS).alias("r"), _relative(F.col("file"), base).alias("source_file"))
    return _restore_empty(fields.select("r.*", "source_file"), TRENDING_FIELDS)


def land_trending_csv(spark: SparkSession, landing_dir: str, out_path: str, base: str | None = None) -> None:
    """Convert every landed trending CSV below ``landing_dir`` to one Parquet table."""
    df = (
        _csv(spark)
        .schema(TRENDING_CSV_SCHEMA)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(landing_dir)
        .withColumn("source_file", _relative(F.col("_metadata.file_path"), base))
    )
    _restore_empty(df, TRENDING_FIELDS).write.mode("overwrite").parquet(out_path)


def read_category_files(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    """Every landed file below ``landing_dir`` as one text document: source_file, body.

    No schema is imposed on the JSON; the category jobs parse it as VARIANT. Spark's
    file sources skip zero-byte files, which would yield no category rows anyway.
    """
    df = spark.read.option("recursiveFileLookup", True).text(landing_dir, wholetext=True)
    return df.select(_relative(F.col("_metadata.file_path"), base).alias("source_file"), F.col("value").alias("body"))


def list_files(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    """Inventory of landed files (path and size in bytes); contents are not read."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_dir)
    return df.select(_relative(F.col("path"), base).alias("path"), F.col("length"))


# ------------------------------------------------------------------- article exports


def read_article_csv(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """Exported article CSVs read by header names: export_file, line_no (1-based data
    line in file order) and the seven article fields as text (NULL when a file lacks
    one; other columns are ignored).

    With ``multiLine`` each file is read whole by one task in file order, so numbering
    the rows of a file by their read position gives the line number.
    """
    raw = _csv(spark).option("inferSchema", False).csv(paths)
    fields = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in ARTICLE_CSV_COLUMNS]
    df = _restore_empty(raw.select(*fields, F.col("_metadata.file_path").alias("__file")), ARTICLE_CSV_COLUMNS)
    df = df.withColumn("export_file", _relative(F.col("__file"), base)).withColumn("__pos", F.monotonically_increasing_id())
    w = Window.partitionBy("export_file").orderBy("__pos")
    return df.select("export_file", F.row_number().over(w).cast("bigint").alias("line_no"), *ARTICLE_CSV_COLUMNS)


def read_large_article_csv(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """The rows of :func:`read_article_csv`, with each file read by many tasks.

    For files of many gigabytes; their quotes must be balanced. Every file's own header says
    where its fields are. Without any record there are no rows.
    """
    records = numbered_records(csv_records(spark, paths))
    headers = records.where("number = 0").select("file", F.col("text").alias("header"))
    commas = headers.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(",")))))
    schema = ", ".join(f"c{i} string" for i in range((commas.first()[0] or 0) + 1))

    def fields(text: str) -> Column:
        return F.from_csv(text, schema, _RECORD_OPTIONS)

    def as_array(record: str) -> Column:
        return F.array(*[F.col(f"{record}.{c.split(' ')[0]}") for c in schema.split(", ")])

    # One header for each file, so small enough to broadcast.
    names = headers.select("file", fields("header").alias("h")).select("file", as_array("h").alias("names"))
    rows = records.where("number > 0").select("file", "number", fields("text").alias("r")).select("file", "number", as_array("r").alias("found"))
    found = [F.get("found", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in ARTICLE_CSV_COLUMNS]
    read = rows.join(F.broadcast(names), "file").select(_relative(F.col("file"), base).alias("export_file"), F.col("number").alias("line_no"), *found)
    return _restore_empty(read, ARTICLE_CSV_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing what is at ``path``.

    Quotes are doubled, and fields with commas, quotes or newlines are quoted, so a
    multiLine reader gets every field back intact; NULL is an empty unquoted field
    and the empty string is written as "".
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# ------------------------------------------------------------------------------ PDFs

PAGE_SCHEMA = "path string, page_no int, text string, error string"


def read_pdf_pages(
    spark: SparkSession,
    folder: str,
    extract_pages: Callable[[bytes], list[str]] | None = None,
    base: str | None = None,
) -> DataFrame:
    """One row per page of each ``*.pdf`` file directly in ``folder`` (case-sensitive,
    not recursive): path, page_no (from 1), text, error.

    ``extract_pages`` turns a file's bytes into page texts (default: ``pypdf`` when
    installed). A file that fails to extract gives one row with NULL page and text and
    the error message, so one bad file never fails the job. Files travel to Python in
    Arrow batches; for very large files lower ``spark.sql.execution.arrow.maxRecordsPerBatch``.
    """
    def default_pages(content: bytes) -> list[str]:
        # Page texts with the optional pypdf package, imported on the executor.
        import io

        from pypdf import PdfReader

        return [(p.extract_text() or "") for p in PdfReader(io.BytesIO(content)).pages]

    extract = extract_pages or default_pages
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").load(folder)
    files = files.select(_relative(F.col("path"), base).alias("path"), "content")

    def pages(batches):
        for b in batches:
            out = []
            for path, content in zip(b["path"], b["content"]):
                try:
                    for i, text in enumerate(extract(bytes(content)), start=1):
                        out.append((path, i, text, None))
                except Exception as e:
                    out.append((path, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=["path", "page_no", "text", "error"]).astype({"page_no": "Int32"})

    return files.mapInPandas(pages, PAGE_SCHEMA)
