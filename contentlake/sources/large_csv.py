"""Large CSV files with line breaks inside quoted fields, read by many tasks.

Spark reads such files whole, one task each, as a line may start inside a field. Here the
file is read as lines in ordinary splits. A running count of quotes tells whether a split
starts inside a quoted field, so every task can put the lines of its records together.
Only records that cross a split are shuffled. Fields are parsed by ``from_csv``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file string, block long, no long, text string, begins boolean, ends boolean"


def record_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, or pieces of those that cross a split, from lines in file order.

    Columns in: file, block, whether the block starts inside quotes, line.
    """
    split, inside, begins, no, pending = None, False, True, 0, []
    for batch in batches:
        files, blocks, starts, lines = (c.to_pylist() for c in batch.columns)
        odd, rows = np.asarray(pc.count_substring(batch.column(3), '"')) % 2 == 1, []
        for file, block, start, line, changes in zip(files, blocks, starts, lines, odd.tolist()):
            if (file, block) != split:
                if pending:
                    rows.append((*split, no, "\n".join(pending), begins, False))
                split, inside, begins, no, pending = (file, block), start, not start, 0, []
            pending.append(line)
            inside ^= changes
            if not inside:
                text = "\n".join(pending)
                if text or not begins:
                    rows.append((file, block, no, text, begins, True))
                    no += 1
                begins, pending = True, []
        yield as_batch(rows)
    if pending:
        yield as_batch([(*split, no, "\n".join(pending), begins, False)])


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [c.split(" ")[0] for c in PIECES.split(", ")])


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file``, ``block``, ``no`` and ``text`` of every record; ``block`` and ``no`` follow file order.

    Quotes must be balanced: fields with quotes are quoted, and their quotes doubled. Blank
    lines between records are left out. In files whose first line ends in CR LF, every CR LF
    is read as LF, also inside fields.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(paths)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"), F.first(F.endswith("value", F.lit("\r"))).alias("cr"))
    starts = blocks.select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"), F.first("cr").over(Window.partitionBy("file").orderBy("block")).alias("cr"))
    # One row for each split of the input, so small enough to broadcast; lines keep their order.
    line = F.when(F.col("cr"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value"))
    pieces = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "inside", line.alias("line")).mapInArrow(record_pieces, PIECES)
    whole = F.col("begins") & F.col("ends")
    so_far = Window.partitionBy("file").orderBy("block", "no")
    crossing = pieces.where(~whole).withColumn("record", F.sum(F.col("begins").cast("int")).over(so_far))
    parts = F.array_sort(F.collect_list(F.struct("block", "no", "text")))
    joined = crossing.groupBy("file", "record").agg(parts.alias("parts"))
    joined = joined.select("file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["no"].alias("no"), F.array_join("parts.text", "\n").alias("text"))
    return pieces.where(whole).select(joined.columns).unionByName(joined)


def numbered_records(records: DataFrame) -> DataFrame:
    """Add ``number``, a record's place in its file from 0, to the result of :func:`csv_records`.

    Only the sizes of the splits are gathered; the records stay where they are.
    """
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = records.groupBy("file", "block").agg(F.count("*").alias("n"), F.min("no").alias("first"))
    offsets = sizes.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("offset"))
    return records.join(F.broadcast(offsets), ["file", "block"]).withColumn("number", F.col("offset") + F.col("no")).drop("offset")
