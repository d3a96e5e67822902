"""Word statistics of documents stored page by page, without putting their texts together.

The inner words of a page are whole. Only its first and last word may go on in the pages
beside it. So each page also gives its *edge*: its text with everything between those two
words taken out. The edges of a document, joined in page order, hold exactly the words that
touch a page border; being short, they are all that has to be shuffled.

Inputs have ``path``, ``page_no`` and ``text``. A table without ``page_no`` holds whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import raw_tokens
from contentlake.session import bounded_broadcast


def one_copy_per_page(pages: DataFrame) -> DataFrame:
    """Pages without further copies of the same path and number; texts move only for those stored repeatedly."""
    key = ["path", "page_no"]
    repeated = pages.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(key)
    if repeated.isEmpty():
        return pages
    repeated = bounded_broadcast(repeated)
    copies = pages.join(repeated, key, "left_semi").groupBy(*key).agg(F.min(F.struct("text")).alias("first"))
    return pages.join(repeated, key, "left_anti").select(*key, "text").unionByName(copies.select(*key, "first.text"))


def split_at_borders(pages: DataFrame) -> DataFrame:
    """``path``, ``page_no``, ``n_chars``, ``inner`` (words inside the page) and ``edge`` of every page."""
    text = F.coalesce("text", F.lit(""))
    at_start, at_end = (F.size(raw_tokens(end)) for end in (F.left(text, F.lit(1)), F.right(text, F.lit(1))))
    page_no = F.col("page_no") if "page_no" in pages.columns else F.lit(1)
    words = pages.select("path", page_no.alias("page_no"), F.length(text).alias("n_chars"), raw_tokens(text).alias("words"), at_start.alias("open"), at_end.alias("closing"))
    n = F.size("words")
    first, last = (F.when(F.col(flag) == 1, F.get("words", place)).otherwise("") for flag, place in (("open", F.lit(0)), ("closing", n - 1)))
    edge = F.when(F.col("n_chars") == 0, "").when((n == 1) & (F.col("open") + F.col("closing") == 2), first).otherwise(F.concat(first, F.lit(" "), last))
    inner = F.slice("words", F.col("open") + 1, F.greatest(n - F.col("open") - F.col("closing"), F.lit(0)))
    return words.select("path", "page_no", "n_chars", inner.alias("inner"), edge.alias("edge"))


def document_sizes(pages: DataFrame) -> DataFrame:
    """``path``, ``n_chars``, ``n_words`` and ``border_words`` (those that touch a page border) of every document."""
    edges = F.array_sort(F.collect_list(F.struct("page_no", "edge")))
    documents = split_at_borders(pages).groupBy("path").agg(F.sum("n_chars").alias("n_chars"), F.sum(F.size("inner")).alias("inside"), edges.alias("edges"))
    border = raw_tokens(F.array_join("edges.edge", ""))
    documents = documents.withColumn("border_words", border)
    return documents.select("path", "n_chars", (F.col("inside") + F.size("border_words")).alias("n_words"), "border_words")


def page_words(pages: DataFrame) -> DataFrame:
    """One row per occurrence of a word in any document: ``token``."""
    inside = split_at_borders(pages).select(F.explode("inner").alias("token"))
    return inside.unionByName(document_sizes(pages).select(F.explode("border_words").alias("token")))
