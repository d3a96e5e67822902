"""Ready-to-run corpus queries: ``(spark, tables_folder) -> DataFrame``.

Classifiers learn from the folds that their query names, so the rest can measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm import decontaminate, html_text, language, near_duplicates, neighbours, packing, phrases, quality, repeats, toxicity, url_filter, vector_links, whitening
from contentlake.llm.samples import fold
from contentlake.llm.storage import use_small_batches
from contentlake.llm.url_filter import UrlRule

URL_RULES = [
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five label folds."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels.where(fold("doc_id", 5) != 0)))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clause_weight")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the good ones of four label folds and all texts."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = quality.score_quality(documents, quality.fit_quality(documents, labels.where(fold("doc_id", 5) != 0)))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    documents = table(spark, folder, "documents")
    profiles = language.fit_profiles(documents, documents.where(fold("doc_id", 3) != 1).select("doc_id", "lang"))
    return language.identify_languages(documents, profiles).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word pairs are at least 80 % alike."""
    return near_duplicates.link_documents(table(spark, folder, "documents"), width=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1,024."""
    return packing.pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    return repeats.removal_digests(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the first eight components of all."""
    found = whitening.whiten_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of at least 0.98."""
    return vector_links.link_vectors(table(spark, folder, "embeddings"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return phrases.collocations(table(spark, folder, "documents"))
