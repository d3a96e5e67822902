"""Corpus job: extract, clean and count the corpus, fit the topic and cluster models
and save them with their tables for reuse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from contentlake.plans import corpus as C
from contentlake.plans import models as M

log = logging.getLogger(__name__)


def run_corpus_models(
    spark: SparkSession,
    pdf_pages: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    exceptions: DataFrame,
    out_dir: str,
) -> dict:
    """Fit LDA on the clean corpus and k-means on TF-IDF of the raw texts, over every
    document, and write under ``out_dir``: ``docs``, ``dictionary``, ``lda_model``,
    ``lda_topics``, ``tfidf``, ``kmeans_model``, ``clusters``, ``cluster_sizes`` and
    ``cluster_top_terms``. Returns the dictionary size and the TF-IDF matrix shape."""
    C.corpus_extract(pdf_pages).write.mode("overwrite").parquet(f"{out_dir}/docs")
    docs = spark.read.parquet(f"{out_dir}/docs")
    dictionary = C.corpus_dictionary(docs, stop_words, lemmas, exceptions)
    dictionary.write.mode("overwrite").parquet(f"{out_dir}/dictionary")
    dict_size = spark.read.parquet(f"{out_dir}/dictionary").count()
    log.info("corpus dictionary size: %d tokens", dict_size)

    topics = M.fit_lda(docs, stop_words, lemmas, exceptions)
    topics.model.write().overwrite().save(f"{out_dir}/lda_model")
    M.topic_terms(topics).write.mode("overwrite").parquet(f"{out_dir}/lda_topics")
    topics.features.unpersist()

    tfidf = C.tfidf_features(docs, stop_words)
    tfidf.write.mode("overwrite").parquet(f"{out_dir}/tfidf")
    tfidf = spark.read.parquet(f"{out_dir}/tfidf")
    shape = (docs.count(), tfidf.select("term").distinct().count())
    log.info("TF-IDF matrix shape: %d documents x %d terms", *shape)

    clusters = M.fit_kmeans(docs, stop_words)
    clusters.model.write().overwrite().save(f"{out_dir}/kmeans_model")
    clusters.labels.write.mode("overwrite").parquet(f"{out_dir}/clusters")
    labels = spark.read.parquet(f"{out_dir}/clusters")
    M.cluster_sizes(labels).write.mode("overwrite").parquet(f"{out_dir}/cluster_sizes")
    M.cluster_top_terms(labels, tfidf).write.mode("overwrite").parquet(f"{out_dir}/cluster_top_terms")
    clusters.features.unpersist()
    return {"dictionary_size": dict_size, "tfidf_shape": shape}
