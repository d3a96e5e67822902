"""Corpus queries over a folder of stored tables (``pdf_pages`` and the word lists)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlake.plans import corpus as C
from contentlake.plans import models as M
from contentlake.session import shared_folder
from contentlake.sources.tables import read_table


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return C.corpus_extract(read_table(spark, folder, "pdf_pages"))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return C.corpus_pages(read_table(spark, folder, "pdf_pages"))


def _lexicon(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "stop_words"),
        read_table(spark, folder, "lexicon_lemmas"),
        read_table(spark, folder, "lexicon_exceptions"),
    )


def corpus_extract(spark: SparkSession, folder: str) -> DataFrame:
    return _docs(spark, folder)


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    return C.corpus_stats(_pages(spark, folder))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return C.document_lengths(_pages(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return C.term_frequencies(_pages(spark, folder))


def top_raw_words(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_raw_words(_pages(spark, folder))


def top_word_share(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_word_share(_pages(spark, folder))


def top_raw_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_raw_words_approx(_pages(spark, folder))


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return C.word_length_histogram(_pages(spark, folder))


def document_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return C.document_length_histogram(_pages(spark, folder))


def document_length_density(spark: SparkSession, folder: str) -> DataFrame:
    return C.document_length_density(_pages(spark, folder))


def document_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.document_length_summary(_pages(spark, folder))


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_tokens(_docs(spark, folder), *_lexicon(spark, folder), min_len=1)


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return C.lemmatize_tokens(_docs(spark, folder), *_lexicon(spark, folder))


def top_clean_words(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_clean_words(_docs(spark, folder), *_lexicon(spark, folder))


def corpus_head_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return C.corpus_head_tokens(_docs(spark, folder), *_lexicon(spark, folder))


def corpus_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return C.corpus_dictionary(_docs(spark, folder), *_lexicon(spark, folder))


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    return C.bag_of_words(_docs(spark, folder), *_lexicon(spark, folder))


def corpus_word_cloud(spark: SparkSession, folder: str) -> DataFrame:
    return C.word_cloud_weights(_docs(spark, folder), ["path"], "text", read_table(spark, folder, "stop_words"))


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    return C.tfidf_features(_docs(spark, folder), read_table(spark, folder, "stop_words"))


def _topic_model(spark: SparkSession, folder: str) -> M.TopicModel:
    return M.saved_topic_model(_docs(spark, folder), *_lexicon(spark, folder), f"{shared_folder(spark)}/topic-models")


def lda_topics(spark: SparkSession, folder: str) -> DataFrame:
    return M.topic_terms(_topic_model(spark, folder))


def document_topics(spark: SparkSession, folder: str) -> DataFrame:
    return M.document_topics(_topic_model(spark, folder))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    return M.related_documents(_docs(spark, folder), read_table(spark, folder, "stop_words"))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return M.kmeans_clusters(_docs(spark, folder), read_table(spark, folder, "stop_words"))


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return M.cluster_sizes(kmeans_clusters(spark, folder))


def cluster_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    docs = _docs(spark, folder)
    stops = read_table(spark, folder, "stop_words")
    labels = M.kmeans_clusters(docs, stops)
    return M.cluster_top_terms(labels, C.tfidf_features(docs, stops))
