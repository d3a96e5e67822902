"""Training corpus preparation: from raw documents to packed token sequences.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept.
``run`` writes each stage's result as a table and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contentlake.llm.decontaminate import without_benchmark
from contentlake.llm.language import fit_profiles, without_undetermined
from contentlake.llm.near_duplicates import without_near_duplicates
from contentlake.llm.packing import pack_documents
from contentlake.llm.repeats import without_repeats
from contentlake.llm.storage import Workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones show."""
    return without_undetermined(docs, fit_profiles(docs, docs.select("doc_id", "lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 100-byte strings that occur earlier in the corpus."""
    return without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024; a row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), special_as_text=True)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder of tables."""
    work, docs = Workspace(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
