"""End-to-end jobs write their tables, and the tables agree with the lazy queries."""

import os

from pyspark.sql import functions as F

from contentlake.jobs.corpus import run_corpus_models
from contentlake.jobs.news import clean_article_exports, export_enriched_articles
from contentlake.jobs.trending import run_trending_job
from contentlake.operators.ranking import first_per_group
from contentlake.plans.trending import KEY, best_row_order
from contentlake.queries import trending as TQ
from contentlake.sources.files import read_article_csv
from contentlake.sources.tables import read_table, read_with_line_id
from tests.oracle import rows_of_spark, same_multiset


def test_trending_job(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    rows = read_with_line_id(spark, os.path.join(folder, "trending_rows.parquet"))
    cats = read_table(spark, folder, "category_files")
    out = os.path.join(scratch_dir, "trending")
    report = run_trending_job(spark, rows, cats, out, expected_rows=988)
    assert report["enriched_rows"] == report["raw_rows"] == rows.count()
    assert report["row_count_check"]["row_count"] + report["duplicates_removed"] <= report["enriched_rows"]
    assert report["ranked_rows"] == TQ.daily_rank(spark, folder).count()
    ok, msg = same_multiset(rows_of_spark(spark.read.parquet(f"{out}/winners"))[1], rows_of_spark(TQ.daily_winners(spark, folder))[1])
    assert ok, msg


def test_article_export_round_trip(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "export")
    articles = export_enriched_articles(spark, read_table(spark, folder, "feed_responses"), read_table(spark, folder, "page_fetches"), out)
    back = spark.read.options(header=True, multiLine=True, escape='"', emptyValue="\u0002").csv(out)
    assert back.count() == articles.count()
    got = {(r["response_id"], r["ordinal"]): r["content"] for r in back.collect()}
    want = {(str(r["response_id"]), str(r["ordinal"])): r["content"] for r in articles.collect()}
    assert {k: (v if v != "\u0002" else "") for k, v in got.items()} == want
    cleaned = clean_article_exports(spark, read_table(spark, folder, "article_exports"), os.path.join(scratch_dir, "clean"))
    assert read_article_csv(spark, os.path.join(scratch_dir, "clean")).count() == cleaned.count()


def test_corpus_models_job(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "corpus")
    report = run_corpus_models(
        spark,
        read_table(spark, folder, "pdf_pages"),
        read_table(spark, folder, "stop_words"),
        read_table(spark, folder, "lexicon_lemmas"),
        read_table(spark, folder, "lexicon_exceptions"),
        out,
    )
    assert report["dictionary_size"] == spark.read.parquet(f"{out}/dictionary").count()
    assert spark.read.parquet(f"{out}/clusters").count() == report["tfidf_shape"][0]
    from pyspark.ml.clustering import KMeansModel, LocalLDAModel

    assert LocalLDAModel.load(f"{out}/lda_model").vocabSize() == report["dictionary_size"]
    assert len(KMeansModel.load(f"{out}/kmeans_model").clusterCenters()) == 5


def test_trending_job_into_catalog(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    rows = read_with_line_id(spark, os.path.join(folder, "trending_rows.parquet"))
    cats = read_table(spark, folder, "category_files")
    report = run_trending_job(spark, rows, cats, scratch_dir, database="trending_test")
    assert spark.table("trending_test.winners").count() == report["winners"]
    assert spark.table("trending_test.raw").count() == report["raw_rows"]


def test_clean_catalog_table_is_read_by_key_without_shuffle(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    rows = read_with_line_id(spark, os.path.join(folder, "trending_rows.parquet"))
    run_trending_job(spark, rows, read_table(spark, folder, "category_files"), scratch_dir, database="trending_buckets", clean_buckets=6)
    clean = spark.table("trending_buckets.clean")
    assert len(clean.inputFiles()) <= 6
    again = first_per_group(clean, KEY, best_row_order())
    joined = clean.join(clean.select(*KEY, F.col("likes").alias("same_likes")).hint("merge"), KEY)
    for df in (again, joined):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    ok, msg = same_multiset(rows_of_spark(again)[1], rows_of_spark(TQ.trending_clean(spark, folder))[1])
    assert ok, msg
