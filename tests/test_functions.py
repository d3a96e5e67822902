"""Column helpers: numbers, percentages, dates and token rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contentlake.functions import parse_instant_utc, plain_number_to_long, rounded_percent, truncated_percent
from contentlake.functions.dates import strict_date_prefix
from contentlake.functions.text import clean_token, is_letters, raw_tokens


def test_plain_numbers(spark):
    vals = ["12.5", "0.5", "7", "abc", "1,204", "12.5e", " ", "", None, "N/A", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(plain_number_to_long(F.col("s"))).collect()]
    assert got == [13, 1, 7, None, None, None, None, None, None, None, None]


def test_percentages_use_exact_ratios(spark):
    df = spark.createDataFrame([(29, 100), (2, 3), (1, 8), (5, 0)], "a long, b long")
    got = [tuple(r) for r in df.select(truncated_percent(F.col("a"), F.col("b")), rounded_percent(F.col("a"), F.col("b"))).collect()]
    assert got == [(29.0, 29.0), (66.66, 66.67), (12.5, 12.5), (None, None)]


def test_publication_dates(spark):
    cases = [
        ("2025-05-01T23:30:00-05:00", dt.datetime(2025, 5, 2, 4, 30)),
        ("2025-05-01T10:00:00Z", dt.datetime(2025, 5, 1, 10, 0)),
        ("2025-05-01 10:00:00", dt.datetime(2025, 5, 1, 10, 0)),
        ("2025-05-01T10:00", dt.datetime(2025, 5, 1, 10, 0)),
        ("2025-05-01T10:00:00.250+0130", dt.datetime(2025, 5, 1, 8, 30, 0, 250000)),
        ("2025-05-01", dt.datetime(2025, 5, 1)),
        ("May 3, 2025", dt.datetime(2025, 5, 3)),
        ("03/05/2025 10:00", None),
        ("yesterday", None),
        ("Unknown", None),
        ("2025-13-45", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_instant_utc(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_tokens_split_like_python_whitespace(spark):
    text = "a b c\td\u001ce  f\u0085g h"
    got = spark.createDataFrame([(text,)], "t string").select(raw_tokens(F.col("t"))).first()[0]
    assert got == text.split()


def test_clean_token_rules(spark):
    text = "(Votes), don't été 2025 a-b “quoted”"
    df = spark.createDataFrame([(text,)], "t string")
    toks = df.select(F.explode(raw_tokens(F.lower(F.col("t")))).alias("tok")).select(clean_token(F.col("tok")).alias("c"))
    kept = [r[0] for r in toks.where(is_letters(F.col("c"))).collect()]
    assert kept == ["votes", "été"]


def test_malformed_numbers_and_dates(spark):
    df = spark.createDataFrame([("12\n",), ("12",), ("February 30, 2025",), ("May 0, 2025",), ("May 3, 2025",)], "t string")
    got = df.select(plain_number_to_long(F.col("t")).alias("n"), parse_instant_utc(F.col("t")).cast("string").alias("d")).collect()
    assert [r["n"] for r in got] == [None, 12, None, None, None]
    assert [r["d"] for r in got] == [None, None, None, None, "2025-05-03 00:00:00"]


@pytest.mark.parametrize("text", ["2024", "2024-04", "2024-4-1T0", "2024-02-30"])
def test_incomplete_dates_fail_the_job(spark, text):
    with pytest.raises(Exception, match="malformed day"):
        spark.createDataFrame([(text,)], "t string").select(strict_date_prefix(F.col("t"), "day")).collect()


def test_dates_end_where_the_text_ends(spark):
    texts = ["2025-03-01", "2025-03-01\n", "March 1, 2025", "March 1, 2025\n", "\n2025-03-01", "2025-03-01T10:00Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] is not None for r in df.select(parse_instant_utc(F.col("s"))).collect()] == [True, False, True, False, False, False]
