"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import importlib
import os

import pytest

from tests.oracle import duck, rows_of_duck, rows_of_spark, same_multiset

WORKLOADS = {
    "trending": "contentlake.plans.trending_sql",
    "corpus": "contentlake.plans.corpus_sql",
    "news": "contentlake.plans.news_sql",
}

# Reference SQL constants named for an exact answer that an approximate query must hit
# at this data size.
ALIASES = {
    "distinct_videos_exact": "distinct_videos_approx",
    "top_raw_words_exact": "top_raw_words_approx",
}


def _cases():
    for workload, sql_mod in WORKLOADS.items():
        mod = importlib.import_module(sql_mod)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL"):
                yield workload, name


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("workload,const", list(_cases()))
def test_matches_reference_sql(spark, data_root, dataset, workload, const):
    folder = os.path.join(data_root, dataset)
    queries = importlib.import_module(f"contentlake.queries.{workload}")
    sql = getattr(importlib.import_module(WORKLOADS[workload]), const)
    name = const[: -len("_SQL")].lower()
    query = getattr(queries, ALIASES.get(name, name))
    cols, got = rows_of_spark(query(spark, folder))
    dcols, want = rows_of_duck(duck(folder), sql)
    assert cols == dcols
    ok, msg = same_multiset(got, want)
    assert ok, msg
