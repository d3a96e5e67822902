"""Landed-file readers and writers: exact round trips of the stored tables."""

import os

import pyarrow.parquet as pq

from contentlake.sources import files as S
from tests.oracle import same_multiset


def _csv_line(values):
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in values)


def test_trending_csv_round_trip(spark, data_root, scratch_dir):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "trending_rows.parquet")).to_pylist()
    fields = S.TRENDING_FIELDS
    by_file = {}
    for r in table:
        by_file.setdefault(r["source_file"], []).append(r)
    for rel, rows in by_file.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(",".join(fields) + "\n")
            for r in rows:
                f.write(_csv_line([r[c] for c in fields]) + "\n")
    out = os.path.join(scratch_dir, "stored")
    S.land_trending_csv(spark, os.path.join(scratch_dir, "landing", "trending"), out, base=scratch_dir)
    got = [tuple(r) for r in spark.read.parquet(out).select(*fields, "source_file").collect()]
    want = [tuple(r[c] for c in fields + ["source_file"]) for r in table]
    ok, msg = same_multiset(got, want)
    assert ok, msg


def test_article_csv_round_trip_keeps_file_order(spark, data_root, scratch_dir):
    exports = spark.read.parquet(os.path.join(data_root, "sf0.001", "article_exports.parquet"))
    one = exports.orderBy("export_file", "line_no").limit(60)
    out = os.path.join(scratch_dir, "export")
    S.write_csv(one.select(*S.ARTICLE_CSV_COLUMNS).coalesce(1), out)
    back = S.read_article_csv(spark, out)
    got = [tuple(r) for r in back.orderBy("line_no").select(*S.ARTICLE_CSV_COLUMNS).collect()]
    want = [tuple(r) for r in one.orderBy("export_file", "line_no").select(*S.ARTICLE_CSV_COLUMNS).collect()]
    assert got == want
    assert [r[0] for r in back.orderBy("line_no").select("line_no").collect()] == list(range(1, 61))


def test_category_documents_read_whole(spark, scratch_dir):
    d = os.path.join(scratch_dir, "landing", "category")
    os.makedirs(d)
    body = '{\n "items": [\n  {"id": "20", "snippet": {"title": "Gaming"}}\n ]\n}'
    with open(os.path.join(d, "US_category_id.json"), "w") as f:
        f.write(body)
    with open(os.path.join(d, "US_category_id.json.tmp"), "w") as f:
        f.write("")
    got = sorted(tuple(r) for r in S.read_category_files(spark, d, base=scratch_dir).collect())
    assert got == [("landing/category/US_category_id.json", body)]


def test_pdf_pages_with_injected_extractor(spark, scratch_dir):
    # Made-up "PDF" files: pages separated by form feeds; one file cannot be decoded.
    d = os.path.join(scratch_dir, "corpus")
    os.makedirs(os.path.join(d, "sub"))
    files = {"a.pdf": b"one\x0ctwo", "b.pdf": b"\xff\xfe", "c.PDF": b"x", "sub/d.pdf": b"y"}
    for name, content in files.items():
        with open(os.path.join(d, name), "wb") as f:
            f.write(content)

    def pages(content: bytes):
        return content.decode("utf-8").split("\x0c")

    got = sorted((os.path.basename(r["path"]), r["page_no"], r["text"], r["error"] is not None) for r in S.read_pdf_pages(spark, d, pages).collect())
    assert got == [("a.pdf", 1, "one", False), ("a.pdf", 2, "two", False), ("b.pdf", None, None, True)]


def test_written_csv_keeps_white_space_and_quotes(spark, scratch_dir):
    fields = ["  lead", "trail \n", 'a "b", c', "", "plain"]
    rows = [tuple(fields[i:] + fields[:i]) for i in range(len(fields))]
    columns = ["title", "url", "source", "author", "content"]
    S.write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), f"{scratch_dir}/out")
    assert {tuple(r) for r in S.read_article_csv(spark, f"{scratch_dir}/out").select(*columns).collect()} == set(rows)


def test_large_csv_is_read_in_splits_with_equal_rows(spark, scratch_dir):
    # Made-up lines: quoted fields with line breaks, doubled quotes, commas, and one longer than a split.
    odd = ["a", 'say ""x""', "two\nlines", "a\r\nb", "", None, "x,y", "\n\n", "é" * 40, '""\n""']
    for name, end in (("one", "\n"), ("two", "\r\n")):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(",".join(S.TRENDING_FIELDS) + end)
            for i in range(600):
                fields = [str(i)] + [odd[(i * 7 + j * 3) % len(odd)] for j in range(len(S.TRENDING_FIELDS) - 1)]
                if i == 300:
                    fields[3] = "long\n" * 2000
                f.write(",".join("" if v is None else f'"{v}"' for v in fields) + end + (end if i % 50 == 0 else ""))
    want = [tuple(r) for r in S.read_trending_csv(spark, scratch_dir, scratch_dir).collect()]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert S.csv_records(spark, scratch_dir).select("file", "block").distinct().count() > 20
        got = [tuple(r) for r in S.read_large_trending_csv(spark, scratch_dir, scratch_dir).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(want) == 1200
    ok, message = same_multiset(got, want)
    assert ok, message


def test_large_article_csv_keeps_line_numbers_and_each_files_columns(spark, scratch_dir):
    # Made-up exports: fields with line breaks and quotes, blank lines between records, one field longer than many splits.
    odd = ["a", 'say ""x""', "two\nlines", "", None, "x,y", "\n\n", "é" * 40]
    orders = {"one": S.ARTICLE_CSV_COLUMNS, "two": ["note", *reversed(S.ARTICLE_CSV_COLUMNS[1:])]}
    for name, header in orders.items():
        os.makedirs(os.path.join(scratch_dir, name))
        with open(os.path.join(scratch_dir, name, "articles.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(",".join(header) + "\n")
            for i in range(400):
                fields = [str(i)] + [odd[(i * 7 + j * 3) % len(odd)] for j in range(len(header) - 1)]
                if i == 200:
                    fields[3] = "long\n" * 2000
                f.write(",".join("" if v is None else f'"{v}"' for v in fields) + "\n" * (1 + (i % 50 == 0)))
    folders = [os.path.join(scratch_dir, name) for name in orders]
    want = [tuple(r) for folder in folders for r in S.read_article_csv(spark, folder, scratch_dir).collect()]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = [tuple(r) for r in S.read_large_article_csv(spark, folders, scratch_dir).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(want) == 800
    ok, message = same_multiset(got, want)
    assert ok, message
