"""Trending-video workload: landed lines and category files to ranked daily reports.

Flow: ``trending_rows`` (landed CSV lines with their file path) and ``category_files``
(landed JSON documents) -> :func:`trending_ingest` (typed, enriched, one row per line)
-> :func:`trending_clean` (fill titles, drop mangled ids, best row per video, country
and day) -> :func:`daily_rank` / :func:`daily_winners` -> reports.

Scale notes
-----------
* The category lookup is tiny (a few dozen ids per country); it is broadcast only
  after :func:`contentlake.session.bounded_broadcast` has checked its size.
* Row ids come from file metadata, so ingest needs no shuffle.
* Best-row, winner and top-n steps filter ``row_number()``; Spark plans a partial
  WindowGroupLimit before the exchange, so a hot key (a third of all rows) ships one
  or ``n`` rows per map task.
* Distinct counts are two-level hash aggregates, partial on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlake.functions import blank_or_null, plain_number_to_long, rounded_percent, strict_date_prefix, truncated_percent
from contentlake.operators.ranking import first_per_group, number_rows, number_rows_spread, top_k, top_n_per_group
from contentlake.session import bounded_broadcast
from contentlake.sources.landed import country_of, is_category_file, is_trending_file

# The eleven CSV fields of a landed trending line, by position.
TRENDING_FIELDS = [
    "video_id", "title", "publishedat", "channelid", "channeltitle", "categoryid",
    "trending_date", "view_count", "likes", "dislikes", "comment_count",
]
METRICS = ["view_count", "likes", "dislikes", "comment_count"]
ENRICHED_COLUMNS = [
    "ideas", "video_id", "title", "publishedat", "channelid", "channeltitle", "categoryid",
    "category_title", "trending_date", "view_count", "likes", "dislikes", "comment_count", "country",
]
KEY = ["video_id", "country", "trending_date"]
RANKED_COLUMNS = [
    "country", "day_dt", "pub_dt", "video_id", "title", "channeltitle", "categoryid",
    "cat_title", "view_count", "likes", "comment_count", "rk",
]

# Upper bound on rows of the category lookup for it to be broadcast.
CATEGORY_LOOKUP_MAX_ROWS = 1_000_000


# --------------------------------------------------------------------------- categories


def category_items(category_files: DataFrame) -> DataFrame:
    """One row per category item that has an id, from each landed category file.

    A document is an object whose ``items`` array holds the items, or an array of
    items; empty or unparsable documents give no rows. The id may be text or a
    number; a present id that is not an integer fails the job.
    """
    docs = category_files.where(is_category_file(F.col("source_file"))).select(
        country_of(F.col("source_file")).alias("country"),
        F.try_parse_json(F.col("body")).alias("doc"),
    )
    items_or_doc = F.coalesce(F.try_variant_get(F.col("doc"), "$.items", "variant"), F.col("doc"))
    items = docs.select(
        "country",
        F.explode(F.try_variant_get(items_or_doc, "$", "array<variant>")).alias("item"),
    )
    id_v = F.try_variant_get(F.col("item"), "$.id", "variant")
    return items.where(id_v.isNotNull() & ~F.is_variant_null(id_v)).select(
        "country",
        F.variant_get(F.col("item"), "$.id", "bigint").alias("categoryid"),
        F.try_variant_get(F.col("item"), "$.snippet.title", "string").alias("category_title"),
    )


def category_map(category_files: DataFrame) -> DataFrame:
    """One canonical title per (country, categoryid): the smallest non-NULL title in
    code-point order, untrimmed; NULL when all titles of the pair are NULL."""
    return category_items(category_files).groupBy("country", "categoryid").agg(F.min("category_title").alias("category_title"))


def category_preview(category_files: DataFrame, country: str = "DE", limit: int = 20) -> DataFrame:
    """One country's category rows (not deduplicated) by id, then title (NULL last)."""
    rows = category_items(category_files).where(F.col("country") == F.lit(country))
    order = [F.col("categoryid").asc_nulls_last(), F.col("category_title").asc_nulls_last()]
    out = top_k(rows, order, limit)
    return out.select(F.col("rk").cast("int"), "country", "categoryid", "category_title")


def repeated_category(category_files: DataFrame) -> DataFrame:
    """The category title on the most rows across countries, if any repeats.

    Titles compare exactly; NULL titles form one group. Ties by title, NULL last.
    """
    counts = category_items(category_files).groupBy("category_title").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    return top_k(counts, [F.col("n_rows").desc(), F.col("category_title").asc_nulls_last()], 1).select("category_title", "n_rows")


def single_country_categories(category_files: DataFrame) -> DataFrame:
    """Category titles whose rows all come from one country."""
    return (
        category_items(category_files)
        .groupBy("category_title")
        .agg(F.count_distinct("country").alias("n_countries"))
        .where(F.col("n_countries") == 1)
        .select("category_title")
    )


# ------------------------------------------------------------------------------ ingest


def trending_lines(trending_rows: DataFrame) -> DataFrame:
    """Stored lines whose path is a trending file, with the country of the file."""
    return trending_rows.where(is_trending_file(F.col("source_file"))).withColumn("country", country_of(F.col("source_file")))


def trending_raw_landing(trending_rows: DataFrame) -> DataFrame:
    """The eleven fields exactly as landed, plus country; nothing is typed or trimmed."""
    return trending_lines(trending_rows).select(*TRENDING_FIELDS, "country")


def trending_ingest(trending_rows: DataFrame, category_files: DataFrame) -> DataFrame:
    """Typed and enriched trending table, one row per landed line.

    ``trending_rows`` must carry ``line_id`` (see
    :func:`contentlake.sources.tables.read_with_line_id`); it becomes the row id
    ``ideas``. Dates are the first ten characters and a malformed date or category id
    fails the job; metrics are lenient (NULL when not a plain number).
    """
    lines = trending_lines(trending_rows)
    typed = lines.select(
        F.col("line_id").alias("ideas"),
        "video_id",
        "title",
        strict_date_prefix(F.col("publishedat"), "publishedat").alias("publishedat"),
        "channelid",
        "channeltitle",
        _strict_long(F.col("categoryid"), "categoryid").alias("categoryid"),
        strict_date_prefix(F.col("trending_date"), "trending_date").alias("trending_date"),
        *[plain_number_to_long(F.col(m)).alias(m) for m in METRICS],
        "country",
    )
    lookup = bounded_broadcast(category_map(category_files), CATEGORY_LOOKUP_MAX_ROWS)
    return typed.join(lookup, ["country", "categoryid"], "left").select(*ENRICHED_COLUMNS)


def _strict_long(c: Column, what: str) -> Column:
    v = c.try_cast("bigint")
    return F.when(c.isNotNull() & v.isNull(), F.raise_error(F.concat(F.lit(f"malformed {what}: "), c))).otherwise(v)


# ------------------------------------------------------------------------------- clean


def fill_category_titles(enriched: DataFrame) -> DataFrame:
    """Blank or NULL titles of rows with an id become the id as decimal text."""
    fill = F.col("categoryid").isNotNull() & blank_or_null(F.col("category_title"))
    return enriched.withColumn("category_title", F.when(fill, F.col("categoryid").cast("string")).otherwise(F.col("category_title")))


def mangled_id(video_id: Column) -> Column:
    """True for ids that read '#NAME?' once quotes are removed, upper-cased and trimmed."""
    return F.trim(F.upper(F.replace(video_id, F.lit('"'), F.lit("")))) == F.lit("#NAME?")


def drop_mangled_ids(enriched: DataFrame) -> DataFrame:
    """Delete spreadsheet-mangled ids; NULL ids stay."""
    return enriched.where(~F.coalesce(mangled_id(F.col("video_id")), F.lit(False)))


# Columns that settle ties between duplicates with equal counts, so that the surviving
# row depends on the data only (the row id comes last, for exact repeats).
TIE_BREAK = ["title", "channeltitle", "channelid", "publishedat", "categoryid", "category_title"]


def best_row_order() -> list[Column]:
    """Which duplicate of a (video, country, day) stays: most views, likes, comments,
    dislikes, NULLs last; remaining ties by the row's text and dates, then row id."""
    counts = [F.col(m).desc_nulls_last() for m in ["view_count", "likes", "comment_count", "dislikes"]]
    return counts + [F.col(c).asc_nulls_last() for c in TIE_BREAK] + [F.col("ideas").asc()]


def prepared_for_dedup(enriched: DataFrame) -> DataFrame:
    """Steps (1) and (2) of the clean: titles filled, mangled ids deleted."""
    return drop_mangled_ids(fill_category_titles(enriched))


def trending_clean(enriched: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fill titles, delete mangled ids, keep the best row per (video, country, day).

    With ``partitions``, rows are hashed by key into exactly that many, as a table with as
    many buckets wants them; the choice of the best row then needs no shuffle of its own.
    """
    prepared = prepared_for_dedup(enriched)
    if partitions:
        prepared = prepared.repartition(partitions, *KEY)
    return first_per_group(prepared, KEY, best_row_order()).select(*ENRICHED_COLUMNS)


def duplicate_losers(enriched: DataFrame) -> DataFrame:
    """Rows the dedup removes: every row of a key but the best one."""
    numbered = number_rows(prepared_for_dedup(enriched), KEY, best_row_order())
    return numbered.where(F.col("rk") > 1).select("ideas", "video_id", "country", "trending_date")


def cleaned_row_count_check(clean: DataFrame, expected: int = 2_597_494) -> DataFrame:
    """Row count of the clean table against ``expected``: count, PASS/FAIL, difference."""
    n = F.count(F.lit(1))
    return clean.agg(
        n.alias("row_count"),
        F.when(n == F.lit(expected), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict"),
        (F.lit(expected).cast("bigint") - n).alias("diff_to_expected"),
    )


# ---------------------------------------------------------------------------- previews


def _preview_order() -> list[Column]:
    return [
        F.col("view_count").desc_nulls_last(),
        F.col("video_id").asc_nulls_last(),
        F.col("likes").desc_nulls_last(),
        F.col("comment_count").desc_nulls_last(),
        F.col("dislikes").desc_nulls_last(),
        F.col("ideas").asc(),
    ]


def _day(day: str | dt.date) -> Column:
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))


def trending_preview(enriched: DataFrame, country: str = "DE", day: str | dt.date = "2020-08-12", limit: int = 10) -> DataFrame:
    """One country's rows on one day, most viewed first; dates as ISO text."""
    rows = enriched.where((F.col("country") == F.lit(country)) & (F.col("trending_date") == _day(day)))
    out = top_k(rows, _preview_order(), limit)
    return out.select(
        F.col("rk").cast("int"), "video_id", "title",
        F.date_format("publishedat", "yyyy-MM-dd").alias("publishedat"),
        "channelid", "channeltitle", "categoryid",
        F.date_format("trending_date", "yyyy-MM-dd").alias("trending_date"),
        *METRICS, "country",
    )


def final_preview(enriched: DataFrame, country: str = "IN", day: str | dt.date = "2020-08-12", limit: int = 50) -> DataFrame:
    """As :func:`trending_preview`, with the row id and the category title."""
    rows = enriched.where((F.col("country") == F.lit(country)) & (F.col("trending_date") == _day(day)))
    out = top_k(rows, _preview_order(), limit)
    return out.select(
        F.col("rk").cast("int"), F.col("ideas").alias("id"), "video_id", "title",
        F.date_format("publishedat", "yyyy-MM-dd").alias("publishedat"),
        "channelid", "channeltitle", "categoryid", "category_title",
        F.date_format("trending_date", "yyyy-MM-dd").alias("trending_date"),
        *METRICS, "country",
    )


# ---------------------------------------------------------------------- data quality


def missing_category_ids(enriched: DataFrame) -> DataFrame:
    """Comma list (text order) of ids whose title is NULL or blank, or 'None'.

    The distinct ids are few (a category vocabulary), so the final ordered
    concatenation runs over a bounded list.
    """
    ids = (
        enriched.where(F.col("categoryid").isNotNull() & blank_or_null(F.col("category_title")))
        .select(F.col("categoryid").cast("string").alias("id"))
        .distinct()
    )
    return ids.agg(F.coalesce(F.expr("listagg(id, ',') WITHIN GROUP (ORDER BY id)"), F.lit("None")).alias("missing_categoryids"))


def titles_without_channel(enriched: DataFrame) -> DataFrame:
    """Distinct titles of rows whose channel title is NULL or blank (spaces only)."""
    return enriched.where(blank_or_null(F.col("channeltitle"))).select("title").distinct()


# ---------------------------------------------------------------------- video reports


def year_range(c: Column, year: int) -> Column:
    """Half-open range test for a calendar year (pushdown-friendly, unlike year())."""
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def top_in_category(clean: DataFrame, day: str | dt.date = "2024-04-01", title_prefix: str = "GAMING", categoryid: int = 20, limit: int = 23) -> DataFrame:
    """Top videos by views per country for one category on one day."""
    match = F.upper(F.col("category_title")).startswith(title_prefix) | (F.col("categoryid") == F.lit(categoryid))
    rows = clean.where((F.col("trending_date") == _day(day)) & F.coalesce(match, F.lit(False)))
    ranked = top_n_per_group(rows, ["country"], [F.col("view_count").desc_nulls_last(), F.col("video_id").asc_nulls_last()], limit)
    return ranked.select("country", F.col("rk").cast("int"), "video_id", "title", "channeltitle", "view_count")


def keyword_video_counts(clean: DataFrame, keyword: str = "BTS") -> DataFrame:
    """Distinct videos per country whose title contains ``keyword`` (any case)."""
    pattern = "%" + keyword.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    return clean.where(F.col("title").ilike(pattern)).groupBy("country").agg(F.count_distinct("video_id").alias("ct"))


def monthly_top_video(clean: DataFrame, year: int = 2024) -> DataFrame:
    """Most-viewed row per country and month of ``year``, likes % truncated."""
    rows = clean.where(year_range(F.col("trending_date"), year)).withColumn("year_month", F.trunc("trending_date", "month"))
    order = [
        F.col("view_count").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("video_id").asc_nulls_last(),
        F.col("trending_date").asc(),
        F.col("ideas").asc(),
    ]
    best = first_per_group(rows, ["country", "year_month"], order)
    return best.select(
        "country", "year_month", "video_id", "title", "channeltitle", "category_title", "view_count",
        truncated_percent(F.col("likes"), F.col("view_count")).alias("likes_ratio"),
    )


def dominant_category(clean: DataFrame, before_year: int = 2022) -> DataFrame:
    """Per country, the category with the most distinct videos before ``before_year``
    and its truncated share of the country's distinct videos (not a sum of categories).

    Each video of a country is gathered once with its few category titles. It counts for
    every one of them, and for the country with the first, so one pass gives both totals.
    """
    rows = clean.where((F.col("trending_date") < F.lit(dt.date(before_year, 1, 1))) & F.col("country").isNotNull())
    videos = rows.groupBy("country", "video_id").agg(F.collect_set(F.struct("category_title")).alias("titles"))
    listed = videos.select("country", "video_id", F.posexplode("titles").alias("place", "title"))
    per_cat = listed.groupBy("country", F.col("title.category_title").alias("category_title")).agg(
        F.count("video_id").alias("total_category_video"),
        F.count(F.when(F.col("place") == 0, F.col("video_id"))).alias("first_listed"),
    )
    totals = per_cat.withColumn("total_country_video", F.sum("first_listed").over(Window.partitionBy("country")))
    best = first_per_group(totals, ["country"], [F.col("total_category_video").desc(), F.col("category_title").asc_nulls_last()])
    return best.select(
        "country", "category_title", "total_category_video", "total_country_video",
        truncated_percent(F.col("total_category_video"), F.col("total_country_video")).alias("percentage"),
    )


def top_channel(clean: DataFrame) -> DataFrame:
    """The non-blank channel title with the most distinct videos; ties by title."""
    per = clean.where(~blank_or_null(F.col("channeltitle"))).groupBy("channeltitle").agg(F.count_distinct("video_id").alias("num_distinct_videos"))
    return top_k(per, [F.col("num_distinct_videos").desc(), F.col("channeltitle").asc()], 1).select("channeltitle", "num_distinct_videos")


# ------------------------------------------------------------------------ daily ranks


def with_report_title(clean: DataFrame, category_files: DataFrame) -> DataFrame:
    """Add ``cat_title``: the row's category title, or else the category lookup's."""
    lookup = category_map(category_files).withColumnRenamed("category_title", "map_title")
    rows = clean.join(bounded_broadcast(lookup, CATEGORY_LOOKUP_MAX_ROWS), ["country", "categoryid"], "left")
    return rows.withColumn("cat_title", F.coalesce("category_title", "map_title")).drop("map_title")


def is_reported(excluded_titles: tuple[str, ...] = ("MUSIC", "ENTERTAINMENT"), excluded_ids: tuple[int, ...] = (10, 24)) -> Column:
    """Rows with a ``cat_title`` outside the excluded categories (by upper-cased title or
    by id). A NULL category id makes the test unknown, which is no."""
    excluded = F.upper("cat_title").isin(list(excluded_titles)) | F.col("categoryid").isin(list(excluded_ids))
    return F.coalesce(F.col("cat_title").isNotNull() & ~excluded, F.lit(False))


def daily_rank(
    clean: DataFrame,
    category_files: DataFrame,
    year: int = 2024,
    excluded_titles: tuple[str, ...] = ("MUSIC", "ENTERTAINMENT"),
    excluded_ids: tuple[int, ...] = (10, 24),
    spread: bool = False,
) -> DataFrame:
    """Rank one year's rows per country and day by views, video id.

    Titles missing from the row are back-filled from the category lookup; untitled
    rows and excluded categories (by upper-cased title or by id) are dropped first. A
    NULL category id makes the exclusion test unknown, which drops the row.

    With ``spread`` every rank is computed by :func:`number_rows_spread`, which splits a
    hot country-day over many tasks; use it to materialise the full ranking. Without it
    the ranking is a plain window, which Spark turns into a partial top-n when only the
    first ranks are kept (winners, top ten).
    """
    rows = with_report_title(clean.where(year_range(F.col("trending_date"), year)), category_files)
    kept = rows.where(is_reported(excluded_titles, excluded_ids)).select(
        "country",
        F.col("trending_date").alias("day_dt"),
        F.col("publishedat").alias("pub_dt"),
        "video_id", "title", "channeltitle", "categoryid", "cat_title", "view_count", "likes", "comment_count",
    )
    order = [F.col("view_count").desc_nulls_last(), F.col("video_id").asc_nulls_last()]
    group = ["country", "day_dt"]
    ranked = number_rows_spread(kept, group, order, _view_slice()) if spread else number_rows(kept, group, order)
    return ranked.withColumn("rk", F.col("rk").cast("int")).select(*RANKED_COLUMNS)


def _view_slice() -> Column:
    """Slices of falling view counts, sixteen for each doubling; NULL counts come last."""
    doublings = F.log2(F.greatest(F.col("view_count"), F.lit(0)) + F.lit(1))
    return F.when(F.col("view_count").isNull(), F.lit(1)).otherwise(-F.floor(doublings * F.lit(16)).cast("int"))


def daily_winners(ranked: DataFrame) -> DataFrame:
    """The rank-1 row per country and day."""
    return ranked.where(F.col("rk") == 1)


def top_ten(ranked: DataFrame, n: int = 10) -> DataFrame:
    return ranked.where(F.col("rk") <= n)


def is_howto(title_col: str = "cat_title") -> Column:
    """How-to category: title starting 'HOWTO' (any case) or id 26; unknown is no."""
    return F.coalesce(F.upper(F.col(title_col)).startswith("HOWTO") | (F.col("categoryid") == 26), F.lit(False))


def is_gaming(title_col: str = "cat_title") -> Column:
    """Gaming category: title starting 'GAMING' (any case) or id 20; unknown is no."""
    return F.coalesce(F.upper(F.col(title_col)).startswith("GAMING") | (F.col("categoryid") == 20), F.lit(False))


def _grp() -> Column:
    return F.when(is_howto(), F.lit("HOWTO_STYLE")).when(is_gaming(), F.lit("GAMING")).otherwise(F.lit("OTHER"))


def global_pick(winners: DataFrame, year: int = 2024) -> DataFrame:
    """The category title winning the most country-days; ties by title."""
    per = winners.groupBy("cat_title").agg(F.count(F.lit(1)).alias("days_won"))
    best = top_k(per, [F.col("days_won").desc(), F.col("cat_title").asc_nulls_last()], 1)
    return best.select(F.lit(f"GLOBAL_RECOMMENDATION ({year})").alias("section"), F.col("cat_title").alias("category"), "days_won")


def pick_portability(winners: DataFrame, year: int = 2024) -> DataFrame:
    """Per country, the rounded share of its days won by the global pick's category.

    The pick is a one-row scalar subquery (NULL when there are no winners), so no row
    of ``winners`` is lost when the pick is empty.
    """
    pick = global_pick(winners, year).select("category").scalar()
    return winners.groupBy("country").agg(
        rounded_percent(F.count_if(F.col("cat_title") == pick), F.count(F.lit(1))).alias("pct_days_global_pick_wins")
    ).select(F.lit(f"PORTABILITY (share of {year} days won by global pick)").alias("section"), "country", "pct_days_global_pick_wins")


def country_best(winners: DataFrame, year: int = 2024) -> DataFrame:
    """Each country's most-winning category and its days won; ties by title text."""
    per = winners.groupBy("country", "cat_title").agg(F.count(F.lit(1)).alias("days_won"))
    best = first_per_group(per, ["country"], [F.col("days_won").desc(), F.col("cat_title").asc_nulls_last()])
    return best.select(F.lit(f"COUNTRY_BEST ({year})").alias("section"), "country", F.col("cat_title").alias("best_category"), "days_won")


def category_wins(winners: DataFrame) -> DataFrame:
    """Country-days won per (category title, id)."""
    return winners.groupBy("cat_title", "categoryid").agg(F.count(F.lit(1)).alias("days_as_top_global"))


def head_to_head(winners: DataFrame) -> DataFrame:
    """Per country, how-to wins, gaming wins and their difference."""
    return winners.groupBy("country").agg(
        F.count_if(is_howto()).alias("howto_wins"), F.count_if(is_gaming()).alias("gaming_wins")
    ).withColumn("diff_howto_minus_gaming", F.col("howto_wins") - F.col("gaming_wins"))


def category_win_share(winners: DataFrame) -> DataFrame:
    """Per country, rounded percentage of days won by how-to categories."""
    return winners.groupBy("country").agg(rounded_percent(F.count_if(is_howto()), F.count(F.lit(1))).alias("pct_days_howto_wins"))


def top10_presence(ranked: DataFrame) -> DataFrame:
    """Per country, rounded share of ranked days with a how-to video in the top ten."""
    days = top_ten(ranked).groupBy("country", "day_dt").agg(F.max(is_howto().cast("int")).alias("has_howto"))
    return days.groupBy("country").agg(
        rounded_percent(F.count_if(F.col("has_howto") == 1), F.count(F.lit(1))).alias("pct_days_with_howto_in_top10")
    )


def engagement(ranked: DataFrame) -> DataFrame:
    """Mean and median per-row likes % and comments per 1,000 views of top-ten rows,
    for how-to and gaming (how-to wins a double match).

    Medians are exact; they buffer only top-ten rows of two groups, whose size is
    bounded by 10 x countries x days, not by the input volume.
    """
    rows = top_ten(ranked).withColumn("grp", _grp()).where(F.col("grp") != "OTHER")
    views = F.nullif(F.col("view_count").cast("double"), F.lit(0.0))
    rows = rows.select(
        "grp",
        (F.col("likes").cast("double") / views * 100.0).alias("likes_pct"),
        (F.col("comment_count").cast("double") * 1000.0 / views).alias("comments_per_1000"),
    )
    return rows.groupBy("grp").agg(
        F.round(F.avg("likes_pct"), 2).alias("avg_likes_pct"),
        F.round(F.median("likes_pct"), 2).alias("med_likes_pct"),
        F.round(F.avg("comments_per_1000"), 2).alias("avg_comments_per_1000"),
        F.round(F.median("comments_per_1000"), 2).alias("med_comments_per_1000"),
    )


def monthly_win_share(winners: DataFrame) -> DataFrame:
    """Per month: country-days, how-to wins and the rounded how-to share."""
    return (
        winners.withColumn("year_month", F.trunc("day_dt", "month"))
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("total_days"), F.count_if(is_howto()).alias("howto_days"))
        .withColumn("howto_share_pct", rounded_percent(F.col("howto_days"), F.col("total_days")))
    )


def days_to_trend(winners: DataFrame) -> DataFrame:
    """Median days from publication to a winning day, for how-to and gaming winners."""
    rows = winners.where(F.col("pub_dt").isNotNull()).withColumn("grp", _grp()).where(F.col("grp") != "OTHER")
    return rows.groupBy("grp").agg(F.median(F.datediff("day_dt", "pub_dt").cast("double")).alias("med_days_to_trend"))


def winning_channels(winners: DataFrame) -> DataFrame:
    """Per country, distinct channel titles among how-to winners (0 when none)."""
    return winners.groupBy("country").agg(
        F.count_distinct(F.when(is_howto(), F.col("channeltitle"))).alias("distinct_howto_channels_with_wins")
    )


def title_signals(ranked: DataFrame) -> DataFrame:
    """Per country, top-ten rows whose titles mention fashion keywords (any case)."""
    t = F.col("title")
    return top_ten(ranked).groupBy("country").agg(
        F.count_if(t.ilike("%haul%")).alias("haul_mentions"),
        F.count_if(t.ilike("%outfit%")).alias("outfit_mentions"),
        F.count_if(t.ilike("%lookbook%")).alias("lookbook_mentions"),
        F.count_if(t.ilike("%sneaker%") | t.ilike("%shoes%")).alias("shoe_mentions"),
    )


# ------------------------------------------------------------------ approximate reports

EXACT_BELOW = 100


def distinct_videos_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct videos per (country, month), exact for small counts.

    The dedup step keeps a row for every (video, country, day) key, so rows before it
    (after titles are filled and mangled ids deleted) give the same answer without its
    sort; callers may pass either.

    A HyperLogLog++ sketch (bounded memory, partial on the map side) estimates every
    pair; pairs whose estimate is small are recounted exactly over their own rows,
    which are few by construction. The set of pairs is exact.
    """
    rows = clean.withColumn("year_month", F.trunc("trending_date", "month"))
    approx = rows.groupBy("country", "year_month").agg(F.approx_count_distinct("video_id", rsd).alias("approx_videos"))
    # An estimate below twice the threshold covers every true count below it. The
    # pair list is small; AQE turns the semi join into a broadcast from its runtime size.
    small = approx.where(F.col("approx_videos") < 2 * EXACT_BELOW).select("country", "year_month")
    exact = (
        rows.join(small, ["country", "year_month"], "left_semi")
        .groupBy("country", "year_month")
        .agg(F.count_distinct("video_id").alias("exact_videos"))
    )
    return approx.join(exact, ["country", "year_month"], "left").select(
        "country", "year_month", F.coalesce("exact_videos", "approx_videos").cast("bigint").alias("approx_videos")
    )


def views_percentiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of view counts per country.

    ``percentile_approx`` keeps a bounded quantile summary per country (rank error at
    most n / accuracy) and always returns a value present in the data.
    """
    pct = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.where(F.col("view_count").isNotNull())
        .groupBy("country")
        .agg(pct.alias("p"))
        .select("country", F.col("p")[0].alias("p50_views"), F.col("p")[1].alias("p90_views"), F.col("p")[2].alias("p99_views"))
    )
