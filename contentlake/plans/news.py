"""News workload: landed feed responses and fetched pages to cleaned article reports.

Flow: ``feed_responses`` -> :func:`feed_articles` (one row per article, position kept)
-> :func:`select_articles`; ``page_fetches`` -> :func:`page_metadata` (lead text,
author, date with fetch fallbacks); both -> :func:`enrich_articles` (exported as CSV);
``article_exports`` -> :func:`clean_articles` -> source, day and weekday reports.

Scale notes
-----------
* Feed bodies are parsed as VARIANT in the JVM; absent and null keys stay distinct.
* Only the latest fetch per URL is parsed, once, in a pandas UDF; the latest fetch is
  an argmax per URL whose partial WindowGroupLimit keeps a hot URL cheap.
* Articles join pages on URL; a URL repeated across many responses is a skewed key,
  which adaptive execution splits (skew join) since the page side has one row per URL.
* First-row-per-URL deduplication is a partial top-1 per group, so the URL-less rows
  (all one 'Unknown' key) never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlake.functions.dates import parse_instant_utc
from contentlake.functions.strings import fill_na_tokens
from contentlake.llm.storage import use_small_batches
from contentlake.operators.html import page_metadata_columns
from contentlake.operators.ranking import first_per_group, top_k
from contentlake.operators.stats import share_within

FEED_ARTICLE_COLUMNS = [
    "response_id", "ordinal", "requested_at", "category", "country", "language",
    "title", "url", "source", "description",
]
ARTICLE_TEXT_COLUMNS = ["title", "url", "source", "author", "published_date", "description", "content"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


# ------------------------------------------------------------------------------- feeds


def _key_or_default(obj: Column, path: str, default: str) -> Column:
    """String at ``path``: ``default`` when the key is absent, NULL when it is JSON null."""
    v = F.try_variant_get(obj, path, "variant")
    return F.when(v.isNull(), F.lit(default)).when(F.is_variant_null(v), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(obj, path, "string")
    )


def feed_articles(feed_responses: DataFrame) -> DataFrame:
    """One row per element of each response's ``articles`` array, in array order.

    Bodies that are not JSON or have no (or an empty) articles array give no rows.
    Defaults apply to absent keys only: title 'No Title', url '', description
    'No description available', source 'Unknown' (also for a null or absent source).
    """
    parsed = feed_responses.select(
        "response_id", "requested_at", "category", "country", "language",
        F.try_variant_get(F.try_parse_json(F.col("body")), "$.articles", "array<variant>").alias("articles"),
    )
    exploded = parsed.select(
        "response_id", "requested_at", "category", "country", "language",
        F.posexplode("articles").alias("ordinal", "a"),
    )
    a = F.col("a")
    src = F.try_variant_get(a, "$.source", "variant")
    name = F.try_variant_get(a, "$.source.name", "variant")
    source = (
        F.when(src.isNull() | F.is_variant_null(src) | name.isNull(), F.lit("Unknown"))
        .when(F.is_variant_null(name), F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(a, "$.source.name", "string"))
    )
    return exploded.select(
        "response_id",
        F.col("ordinal").cast("int"),
        "requested_at", "category", "country", "language",
        _key_or_default(a, "$.title", "No Title").alias("title"),
        _key_or_default(a, "$.url", "").alias("url"),
        source.alias("source"),
        _key_or_default(a, "$.description", "No description available").alias("description"),
    )


def headline_history(articles: DataFrame) -> DataFrame:
    """Versions of every article's headline, in the order in which the feeds showed them.

    A version is a longest series of successive rows of a URL with one title; a title that
    returns is a new version. It holds from its first row's request until the next version's.
    Rows without a URL or a real title are left out.
    """
    named = F.col("title").isNotNull() & ~F.col("title").isin("", "No Title")
    rows = articles.where(F.col("url").isNotNull() & (F.col("url") != "") & named)
    seen = Window.partitionBy("url").orderBy("requested_at", "response_id", "ordinal")
    changed = F.coalesce(F.lag("title").over(seen) != F.col("title"), F.lit(True)).cast("int")
    marked = rows.select("url", "title", "requested_at", "response_id", "ordinal", changed.alias("changed"))
    numbered = marked.withColumn("version_no", F.sum("changed").over(seen).cast("int"))
    versions = numbered.groupBy("url", "version_no", "title").agg(F.min("requested_at").alias("valid_from"), F.count(F.lit(1)).alias("n_seen"))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version_no"))
    return versions.select("url", "version_no", "title", "valid_from", following.alias("valid_to"), "n_seen")


def select_articles(articles: DataFrame, category: str = "general", country: str = "us", query: str = "") -> DataFrame:
    """English articles matching a search text (title or description, any case), or
    else the articles of one feed category and country."""
    en = articles.where(F.col("language") == "en")
    q = (query or "").strip()
    if q:
        needle = F.lower(F.lit(q))
        hit = F.coalesce(F.lower("title").contains(needle), F.lit(False)) | F.coalesce(F.lower("description").contains(needle), F.lit(False))
        return en.where(hit).select(*FEED_ARTICLE_COLUMNS)
    return en.where((F.col("category") == category) & (F.col("country") == country)).select(*FEED_ARTICLE_COLUMNS)


# ------------------------------------------------------------------------------- pages


def page_metadata(page_fetches: DataFrame) -> DataFrame:
    """Lead text, author and publication text of every fetch, with fetch fallbacks.

    Pages reach the parser in small batches, so its memory does not grow with their number.
    """
    use_small_batches(page_fetches.sparkSession)
    meta = page_metadata_columns(F.col("status"), F.col("error"), F.col("html"))
    return page_fetches.select("fetch_id", "url", "fetched_at", "status", meta.alias("m")).select(
        "fetch_id", "url", "fetched_at", "status", "m.content", "m.author", "m.published_date"
    )


def page_latest_fetch(page_fetches: DataFrame) -> DataFrame:
    """One row per URL: its latest fetch's metadata and its number of fetches.

    The fetch count is a partial aggregate; the latest fetch is a partial top-1; only
    the latest page of each URL is parsed.
    """
    counts = page_fetches.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"))
    latest = first_per_group(page_fetches, ["url"], [F.col("fetched_at").desc(), F.col("fetch_id").desc()])
    return (
        page_metadata(latest)
        .join(counts, "url")
        .select("url", "fetch_id", "fetched_at", "status", "content", "author", "published_date", "n_fetches")
    )


def pages_to_fetch(articles: DataFrame, page_fetches: DataFrame) -> DataFrame:
    """Article URLs without any successful fetch (status 200), for the next fetch run.

    Each row tells how often the feeds carry the URL and since when, how often it was
    tried, and how its latest try (by time, then fetch id) ended. Both sides are reduced
    to one row per URL before they meet, so a URL in very many responses does no harm.
    """
    wanted = articles.where(F.col("url") != "").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_articles"), F.min("requested_at").alias("first_seen_at")
    )
    tried = page_fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(F.struct("fetched_at", "fetch_id", "status", "error")).alias("last"),
        F.coalesce(F.bool_or(F.col("status") == 200), F.lit(False)).alias("fetched"),
    )
    return wanted.join(tried, "url", "left").where(~F.coalesce("fetched", F.lit(False))).select(
        "url", "n_articles", "first_seen_at",
        F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.status").cast("int").alias("last_status"),
        F.col("last.error").alias("last_error"),
    )


# ----------------------------------------------------------------------------- enrich


def enrich_articles(articles: DataFrame, page_fetches: DataFrame) -> DataFrame:
    """Feed articles with author, date and content from their URL's latest page.

    Title, URL, source and description come only from the feed; author, date and
    content only from the page. Articles without a fetched page (NULL or '' URLs
    included) get 'Error fetching: not fetched' and 'Unknown'.
    """
    latest = first_per_group(page_fetches, ["url"], [F.col("fetched_at").desc(), F.col("fetch_id").desc()])
    pages = page_metadata(latest).select(
        "url",
        F.col("content").alias("p_content"),
        F.col("author").alias("p_author"),
        F.col("published_date").alias("p_date"),
        F.lit(True).alias("fetched"),
    )
    joined = articles.join(pages, (articles["url"] == pages["url"]) & (articles["url"] != F.lit("")), "left").drop(pages["url"])
    missing = F.col("fetched").isNull()
    return joined.select(
        "response_id", "ordinal", "requested_at", "title", "url", "source",
        F.when(missing, F.lit("Unknown")).otherwise(F.col("p_author")).alias("author"),
        F.when(missing, F.lit("Unknown")).otherwise(F.col("p_date")).alias("published_date"),
        "description",
        F.when(missing, F.lit("Error fetching: not fetched")).otherwise(F.col("p_content")).alias("content"),
    )


def article_summaries(enriched: DataFrame) -> DataFrame:
    """'<title> by <author> on <published_date>', a NULL part written as 'None'."""
    parts = [F.coalesce(F.col(c), F.lit("None")) for c in ("title", "author", "published_date")]
    return enriched.select(
        "response_id", "ordinal",
        F.concat(parts[0], F.lit(" by "), parts[1], F.lit(" on "), parts[2]).alias("summary"),
    )


# ------------------------------------------------------------------------------ clean


def clean_articles(exports: DataFrame, file_order: tuple[str, ...] = ("export_file", "line_no")) -> DataFrame:
    """Fill missing values, keep the first row per URL in file order, parse dates.

    ``file_order`` names the columns that give the order of the rows. Every NA spelling becomes 'Unknown', so
    all URL-less rows collapse into one. published_date becomes a UTC timestamp (NULL
    when it is not ISO 8601 or 'Month D, YYYY').
    """
    filled = exports.select(*file_order, *[fill_na_tokens(F.col(c)).alias(c) for c in ARTICLE_TEXT_COLUMNS])
    first = first_per_group(filled, ["url"], [F.col(c).asc() for c in file_order])
    return first.select(
        *file_order, "title", "url", "source", "author",
        parse_instant_utc(F.col("published_date")).alias("published_date"),
        "description", "content",
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def top_sources(clean: DataFrame, n: int = 10) -> DataFrame:
    """Article counts of the ``n`` most frequent sources, ties by source."""
    counts = clean.groupBy("source").agg(F.count(F.lit(1)).alias("n_articles"))
    return top_k(counts, [F.col("n_articles").desc(), F.col("source").asc_nulls_last()], n).select(
        F.col("rk").cast("int"), "source", "n_articles"
    )


def source_share(clean: DataFrame, n: int = 5) -> DataFrame:
    """Each top-``n`` source's percentage within the top ``n`` (one decimal)."""
    return share_within(top_sources(clean, n), "n_articles", places=1).select("rk", "source", "n_articles", "pct")


def articles_per_day(clean: DataFrame) -> DataFrame:
    """Articles per UTC publication date; dates without articles are absent."""
    return (
        clean.where(F.col("published_date").isNotNull())
        .groupBy(utc_date(F.col("published_date")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def longest_titles(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest titles in code points, ties by title then file order."""
    rows = clean.select("title", "url", "export_file", "line_no", F.length("title").alias("length"))
    out = top_k(rows, [F.col("length").desc_nulls_last(), F.col("title").asc(), F.col("export_file").asc(), F.col("line_no").asc()], n)
    return out.select(F.col("rk").cast("int"), "title", F.col("length").cast("int"), "url")


def weekday_source_matrix(clean: DataFrame) -> DataFrame:
    """Long-form weekday x source counts of dated articles, Monday to Sunday.

    Every weekday is paired with every source that has dated articles (0 when none);
    a weekday without any dated article has NULL counts.
    """
    dated = clean.where(F.col("published_date").isNotNull()).select(
        F.date_format(utc_date(F.col("published_date")), "EEEE").alias("day_of_week"), "source"
    )
    # One aggregate over the articles; totals and the source list come from its small
    # (weekdays x sources) result.
    counts = dated.groupBy("day_of_week", "source").agg(F.count(F.lit(1)).alias("n"))
    day_totals = counts.groupBy("day_of_week").agg(F.sum("n").alias("day_n"))
    grid = counts.select("source").distinct().select(F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("day_of_week"), "source")
    return (
        grid.join(counts, ["day_of_week", "source"], "left")
        .join(day_totals, "day_of_week", "left")
        .select(
            "day_of_week", "source",
            F.when(F.col("day_n").isNull(), F.lit(None).cast("bigint")).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("n_articles"),
        )
    )
