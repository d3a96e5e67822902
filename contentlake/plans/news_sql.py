"""Reference SQL (DuckDB dialect) for the news queries that SQL can state.

Over the stored tables ``feed_responses`` and ``article_exports``. Page metadata comes
from HTML parsing, which SQL cannot state, so the page and enrichment queries have
no SQL here.
"""

from __future__ import annotations

FEED_STEPS = """
WITH
feed_docs AS (
  SELECT response_id, requested_at, category, country, language,
         CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON), '$.articles') = 'ARRAY'
              THEN json_extract(CAST(body AS JSON), '$.articles') END AS arr
  FROM feed_responses
),
feed_elems AS (
  SELECT response_id, requested_at, category, country, language,
         unnest(json_extract(arr, '$[*]')) AS a, generate_subscripts(json_extract(arr, '$[*]'), 1) - 1 AS ordinal
  FROM feed_docs WHERE arr IS NOT NULL
),
articles AS (
  SELECT response_id, CAST(ordinal AS INTEGER) AS ordinal, requested_at, category, country, language,
    CASE WHEN json_type(a, '$.title') IS NULL THEN 'No Title' WHEN json_type(a, '$.title') = 'NULL' THEN NULL
         ELSE json_extract_string(a, '$.title') END AS title,
    CASE WHEN json_type(a, '$.url') IS NULL THEN '' WHEN json_type(a, '$.url') = 'NULL' THEN NULL
         ELSE json_extract_string(a, '$.url') END AS url,
    CASE WHEN json_type(a, '$.source') IS NULL OR json_type(a, '$.source') = 'NULL' OR json_type(a, '$.source.name') IS NULL
              THEN 'Unknown'
         WHEN json_type(a, '$.source.name') = 'NULL' THEN NULL
         ELSE json_extract_string(a, '$.source.name') END AS source,
    CASE WHEN json_type(a, '$.description') IS NULL THEN 'No description available'
         WHEN json_type(a, '$.description') = 'NULL' THEN NULL
         ELSE json_extract_string(a, '$.description') END AS description
  FROM feed_elems
)
"""

FEED_ARTICLES_SQL = FEED_STEPS + "SELECT * FROM articles"

HEADLINE_HISTORY_SQL = FEED_STEPS + """,
named AS (
  SELECT *, coalesce(lag(title) OVER seen <> title, TRUE) AS changed
  FROM articles WHERE url <> '' AND title NOT IN ('', 'No Title')
  WINDOW seen AS (PARTITION BY url ORDER BY requested_at, response_id, ordinal)
),
numbered AS (
  SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY requested_at, response_id, ordinal) AS INTEGER) AS version_no
  FROM named
)
SELECT url, version_no, title, min(requested_at) AS valid_from,
       lead(min(requested_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to, count(*) AS n_seen
FROM numbered GROUP BY url, version_no, title"""

SELECT_ARTICLES_SQL = FEED_STEPS + """
SELECT * FROM articles WHERE language = 'en' AND category = 'general' AND country = 'us'"""

_NA = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', "
    "'#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_NA}) THEN 'Unknown' ELSE {c} END AS {c}"


_ISO = r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?"
_MDY = r"(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4})"

CLEAN_STEPS = f"""
WITH
filled AS (
  SELECT export_file, line_no, {_fill('title')}, {_fill('url')}, {_fill('source')}, {_fill('author')},
         {_fill('published_date')}, {_fill('description')}, {_fill('content')}
  FROM article_exports
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY export_file, line_no) AS rn FROM filled) WHERE rn = 1
),
iso AS (
  SELECT *, regexp_full_match(published_date, '{_ISO}') AS is_iso,
         regexp_extract(published_date, '^{_ISO}$', 1) AS d, regexp_extract(published_date, '^{_ISO}$', 2) AS hm,
         regexp_extract(published_date, '^{_ISO}$', 3) AS sec, regexp_extract(published_date, '^{_ISO}$', 4) AS z
  FROM firsts
),
clean AS (
  SELECT export_file, line_no, title, url, source, author,
    CASE
      WHEN is_iso THEN TRY_CAST(
        d || 'T' || CASE WHEN hm = '' THEN '00:00:00' ELSE hm || CASE WHEN sec = '' THEN ':00' ELSE sec END END ||
        CASE WHEN z = '' OR z = 'Z' THEN '+00:00' WHEN length(z) = 3 THEN z || ':00'
             WHEN length(z) = 5 THEN z[1:3] || ':' || z[4:5] ELSE z END AS TIMESTAMPTZ)
      WHEN regexp_full_match(published_date, '{_MDY}') THEN CAST(try_strptime(published_date || ' +00:00', '%B %d, %Y %z') AS TIMESTAMPTZ)
    END AS published_date,
    description, content
  FROM iso
)
"""

CLEAN_ARTICLES_SQL = CLEAN_STEPS + "SELECT * FROM clean"

TOP_SOURCES_SQL = CLEAN_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, source ASC NULLS LAST) AS INTEGER) AS rk, source, count(*) AS n_articles
FROM clean GROUP BY source QUALIFY rk <= 10"""

SOURCE_SHARE_SQL = CLEAN_STEPS + """
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, source ASC NULLS LAST) AS INTEGER) AS rk, source, count(*) AS n_articles
  FROM clean GROUP BY source QUALIFY rk <= 5)
SELECT rk, source, n_articles,
       CAST((2000 * CAST(n_articles AS HUGEINT) + (SELECT sum(n_articles) FROM top)) // (2 * (SELECT sum(n_articles) FROM top)) AS DOUBLE) / 10 AS pct
FROM top"""

ARTICLES_PER_DAY_SQL = CLEAN_STEPS + """
SELECT CAST(timezone('UTC', published_date) AS DATE) AS day, count(*) AS n_articles
FROM clean WHERE published_date IS NOT NULL GROUP BY 1"""

LONGEST_TITLES_SQL = CLEAN_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY length(title) DESC NULLS LAST, title, export_file, line_no) AS INTEGER) AS rk,
       title, CAST(length(title) AS INTEGER) AS length, url
FROM clean QUALIFY rk <= 10"""

WEEKDAY_SOURCE_MATRIX_SQL = CLEAN_STEPS + """
, dated AS (SELECT dayname(CAST(timezone('UTC', published_date) AS DATE)) AS day_of_week, source FROM clean
            WHERE published_date IS NOT NULL),
days AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_of_week),
grid AS (SELECT d.day_of_week, s.source FROM days d, (SELECT DISTINCT source FROM dated) s),
counts AS (SELECT day_of_week, source, count(*) AS n FROM dated GROUP BY ALL),
totals AS (SELECT day_of_week, count(*) AS day_n FROM dated GROUP BY ALL)
SELECT g.day_of_week, g.source,
       CASE WHEN t.day_n IS NULL THEN NULL ELSE coalesce(c.n, 0) END AS n_articles
FROM grid g LEFT JOIN counts c ON c.day_of_week = g.day_of_week AND c.source IS NOT DISTINCT FROM g.source
LEFT JOIN totals t ON t.day_of_week = g.day_of_week"""


PAGES_TO_FETCH_SQL = FEED_STEPS + """
, wanted AS (
  SELECT url, count(*) AS n_articles, min(requested_at) AS first_seen_at
  FROM articles WHERE url IS NOT NULL AND url <> '' GROUP BY url
),
latest AS (
  SELECT url, fetched_at, status, error FROM page_fetches
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT w.url, w.n_articles, w.first_seen_at, (SELECT count(*) FROM page_fetches f WHERE f.url = w.url) AS n_fetches,
       l.fetched_at AS last_fetched_at, l.status AS last_status, l.error AS last_error
FROM wanted w LEFT JOIN latest l ON l.url = w.url
WHERE NOT EXISTS (SELECT 1 FROM page_fetches f WHERE f.url = w.url AND f.status = 200)"""
