"""Reference SQL (DuckDB dialect) for the trending queries.

Each constant states what one query returns, written independently of the Spark plan,
over the stored tables ``trending_rows`` and ``category_files``. The tests run them in
DuckDB and compare with the Spark results.
"""

from __future__ import annotations


def _plain_number(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(TRY_CAST({col} AS DECIMAL(38,0)) AS BIGINT) END"
    )


_BASE = "regexp_extract(source_file, '([^/]*)$', 1)"

# Typed, enriched, cleaned and ranked steps as common table expressions.
TRENDING_STEPS = f"""
WITH
landed_category AS (
  SELECT regexp_extract({_BASE}, '^([^_]*)', 1) AS country, body
  FROM category_files
  WHERE regexp_matches({_BASE}, '^([^_/]+)_category_id\\.json$')
),
category_docs AS (
  SELECT country, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM landed_category
),
category_arrays AS (
  SELECT country,
         CASE WHEN json_type(doc) = 'ARRAY' THEN doc
              WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items') END AS arr
  FROM category_docs
),
category_elems AS (
  SELECT country, unnest(json_extract(arr, '$[*]')) AS item FROM category_arrays WHERE arr IS NOT NULL
),
category_items AS (
  SELECT country,
         CAST(json_extract_string(item, '$.id') AS BIGINT) AS categoryid,
         json_extract_string(item, '$.snippet.title') AS category_title
  FROM category_elems
  WHERE json_type(item, '$.id') IS NOT NULL AND json_type(item, '$.id') <> 'NULL'
),
category_map AS (
  SELECT country, categoryid, min(category_title) AS category_title FROM category_items GROUP BY country, categoryid
),
trending_lines AS (
  SELECT *, regexp_extract({_BASE}, '^([^_]*)', 1) AS country
  FROM trending_rows
  WHERE regexp_matches({_BASE}, '^([^_/]+)_video_trending_data.*\\.csv$')
),
enriched AS (
  SELECT t.video_id, t.title, CAST(left(t.publishedat, 10) AS DATE) AS publishedat, t.channelid, t.channeltitle,
         CAST(t.categoryid AS BIGINT) AS categoryid, m.category_title,
         CAST(left(t.trending_date, 10) AS DATE) AS trending_date,
         {_plain_number('t.view_count')} AS view_count,
         {_plain_number('t.likes')} AS likes,
         {_plain_number('t.dislikes')} AS dislikes,
         {_plain_number('t.comment_count')} AS comment_count,
         t.country
  FROM trending_lines t
  LEFT JOIN category_map m ON m.country = t.country AND m.categoryid = CAST(t.categoryid AS BIGINT)
),
filled AS (
  SELECT * REPLACE (
    CASE WHEN categoryid IS NOT NULL AND (category_title IS NULL OR trim(category_title) = '')
         THEN CAST(categoryid AS VARCHAR) ELSE category_title END AS category_title)
  FROM enriched
),
prepared AS (
  SELECT * FROM filled WHERE NOT coalesce(trim(upper(replace(video_id, '"', ''))) = '#NAME?', false)
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, country, trending_date
      ORDER BY view_count DESC NULLS LAST, likes DESC NULLS LAST, comment_count DESC NULLS LAST, dislikes DESC NULLS LAST,
               title ASC NULLS LAST, channeltitle ASC NULLS LAST, channelid ASC NULLS LAST, publishedat ASC NULLS LAST,
               categoryid ASC NULLS LAST, category_title ASC NULLS LAST) AS rn
    FROM prepared)
  WHERE rn = 1
),
ranked AS (
  SELECT country, trending_date AS day_dt, publishedat AS pub_dt, video_id, title, channeltitle, categoryid, cat_title,
         view_count, likes, comment_count,
         CAST(row_number() OVER (PARTITION BY country, trending_date
                                 ORDER BY view_count DESC NULLS LAST, video_id ASC NULLS LAST) AS INTEGER) AS rk
  FROM (SELECT c.*, coalesce(c.category_title, m.category_title) AS cat_title
        FROM clean c LEFT JOIN category_map m ON m.country = c.country AND m.categoryid = c.categoryid) x
  WHERE cat_title IS NOT NULL
    AND trending_date >= DATE '2024-01-01' AND trending_date < DATE '2025-01-01'
    AND NOT (upper(cat_title) IN ('MUSIC', 'ENTERTAINMENT') OR categoryid IN (10, 24))
),
winners AS (SELECT * FROM ranked WHERE rk = 1),
top_ten AS (SELECT * FROM ranked WHERE rk <= 10),
labelled_winners AS (
  SELECT *,
    coalesce(upper(cat_title) LIKE 'HOWTO%' OR categoryid = 26, false) AS howto,
    coalesce(upper(cat_title) LIKE 'GAMING%' OR categoryid = 20, false) AS gaming
  FROM winners
),
labelled_top_ten AS (
  SELECT *,
    coalesce(upper(cat_title) LIKE 'HOWTO%' OR categoryid = 26, false) AS howto,
    coalesce(upper(cat_title) LIKE 'GAMING%' OR categoryid = 20, false) AS gaming
  FROM top_ten
)
"""


def _round_pct(num: str, den: str) -> str:
    """Exact half-away-from-zero percentage with two decimals for counts."""
    return f"CAST((20000 * CAST({num} AS HUGEINT) + {den}) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / 100"


def _trunc_pct(num: str, den: str) -> str:
    """Exact truncated percentage with two decimals."""
    return (
        f"CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
        f"ELSE CAST((CAST({num} AS HUGEINT) * 10000) // {den} AS DOUBLE) / 100 END"
    )


LIST_LANDED_FILES_SQL = f"""
WITH paths AS (
  SELECT source_file AS path, count(*) AS n FROM trending_rows GROUP BY 1
  UNION ALL
  SELECT source_file AS path, count(*) AS n FROM category_files GROUP BY 1
),
p AS (SELECT path, CAST(sum(n) AS BIGINT) AS n_rows, regexp_extract(path, '([^/]*)$', 1) AS base FROM paths GROUP BY path)
SELECT path,
  CASE WHEN regexp_matches(base, '^([^_/]+)_video_trending_data.*\\.csv$') THEN 'trending'
       WHEN regexp_matches(base, '^([^_/]+)_category_id\\.json$') THEN 'category' ELSE 'other' END AS kind,
  CASE WHEN regexp_matches(base, '^([^_/]+)_video_trending_data.*\\.csv$')
         OR regexp_matches(base, '^([^_/]+)_category_id\\.json$') THEN regexp_extract(base, '^([^_]*)', 1) END AS country,
  n_rows
FROM p
"""

CATEGORY_ITEMS_SQL = TRENDING_STEPS + "SELECT country, categoryid, category_title FROM category_items"

CATEGORY_MAP_SQL = TRENDING_STEPS + "SELECT country, categoryid, category_title FROM category_map"

TRENDING_RAW_LANDING_SQL = TRENDING_STEPS + """
SELECT video_id, title, publishedat, channelid, channeltitle, categoryid, trending_date, view_count, likes, dislikes,
       comment_count, country
FROM trending_lines"""

CLEANED_ROW_COUNT_CHECK_SQL = TRENDING_STEPS + """
SELECT count(*) AS row_count, CASE WHEN count(*) = 2597494 THEN 'PASS' ELSE 'FAIL' END AS verdict,
       2597494 - count(*) AS diff_to_expected
FROM clean"""

TRENDING_PREVIEW_SQL = TRENDING_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY view_count DESC NULLS LAST, video_id ASC NULLS LAST, likes DESC NULLS LAST,
                                        comment_count DESC NULLS LAST, dislikes DESC NULLS LAST) AS INTEGER) AS rk,
       video_id, title, strftime(publishedat, '%Y-%m-%d') AS publishedat, channelid, channeltitle, categoryid,
       strftime(trending_date, '%Y-%m-%d') AS trending_date, view_count, likes, dislikes, comment_count, country
FROM enriched WHERE country = 'DE' AND trending_date = DATE '2020-08-12'
QUALIFY rk <= 10"""

CATEGORY_PREVIEW_SQL = TRENDING_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY categoryid ASC NULLS LAST, category_title ASC NULLS LAST) AS INTEGER) AS rk,
       country, categoryid, category_title
FROM category_items WHERE country = 'DE'
QUALIFY rk <= 20"""

REPEATED_CATEGORY_SQL = TRENDING_STEPS + """
SELECT category_title, count(*) AS n_rows FROM category_items GROUP BY category_title HAVING count(*) > 1
ORDER BY n_rows DESC, category_title ASC NULLS LAST LIMIT 1"""

SINGLE_COUNTRY_CATEGORIES_SQL = TRENDING_STEPS + """
SELECT category_title FROM category_items GROUP BY category_title HAVING count(DISTINCT country) = 1"""

MISSING_CATEGORY_IDS_SQL = TRENDING_STEPS + """
SELECT coalesce(string_agg(id, ',' ORDER BY id), 'None') AS missing_categoryids
FROM (SELECT DISTINCT CAST(categoryid AS VARCHAR) AS id FROM enriched
      WHERE categoryid IS NOT NULL AND (category_title IS NULL OR trim(category_title) = ''))"""

TITLES_WITHOUT_CHANNEL_SQL = TRENDING_STEPS + """
SELECT DISTINCT title FROM enriched WHERE channeltitle IS NULL OR trim(channeltitle) = ''"""

TOP_IN_CATEGORY_SQL = TRENDING_STEPS + """
SELECT country, rk, video_id, title, channeltitle, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY view_count DESC NULLS LAST, video_id ASC NULLS LAST) AS INTEGER) AS rk
  FROM clean
  WHERE trending_date = DATE '2024-04-01' AND coalesce(upper(category_title) LIKE 'GAMING%' OR categoryid = 20, false))
WHERE rk <= 23"""

KEYWORD_VIDEO_COUNTS_SQL = TRENDING_STEPS + """
SELECT country, count(DISTINCT video_id) AS ct FROM clean WHERE title ILIKE '%BTS%' GROUP BY country"""

MONTHLY_TOP_VIDEO_SQL = TRENDING_STEPS + f"""
SELECT country, year_month, video_id, title, channeltitle, category_title, view_count,
       {_trunc_pct('likes', 'view_count')} AS likes_ratio
FROM (
  SELECT *, CAST(date_trunc('month', trending_date) AS DATE) AS year_month,
         row_number() OVER (PARTITION BY country, date_trunc('month', trending_date)
           ORDER BY view_count DESC NULLS LAST, title ASC NULLS LAST, video_id ASC NULLS LAST, trending_date ASC) AS rn
  FROM clean WHERE trending_date >= DATE '2024-01-01' AND trending_date < DATE '2025-01-01')
WHERE rn = 1"""

DOMINANT_CATEGORY_SQL = TRENDING_STEPS + f"""
, pre AS (SELECT * FROM clean WHERE trending_date < DATE '2022-01-01'),
per_cat AS (SELECT country, category_title, count(DISTINCT video_id) AS total_category_video FROM pre GROUP BY ALL),
per_country AS (SELECT country, count(DISTINCT video_id) AS total_country_video FROM pre GROUP BY ALL),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_category_video DESC,
                                                category_title ASC NULLS LAST) AS rn FROM per_cat) WHERE rn = 1)
SELECT b.country, b.category_title, b.total_category_video, c.total_country_video,
       {_trunc_pct('b.total_category_video', 'c.total_country_video')} AS percentage
FROM best b JOIN per_country c USING (country)"""

TOP_CHANNEL_SQL = TRENDING_STEPS + """
SELECT channeltitle, count(DISTINCT video_id) AS num_distinct_videos FROM clean
WHERE channeltitle IS NOT NULL AND trim(channeltitle) <> ''
GROUP BY channeltitle ORDER BY num_distinct_videos DESC, channeltitle ASC LIMIT 1"""

DAILY_RANK_SQL = TRENDING_STEPS + "SELECT * FROM ranked"

DAILY_WINNERS_SQL = TRENDING_STEPS + "SELECT * FROM winners"

GLOBAL_PICK_SQL = TRENDING_STEPS + """
SELECT 'GLOBAL_RECOMMENDATION (2024)' AS section, cat_title AS category, count(*) AS days_won
FROM winners GROUP BY cat_title ORDER BY days_won DESC, cat_title ASC NULLS LAST LIMIT 1"""

PICK_PORTABILITY_SQL = TRENDING_STEPS + f"""
, pick AS (SELECT cat_title AS category FROM winners GROUP BY cat_title ORDER BY count(*) DESC, cat_title ASC NULLS LAST LIMIT 1)
SELECT 'PORTABILITY (share of 2024 days won by global pick)' AS section, country,
       {_round_pct("count(*) FILTER (WHERE cat_title = (SELECT category FROM pick))", "count(*)")} AS pct_days_global_pick_wins
FROM winners GROUP BY country"""

COUNTRY_BEST_SQL = TRENDING_STEPS + """
SELECT 'COUNTRY_BEST (2024)' AS section, country, cat_title AS best_category, days_won FROM (
  SELECT country, cat_title, count(*) AS days_won,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, cat_title ASC NULLS LAST) AS rn
  FROM winners GROUP BY country, cat_title)
WHERE rn = 1"""

CATEGORY_WINS_SQL = TRENDING_STEPS + """
SELECT cat_title, categoryid, count(*) AS days_as_top_global FROM winners GROUP BY cat_title, categoryid"""

HEAD_TO_HEAD_SQL = TRENDING_STEPS + """
SELECT country, count(*) FILTER (WHERE howto) AS howto_wins, count(*) FILTER (WHERE gaming) AS gaming_wins,
       count(*) FILTER (WHERE howto) - count(*) FILTER (WHERE gaming) AS diff_howto_minus_gaming
FROM labelled_winners GROUP BY country"""

CATEGORY_WIN_SHARE_SQL = TRENDING_STEPS + f"""
SELECT country, {_round_pct("count(*) FILTER (WHERE howto)", "count(*)")} AS pct_days_howto_wins
FROM labelled_winners GROUP BY country"""

TOP10_PRESENCE_SQL = TRENDING_STEPS + f"""
SELECT country, {_round_pct("count(*) FILTER (WHERE has_howto)", "count(*)")} AS pct_days_with_howto_in_top10
FROM (SELECT country, day_dt, bool_or(howto) AS has_howto FROM labelled_top_ten GROUP BY country, day_dt)
GROUP BY country"""

ENGAGEMENT_SQL = TRENDING_STEPS + """
, rows AS (
  SELECT CASE WHEN howto THEN 'HOWTO_STYLE' WHEN gaming THEN 'GAMING' ELSE 'OTHER' END AS grp,
         CAST(likes AS DOUBLE) / nullif(CAST(view_count AS DOUBLE), 0) * 100 AS likes_pct,
         CAST(comment_count AS DOUBLE) * 1000 / nullif(CAST(view_count AS DOUBLE), 0) AS comments_per_1000
  FROM labelled_top_ten)
SELECT grp, round(avg(likes_pct), 2) AS avg_likes_pct, round(median(likes_pct), 2) AS med_likes_pct,
       round(avg(comments_per_1000), 2) AS avg_comments_per_1000, round(median(comments_per_1000), 2) AS med_comments_per_1000
FROM rows WHERE grp <> 'OTHER' GROUP BY grp"""

MONTHLY_WIN_SHARE_SQL = TRENDING_STEPS + f"""
SELECT CAST(date_trunc('month', day_dt) AS DATE) AS year_month, count(*) AS total_days,
       count(*) FILTER (WHERE howto) AS howto_days,
       {_round_pct("count(*) FILTER (WHERE howto)", "count(*)")} AS howto_share_pct
FROM labelled_winners GROUP BY 1"""

DAYS_TO_TREND_SQL = TRENDING_STEPS + """
SELECT grp, median(CAST(day_dt - pub_dt AS DOUBLE)) AS med_days_to_trend FROM (
  SELECT CASE WHEN howto THEN 'HOWTO_STYLE' WHEN gaming THEN 'GAMING' ELSE 'OTHER' END AS grp, day_dt, pub_dt
  FROM labelled_winners WHERE pub_dt IS NOT NULL)
WHERE grp <> 'OTHER' GROUP BY grp"""

WINNING_CHANNELS_SQL = TRENDING_STEPS + """
SELECT country, count(DISTINCT CASE WHEN howto THEN channeltitle END) AS distinct_howto_channels_with_wins
FROM labelled_winners GROUP BY country"""

TITLE_SIGNALS_SQL = TRENDING_STEPS + """
SELECT country,
  count(*) FILTER (WHERE title ILIKE '%haul%') AS haul_mentions,
  count(*) FILTER (WHERE title ILIKE '%outfit%') AS outfit_mentions,
  count(*) FILTER (WHERE title ILIKE '%lookbook%') AS lookbook_mentions,
  count(*) FILTER (WHERE title ILIKE '%sneaker%' OR title ILIKE '%shoes%') AS shoe_mentions
FROM top_ten GROUP BY country"""

# Exact distinct counts; the approximate query must stay within its error bound of these.
DISTINCT_VIDEOS_EXACT_SQL = TRENDING_STEPS + """
SELECT country, CAST(date_trunc('month', trending_date) AS DATE) AS year_month, count(DISTINCT video_id) AS approx_videos
FROM clean GROUP BY 1, 2"""


COUNTRY_SPREAD_SQL = TRENDING_STEPS + """
, debuts AS (
  SELECT video_id, country, min(trending_date) AS first_day FROM clean WHERE video_id IS NOT NULL GROUP BY ALL
)
SELECT a.country AS from_country, b.country AS to_country, count(*) AS shared_videos,
       count(*) FILTER (WHERE a.first_day < b.first_day) AS led_videos,
       median(CAST(b.first_day - a.first_day AS DOUBLE)) FILTER (WHERE a.first_day < b.first_day) AS median_lag_days
FROM debuts a JOIN debuts b ON a.video_id = b.video_id AND a.country <> b.country
GROUP BY a.country, b.country"""

VIDEO_TRENDING_RUNS_SQL = TRENDING_STEPS + """
, starts AS (
  SELECT c.video_id, c.country, c.trending_date AS first_day, c.view_count AS first_views
  FROM clean c LEFT JOIN clean p
    ON p.video_id = c.video_id AND p.country = c.country AND p.trending_date = c.trending_date - 1
  WHERE c.video_id IS NOT NULL AND p.trending_date IS NULL
),
ends AS (
  SELECT c.video_id, c.country, c.trending_date AS last_day, c.view_count AS last_views
  FROM clean c LEFT JOIN clean n
    ON n.video_id = c.video_id AND n.country = c.country AND n.trending_date = c.trending_date + 1
  WHERE c.video_id IS NOT NULL AND n.trending_date IS NULL
),
numbered_starts AS (SELECT *, row_number() OVER (PARTITION BY video_id, country ORDER BY first_day) AS run_no FROM starts),
numbered_ends AS (SELECT *, row_number() OVER (PARTITION BY video_id, country ORDER BY last_day) AS run_no FROM ends)
SELECT video_id, country, CAST(run_no AS INTEGER) AS run_no, first_day, last_day,
       CAST(last_day - first_day + 1 AS INTEGER) AS n_days, first_views, last_views, last_views - first_views AS views_gained
FROM numbered_starts JOIN numbered_ends USING (video_id, country, run_no)"""

NEWCOMER_CHANNELS_SQL = TRENDING_STEPS + f"""
, titled AS (
  SELECT c.country, c.channelid, c.categoryid, c.trending_date, coalesce(c.category_title, m.category_title) AS cat_title
  FROM clean c LEFT JOIN category_map m ON m.country = c.country AND m.categoryid = c.categoryid
  WHERE c.channelid IS NOT NULL
),
shown AS (
  SELECT DISTINCT country, cat_title, channelid FROM titled
  WHERE year(trending_date) = 2024 AND cat_title IS NOT NULL
    AND NOT (upper(cat_title) IN ('MUSIC', 'ENTERTAINMENT') OR categoryid IN (10, 24))
),
debuts AS (SELECT country, channelid, min(trending_date) AS debut FROM titled GROUP BY ALL)
SELECT country, cat_title, count(*) AS channels, count(*) FILTER (WHERE year(debut) = 2024) AS newcomers,
       {_round_pct("count(*) FILTER (WHERE year(debut) = 2024)", "count(*)")} AS newcomer_pct
FROM shown JOIN debuts USING (country, channelid) GROUP BY country, cat_title"""

_FIELDS = "video_id, title, publishedat, channelid, channeltitle, categoryid, trending_date, view_count, likes, dislikes, comment_count"


def _written_date(col: str) -> str:
    return f"CASE WHEN regexp_full_match(left({col}, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(left({col}, 10) AS DATE) END"


LANDING_AUDIT_SQL = f"""
WITH lines AS (
  SELECT *, regexp_extract({_BASE}, '^([^_]*)', 1) AS country,
         regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1) AS folder,
         {_written_date('trending_date')} AS day, {_written_date('publishedat')} AS published
  FROM trending_rows WHERE regexp_matches({_BASE}, '^([^_/]+)_video_trending_data.*\\.csv$')
)
SELECT source_file, country, count(*) AS n_lines, count(*) - count(DISTINCT ROW({_FIELDS})) AS n_repeats,
       count(*) FILTER (WHERE day IS NULL OR published IS NULL OR TRY_CAST(categoryid AS BIGINT) IS NULL) AS n_fatal,
       count(*) FILTER (WHERE folder <> '' AND strftime(day, '%Y-%m') < folder) AS n_late,
       count(*) FILTER (WHERE trim(upper(replace(video_id, '"', ''))) = '#NAME?') AS n_bad_ids,
       count(*) FILTER (WHERE ({_plain_number('view_count')}) IS NULL OR ({_plain_number('likes')}) IS NULL
                           OR ({_plain_number('dislikes')}) IS NULL OR ({_plain_number('comment_count')}) IS NULL) AS n_bad_counts,
       n_fatal = 0 AS loadable
FROM lines GROUP BY source_file, country"""

TRENDING_JOB_REPORT_SQL = TRENDING_STEPS + """
SELECT (SELECT count(*) FROM prepared) - count(*) AS duplicates_removed, count(*) AS row_count,
       CASE WHEN count(*) = 2597494 THEN 'PASS' ELSE 'FAIL' END AS verdict, 2597494 - count(*) AS diff_to_expected,
       (SELECT count(*) FROM winners) AS winners
FROM clean"""
