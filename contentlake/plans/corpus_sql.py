"""Reference SQL (DuckDB dialect) for the corpus queries.

Each constant states what one query returns over the stored tables ``pdf_pages``,
``stop_words``, ``lexicon_lemmas`` and ``lexicon_exceptions``; the tests run them in
DuckDB and compare with the Spark results. Fitted models (topics, clusters) and the
word cloud have no fixed answer and so no SQL.
"""

from __future__ import annotations

# Raw token: a maximal run of non-whitespace (tab, line breaks, U+001C..U+001F, U+0085
# and the Unicode space separators).
_TOKEN = r"[^\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+"

CORPUS_STEPS = rf"""
WITH
pages AS (
  SELECT DISTINCT path, page_no, text FROM pdf_pages WHERE regexp_matches(path, '^corpus/[^/]*\.pdf$')
),
docs AS (
  SELECT path,
         coalesce(string_agg(text, '' ORDER BY page_no) FILTER (WHERE text IS NOT NULL AND text <> ''), '') AS text,
         CAST(count(*) AS INTEGER) AS n_pages
  FROM pages GROUP BY path
),
doc_tokens AS (
  SELECT path, regexp_extract_all(text, '{_TOKEN}') AS toks FROM docs
),
raw_tokens AS (
  SELECT path, unnest(toks) AS token FROM doc_tokens
),
lower_tokens AS (
  SELECT path, unnest(toks) AS raw, generate_subscripts(toks, 1) AS orig
  FROM (SELECT path, regexp_extract_all(lower(text), '{_TOKEN}') AS toks FROM docs)
),
letter_tokens AS (
  SELECT path, orig, token FROM (
    SELECT path, orig, regexp_replace(raw, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token FROM lower_tokens)
  WHERE regexp_full_match(token, '\p{{L}}+') AND token NOT IN (SELECT word FROM stop_words)
),
vocab AS (SELECT DISTINCT token FROM letter_tokens),
candidates AS (
  SELECT token, token AS cand FROM vocab
  UNION ALL
  SELECT v.token, e.lemma FROM vocab v JOIN lexicon_exceptions e ON e.form = v.token
  UNION ALL
  SELECT token, cand FROM (
    SELECT token, unnest([
      CASE WHEN suffix(token, 's') THEN token[1:length(token) - 1] END,
      CASE WHEN suffix(token, 'ses') THEN token[1:length(token) - 3] || 's' END,
      CASE WHEN suffix(token, 'ves') THEN token[1:length(token) - 3] || 'f' END,
      CASE WHEN suffix(token, 'xes') THEN token[1:length(token) - 3] || 'x' END,
      CASE WHEN suffix(token, 'zes') THEN token[1:length(token) - 3] || 'z' END,
      CASE WHEN suffix(token, 'ches') THEN token[1:length(token) - 4] || 'ch' END,
      CASE WHEN suffix(token, 'shes') THEN token[1:length(token) - 4] || 'sh' END,
      CASE WHEN suffix(token, 'men') THEN token[1:length(token) - 3] || 'man' END,
      CASE WHEN suffix(token, 'ies') THEN token[1:length(token) - 3] || 'y' END]) AS cand
    FROM vocab WHERE token NOT IN (SELECT form FROM lexicon_exceptions))
  WHERE cand IS NOT NULL
),
lemma_of AS (
  SELECT v.token, coalesce(b.cand, v.token) AS lemma
  FROM vocab v LEFT JOIN (
    SELECT token, cand FROM (
      SELECT token, cand, row_number() OVER (PARTITION BY token ORDER BY length(cand), cand) AS rn
      FROM candidates WHERE cand IN (SELECT lemma FROM lexicon_lemmas))
    WHERE rn = 1) b USING (token)
),
clean1 AS (
  SELECT t.path, CAST(row_number() OVER (PARTITION BY t.path ORDER BY t.orig) - 1 AS INTEGER) AS pos, l.lemma AS token
  FROM letter_tokens t JOIN lemma_of l USING (token)
),
clean3 AS (
  SELECT t.path, l.lemma AS token
  FROM letter_tokens t JOIN lemma_of l USING (token)
  WHERE length(t.token) >= 3
),
dictionary AS (
  SELECT CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS token_id, token, df FROM (
    SELECT token, count(DISTINCT path) AS df FROM clean3 GROUP BY token
    HAVING count(DISTINCT path) >= 3 AND count(DISTINCT path) <= floor(0.5 * (SELECT count(*) FROM docs))
    ORDER BY df DESC, token ASC LIMIT 100000)
),
tf_terms AS (
  SELECT path, term FROM (
    SELECT path, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term FROM docs)
  WHERE term NOT IN (SELECT word FROM stop_words)
),
tf_counts AS (SELECT path, term, count(*) AS tf FROM tf_terms GROUP BY path, term),
tf_vocab AS (
  SELECT term, count(*) AS df, sum(tf) AS total FROM tf_counts GROUP BY term
  ORDER BY total DESC, term ASC LIMIT 1000
),
tf_raw AS (
  SELECT c.path, c.term,
         c.tf * (ln((1 + (SELECT count(*) FROM docs)) / (1 + v.df)) + 1) AS w
  FROM tf_counts c JOIN tf_vocab v USING (term)
)
"""

CORPUS_EXTRACT_SQL = CORPUS_STEPS + "SELECT path, text, n_pages FROM docs"

CORPUS_STATS_SQL = CORPUS_STEPS + """
SELECT count(*) AS num_documents,
       CAST(coalesce(sum(length(d.text)), 0) + greatest(count(*) - 1, 0) AS BIGINT) AS total_characters,
       CAST(coalesce(sum(len(t.toks)), 0) AS BIGINT) AS total_words
FROM docs d JOIN doc_tokens t USING (path)"""

DOCUMENT_LENGTHS_SQL = CORPUS_STEPS + "SELECT path, CAST(len(toks) AS BIGINT) AS n_words FROM doc_tokens"

TERM_FREQUENCIES_SQL = CORPUS_STEPS + "SELECT token AS word, count(*) AS n FROM raw_tokens GROUP BY token"

TOP_RAW_WORDS_SQL = CORPUS_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rk, word, n
FROM (SELECT token AS word, count(*) AS n FROM raw_tokens GROUP BY token)
QUALIFY rk <= 20"""

# The approximate query is exact whenever the corpus has few distinct tokens.
TOP_RAW_WORDS_EXACT_SQL = TOP_RAW_WORDS_SQL

TOP_WORD_SHARE_SQL = CORPUS_STEPS + """
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rk, word, n
  FROM (SELECT token AS word, count(*) AS n FROM raw_tokens GROUP BY token)
  QUALIFY rk <= 8)
SELECT rk, word, n,
       CAST((2000 * CAST(n AS HUGEINT) + (SELECT sum(n) FROM top)) // (2 * (SELECT sum(n) FROM top)) AS DOUBLE) / 10 AS pct
FROM top"""


def _histogram(values_sql: str, bins: int) -> str:
    return f"""
, vals AS ({values_sql}),
rng AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals HAVING count(*) > 0),
binned AS (
  SELECT CAST(least(floor((v - lo) * {bins} / (hi - lo)), {bins - 1}) AS INTEGER) AS bin, count(*) AS n
  FROM vals, rng GROUP BY 1)
SELECT CAST(b AS INTEGER) AS bin, lo + (b * (hi - lo)) / {bins} AS lo,
       CASE WHEN b = {bins - 1} THEN hi ELSE lo + ((b + 1) * (hi - lo)) / {bins} END AS hi,
       CAST(coalesce(binned.n, 0) AS BIGINT) AS n
FROM rng, range({bins}) g(b) LEFT JOIN binned ON binned.bin = g.b"""


WORD_LENGTH_HISTOGRAM_SQL = CORPUS_STEPS + _histogram("SELECT CAST(length(token) AS DOUBLE) AS v FROM raw_tokens", 20)

DOCUMENT_LENGTH_HISTOGRAM_SQL = CORPUS_STEPS + _histogram("SELECT CAST(len(toks) AS DOUBLE) AS v FROM doc_tokens", 30)

DOCUMENT_LENGTH_DENSITY_SQL = CORPUS_STEPS + """
, vals AS (SELECT CAST(len(toks) AS DOUBLE) AS v FROM doc_tokens),
st AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx FROM vals),
grid AS (
  SELECT CAST(j AS INTEGER) AS point,
         CASE WHEN j = 199 THEN mx + 3 * h ELSE (mn - 3 * h) + j * ((mx + 3 * h) - (mn - 3 * h)) / 199 END AS x
  FROM st, range(200) g(j) WHERE n >= 2 AND h > 0)
SELECT point, x, sum(exp(-pow(x - v, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, vals, st GROUP BY point, x, n, h"""

DOCUMENT_LENGTH_SUMMARY_SQL = CORPUS_STEPS + """
, vals AS (SELECT CAST(len(toks) AS DOUBLE) AS v FROM doc_tokens),
q AS (SELECT count(*) AS n_docs, avg(v) AS mean, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals)
SELECT n_docs, mean, q1, median, q3,
       (SELECT min(v) FROM vals WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max(v) FROM vals WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM q"""

LEMMATIZE_TOKENS_SQL = CORPUS_STEPS + "SELECT token, lemma FROM lemma_of"

CLEAN_TOKENS_SQL = CORPUS_STEPS + "SELECT path, pos, token FROM clean1"

TOP_CLEAN_WORDS_SQL = CORPUS_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rk, word, n,
       (SELECT count(*) FROM clean1) AS total_tokens
FROM (SELECT token AS word, count(*) AS n FROM clean1 GROUP BY token)
QUALIFY rk <= 20"""

CORPUS_HEAD_TOKENS_SQL = CORPUS_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY path, pos) AS INTEGER) AS rk, path, token FROM clean1
QUALIFY rk <= 20"""

CORPUS_DICTIONARY_SQL = CORPUS_STEPS + "SELECT token_id, token, CAST(df AS BIGINT) AS df FROM dictionary"

BAG_OF_WORDS_SQL = CORPUS_STEPS + """
SELECT c.path, d.token_id, c.token, count(*) AS n FROM clean3 c JOIN dictionary d USING (token) GROUP BY ALL"""

TFIDF_FEATURES_SQL = CORPUS_STEPS + """
SELECT path, term, w / sqrt(sum(w * w) OVER (PARTITION BY path)) AS weight FROM tf_raw"""
