"""Corpus workload: landed PDF page texts to word statistics, clean lemmas and features.

Flow: ``pdf_pages`` -> :func:`corpus_extract` (one text per corpus PDF) -> raw token
statistics (:func:`corpus_stats`, :func:`term_frequencies`, histograms, density) and
cleaning (:func:`clean_tokens`: lower-case, strip punctuation, letters only, stop words,
lemmas) -> :func:`corpus_dictionary` / :func:`bag_of_words` for topic models, and
:func:`tfidf_features` of the raw texts for clustering (see :mod:`contentlake.plans.models`).

Scale notes
-----------
* Tokens are split in the JVM (``regexp_extract_all``) and exploded; counts are hash
  aggregates with partial aggregation, so a very common token costs one row per task.
* Raw statistics count words page by page and shuffle only the words at page borders, never texts.
* Stop words, lemmas and the TF-IDF vocabulary are joined as broadcasts whose size is
  checked against a bound derived from the fixed lexicon tables or the vocabulary size.
* A document is one row, so its tokens are exploded in one task; kept-token positions
  are numbered where the document already is (no shuffle), and word-cloud pairs are
  formed inside each document's token array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlake.functions.text import clean_token, is_letters, raw_tokens
from contentlake.operators.pages import document_sizes, one_copy_per_page, page_words
from contentlake.operators.ranking import top_k
from contentlake.operators.stats import box_summary, gaussian_kde, histogram, share_within
from contentlake.session import bounded_broadcast

# A corpus document: 'corpus/' followed by a name without '/' ending in '.pdf'.
CORPUS_PDF = r"^corpus/[^/]*\.pdf$"

# Size bounds of the lexicon-side lookups (fixed word lists).
LEXICON_MAX_ROWS = 2_000_000

# Suffix rewrites that yield candidate base forms of a plural noun, as
# (suffix, replacement).
SUFFIX_REWRITES = [
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
]


# ----------------------------------------------------------------------------- extract


def corpus_extract(pdf_pages: DataFrame) -> DataFrame:
    """One row per corpus PDF: page texts joined in page order with no separator.

    Only ``corpus/<name>.pdf`` paths qualify (case-sensitive, not in subfolders). NULL
    and empty pages add nothing but count as pages; whitespace-only pages are text;
    a file without text gives ''. Stored copies of a page count once.
    """
    pages = pdf_pages.where(F.col("path").rlike(CORPUS_PDF)).select("path", "page_no", "text")
    grouped = pages.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("page_no", "text"))).alias("pages"))
    grouped = grouped.withColumn("pages", F.filter("pages", lambda p, i: (i == 0) | (F.get("pages", i - 1)["page_no"] != p["page_no"])))
    with_text = F.filter(F.col("pages"), lambda p: p["text"].isNotNull() & (p["text"] != F.lit("")))
    return grouped.select(
        "path",
        F.array_join(F.transform(with_text, lambda p: p["text"]), "").alias("text"),
        F.size("pages").cast("int").alias("n_pages"),
    )


# --------------------------------------------------------------------- raw statistics


def corpus_pages(pdf_pages: DataFrame) -> DataFrame:
    """The pages of the corpus PDFs, each once; input of the raw statistics below."""
    return one_copy_per_page(pdf_pages.where(F.col("path").rlike(CORPUS_PDF)).select("path", "page_no", "text"))


def document_lengths(pages: DataFrame) -> DataFrame:
    """Raw words per document (empty documents give 0)."""
    return document_sizes(pages).select("path", F.col("n_words").cast("bigint"))


def corpus_stats(pages: DataFrame) -> DataFrame:
    """Documents, characters (texts joined by single spaces) and raw words."""
    n = F.count(F.lit(1))
    return document_sizes(pages).agg(
        n.alias("num_documents"),
        (F.coalesce(F.sum("n_chars"), F.lit(0)) + F.greatest(n - 1, F.lit(0))).cast("bigint").alias("total_characters"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("total_words"),
    )


def term_frequencies(pages: DataFrame) -> DataFrame:
    """Corpus-wide occurrences of every raw token (exact, case-sensitive)."""
    return page_words(pages).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def top_raw_words(pages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent raw tokens, ties by token in code-point order."""
    out = top_k(term_frequencies(pages), [F.col("n").desc(), F.col("word").asc()], n)
    return out.select(F.col("rk").cast("int"), "word", "n")


def top_word_share(pages: DataFrame, n: int = 8) -> DataFrame:
    """Each of the ``n`` most frequent raw tokens' percentage within those ``n``."""
    return share_within(top_raw_words(pages, n), "n", places=1).select("rk", "word", "n", "pct")


def top_raw_words_approx(pages: DataFrame, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """Approximate top-``n`` raw tokens from a sketch of at most ``tracked`` counters."""
    top = page_words(pages).agg(F.expr(f"approx_top_k(token, {n}, {tracked})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return found.select(F.row_number().over(order).cast("int").alias("rk"), "word", F.col("n").cast("bigint"))


def word_length_histogram(pages: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of raw token lengths (code points) over all token occurrences."""
    return histogram(page_words(pages).select(F.length("token").alias("len")), "len", bins)


def document_length_histogram(pages: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of words per document."""
    return histogram(document_lengths(pages), "n_words", bins)


def document_length_density(pages: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of words per document on a 200-point grid."""
    return gaussian_kde(document_lengths(pages), "n_words", points)


def document_length_summary(pages: DataFrame) -> DataFrame:
    """Mean, quartiles and whiskers of words per document."""
    return box_summary(document_lengths(pages), "n_words")


# ---------------------------------------------------------------------------- cleaning


def _letter_tokens(docs: DataFrame, min_len: int) -> DataFrame:
    """Lower-cased raw tokens stripped of edge punctuation, kept when all letters and at
    least ``min_len`` code points: path, orig (position among raw tokens), token."""
    # Stripping inside the array materialises each cleaned token once; a filter over a
    # projected expression would recompute it for every predicate.
    cleaned = F.transform(raw_tokens(F.lower(F.col("text"))), clean_token)
    exploded = docs.select("path", F.posexplode(cleaned).alias("orig", "token"))
    return exploded.where(is_letters(F.col("token")) & (F.length("token") >= min_len))


def lemmatize_tokens(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Base form of each distinct kept token (min length 1, before lemmatising).

    Candidates are the token and, for an exception form, its listed lemmas; otherwise
    the token with one suffix rewritten. The shortest candidate found in the lemma
    table wins (ties by text); the token itself when none is found.
    """
    lex = Lexicon(stop_words, lemmas, exceptions)
    vocab = lex.drop_stop_words(_letter_tokens(docs, 1)).select("token").distinct()
    return lex.lemmatize(vocab).select("token", "lemma")


def _rewrites(token: Column) -> Column:
    """Array of the token's suffix rewrites (one per suffix it ends with)."""
    return F.array_compact(
        F.array(
            *[
                F.when(token.endswith(suf), F.concat(F.substring(token, F.lit(1), F.length(token) - len(suf)), F.lit(rep)))
                for suf, rep in SUFFIX_REWRITES
            ]
        )
    )


def _inverse_rewrites(lemma: Column) -> Column:
    """Array of the tokens that one suffix rewrite maps onto ``lemma``."""
    return F.array_compact(
        F.array(
            *[
                F.when(lemma.endswith(rep), F.concat(F.substring(lemma, F.lit(1), F.length(lemma) - len(rep)), F.lit(suf)))
                for suf, rep in SUFFIX_REWRITES
            ]
        )
    )


class Lexicon:
    """Stop words and lemma tables, with their sizes checked once.

    When the tables are within ``max_rows``, the stop list and the lemma map are
    broadcast: every token whose lemma differs from it is one suffix rewrite (or one
    listed irregular form) away from a lexicon lemma, so the map has at most
    ``(rewrites + 1) * (lemmas + forms)`` rows. Otherwise the joins are left to the
    planner.
    """

    def __init__(self, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, max_rows: int = LEXICON_MAX_ROWS):
        self.stops = stop_words.select(F.col("word").alias("token")).distinct()
        self.lemmas = lemmas.select(F.col("lemma").alias("cand")).distinct()
        self.forms = exceptions.select(F.col("form").alias("token"), F.col("lemma").alias("cand")).distinct()
        sizes = [df.limit(max_rows + 1).count() for df in (self.stops, self.lemmas, self.forms)]
        self.small = all(n <= max_rows for n in sizes)

    def _hint(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    def drop_stop_words(self, tokens: DataFrame) -> DataFrame:
        return tokens.join(self._hint(self.stops), "token", "left_anti")

    def changed_map(self) -> DataFrame:
        """token -> lemma for every token whose lemma differs from itself, built from
        the lexicon tables alone (no pass over the corpus)."""
        potential = (
            self.lemmas.select(F.explode(_inverse_rewrites(F.col("cand"))).alias("token"))
            .unionByName(self.forms.select("token"))
            .distinct()
        )
        best = self._best(potential)
        return best.where(F.col("lemma") != F.col("token"))

    def _best(self, vocab: DataFrame) -> DataFrame:
        """Shortest candidate in the lemma table per token (ties by text); tokens without
        one are left out. Candidates: the token, plus its listed lemmas when it is an
        irregular form, else its suffix rewrites."""
        listed = self.forms.groupBy("token").agg(F.collect_list("cand").alias("listed"))
        t = F.col("token")
        cands = F.when(F.col("listed").isNull(), F.concat(F.array(t), _rewrites(t))).otherwise(F.concat(F.array(t), F.col("listed")))
        exploded = vocab.join(self._hint(listed), "token", "left").select("token", F.explode(cands).alias("cand"))
        found = exploded.join(self._hint(self.lemmas), "cand", "left_semi")
        best = found.groupBy("token").agg(F.min(F.struct(F.length("cand").alias("len"), F.col("cand").alias("cand"))).alias("b"))
        return best.select("token", F.col("b.cand").alias("lemma"))

    def lemmatize(self, tokens: DataFrame) -> DataFrame:
        """Replace ``token`` by its lemma (broadcast lookup of the changed tokens only)."""
        changed = self._hint(self.changed_map())
        return tokens.join(changed, "token", "left").withColumn("lemma", F.coalesce(F.col("lemma"), F.col("token")))


def clean_token_stream(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, min_len: int = 1) -> DataFrame:
    """Kept, lemmatised tokens: path, orig (raw position), token. No positions yet.

    Stop words and the lexicon-bounded lemma map are broadcast, so the token stream
    itself is never shuffled here.
    """
    lex = Lexicon(stop_words, lemmas, exceptions)
    kept = lex.drop_stop_words(_letter_tokens(docs, min_len))
    return lex.lemmatize(kept).select("path", "orig", F.col("lemma").alias("token"))


def clean_tokens(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, min_len: int = 1) -> DataFrame:
    """Cleaned, lemmatised tokens per document in order: path, pos, token.

    A document is one row whose tokens are exploded in one task, and the lookups are
    broadcast joins, so the stream stays partitioned as the documents are; numbering
    per path then needs no shuffle.
    """
    stream = clean_token_stream(docs, stop_words, lemmas, exceptions, min_len)
    pos = F.row_number().over(Window.partitionBy("path").orderBy("orig")) - 1
    return stream.select("path", pos.cast("int").alias("pos"), "token")


def top_clean_words(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent clean lemmas (min length 1) and the clean token total."""
    stream = clean_token_stream(docs, stop_words, lemmas, exceptions, 1)
    counts = stream.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("t")).select("t").scalar()
    top = top_k(counts, [F.col("n").desc(), F.col("word").asc()], n)
    return top.select(F.col("rk").cast("int"), "word", "n", F.coalesce(total, F.lit(0)).cast("bigint").alias("total_tokens"))


def corpus_head_tokens(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` clean tokens in corpus order (path, then position)."""
    toks = clean_tokens(docs, stop_words, lemmas, exceptions, 1)
    out = top_k(toks, [F.col("path").asc(), F.col("pos").asc()], n)
    return out.select(F.col("rk").cast("int"), "path", "token")


# -------------------------------------------------------------------- topic features


def _doc_token_counts(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Occurrences of each clean token (min length 3) per document: path, token, n."""
    stream = clean_token_stream(docs, stop_words, lemmas, exceptions, 3)
    return stream.groupBy("path", "token").agg(F.count(F.lit(1)).alias("n"))


def _dictionary_from_counts(counts: DataFrame, docs: DataFrame, no_below: int, no_above: float, keep_n: int) -> DataFrame:
    df = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    kept = df.where((F.col("df") >= no_below) & (F.col("df") <= F.floor(n_docs.cast("double") * F.lit(no_above))))
    kept = kept.orderBy(F.col("df").desc(), F.col("token").asc()).limit(keep_n)
    # At most keep_n rows reach this single ordered numbering.
    return kept.select(
        (F.row_number().over(Window.orderBy(F.col("token").asc())) - 1).cast("int").alias("token_id"), "token", F.col("df").cast("bigint")
    )


def corpus_dictionary(
    docs: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    exceptions: DataFrame,
    no_below: int = 3,
    no_above: float = 0.5,
    keep_n: int = 100_000,
) -> DataFrame:
    """Topic-model vocabulary: clean tokens (min length 3) with document frequency
    ``no_below <= df <= floor(no_above * N)``, at most ``keep_n`` by df; ids in token
    order. N counts every document, empty ones included."""
    counts = _doc_token_counts(docs, stop_words, lemmas, exceptions)
    return _dictionary_from_counts(counts, docs, no_below, no_above, keep_n)


def bag_of_words(
    docs: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    exceptions: DataFrame,
    no_below: int = 3,
    no_above: float = 0.5,
    keep_n: int = 100_000,
) -> DataFrame:
    """Per-document counts of dictionary tokens: path, token_id, token, n.

    The per-document counts are computed once and also give the document frequencies
    of the dictionary; the dictionary has at most ``keep_n`` rows, so it is broadcast.
    """
    counts = _doc_token_counts(docs, stop_words, lemmas, exceptions)
    dictionary = _dictionary_from_counts(counts, docs, no_below, no_above, keep_n)
    return counts.join(F.broadcast(dictionary.select("token_id", "token")), "token").select(
        "path", "token_id", "token", F.col("n").cast("bigint")
    )


# ---------------------------------------------------------------------------- TF-IDF

# Terms for TF-IDF: maximal runs of two or more word characters (letters, numeric
# characters, underscore) of the lower-cased text.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tfidf_counts(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(path, term, count) over raw lower-cased texts, stop words removed."""
    terms = docs.select("path", F.explode(F.regexp_extract_all(F.lower(F.coalesce(F.col("text"), F.lit(""))), F.lit(TERM_PATTERN), 0)).alias("term"))
    stops = bounded_broadcast(stop_words.select(F.col("word").alias("term")).distinct(), LEXICON_MAX_ROWS)
    return terms.join(stops, "term", "left_anti").groupBy("path", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_vocabulary(counts: DataFrame, docs: DataFrame, max_features: int = 1000) -> DataFrame:
    """The ``max_features`` terms with the largest corpus count (ties by term), with
    their idf ``ln((1 + N) / (1 + df)) + 1`` and column index in term order."""
    per_term = counts.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = per_term.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return top.select(
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"),
        "term",
        "df",
        (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def tfidf_features(docs: DataFrame, stop_words: DataFrame, max_features: int = 1000) -> DataFrame:
    """L2-normalised TF-IDF weights of raw texts over the top ``max_features`` terms:
    path, term, weight (rows with count > 0 only)."""
    return tfidf_weights(docs, stop_words, max_features).select("path", "term", "weight")


def tfidf_weights(docs: DataFrame, stop_words: DataFrame, max_features: int = 1000) -> DataFrame:
    """As :func:`tfidf_features`, with ``idx``, the term's place in term order from 0."""
    counts = tfidf_counts(docs, stop_words)
    # The vocabulary ends in a limit of max_features rows, so its size is bounded by
    # construction and needs no counting pass before the broadcast.
    vocab = F.broadcast(tfidf_vocabulary(counts, docs, max_features).select("idx", "term", "idf"))
    raw = counts.join(vocab, "term").select("path", "idx", "term", (F.col("tf") * F.col("idf")).alias("w"))
    # At most max_features rows per document share a window partition.
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("path")))
    return raw.select("path", "idx", "term", (F.col("w") / norm).alias("weight"))


# ------------------------------------------------------------------------ word clouds

# Tokens for word clouds: a word character followed by word characters or apostrophes.
CLOUD_TOKEN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def _dunning_llr(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning (1993) log-likelihood ratio that w1 w2 is a collocation."""

    def ll(k: Column, nn: Column, x: Column) -> Column:
        x = F.least(F.greatest(x, F.lit(1e-12)), F.lit(1 - 1e-12))
        return k * F.log(x) + (nn - k) * F.log(F.lit(1.0) - x)

    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    return F.lit(-2.0) * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))


def word_cloud_weights(
    texts: DataFrame,
    key_cols: list[str],
    text_col: str,
    stop_words: DataFrame,
    max_words: int = 200,
    collocation_threshold: float = 30.0,
) -> DataFrame:
    """Weighted words and word pairs behind a word cloud of ``text_col``.

    ``key_cols`` identify a text. Tokens are word runs (apostrophes allowed inside); a
    trailing "'s" is dropped, as are numbers and stop words (any case). Case variants
    merge into their most frequent spelling, and a plural ending in 's' merges into its
    singular when both occur. Words next to each other in the text, neither of them a stop
    word, form a pair when its Dunning
    log-likelihood score exceeds ``collocation_threshold``; a pair's count is taken
    from its two words. The ``max_words`` heaviest entries are returned with
    weight = n / max n.
    Columns: rk int, term string, kind string ('word' or 'pair'), n bigint, weight double.

    Kept words and adjacent pairs are formed inside each text's token array (no
    per-text shuffle); every later step is a partial aggregate or a join of
    vocabulary-sized tables.
    """
    stops_df = stop_words.select(F.lower(F.col("word")).alias("key")).distinct()
    raw = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(CLOUD_TOKEN), 0)
    arr = F.transform(raw, lambda t: F.regexp_replace(t, r"'[sS]$", ""))

    kept = texts.select(F.filter(arr, lambda t: (t != F.lit("")) & ~t.rlike(r"^\p{N}+$")).alias("toks"))
    # Case merge: the most frequent spelling represents its lower-case key.
    spell = kept.select(F.explode("toks").alias("tok")).groupBy(F.lower("tok").alias("key"), "tok").agg(F.count(F.lit(1)).alias("c"))
    spell = spell.join(stops_df, "key", "left_anti")
    words = spell.groupBy("key").agg(F.sum("c").alias("n"), F.max(F.struct("c", "tok")).alias("best"))
    # Plural merge: 'keys' folds into 'key' when both occur. Keys sharing a stem meet in
    # one window partition, so no self join is needed.
    stem = F.when(F.col("key").endswith("s"), F.expr("substring(key, 1, length(key) - 1)")).otherwise(F.col("key"))
    has_singular = F.max((F.col("key") == F.col("stem")).cast("int")).over(Window.partitionBy("stem")) == 1
    keyed = (
        words.select("key", "n", F.col("best.tok").alias("term"))
        .withColumn("stem", stem)
        .withColumn("root", F.when(has_singular, F.col("stem")).otherwise(F.col("key")))
    )
    roots = keyed.groupBy(F.col("root").alias("key")).agg(
        F.sum("n").alias("n"), F.max(F.struct(F.col("key") == F.col("root"), F.col("n"), F.col("term"))).alias("b")
    ).select("key", "n", F.col("b.term").alias("term"))
    root_of = keyed.select("key", "root")
    # Adjacent words, paired inside each array, counted, then mapped to roots; stop words
    # have no root, so their pairs fall out there.
    size = F.size("toks")
    pairs = kept.where(size > 1).select(
        F.explode(F.arrays_zip(F.slice("toks", 1, size - 1).alias("a"), F.slice("toks", 2, size - 1).alias("b"))).alias("p")
    )
    pair_keys = pairs.groupBy(F.lower("p.a").alias("a"), F.lower("p.b").alias("b")).agg(F.count(F.lit(1)).alias("c"))
    pair_n = (
        pair_keys.join(root_of.select(F.col("key").alias("a"), F.col("root").alias("k1")), "a")
        .join(root_of.select(F.col("key").alias("b"), F.col("root").alias("k2")), "b")
        .groupBy("k1", "k2")
        .agg(F.sum("c").alias("c12"))
    )
    total = words.agg(F.sum("n").alias("t")).select("t").scalar()
    llr = _dunning_llr(F.col("c12").cast("double"), F.col("c1").cast("double"), F.col("c2").cast("double"), total.cast("double"))
    scored = (
        pair_n.join(roots.select(F.col("key").alias("k1"), F.col("n").alias("c1"), F.col("term").alias("t1")), "k1")
        .join(roots.select(F.col("key").alias("k2"), F.col("n").alias("c2"), F.col("term").alias("t2")), "k2")
        .where(llr > collocation_threshold)
    )
    # A pair's count is taken from both of its words.
    usage = scored.select(F.explode(F.array(F.struct(F.col("k1").alias("key"), F.col("c12").alias("u")), F.struct(F.col("k2").alias("key"), F.col("c12").alias("u")))).alias("x"))
    word_use = usage.groupBy(F.col("x.key").alias("key")).agg(F.sum("x.u").alias("u"))
    pair_rows = scored.select(F.concat_ws(" ", "t1", "t2").alias("term"), F.lit("pair").alias("kind"), F.col("c12").alias("n"))
    singles = (
        roots.join(word_use, "key", "left")
        .select("term", F.lit("word").alias("kind"), (F.col("n") - F.coalesce("u", F.lit(0))).alias("n"))
        .where(F.col("n") > 0)
    )
    entries = singles.unionByName(pair_rows)
    order = [F.col("n").desc(), F.col("term").asc(), F.col("kind").asc()]
    top = top_k(entries, order, max_words)
    return top.select(
        F.col("rk").cast("int"), "term", "kind", F.col("n").cast("bigint"),
        (F.col("n") / F.max("n").over(Window.partitionBy())).cast("double").alias("weight"),
    )
