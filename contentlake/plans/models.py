"""Topic and cluster models of the corpus, fitted with Spark MLlib.

* :func:`lda_topics` fits a five-topic LDA on bag-of-words count vectors of the clean
  corpus (15 full passes: online optimizer over the whole corpus each iteration).
* :func:`kmeans_clusters` fits k-means on TF-IDF vectors of the raw texts, keeping the
  best of ten seeded starts by within-cluster sum of squares.

Feature vectors are built in the JVM (``CountVectorizerModel`` from a known vocabulary,
an element-wise idf scaling and an L2 normaliser), saved once for the iterative fits, and
only the vocabulary and model parameters reach the driver.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml.clustering import KMeans, KMeansModel, LDA, LDAModel, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.operators.similarity import nearest_by_cosine
from contentlake.plans import corpus as C
from contentlake.session import bounded_broadcast, new_job_folder


def saved_vectors(features: DataFrame) -> DataFrame:
    """``features``, written to the shared folder and read back.

    A fit reads its vectors dozens of times. Those of a cached plan stay in as many partitions
    as its last shuffle had, often hundreds of tiny ones; a table is read in few, sized by their bytes.
    """
    path = new_job_folder(features.sparkSession, "vectors")
    features.write.parquet(path)
    return features.sparkSession.read.schema(features.schema).parquet(path)


def side_by_side(spark: SparkSession, fit: Callable[[int], tuple], n: int) -> list[tuple]:
    """``fit(0)`` to ``fit(n - 1)``. Each is a row of short jobs, so together they fill the cluster."""
    with ThreadPool(n) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), range(n))


# ------------------------------------------------------------------------------- LDA


@dataclass
class TopicModel:
    model: LDAModel
    vocabulary: list[str]
    features: DataFrame


def lda_features(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, keep_n: int = 100_000) -> tuple[DataFrame, list[str]]:
    """Per-document count vectors over the corpus dictionary: (path, features), vocabulary.

    Documents without dictionary tokens keep an all-zero vector.
    """
    dictionary = C.corpus_dictionary(docs, stop_words, lemmas, exceptions, keep_n=keep_n)
    vocab = [r["token"] for r in dictionary.orderBy("token_id").select("token").collect()]
    return count_vectors(docs, stop_words, lemmas, exceptions, vocab), vocab


def count_vectors(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, vocab: list[str]) -> DataFrame:
    """Per-document counts of the clean tokens in ``vocab``: (path, features)."""
    stream = C.clean_token_stream(docs, stop_words, lemmas, exceptions, 3)
    per_doc = stream.groupBy("path").agg(F.collect_list("token").alias("tokens"))
    per_doc = docs.select("path").join(per_doc, "path", "left").select(
        "path", F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens")
    )
    cv = CountVectorizerModel.from_vocabulary(vocab or [""], inputCol="tokens", outputCol="features")
    return cv.transform(per_doc).select("path", "features")


def fit_lda(
    docs: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    exceptions: DataFrame,
    k: int = 5,
    passes: int = 15,
    seed: int = 42,
    keep_n: int = 100_000,
    restarts: int = 5,
) -> TopicModel:
    """Fit LDA with symmetric priors; every iteration sees the whole corpus.

    Variational LDA easily settles in a local optimum that merges two topics, so
    ``restarts`` seeded fits (``seed``, ``seed + 1``, ...) are made and the one with the
    highest training log-likelihood is kept.
    """
    vectors, vocab = lda_features(docs, stop_words, lemmas, exceptions, keep_n)
    features = saved_vectors(vectors).persist()

    def fit(i: int) -> tuple[float, int, LDAModel]:
        lda = LDA(
            k=k,
            maxIter=passes,
            seed=seed + i,
            optimizer="online",
            subsamplingRate=1.0,
            learningOffset=1.0,
            optimizeDocConcentration=False,
            featuresCol="features",
        )
        model = lda.fit(features)
        return model.logLikelihood(features), -i, model

    model = max(side_by_side(features.sparkSession, fit, max(restarts, 1)), key=lambda f: f[:2])[2]
    features.unpersist()
    return TopicModel(model, vocab, features)


def lda_topics(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, terms: int = 10, **kw) -> DataFrame:
    """Each topic's ``terms`` most probable dictionary tokens: topic, rank, token, weight."""
    tm = fit_lda(docs, stop_words, lemmas, exceptions, **kw)
    return topic_terms(tm, terms)


def topic_terms(tm: TopicModel, terms: int = 10) -> DataFrame:
    """Rows of (topic, rank, token, weight) from a fitted topic model."""
    spark = tm.features.sparkSession
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate(tm.vocabulary)], "idx int, token string")
    # All terms, so that ties at the cut are settled by token.
    desc = tm.model.describeTopics(max(len(tm.vocabulary), 1))
    exploded = desc.select(
        F.col("topic").cast("int"), F.explode(F.arrays_zip(F.col("termIndices").alias("idx"), F.col("termWeights").alias("w"))).alias("z")
    ).select("topic", F.col("z.idx").cast("int").alias("idx"), F.col("z.w").alias("weight"))
    named = exploded.join(bounded_broadcast(vocab, len(tm.vocabulary) + 1), "idx")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("token").asc())))
    return ranked.where(F.col("rank") <= terms).select("topic", F.col("rank").cast("int"), "token", F.col("weight").cast("double"))


def document_topics(tm: TopicModel) -> DataFrame:
    """Every document's share of each topic, and whether it is the document's main topic
    (largest share, ties by smaller topic).

    A document without dictionary tokens has equal shares and no main topic.
    """
    k = tm.model.describeTopics(1).count()
    scored = tm.model.transform(tm.features).select("path", vector_to_array("topicDistribution").alias("shares"))
    has_tokens = F.aggregate("shares", F.lit(0.0), lambda total, x: total + x) > 0
    shares = F.when(has_tokens, F.col("shares")).otherwise(F.array_repeat(F.lit(1.0 / k), k))
    main = F.when(has_tokens, F.array_position("shares", F.array_max("shares")) - 1).otherwise(-1)
    rows = scored.select("path", main.alias("main"), F.posexplode(shares).alias("topic", "weight"))
    return rows.select("path", "topic", "weight", (F.col("topic") == F.col("main")).alias("is_main"))


def corpus_fingerprint(*tables: DataFrame) -> str:
    """A name for the content of some tables, whatever the order of their rows."""
    parts = []
    for table in tables:
        row = table.select(F.xxhash64(*table.columns).alias("h")).agg(F.count("h").alias("n"), F.bit_xor("h").alias("x"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")).first()
        parts.append(f"{row.n}.{row.x}.{row.s}")
    return hashlib.sha256("/".join(parts).encode()).hexdigest()[:32]


def saved_topic_model(docs: DataFrame, stop_words: DataFrame, lemmas: DataFrame, exceptions: DataFrame, models_dir: str, **settings) -> TopicModel:
    """The topic model of this very corpus, lexicon and ``settings`` of :func:`fit_lda`
    from ``models_dir``; it is fitted and saved there first if there is none.

    The vocabulary is written last, so a model whose saving was cut short is never used.
    """
    spark = docs.sparkSession
    defaults = {name: p.default for name, p in inspect.signature(fit_lda).parameters.items() if p.default is not p.empty}
    fit = "-".join(f"{name}={value}" for name, value in (defaults | settings).items())
    path = f"{models_dir}/{corpus_fingerprint(docs, stop_words, lemmas, exceptions)}/{fit}"
    try:
        words = spark.read.parquet(f"{path}/vocabulary").orderBy("idx").collect()
    except AnalysisException:
        tm = fit_lda(docs, stop_words, lemmas, exceptions, **settings)
        tm.model.write().overwrite().save(f"{path}/model")
        rows = spark.createDataFrame(list(enumerate(tm.vocabulary)), "idx int, token string")
        rows.write.mode("overwrite").parquet(f"{path}/vocabulary")
        return tm
    vocab = [r["token"] for r in words]
    features = count_vectors(docs, stop_words, lemmas, exceptions, vocab)
    return TopicModel(LocalLDAModel.load(f"{path}/model"), vocab, features)


# ------------------------------------------------------------------ related documents


def related_documents(docs: DataFrame, stop_words: DataFrame, n: int = 5, max_features: int = 1000) -> DataFrame:
    """The ``n`` most similar other documents of each document, by the cosine of their
    TF-IDF weights. Every document is compared with all others."""
    weights = saved_vectors(C.tfidf_weights(docs, stop_words, max_features).select(F.col("path").alias("id"), "idx", "weight"))
    near = nearest_by_cosine(weights, max_features, n)
    return near.select(F.col("id").alias("path"), F.col("rank").cast("int"), F.col("other").alias("related_path"), "similarity")


# --------------------------------------------------------------------------- k-means

#: Far more than rounding moves a mean of unit vectors, far less than one more document does.
ROUNDING = 1e-10


@dataclass
class ClusterModel:
    model: KMeansModel
    vocabulary: list[str]
    features: DataFrame
    labels: DataFrame


def tfidf_vectors(docs: DataFrame, stop_words: DataFrame, max_features: int = 1000) -> tuple[DataFrame, list[str]]:
    """L2-normalised TF-IDF vectors per document (zero vector without vocabulary terms),
    equal to :func:`contentlake.plans.corpus.tfidf_features` in long form."""
    counts = C.tfidf_counts(docs, stop_words)
    vocab_df = C.tfidf_vocabulary(counts, docs, max_features).orderBy("idx").select("term", "idf").collect()
    vocab = [r["term"] for r in vocab_df]
    idf = Vectors.dense([float(r["idf"]) for r in vocab_df] or [0.0])
    terms = docs.select(
        "path",
        F.regexp_extract_all(F.lower(F.coalesce(F.col("text"), F.lit(""))), F.lit(C.TERM_PATTERN), 0).alias("terms"),
    )
    cv = CountVectorizerModel.from_vocabulary(vocab or [""], inputCol="terms", outputCol="tf")
    scaled = ElementwiseProduct(scalingVec=idf, inputCol="tf", outputCol="raw").transform(cv.transform(terms))
    normed = Normalizer(p=2.0, inputCol="raw", outputCol="features").transform(scaled)
    return normed.select("path", "features"), vocab


def fit_kmeans(docs: DataFrame, stop_words: DataFrame, k: int = 5, starts: int = 10, seed: int = 42, max_iter: int = 300) -> ClusterModel:
    """Best of ``starts`` seeded k-means fits by training cost, run to convergence.

    A fit has converged when no centre moves by more than rounding does. Partial sums come
    from the executors in any order, so centres that stay in place still differ in their last digits.

    Clusters are renumbered by their first document in path order. Fits that leave a
    cluster empty are only used when every fit does.
    """
    vectors, vocab = tfidf_vectors(docs, stop_words)
    features = saved_vectors(vectors).persist()

    def fit(i: int) -> tuple[tuple[bool, float, int], KMeansModel]:
        km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=ROUNDING, featuresCol="features", predictionCol="raw_cluster")
        model = km.fit(features)
        full = sum(1 for s in model.summary.clusterSizes if s > 0) == k
        return (not full, model.summary.trainingCost, i), model

    model = min(side_by_side(features.sparkSession, fit, starts), key=lambda f: f[0])[1]
    features.unpersist()
    assigned = model.transform(features).select("path", "raw_cluster")
    firsts = assigned.groupBy("raw_cluster").agg(F.min("path").alias("first_path"))
    order = firsts.select("raw_cluster", (F.row_number().over(Window.orderBy("first_path")) - 1).cast("int").alias("cluster"))
    labels = assigned.join(F.broadcast(order), "raw_cluster").select("path", "cluster")
    return ClusterModel(model, vocab, features, labels)


def kmeans_clusters(docs: DataFrame, stop_words: DataFrame, **kw) -> DataFrame:
    """One cluster label (0..k-1) per corpus document."""
    return fit_kmeans(docs, stop_words, **kw).labels


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Documents per cluster label."""
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_docs"))


def cluster_top_terms(labels: DataFrame, tfidf_long: DataFrame, terms: int = 10) -> DataFrame:
    """Each cluster's ``terms`` heaviest centroid terms (sum of weights / cluster size)."""
    sizes = cluster_sizes(labels)
    sums = tfidf_long.join(labels, "path").groupBy("cluster", "term").agg(F.sum("weight").alias("s"))
    cent = sums.join(sizes, "cluster").select("cluster", "term", (F.col("s") / F.col("n_docs")).alias("weight"))
    ranked = cent.withColumn("rank", F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("weight").desc(), F.col("term").asc())))
    return ranked.where(F.col("rank") <= terms).select(F.col("cluster").cast("int"), F.col("rank").cast("int"), "term", F.col("weight").cast("double"))
