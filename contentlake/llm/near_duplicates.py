"""Near-duplicate documents by MinHash with tensored banding, verified on whole texts.

Two small collections of sub-keys, each from a few minhashes, are combined pairwise: m
sub-keys on either side give m * m table keys for the minhash work of 2 * m. Documents that
share a table key are candidates. In each table a document is compared with the key's hub
first, so a group of copies costs one comparison for each member instead of one for each
pair. Later rounds take new hubs, one for each group of linked documents and more in every round, until no
key holds two groups whose hubs have not been compared.

Hubs and minhashes find most links cheaply, but may miss some. The last step misses none: two sets
that are alike enough share some of their rarest shingles, and long texts share many of them. So every
pair of texts from two groups that shares as many rare shingles as it must is compared.

A bitmap of each document's shingles bounds how many two documents can share. Only pairs
that the bound leaves open are compared on their texts, so this loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlake.llm.components import connected_components
from contentlake.llm.samples import one_row_per_id, sample_ids, with_texts
from contentlake.llm.storage import Workspace
from contentlake.llm.texthash import PrefixHash, mixed
from contentlake.operators.ranking import top_n_per_group
from contentlake.session import bounded_broadcast

CHUNK_BYTES = 1_000_000
BITMAP_WORDS = 16
SHORT_SET = 256
SAMPLE_DOCUMENTS, FREQUENT_SHINGLES = 4_000, 200_000
SECOND = np.uint64(0xA0761D6478BD642F)


def chunks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of bounded total size, null as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or b"")
        size += len(part[-1])
        if size >= CHUNK_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of each text's words: runs without ASCII white space, A-Z in lower case."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = mixed(PrefixHash(data).of(starts, ends))
    cuts = np.searchsorted(starts, 1 + np.cumsum([len(t) + 1 for t in texts]))
    return iter(np.split(words, cuts[:-1]))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words, or of all if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    shingles = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        shingles = shingles * SECOND + words[i : len(words) - width + 1 + i]
    return np.unique(mixed(shingles + np.uint64(width)))


def sub_keys(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One key per row of ``seeds``, from as many minhashes as the row has numbers."""
    least = np.stack([(shingles[None, :] * row[:, None] ^ row[:, None] >> np.uint64(7)).min(axis=1) for row in seeds])
    return mixed((least * np.arange(1, 2 * least.shape[1], 2, dtype=np.uint64) * SECOND).sum(axis=1, dtype=np.uint64))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """64-bit words in which every shingle sets one bit, chosen by its hash."""
    bits = np.zeros(64 * BITMAP_WORDS, bool)
    bits[shingles % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def may_be_alike(size: str, spare: str, bits: str, other_size: str, other_spare: str, other_bits: str, percent: int) -> Column:
    """False only if two sets of shingles are surely less than ``percent`` % alike.

    ``spare`` is how many shingles a set has beyond the bits they set. A bit that only one
    bitmap has stands for a shingle that the other set lacks, so two sets share no more
    shingles than their bitmaps share bits, plus the smaller of the spare numbers.
    """
    shared_bits = sum((F.bit_count(F.get(bits, F.lit(i)).bitwiseAND(F.get(other_bits, F.lit(i)))) for i in range(1, BITMAP_WORDS)), F.bit_count(F.get(bits, F.lit(0)).bitwiseAND(F.get(other_bits, F.lit(0)))))
    return (100 + percent) * (shared_bits + F.least(spare, other_spare)) >= percent * (F.col(size) + F.col(other_size))


def frequent_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles that several documents of a bounded sample have, and how many have them."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0).to_pylist()):
                found = np.concatenate([shingle_set(words, width) for words in word_hashes(part)])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    sample = with_texts(documents, sample_ids(documents.select("doc_id"), SAMPLE_DOCUMENTS)).select("text")
    shared = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where("count > 1")
    top = shared.orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).collect()
    hashes, counts = np.array([(0, 0), *top], np.int64).T.copy()
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], counts[order]


def least_shared(size: int, percent: int) -> int:
    """How many of its rarest shingles a set of ``size`` shares with every set ``percent`` % alike and no smaller."""
    return 1 + size * percent // 2000


def rarest(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set: as many as a set ``percent`` % alike may lack, and ``least_shared`` more.

    Two sets so much alike always share the ``least_shared`` of the smaller one. That holds for any order that all sets
    follow, so the counts may be estimates; the better they are, the fewer unlike sets meet.
    """
    at = np.searchsorted(frequent, shingles).clip(max=len(frequent) - 1)
    order = np.argsort(np.where(frequent[at] == shingles, counts[at], 0), kind="stable")
    return shingles[order[: len(shingles) * (100 - percent) // 100 + least_shared(len(shingles), percent)]]


def signatures(documents: DataFrame, width: int, percent: int, collection: int, minhashes: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a hash of the whole set), two arrays of sub-keys, ``bits`` and the ``rare`` shingles.

    A document without words has null content, keys, bits and rare shingles.
    """
    frequent, counts = frequent_shingles(documents, width)
    seeds = np.random.default_rng(11).integers(0, 2**63, (2 * collection, minhashes), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], iter(batch.column(0).to_pylist())
            for part in chunks(batch.column(1).to_pylist()):
                for words in word_hashes(part):
                    own = shingle_set(words, width)
                    if len(own):
                        keys = sub_keys(own, seeds).view(np.int64)
                        content = [int(x) for x in np.array([mixed(own).sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(own * SECOND))]).view(np.int64)]
                        rows.append((next(ids), len(own), content, keys[:collection], keys[collection:], bitmap(own), rarest(own, frequent, counts, percent).view(np.int64)))
                    else:
                        rows.append((next(ids), 0, None, None, None, None, None))
            columns = zip(*rows) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "n_shingles", "content", "left", "right", "bits", "rare"])

    many = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), many, many, many, many, many]
    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, content array<long>, left array<long>, right array<long>, bits array<long>, rare array<long>")


def table_keys(signed: DataFrame) -> DataFrame:
    """``key`` and ``doc_id``: every pair of a left and a right sub-key is a table of its own."""
    left = signed.select("doc_id", "right", F.posexplode("left").alias("i", "a"))
    return left.select("doc_id", "i", "a", F.posexplode("right").alias("j", "b")).select(F.xxhash64("i", "j", "a", "b").alias("key"), "doc_id")


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets are at least ``percent`` % alike."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, None
        for batch in batches:
            a, b, kept = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for i, (words, hub) in enumerate(zip(word_sets(batch.column(2)), b)):
                if hub != last:
                    last, other = hub, next(word_sets(batch.column(3).slice(i, 1)))
                common = len(np.intersect1d(words, other, assume_unique=True))
                if 100 * common >= percent * (len(words) + len(other) - common):
                    kept.append(i)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for i in kept], pa.int64()) for x in (a, b)], ["a", "b"])

    def word_sets(column: pa.Array) -> Iterator[np.ndarray]:
        for part in chunks(column.to_pylist()):
            yield from (shingle_set(words, width) for words in word_hashes(part))

    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def pairs_between_groups(distinct: DataFrame, groups: DataFrame, tried: DataFrame | None, ids: DataFrame, work: Workspace, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share enough rare shingles, may be alike and were not tried yet.

    Short sets need few common shingles, so their bitmaps are compared for every shared one. Longer
    sets have many rows here; their bitmaps are compared once for each pair that shares enough.
    """
    moved = groups.where("component <> doc_id").select("doc_id", "component")
    placed = distinct.select("doc_id", "rare").join(bounded_broadcast(moved), "doc_id", "left")
    members = placed.select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("rare").alias("key"))
    same_key = Window.partitionBy("key")
    mixed_keys = members.select("*", F.min("component").over(same_key).alias("low"), F.max("component").over(same_key).alias("high")).where("low < high")
    short_bits = ids.withColumn("bits", F.when(F.col("n_shingles") < SHORT_SET, F.col("bits")))
    sharing = work.save(mixed_keys.select("key", "doc_id", "component").join(short_bits, "doc_id"), "between")
    alike = may_be_alike(*[f"{side}.{c}" for side in "xy" for c in ids.columns[1:]], percent)
    smaller, larger = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    meeting = sharing.alias("x").join(sharing.alias("y"), F.expr("x.key = y.key AND x.component < y.component"))
    possible = meeting.where((100 * smaller >= percent * larger) & F.coalesce(alike, F.lit(True)))
    shared = possible.groupBy(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"), smaller.alias("size")).count()
    enough = shared.where(F.col("count") >= F.expr(f"1 + size * {percent} div 2000")).select("a", "b")
    ordered = enough.join(ids.alias("x"), F.expr("a = x.doc_id")).join(ids.alias("y"), F.expr("b = y.doc_id")).where(alike).select("a", "b")
    return ordered if tried is None else ordered.join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80, collection: int = 9, minhashes: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` % are linked; ``component_id`` is the least id reachable by links, and the
    document that bears it is kept. A document with fewer words has one shingle of them all;
    without words, or with null text, it has none and is linked with nothing. Rows without
    an id are left out, and repeated rows give one row. Other columns are ignored.

    Each side of a table key is ``minhashes`` minhashes, and there are ``collection`` ** 2
    tables. They decide how many links are found early; all others are found at the end.
    """
    work = Workspace(documents.sparkSession)
    documents = one_row_per_id(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")))
    signed = work.save(signatures(documents, width, percent, collection, minhashes), "signatures")
    classes = signed.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    distinct = signed.join(classes, ["content", "doc_id"], "left_semi")
    same_key = Window.partitionBy("key")
    keys = table_keys(distinct).select("*", F.min("doc_id").over(same_key).alias("first"), F.max("doc_id").over(same_key).alias("last"))
    members = work.save(keys.where("first < last").select("key", "doc_id"), "members")
    wanted = members.select("doc_id").distinct()
    texts = work.save(documents.join(wanted, "doc_id", "left_semi"), "texts")
    set_bits = F.aggregate("bits", F.lit(0), lambda n, word: n + F.bit_count(word))
    all_ids = distinct.select("doc_id", "n_shingles", (F.col("n_shingles") - set_bits).alias("spare"), "bits")
    ids = work.save(all_ids.join(wanted, "doc_id", "left_semi"), "ids")
    links, groups = None, ids.withColumns({"component": F.col("doc_id"), "degree": F.lit(0).cast("long")})
    tried, step, hubs_per_key = None, 0, 1
    while True:
        grouped = members.join(groups, "doc_id")
        mixed_keys = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        grouped = work.save(grouped.join(mixed_keys, "key"), f"grouped-{step}")
        if step:
            work.drop(f"grouped-{step - 1}")
            work.drop(f"hubs-{step - 1}")
        if grouped.isEmpty():
            break
        best = grouped.groupBy("key", F.col("component").alias("other")).agg(F.min(F.struct(-F.col("degree"), "doc_id", *ids.columns[1:])).alias("hub"))
        hubs = top_n_per_group(best, ["key"], ["hub"], hubs_per_key).select("key", "other", F.col("hub.doc_id").alias("b"), *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ids.columns[1:]])
        hubs = work.save(hubs, f"hubs-{step}")
        alike = may_be_alike(*ids.columns[1:], *hubs.columns[3:], percent)
        pairs = grouped.join(hubs, "key").where((F.col("component") != F.col("other")) & alike).select(F.col("doc_id").alias("a"), "b").distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = work.save(pairs, f"pairs-{step}")
        found = work.save(verified(pairs, texts, width, percent), f"links-{step}")
        members = grouped.join(hubs.select("key", F.col("other").alias("component")), ["key", "component"], "left_anti").select("key", "doc_id")
        tried = pairs if tried is None else tried.unionByName(pairs)
        hubs_per_key *= 8
        if not found.isEmpty():
            hubs_per_key //= 4
            links = found if links is None else links.unionByName(found)
            components = connected_components(links, work, f"components-{step}")
            degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
            known = components.join(degrees, "id").withColumnRenamed("id", "doc_id")
            groups = work.save(ids.join(known, "doc_id", "left").select(*ids.columns, F.coalesce("component", "doc_id").alias("component"), F.coalesce("degree", F.lit(0)).alias("degree")), f"groups-{step}")
        step += 1
    for name in ("texts", "members", f"grouped-{step}"):
        work.drop(name)
    pairs = work.save(pairs_between_groups(distinct, groups, tried, all_ids, work, percent), "pairs-between")
    work.drop("between")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = work.save(documents.join(bounded_broadcast(compared), "doc_id", "left_semi"), "texts-between")
    found = work.save(verified(pairs, texts, width, percent), "links-between")
    if not found.isEmpty():
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links, work, "components").withColumnRenamed("id", "doc_id")
    representative = classes.select("content", F.col("doc_id").alias("first")).join(groups.select(F.col("doc_id").alias("first"), "component"), "first", "left")
    found = signed.join(representative, "content", "left").select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked group, all columns; rows without an id stay."""
    work = Workspace(documents.sparkSession)
    dropped = work.save(link_documents(documents, width, percent).where("NOT kept").select("doc_id"), "dropped")
    return one_row_per_id(documents).join(dropped, "doc_id", "left_anti").select(documents.columns).unionByName(documents.where("doc_id IS NULL"))
