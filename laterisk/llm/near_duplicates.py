"""Near-duplicate documents by Order MinHash, verified by alignment.

Each text becomes windows of five words, labelled with how often the window stood before. A sketch
keeps the two windows with the lowest hashes, in the order of the text, so that equal sketches point
to texts that agree in words and in their order. The texts that share a sketch are a bucket. Each is
aligned with the first text of its bucket; aligned texts are linked, and linked texts form a class.
Where a bucket still holds several classes, all its texts of different classes are compared, so that
like texts of one bucket always end in one class.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.llm.words import mixed, word_hashes
from laterisk.session import work_path

WINDOW_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
BLOCK_WORDS = 1 << 20  # about as many words of a bucket are compared with each other in one go

_SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))
_FACTORS = mixed(_SEEDS) | np.uint64(1)
_NEXT_WORD = np.uint64(0xFF51AFD7ED558CCD)


def labelled_windows(words: np.ndarray) -> np.ndarray:
    """Hash of each five-word window and its number among equal windows; none occurs twice.

    A text of fewer words is one window.
    """
    width = min(WINDOW_WORDS, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    windows = words[:n].copy()
    for i in range(1, width):
        windows = windows * _NEXT_WORD + words[i : i + n]
    windows = mixed(windows)
    order = np.argsort(windows, kind="stable")
    ordered = windows[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    if not first.all():
        at = np.arange(n)
        seen = at - np.maximum.accumulate(np.where(first, at, 0))
        windows[order] = mixed(ordered + seen.astype(np.uint64))
    return windows


def order_sketches(windows: np.ndarray) -> list[int]:
    """For each seed, one number for the two lowest-hashed windows in text order."""
    if not len(windows):
        return []
    found = []
    for seed, factor in zip(_SEEDS, _FACTORS):
        hashes = (windows ^ seed) * factor
        i = j = int(hashes.argmin())
        if len(windows) > 1:
            hashes[i] = np.iinfo(np.uint64).max
            i, j = sorted((i, int(hashes.argmin())))
        found.append((int(windows[i]) * 3 + int(windows[j]) + int(seed)) % 2**64 - 2**63)
    return found


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the longer text's words that lie in windows aligned between two word sequences.

    Windows are aligned in the same order in both texts. Only windows within a band around the
    diagonal count: an alignment that leaves it can't reach ``SIMILARITY``.
    """
    longest = max(len(a), len(b))
    if not len(a) or not len(b) or min(len(a), len(b)) < SIMILARITY * longest:
        return 0.0
    _, i, j = np.intersect1d(
        labelled_windows(a), labelled_windows(b), assume_unique=True, return_indices=True
    )
    near = np.abs(i - j) <= (1 - SIMILARITY) * longest
    i, j = i[near], j[near]
    order = np.argsort(i)
    i, j = i[order], j[order]
    if (np.diff(j) < 0).any():
        kept = longest_rise(j.tolist())
        i, j = i[kept], j[kept]
    return min(covered(i, len(a)), covered(j, len(b))) / longest


def longest_rise(values: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence of distinct values."""
    tails: list[int] = []
    ends: list[int] = []
    previous = []
    for k, value in enumerate(values):
        at = bisect_left(tails, value)
        previous.append(ends[at - 1] if at else -1)
        tails[at : at + 1] = [value]
        ends[at : at + 1] = [k]
    chosen = []
    k = ends[-1] if ends else -1
    while k >= 0:
        chosen.append(k)
        k = previous[k]
    return chosen[::-1]


def covered(starts: np.ndarray, n_words: int) -> int:
    """Words that lie in the windows with these starts, which ascend."""
    if not len(starts):
        return 0
    width = min(WINDOW_WORDS, n_words)
    return int(np.minimum(np.diff(starts), width).sum()) + width


def digest(text: str, words: np.ndarray) -> bytes:
    """Equal for texts with equal words; texts without words must be equal themselves."""
    data = words.tobytes() if len(words) else b"text" + text.encode("utf-8", "replace")
    return hashlib.blake2b(data, digest_size=16).digest()


def sketched(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, text_hash, digest, n_words and sketches of every document with a text.

    A doc_id may stand for several texts; with ``text_hash`` beside it, one text is meant.
    """

    @F.pandas_udf("digest binary, n_words int, sketches array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words = [word_hashes(t) for t in texts]
            yield pd.DataFrame(
                {
                    "digest": [digest(t, w) for t, w in zip(texts, words)],
                    "n_words": [len(w) for w in words],
                    "sketches": [order_sketches(labelled_windows(w)) for w in words],
                }
            )

    some = docs.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), sketch(text).alias("s")
    )
    return some.select("doc_id", "text_hash", "s.*")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """sketch, digest, n_words and leader of every text in a bucket of several, but for the leader.

    The leader is the lowest digest under a sketch, found by a plain aggregation, so no task has to
    hold a bucket.
    """
    buckets = texts.select("digest", "n_words", F.explode("sketches").alias("sketch"))
    leaders = (
        buckets.groupBy("sketch")
        .agg(F.min("digest").alias("leader"), F.max("digest").alias("last"))
        .where("leader < last")
        .select("sketch", "leader")
    )
    return buckets.join(leaders, "sketch").where("digest > leader").select("sketch", "digest", "n_words", "leader")


def aligned_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs whose texts align; ``words`` holds digest and packed word hashes."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([aligned_share(unpacked(x), unpacked(y)) >= SIMILARITY for x, y in zip(a, b)])

    leaders = words.select(F.col("digest").alias("leader"), F.col("words").alias("leader_words"))
    return (
        pairs.join(words, "digest")
        .join(leaders, "leader")
        .where(similar("words", "leader_words"))
        .select("digest", "leader")
    )


def packed_words(text: str) -> Column:
    """The upper halves of the word hashes: four bytes a word are enough to compare two texts."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([(word_hashes(t) >> np.uint64(32)).astype("<u4").tobytes() for t in texts])

    return pack(text)


def unpacked(words: bytes) -> np.ndarray:
    return np.frombuffer(words, "<u4").astype(np.uint64)


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """digest and root of every linked text; linked texts share the lowest digest as root.

    Each turn hands the lowest root to the neighbours and then to the root's own root, which halves
    long chains. Every turn is a written table, so a lost executor costs one turn at most.
    """
    both = work_path(spark, "links")
    links.select("digest", "leader").union(links.select("leader", "digest")).write.parquet(both)
    links = spark.read.parquet(both)
    roots = links.groupBy("digest").agg(F.min(F.least("digest", "leader")).alias("root"))
    while True:
        path = work_path(spark, "roots")
        roots.write.parquet(path)
        roots = spark.read.parquet(path)
        lower = (
            links.join(roots.withColumnRenamed("digest", "leader"), "leader")
            .groupBy("digest")
            .agg(F.min("root").alias("near"))
        )
        own = roots.select(F.col("digest").alias("root"), F.col("root").alias("above"))
        step = roots.join(lower, "digest").join(own, "root").select(
            "digest", F.least("near", "above").alias("root"), (F.least("near", "above") < F.col("root")).alias("moved")
        )
        path = work_path(spark, "step")
        step.write.parquet(path)
        step = spark.read.parquet(path)
        if step.where("moved").isEmpty():
            return roots
        roots = step.select("digest", "root")


def unsettled_blocks(buckets: DataFrame, roots: DataFrame, block_words: int) -> DataFrame:
    """digest and root of texts to compare, by ``block``: any two texts of one bucket that are in
    different classes and near enough in length meet in a block.

    A text is in the group of its length and in that of the next one, as like texts are at most one
    apart. Large groups are cut into parts, and each two parts are a block. Groups of the same texts
    count once. Texts shorter than a window have no near copies.
    """
    length = F.floor(F.log("n_words") / -np.log(SIMILARITY))
    placed = (
        buckets.where(F.col("n_words") >= WINDOW_WORDS)
        .join(roots, "digest", "left")
        .select("sketch", "digest", "n_words", F.coalesce("root", "digest").alias("root"), length.alias("length"))
        .withColumn("group", F.explode(F.array(F.col("length"), F.col("length") + 1)))
    )
    groups = (
        placed.groupBy("sketch", "group")
        .agg(
            F.min("root").alias("first"),
            F.max("root").alias("last"),
            F.max("length").alias("longest"),
            F.sum("n_words").alias("words"),
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("digest")).alias("texts"),
        )
        .where("first < last and longest = group")
        .groupBy("texts", "n", "words")
        .agg(F.min(F.struct("sketch", "group")).alias("g"))
        .select("g.*", F.ceil(F.col("words") / block_words).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    return (
        placed.join(groups, ["sketch", "group"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("digest", "root", F.struct("sketch", "group", F.least(part, "other").alias("a"), F.greatest(part, "other").alias("b")).alias("block"))
    )


def links_in_block(texts: pd.DataFrame) -> pd.DataFrame:
    """Links (digest, leader) between the roots of classes that hold like texts.

    ``texts`` has root and packed words. One text is held against all others at once: the words of the
    others in windows that it has too, in any order, are at least as many as the aligned ones. Only
    where they are enough are two texts aligned.
    """
    texts = texts.sort_values("root")
    roots = texts.root.tolist()
    words = [unpacked(x) for x in texts.words]
    sizes = np.array([len(w) for w in words])
    starts = np.r_[0, np.cumsum(sizes)]
    slots = np.full(starts[-1], 1 << 20)  # this slot stays empty: no window starts at a text's last words
    for start, w in zip(starts, words):
        windows = labelled_windows(w)
        slots[start : start + len(windows)] = windows >> np.uint64(44)
    present = np.zeros((1 << 20) + 1, bool)
    joined: dict[bytes, bytes] = {}

    def top(root: bytes) -> bytes:
        while root in joined:
            root = joined[root]
        return root

    after = 0  # the first text of the next class
    for i, root in enumerate(roots):
        while after < len(roots) and roots[after] <= root:
            after += 1
        if after == len(roots):
            break
        own = slots[starts[i] : starts[i + 1] - WINDOW_WORDS + 1]
        present[own] = True
        found = present[slots[starts[after] :]]
        present[own] = False
        inside = found.copy()
        for shift in range(1, WINDOW_WORDS):
            inside[shift:] |= found[:-shift]
        shared = np.add.reduceat(inside, starts[after:-1] - starts[after], dtype=np.int64)
        for j in after + np.flatnonzero(shared / np.maximum(sizes[after:], sizes[i]) >= SIMILARITY):
            low, high = sorted((top(root), top(roots[j])))
            if low != high and aligned_share(words[i], words[j]) >= SIMILARITY:
                joined[high] = low
    return pd.DataFrame({"digest": list(joined), "leader": list(joined.values())})


def linked_texts(
    spark: SparkSession, buckets: DataFrame, words: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """digest and root of every linked text; like texts that share a bucket have the same root."""
    pairs = buckets.select("digest", "leader").distinct()
    roots = connected(spark, aligned_pairs(pairs, words))
    blocks = unsettled_blocks(buckets, roots, block_words).join(words, "digest")
    links = blocks.groupBy("block").applyInPandas(
        lambda texts: links_in_block(texts[["root", "words"]]), "digest binary, leader binary"
    )
    joined = connected(spark, links.distinct()).select(F.col("digest").alias("own"), F.col("root").alias("joined"))
    known = roots.select("digest", "root").union(joined.select("own", "own")).groupBy("digest").agg(F.min("root").alias("root"))
    return known.join(joined, F.col("root") == F.col("own"), "left").select("digest", F.coalesce("joined", "root").alias("root"))


def classed_texts(spark: SparkSession, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, text_hash and root of every row with a text; exact and near copies have the same root."""
    path = work_path(spark, "sketches")
    sketched(docs, doc_id, text).write.parquet(path)
    rows = spark.read.parquet(path)
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    texts = rows.groupBy("digest").agg(
        F.min(named).alias("name"), F.first("n_words").alias("n_words"), F.first("sketches").alias("sketches")
    )
    buckets_path = work_path(spark, "buckets")
    shared_buckets(texts).write.parquet(buckets_path)
    buckets = spark.read.parquet(buckets_path)

    in_buckets = buckets.select("digest").union(buckets.select("leader")).distinct()
    readers = texts.join(in_buckets, "digest").where("name is not null").select("digest", "name.*")
    words = (
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
        .where("text is not null")
        .join(readers, ["doc_id", "text_hash"])
        .select("digest", packed_words("text").alias("words"))
        .groupBy("digest")  # rows may repeat
        .agg(F.first("words").alias("words"))
    )
    words_path = work_path(spark, "words")
    words.write.parquet(words_path)
    roots = linked_texts(spark, buckets, spark.read.parquet(words_path))
    return rows.join(roots, "digest", "left").select("doc_id", "text_hash", F.coalesce("root", "digest").alias("root"))


def duplicate_classes(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id and class_id of every row; a class holds exact and near copies of each other.

    ``class_id`` is the smallest doc_id of the class. Rows with a null text are each their own
    class; texts without any word are copies only if they are equal. Other columns are not read.
    Pairs with a similarity near the threshold may be missed where they share no sketch.
    """
    classed = classed_texts(spark, docs, doc_id, text)
    classes = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    without = docs.where(F.col(text).isNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(doc_id).alias("class_id")
    )
    return classed.join(classes, "root").select("doc_id", "class_id").unionByName(without)


def one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest doc_id stays.

    Rows that repeat a doc_id and its text count as one document; different texts under one doc_id are
    different documents. Rows without a doc_id can't be told apart and all stay.
    """
    path = work_path(spark, "classes")
    classed_texts(spark, docs, "doc_id", "text").write.parquet(path)
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    kept = spark.read.parquet(path).where("doc_id is not null").groupBy("root").agg(first).select("first.*")
    kept = kept.union(docs.where("text is null").select("doc_id", F.xxhash64("text")))
    kept = kept.toDF("kept_id", "kept_hash")
    same = (docs["doc_id"] == kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    known = docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))
