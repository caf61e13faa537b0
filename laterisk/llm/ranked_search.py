"""Ranks documents for text queries by summed term scores, exactly.

Documents are searched in blocks. In a block, the lists of a query's rare terms are added up at once
(term at a time). Their sums then act as one more list beside those of the frequent terms, and all of
them are walked in document order (document at a time). Each list has an upper bound. Lists that can't
lift a document into the result by themselves offer no candidates, and are only looked up for documents
that others offer and that can still reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laterisk.llm.terms import terms
from laterisk.session import work_path

FOUND = 50
ITEMS_AT_ONCE = 2_000  # queries whose terms are broadcast together
SHORT_SHARE = 1 / 50  # a term in fewer of a block's documents has a short list
STEP = 1_024  # documents walked before the bounds are looked at again
MERGE_PARTS = 32


@dataclass
class Collection:
    """What the scores need to know about all documents."""

    n_docs: int
    n_words: int
    weights: np.ndarray  # of each term

    @classmethod
    def of(cls, n_docs: int, n_words: int, holders: np.ndarray) -> Collection:
        weights = [floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders]
        return cls(n_docs, n_words, np.array(weights, np.int64))

    def scores(self, term: np.ndarray, times: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Score of terms that occur ``times`` times in documents of ``n_words`` words."""
        length = 50 + 50 * n_words * self.n_docs // self.n_words
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))


@dataclass
class Postings:
    """Where the terms of the queries occur in a block, by term, then by document."""

    n_words: np.ndarray  # of each document
    term: np.ndarray
    doc: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series, numbers: dict[bytes, int]) -> Postings:
        sizes, found, n_found = [], [], []
        for text in texts:
            words = terms(text)
            known = [i for i in map(numbers.get, words) if i is not None]
            sizes.append(len(words))
            found.append(np.array(known, np.int64))
            n_found.append(len(known))
        n = len(sizes)
        places = np.concatenate([np.empty(0, np.int64), *found]) * n + np.repeat(np.arange(n), n_found)
        places, times = np.unique(places, return_counts=True)
        return cls(np.array(sizes, np.int64), places // n, places % n, times)


@dataclass
class ScoredList:
    docs: np.ndarray  # ascending
    scores: np.ndarray

    @property
    def bound(self) -> int:
        return int(self.scores.max()) if len(self.scores) else 0

    def at(self, docs: np.ndarray) -> np.ndarray:
        """Scores of some documents, 0 where they aren't in the list."""
        place = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[place] == docs, self.scores[place], 0)


def summed(lists: list[ScoredList]) -> ScoredList:
    docs, place = np.unique(np.concatenate([x.docs for x in lists]), return_inverse=True)
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, place, np.concatenate([x.scores for x in lists]))
    return ScoredList(docs, scores)


class Best:
    """The best documents of one query so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score with which a further document could enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids, ids], np.r_[self.scores, scores]
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_block(lists: list[ScoredList], ids: np.ndarray, best: Best) -> None:
    """Adds the documents of a block that belong to the best; ``lists`` has one list a term."""
    short = [x for x in lists if len(x.docs) <= SHORT_SHARE * len(ids)]
    walked = [x for x in lists if len(x.docs) > SHORT_SHARE * len(ids)] + ([summed(short)] if short else [])
    walked.sort(key=lambda x: x.bound)
    reach = np.cumsum([x.bound for x in walked])
    for start in range(0, len(ids), STEP):
        # Documents that are only in the first lists can't reach the result.
        first = int(np.searchsorted(reach, best.needed))
        if first == len(walked):
            return
        total, offered = np.zeros(STEP, np.int64), np.zeros(STEP, bool)
        for x in walked[first:]:
            part = slice(*np.searchsorted(x.docs, (start, start + STEP)))
            total[x.docs[part] - start] += x.scores[part]
            offered[x.docs[part] - start] = True
        docs = np.flatnonzero(offered)
        scores = total[docs]
        docs += start
        for i in range(first - 1, -1, -1):
            able = scores + reach[i] >= best.needed
            docs, scores = docs[able], scores[able]
            if not len(docs):
                break
            scores = scores + walked[i].at(docs)
        able = scores >= best.needed
        best.add(ids[docs[able]], scores[able])


def collection_of(docs: DataFrame, numbers: dict[bytes, int]) -> Collection:
    """Counts over all documents that have a word. One row a term reaches the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_docs = n_words = 0
        holders = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            block = Postings.of(batch.text, shared.value)
            n_docs += int((block.n_words > 0).sum())
            n_words += int(block.n_words.sum())
            holders += np.bincount(block.term, minlength=len(holders))
        yield pd.DataFrame({"term": range(-2, len(holders)), "n": np.r_[n_docs, n_words, holders]})

    counted = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = {row.term: row.n for row in counted.collect()}
    return Collection.of(n.get(-2, 0), n.get(-1, 0), np.array([n.get(i, 0) for i in range(len(numbers))], np.int64))


def best_in_blocks(docs: DataFrame, items: dict[int, list[int]], numbers: dict[bytes, int], k: int) -> DataFrame:
    """item_id, doc_id and score of the k best documents of each task."""
    shared = docs.sparkSession.sparkContext.broadcast((items, numbers, collection_of(docs, numbers)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, numbers, collection = shared.value
        best = {item: Best(k) for item in items}
        for batch in batches:
            block = Postings.of(batch.text, numbers)
            scores = collection.scores(block.term, block.times, block.n_words[block.doc])
            ends = np.searchsorted(block.term, np.arange(len(numbers) + 1))
            ids = batch.doc_id.to_numpy(np.int64)
            for item, wanted in items.items():
                parts = [slice(ends[t], ends[t + 1]) for t in wanted if ends[t] < ends[t + 1]]
                search_block([ScoredList(block.doc[p], scores[p]) for p in parts], ids, best[item])
        for item, found in best.items():
            if len(found.ids):
                yield pd.DataFrame({"item_id": item, "doc_id": found.ids, "score": found.scores})

    return docs.where("doc_id is not null").mapInPandas(search, "item_id long, doc_id long, score long")


def ranked_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = FOUND) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents of each item, from rank 1.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored. Documents
    with score 0 are never found, so null, empty and wordless texts find nothing and aren't found. Rows
    that share an item_id are one query with the terms of all. Each row of ``docs`` is a document, also
    if it repeats; rows without an id take no part in either table, but count as documents.
    """
    path = work_path(spark, "ranked")
    spark.createDataFrame([], "item_id long, rank int, doc_id long, score long").write.parquet(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    queries = items.where("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    n_groups = -(-queries.count() // ITEMS_AT_ONCE)
    order = [F.desc("score"), F.asc("doc_id")]
    in_part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))).orderBy(*order)
    of_item = Window.partitionBy("item_id").orderBy(*order)
    for i in range(n_groups):
        numbers: dict[bytes, int] = {}
        wanted: dict[int, set[int]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == i).toLocalIterator():
            wanted.setdefault(row.item_id, set()).update(numbers.setdefault(t, len(numbers)) for t in terms(row.text))
        found = best_in_blocks(texts, {item: sorted(t) for item, t in wanted.items()}, numbers, k)
        # Each item's rows are cut in parts first, so that no single task ranks those of all blocks.
        few = found.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= k)
        best = few.withColumn("rank", F.row_number().over(of_item)).where(F.col("rank") <= k)
        best.select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path)
    return spark.read.parquet(path)
