"""Exact top-k by inner product over a bit-sliced index.

Components become small integers, and each bit of each component is a bitmap over the rows. A query's
scores are added up for all rows at once with bitmap arithmetic, which gives bitmaps of the score's
bits. The top rows are selected from the highest bit downward; rows still tied at the end have equal
scores, and the smaller ids win.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from laterisk.llm.vectors import complete, nearest_rows

STEPS = 64  # a component x becomes floor(STEPS * x)
BLOCK_ROWS = 60_000


class BitSlices:
    """Bitmaps of the components of a block of rows, above each component's minimum."""

    def __init__(self, rows: np.ndarray):
        self.n = len(rows)
        above = (rows - rows.min(axis=0)).astype(np.uint64)
        self.bits = max(1, int(above.max()).bit_length())  # equal rows need a bit too
        slices = np.array([[bitmap(c >> np.uint64(b) & np.uint64(1)) for b in range(self.bits)] for c in above.T])
        slices = slices.reshape(rows.shape[1], self.bits, -1)
        # For negative factors: 2 ** bits - 1 less the component is the complement of its bits.
        self.slices = np.stack((slices, ~slices))
        self.all_rows = bitmap(np.ones(self.n, np.uint64))

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the bits of the inner product with the query, up to a constant, lowest first."""
        size, negative = np.abs(query), (query < 0).astype(int)
        top = int(size.max()).bit_length()
        waiting: list[list[np.ndarray]] = [[] for _ in range(top + self.bits)]
        for a in range(top):
            chosen = np.flatnonzero(size >> a & 1)
            if len(chosen):
                planes = self.slices[negative[chosen], chosen]
                for b in range(self.bits):
                    waiting[a + b].append(planes[:, b])
        result, carried = [], []
        while waiting or carried:
            planes = carried + (waiting.pop(0) if waiting else [])
            total, carried = added(np.concatenate(planes)) if planes else (np.zeros_like(self.all_rows), [])
            result.append(total)
        return result

    def top(self, scores: list[np.ndarray], k: int, without: np.ndarray) -> np.ndarray:
        """The k rows with the highest scores, ties to the first rows."""
        chosen, n_chosen = np.zeros_like(self.all_rows), 0
        tied = self.all_rows & ~without
        for plane in reversed(scores):
            higher = tied & plane
            n = int(np.bitwise_count(higher).sum())
            if n_chosen + n > k:
                tied = higher
            else:
                chosen, n_chosen = chosen | higher, n_chosen + n
                tied = tied & ~plane
        return np.r_[numbers(chosen), numbers(tied)[: k - n_chosen]]


def added(planes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum bit of bitmaps of equal weight, and the carries for the next weight."""
    carried = []
    while len(planes) > 2:
        n = len(planes) // 3
        a, b, c = planes[:n], planes[n : 2 * n], planes[2 * n : 3 * n]
        either = a ^ b
        carried.append(a & b | either & c)
        planes = np.concatenate((either ^ c, planes[3 * n :]))
    if len(planes) == 2:
        carried.append(planes[:1] & planes[1:])
        planes = planes[:1] ^ planes[1:]
    return planes[0], carried


def bitmap(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(flags) // 64) * 64, np.uint8)
    padded[: len(flags)] = flags
    return np.packbits(padded, bitorder="little").view("<u8")


def numbers(bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


def search_slices(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries, ids and scores of the best rows of one block; ids must ascend."""
    rows = np.floor(STEPS * rows).astype(np.int64)
    queries = np.floor(STEPS * queries).astype(np.int64)
    index = BitSlices(rows)
    found = []
    for q, (own, query) in enumerate(zip(query_ids, queries)):
        without = np.zeros_like(index.all_rows)
        for i in range(*np.searchsorted(ids, (own, own + 1))):
            without[i // 64] |= np.uint64(1 << i % 64)
        best = index.top(index.scores(query), k, without)
        found.append((np.full(len(best), q), ids[best], rows[best] @ query))
    return tuple(map(np.concatenate, zip(*found)))


def highest_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and integer inner product (score) of the k highest rows, exactly.

    Queries are the rows where ``is_query`` holds. Vectors that are null, empty or not finite take no
    part. Components must stay below 2 ** 20 in size, so that scores fit 64 bits. Rows that share a
    vec_id count one by one, but none finds another; an empty table gives an empty result.
    """
    some = vectors.select("vec_id", "embedding").where("vec_id is not null").where(complete("embedding"))
    return nearest_rows(
        spark, some, some.where(is_query), k, search_slices, "long", highest_first=True, block_rows=BLOCK_ROWS
    )
