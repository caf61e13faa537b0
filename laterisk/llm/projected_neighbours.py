"""Approximate nearest neighbours by stable random projections in a kd-tree.

Projected to a few normal directions, the squared distance of two vectors is their true one times a
chi-square variable. So rows are taken from the tree in the order of their projected distance and
verified by the true one, until a still nearer row would have to be an unlikely draw of that variable.
"""

from __future__ import annotations

from math import exp

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.llm.vectors import complete, nearest_rows

PROJECTIONS = 24  # even, for the closed form below
CONFIDENCE = 0.9  # chance that a true neighbour at the limit is met before the search stops
LEAF_ROWS = 256
STEP_ROWS = 256  # rows verified before the stopping test is made again
BLOCK_ROWS = 50_000
SEED = 5


def chi_square_quantile(p: float, degrees: int) -> float:
    """Where the chi-square distribution function reaches p, for an even number of degrees."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        term = total = 1.0
        for j in range(1, degrees // 2):
            term *= x / 2 / j
            total += term
        low, high = (x, high) if 1 - exp(-x / 2) * total < p else (low, x)
    return high


class ProjectedTree:
    """Projected rows, in leaves of a kd-tree that halves the widest side."""

    def __init__(self, points: np.ndarray):
        self.points = points
        open_nodes, self.leaves = [np.arange(len(points))], []
        while open_nodes:
            rows = open_nodes.pop()
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                continue
            some = points[rows]
            side = int(np.ptp(some, axis=0).argmax())
            order = np.argpartition(some[:, side], len(rows) // 2)
            open_nodes += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.low = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self.high = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def nearest(self, point: np.ndarray):
        """Rows in ascending order of their squared distance, with these distances, part by part."""
        gaps = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)
        order = np.argsort(gaps)
        rows, distances = np.empty(0, np.int64), np.empty(0)
        at, step = 0, 2
        while at < len(order):
            some = np.concatenate([self.leaves[i] for i in order[at : at + step]])
            rows = np.r_[rows, some]
            distances = np.r_[distances, ((self.points[some] - point) ** 2).sum(axis=1)]
            at, step = at + step, step * 2
            # Rows of later leaves can't be nearer than the next gap.
            ready = distances <= (gaps[order[at]] if at < len(order) else np.inf)
            ascending = np.argsort(distances[ready])
            yield rows[ready][ascending], distances[ready][ascending]
            rows, distances = rows[~ready], distances[~ready]


class ProjectedSearch:
    """Searches the blocks of a task in turn; rows must beat the best ones of the blocks before.

    ``verified`` counts the true distances worked out.
    """

    def __init__(self) -> None:
        self.reached: dict[tuple[int, int], np.ndarray] = {}  # distances of the best rows by length and query
        self.verified = 0

    def __call__(
        self, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of queries, ids and distances of the rows found for each query in one block."""
        directions = np.random.default_rng(SEED).standard_normal((rows.shape[1], PROJECTIONS))
        tree, wanted = ProjectedTree(rows @ directions), queries @ directions
        limit = chi_square_quantile(CONFIDENCE, PROJECTIONS)
        found = []
        for q, (own, query, point) in enumerate(zip(query_ids, queries, wanted)):
            best = self.reached.get((rows.shape[1], q), np.empty(0))
            near, near_ids = [], []
            for some, projected in tree.nearest(point):
                done = False
                for start in range(0, len(some), STEP_ROWS):
                    done = len(best) == k and projected[start] > limit * best[-1] ** 2
                    if done:
                        break
                    part = some[start : start + STEP_ROWS]
                    part = part[ids[part] != own]
                    distances = np.sqrt(((rows[part] - query) ** 2).sum(axis=1))
                    self.verified += len(part)
                    near.append(distances)
                    near_ids.append(ids[part])
                    best = np.sort(np.r_[best, distances])[:k]
                if done:
                    break
            self.reached[rows.shape[1], q] = best
            if near:
                near, near_ids = np.concatenate(near), np.concatenate(near_ids)
                chosen = np.lexsort((near_ids, near))[:k]
                chosen = chosen[near[chosen] <= (best[-1] if len(best) else np.inf)]
                found.append((np.full(len(chosen), q), near_ids[chosen], near[chosen]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        return tuple(map(np.concatenate, zip(*found)))


def approximate_neighbours(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and Euclidean distance (score) of about the k nearest rows.

    Queries are the rows where ``is_query`` holds. Vectors that are null, empty, zero or not finite
    take no part. Distances are exact; a true neighbour is missed with a small chance. Rows that share a
    vec_id count one by one, but none finds another; an empty table gives an empty result.
    """
    some = vectors.select("vec_id", "embedding").where(
        "vec_id is not null"
    ).where(complete("embedding") & F.exists("embedding", lambda x: x != 0))
    return nearest_rows(
        spark, some, some.where(is_query), k, ProjectedSearch(), "double", highest_first=False, block_rows=BLOCK_ROWS
    )
