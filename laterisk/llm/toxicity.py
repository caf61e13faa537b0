"""Toxicity: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

Every feature has its own learning rate, and an L1 penalty keeps the weight of most features at zero.
What is left is a small table that is broadcast to score texts of any number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.llm.words import mixed, word_hashes

BITS = 22
MOST_ROWS = 30_000  # labelled documents that are learnt from
TURNS = 2
ALPHA, BETA, L1, L2 = 1.0, 1.0, 2.0, 1.0
THRESHOLD = 0.3
ALWAYS_ON = 0  # this feature is in every text


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the words, pairs and pairs with a gap of one word that a text holds."""
    words = word_hashes(text)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    gaps = words[:-2] * np.uint64(5) + words[2:]
    hashed = np.concatenate((words, mixed(pairs), mixed(gaps))) >> np.uint64(64 - BITS)
    found = np.unique(hashed.astype(np.int64))
    return found if len(found) and found[0] == ALWAYS_ON else np.r_[ALWAYS_ON, found]


class Ftrl:
    """Binary logistic regression; one step for each example."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(2**BITS), np.zeros(2**BITS)

    def weights(self, i: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[i], self.n[i]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, i: np.ndarray, label: int) -> None:
        w = self.weights(i)
        gradient = probability(w.sum()) - label
        n = self.n[i]
        self.z[i] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self.n[i] = n + gradient**2


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Weights (feature, weight) that tell texts with ``toxic`` 1 from texts with 0.

    Learns from at most ``most_rows`` labelled documents, the first by a hash of their id; this bound
    lets one task fit the weights in order. Null labels and texts aren't learnt from; of several
    labels of a document the highest counts.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t).astype("<u4").tobytes() for t in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "toxic": batch.toxic, "features": found})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Ftrl()
        for batch in batches:
            for _ in range(TURNS):
                for found, toxic in zip(batch.features, batch.toxic):
                    model.learn(np.frombuffer(found, "<u4").astype(np.int64), int(toxic == 1))
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": kept, "weight": weights[kept]})

    return (
        rows.mapInPandas(extract, "doc_id long, toxic int, features binary")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
        .mapInPandas(fit, "feature long, weight double")
    )


def toxicity_score(spark: SparkSession, weights: DataFrame, text: str = "text") -> Column:
    """Probability that a text is toxic. Null and wordless texts get that of no known feature.

    The weights are broadcast: there are at most 2 ** BITS, and the penalty leaves far fewer.
    """
    table = weights.toPandas()
    shared = spark.sparkContext.broadcast((table.feature.to_numpy(np.int64), table.weight.to_numpy(float)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = np.zeros(2**BITS, np.float32)
        weight[shared.value[0]] = shared.value[1]
        for texts in batches:
            yield pd.Series([probability(weight[features(t)].sum()) for t in texts], dtype=float)

    return score(F.col(text))
