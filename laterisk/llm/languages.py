"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound by multiplying their
vectors, each rotated by its place; a text is the sum of its bound triples, and a language the sum of
its texts. A text belongs to the language whose vector has the highest cosine with its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
MOST_ROWS = 2_000  # documents of each language that are learnt from
KEPT_TRIPLES = 50_000
UNKNOWN = "und"
GAP = 0  # stands for whatever is between letters


class Profiles:
    """Vectors of texts; keeps the vectors of the triples seen last, up to a fixed number."""

    def __init__(self) -> None:
        points = range(sys.maxunicode + 1)
        self.is_letter = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((1024, DIMENSIONS), np.float32)

    def letter(self, point: int) -> np.ndarray:
        if point not in self.letters:
            signs = np.random.default_rng(point).integers(0, 2, DIMENSIONS)
            self.letters[point] = (2 * signs - 1).astype(np.int8)
        return self.letters[point]

    def row(self, triple: int) -> int:
        if triple not in self.rows:
            n = len(self.rows)
            if n == len(self.vectors):
                self.vectors = np.concatenate((self.vectors, np.empty_like(self.vectors)))
            a, b, c = (self.letter(triple >> shift & 0x1FFFFF) for shift in (42, 21, 0))
            self.vectors[n] = np.roll(a, 2) * np.roll(b, 1) * c
            self.rows[triple] = n
        return self.rows[triple]

    def of(self, text: str | None) -> np.ndarray | None:
        """The text's vector at length 1; None without letters."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        points = np.where(self.is_letter[points], points, GAP)
        if not points.any():
            return None
        points = np.r_[GAP, points, GAP]
        points = points[np.r_[True, (points[1:] != GAP) | (points[:-1] != GAP)]]
        triples, counts = np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)
        if len(self.rows) > KEPT_TRIPLES:
            self.rows.clear()
            self.letters.clear()
        total = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(triples), KEPT_TRIPLES):
            rows = [self.row(t) for t in triples[i : i + KEPT_TRIPLES].tolist()]
            total += counts[i : i + KEPT_TRIPLES].astype(np.float32) @ self.vectors[rows]
        return total / (np.linalg.norm(total) or 1)


def fit_languages(docs: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """The vector of each value of ``lang``, as rows (lang, place, value).

    Learns from about ``most_rows`` documents of each language, chosen by a hash of their id: a share
    of each language is taken, so no language has to be sorted. Rows with a null language, or with a
    text without letters, aren't learnt from.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = known.groupBy("lang").agg((F.lit(float(most_rows)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rows = known.join(F.broadcast(shares), "lang").where(chance < F.col("share"))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            for text, lang in zip(batch.text, batch.lang):
                vector = profiles.of(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(float)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": range(DIMENSIONS), "value": total})

    parts = rows.select("text", "lang").mapInPandas(bundle, "lang string, place int, value double")
    return parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))


def language_of(spark: SparkSession, languages: DataFrame, text: str = "text") -> Column:
    """Struct (lang_pred, score): the nearest language and the cosine with it, at least 0.

    Texts that are null or have no letter get ``und`` and 0, as do all if no language was learnt. The
    vectors are broadcast: there is one of fixed length for each language.
    """
    table = languages.toPandas().pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy(np.float32).reshape(-1, DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    shared = spark.sparkContext.broadcast((list(table.index), vectors / np.where(lengths, lengths, 1)))

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, known = shared.value
        profiles = Profiles()
        for texts in batches:
            found = []
            for text in texts:
                vector = profiles.of(text) if names else None
                if vector is None:
                    found.append((UNKNOWN, 0.0))
                else:
                    cosines = known @ vector
                    best = int(cosines.argmax())
                    found.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(F.col(text))
