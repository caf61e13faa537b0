"""Draws documents that resemble a target collection, without replacement.

Single words and pairs of neighbours are counted in hashed buckets. A document's weight is the mean
log-ratio of its buckets between the target and all documents, looked up in one array. Gumbel noise
from a hash of the id is added, so that the documents with the highest scores are a weighted draw.

Where the draw ends is found without sorting all scores: a quantile sketch brackets the cutoff, exact
counts outside the bracket prove or widen it, and only the rows inside are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.llm.terms import terms
from laterisk.operators.joins import materialize
from laterisk.operators.running import running_aggregates

BUCKETS = 10_000
LEAST_WORDS = 20  # shorter documents are never drawn
PERCENT = 25
SEED = 7
SKETCH_ACCURACY = 10_000


def feature_buckets(text: bytes | None) -> np.ndarray:
    """Bucket of each word and of each two words joined by a space, repeats counted."""
    words = terms(text)
    single = list(map(crc32, words))
    pairs = map(crc32, islice(words, 1, None), map(crc32, repeat(b" "), single))
    return np.fromiter(chain(single, pairs), np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Number of features of all texts in each bucket; the driver gets one sum a bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.text:
                total += np.bincount(feature_buckets(value), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": range(BUCKETS), "n": total})

    counted = texts.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the smoothed log-ratio of each bucket's share in the target and the source."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * s / ((source + 1.0) * t)
    return np.array([floor(1000 * log(r)) for r in ratios], np.int64)


def document_weight(spark: SparkSession, gains: np.ndarray, text: str = "text") -> Column:
    """Struct (n_words, n_features, weight) of a text; without words all are 0."""
    shared = spark.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            buckets = feature_buckets(value)
            n = len(buckets)
            rows.append(((n + 1) // 2, n, int(shared.value[buckets].sum()) // n if n else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(F.col(text).cast("binary"))


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel variable, the same whenever seed and key are."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share))).cast("long")


def bracket(rows: DataFrame, n: int, n_rows: int) -> tuple[int, int, int]:
    """Scores low and high with the n-th highest score between them, and the number of rows above high."""
    margin = 2 / SKETCH_ACCURACY
    while True:
        ends = [max(0.0, 1 - n / n_rows - margin), min(1.0, 1 - n / n_rows + margin)]
        low, high = rows.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY).alias("ends")).first().ends
        above, reached = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < n <= reached:
            return low, high, above
        margin *= 4


def with_ranks(scored: DataFrame, n: int, n_rows: int, able: Column) -> DataFrame:
    """Adds ``rank`` to the n rows with the highest score among those where ``able`` holds.

    Equal scores rank by ``doc_id``, null first. ``scored`` should be a written table.
    """
    unranked = F.lit(None).cast("long").alias("rank")
    if n == 0:
        return scored.select("*", unranked)
    able_rows = scored.where(able)
    low, high, above = bracket(able_rows, n, n_rows)
    inside = able_rows.where(F.col("score").between(low, high)).select((-F.col("score")).alias("order"), "doc_id", F.lit(1).alias("one"))
    last = running_aggregates(inside, ["order", "doc_id"], ["one"]).where(F.col("cum_one") == n - above).first()
    in_tie = F.coalesce(F.col("doc_id") <= F.lit(last.doc_id), F.col("doc_id").isNull())
    drawn = able & ((F.col("score") > -last.order) | ((F.col("score") == -last.order) & in_tie))
    ordered = scored.where(drawn).withColumns({"order": -F.col("score"), "one": F.lit(1)})
    # Repeated ids can tie at the cutoff, so the last ranks are checked too.
    ranks = running_aggregates(ordered, ["order", "doc_id"], ["one"]).select(
        *scored.columns, F.when(F.col("cum_one") <= n, F.col("cum_one")).cast("long").alias("rank")
    )
    return ranks.unionByName(scored.where(~drawn).select("*", unranked))


def importance_draw(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document; null ranks aren't drawn.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored. ``percent`` of the
    documents with at least ``least_words`` words are drawn. Null and empty texts have no features,
    weight 0 and no rank. Each row counts as a document, also if ids or texts repeat; rows of one id
    share their noise. Without target texts all buckets count as equally likely there.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", document_weight(spark, gains).alias("w")).select("doc_id", "w.*")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))))
    able = F.col("n_words") >= least_words
    n_rows = scored.where(able).count()
    return with_ranks(scored, percent * n_rows // 100, n_rows, able)


def drawn_documents(docs: DataFrame, draw: DataFrame) -> DataFrame:
    """The documents whose id was drawn, with all their columns."""
    ids = draw.where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["drawn_id"]), "left_semi")
