"""Searches a set of query vectors against all vectors, in blocks of both.

Queries are taken in groups of bounded size. A group is broadcast, every task searches its own rows
for it, and the best rows of all tasks are merged. Each group's result is a written table part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laterisk.session import work_path

QUERY_ROWS = 10_000
FOUND = "query_id long, vec_id long, score {type}"

# ids and vectors of a block, ids and vectors of the queries, number of rows wanted
# -> positions of queries, ids and scores of the rows found
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def complete(vector: str) -> Column:
    """Whether a vector is neither null nor empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def nearest_rows(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: Search,
    score_type: str,
    highest_first: bool,
    block_rows: int,
) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows of each query, ties to the smaller vec_id.

    Both tables have the columns vec_id and embedding. A row is never found by its own vec_id, nor by
    a query of another length. Without queries or rows the result is empty.
    """
    schema = FOUND.format(type=score_type)
    path = work_path(spark, "nearest")
    spark.createDataFrame([], f"query_id long, rank int, vec_id long, score {score_type}").write.parquet(path)
    n_groups = -(-queries.count() // QUERY_ROWS)
    group = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_groups)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if highest_first else F.asc("score"), "vec_id")
    for i in range(n_groups):
        some = queries.where(group == i).select("vec_id", "embedding").toPandas()
        shared = spark.sparkContext.broadcast(by_length(some))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block in blocks(batches, block_rows):
                for length, (ids, rows) in by_length(block).items():
                    if length in shared.value:
                        query_ids, wanted = shared.value[length]
                        at, found, scores = search(ids, rows, query_ids, wanted, k)
                        yield pd.DataFrame({"query_id": query_ids[at], "vec_id": found, "score": scores})

        found = vectors.select("vec_id", "embedding").mapInPandas(find, schema)
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        shared.destroy()
    return spark.read.parquet(path)


def by_length(rows: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """ids and vectors, in the order of ids, for each length of vector."""
    rows = rows.sort_values("vec_id", kind="stable")
    return {
        int(length): (some.vec_id.to_numpy(np.int64), np.stack(some.embedding.to_list()).astype(np.float64))
        for length, some in rows.groupby(rows.embedding.map(len))
    }


def blocks(batches: Iterator[pd.DataFrame], n_rows: int) -> Iterator[pd.DataFrame]:
    """The batches joined to frames of at least ``n_rows`` rows, but for the last."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += len(batch)
        if size >= n_rows:
            yield pd.concat(some)
            some, size = [], 0
    if size:
        yield pd.concat(some)
