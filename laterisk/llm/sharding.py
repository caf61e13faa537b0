"""Random order and even shards by a two-pass external shuffle, in DataFrame operations only.

The first pass scatters rows over buckets by a seeded hash; a bucket is small enough for a task's
memory. The second pass shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates shuffle) and
numbers the rows through all buckets. Together they give every order the same chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_BYTES = 64 * 2**20
SEED = 7


def shuffled_shards(
    spark: SparkSession,
    docs: DataFrame,
    n_shards: int,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """All rows with ``shard`` (from 0), ``slot`` (their place in it, from 0) and ``bucket``.

    Shards differ by one row at most. Columns of these three names are replaced; all others stay.
    Null texts and ids are ordinary values. Rows equal in id and text share a bucket. Columns must
    be sortable, which maps aren't: ties are ordered by them, so that a repeated task agrees.
    """
    rest = docs.drop("shard", "slot", "bucket")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)))).first()[0] or 0
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // bucket_bytes))

    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    scattered = rest.select(
        F.pmod(key, F.lit(n_buckets)).cast("int").alias("bucket"),
        F.struct(F.xxhash64(key).alias("key"), F.struct(*(F.col(f"`{c}`") for c in rest.columns)).alias("row")).alias("item"),
    )
    buckets = (
        scattered.repartition("bucket")
        .groupBy("bucket")
        .agg(F.shuffle(F.array_sort(F.collect_list("item")), F.lit(seed)).alias("items"))
    )
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = (
        scattered.groupBy(F.col("bucket").alias("b"))
        .agg(F.count("*").alias("n"))
        .select("b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(all_rows).alias("rows"))
    )
    place = F.col("start") + F.col("pos")
    first = lambda shard: F.expr(f"({shard} * rows + {n_shards - 1}) div {n_shards}")  # its first place
    return (
        buckets.join(sizes, F.col("bucket") == F.col("b"))
        .select("bucket", "start", "rows", F.posexplode("items").alias("pos", "item"))
        .withColumn("place", place)
        .withColumn("shard", F.expr(f"cast(place * {n_shards} div rows as int)"))
        .withColumn("slot", F.col("place") - first("shard"))
        .select("item.row.*", "shard", "slot", "bucket")
    )


def write_shards(shards: DataFrame, path: str) -> None:
    """Writes one folder per shard, each file in slot order. Fails if path exists."""
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of written shards; ``schema`` is theirs, as a table without rows has no file to tell it."""
    return spark.read.schema(schema).parquet(path)
