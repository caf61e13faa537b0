"""Mixes sources to target weights by exact word budgets.

Each document gets a random key from a seeded hash. Within a source, documents are taken in the order
of their keys until the source's budget is used up, after as many whole turns through the source as
fit in it. Key ranges form blocks: totals per block give each block its start, and a window inside
the block does the rest, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_TURNS = 2.0
BLOCK_ROWS = 50_000
SEED = 11

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_TURNS
) -> DataFrame:
    """mix_source, source_size and target of each source.

    Sources in code-point order, null last, take the weights in turn. The mix holds ``share`` of all
    words; no source gives more than ``most`` times its size, and what it can't give goes to the
    others by weight. So every source gets min(level * weight, limit), where one level fits all.
    """
    totals = sizes.groupBy("mix_source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("mix_source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    levels = (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("words", share * F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("words") - F.col("full")) / F.col("weight_left"))
    )
    # Sources are full up to the first whose limit is above the level; that level holds for the rest.
    open_level = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("full", "level"))).over(everything)
    return levels.withColumn("open", open_level).select(
        "mix_source",
        "source_size",
        F.coalesce(F.least("limit", F.col("open.level") * F.col("weight")), "limit").alias("target"),
    )


def mixed_sources(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_TURNS,
    seed: int = SEED,
) -> DataFrame:
    """Every document with what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (both of its source), ``turns`` (whole copies
    taken) and ``cut_words`` (words of one more copy, which only the document at the cut gives in
    part). Columns of these names are replaced. A null text has no words; null is a source too. Equal
    input gives equal results: the key depends on doc_id, text and seed alone.
    """
    added = ("size", "source_size", "target", "turns", "cut_words")
    rest = docs.drop(*added)
    inside = {c: f"own_{i}" for i, c in enumerate(rest.columns)}  # can't clash with the names used here
    names = [F.col(own).alias(c) for c, own in inside.items()]
    doc_id, text, source = inside[doc_id], inside[text], inside[source]
    sized = (
        rest.toDF(*inside.values())
        .withColumn("size", word_count(text))
        .withColumn("mix_source", F.col(source))
        .withColumn("mix_key", F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)))
    )
    least = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    n_blocks = max(least, docs.count() // BLOCK_ROWS)
    width = 2**64 // n_blocks + 1
    sized = sized.withColumn("mix_block", F.floor(F.col("mix_key") / F.lit(float(width))).cast("long"))

    targets = source_targets(sized, weights, share, most)
    in_order = Window.partitionBy("mix_source").orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        sized.groupBy("mix_source", "mix_block")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("block_start", F.coalesce(F.sum("block_size").over(in_order), F.lit(0)))
        .join(targets.withColumnRenamed("mix_source", "s"), F.col("mix_source").eqNullSafe(F.col("s")))
        .select(F.col("mix_source").alias("s"), F.col("mix_block").alias("b"), "block_start", "source_size", "target")
    )
    in_block = (
        Window.partitionBy("mix_source", "mix_block")
        .orderBy("mix_key", doc_id, "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turns = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - F.col("turns") * F.col("source_size")).cast("long")
    return (
        sized.withColumn("mix_start", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
        .join(blocks, F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("mix_block") == F.col("b")))
        .withColumn("turns", turns.cast("int"))
        .withColumn("cut_words", left - F.col("block_start") - F.col("mix_start"))
        .withColumn("cut_words", F.greatest(F.lit(0), F.least("size", "cut_words")).cast("long"))
        .withColumn("turns", F.col("turns") + ((F.col("cut_words") == F.col("size")) & (F.col("size") > 0)).cast("int"))
        .withColumn("cut_words", F.when(F.col("cut_words") < F.col("size"), F.col("cut_words")).otherwise(0))
        .select(*names, *added)
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, always whole.

    The document at a source's cut is added if at least half of it fits. Documents without words cost
    nothing and stay once.
    """
    times = F.when(F.col("size") == 0, 1).otherwise(
        F.col("turns") + (2 * F.col("cut_words") >= F.col("size")).cast("int")
    )
    names = [c for c in mixed.columns if c not in ("size", "source_size", "target", "turns", "cut_words")]
    return (
        mixed.withColumn("mix_times", times)
        .where("mix_times > 0")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_times")))
        .select(*(F.col(f"`{c}`") for c in names))
    )
