"""Per-product history statistics and the product features built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators.quantiles import exact_medians

PRODUCT_FEATURES = [
    "product_freq",
    "product_avg_qty",
    "product_avg_cost",
    "product_avg_planned_delay",
    "product_delay_rate",
]


def product_stats(current: DataFrame) -> DataFrame:
    """Frequency, mean quantity, cost and planned lead time, and delay rate per product_id,
    plus ``shipments`` (current shipments of the product, the weight of row-weighted medians).

    One hash aggregation; the partial (map-side) step combines a hot product's rows on every
    executor before the shuffle, so a product holding a large share of rows costs no more than
    any other. The result has one row per product and grows with the catalogue, so it is joined
    with a shuffle join (AQE splits skewed partitions), never broadcast blindly.
    """
    return (
        current.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("quantity").alias("product_freq"),
            F.avg(F.col("quantity").cast("double")).alias("product_avg_qty"),
            F.avg("shipping_cost_ngn").alias("product_avg_cost"),
            F.avg(C.planned_delay().cast("double")).alias("product_avg_planned_delay"),
            F.avg(C.is_delayed().cast("double")).alias("product_delay_rate"),
            F.count(F.lit(1)).alias("shipments"),
        )
    )


def with_product_stats(df: DataFrame, stats: DataFrame, key: str | None = None) -> DataFrame:
    """Left-join the statistics of each row's product; the row count never changes.

    ``key`` is an optional expression column name used to look the product up (for example a
    trimmed upload text); by default the stored ``product_id`` is matched exactly.
    """
    lookup = stats.select(F.col("product_id").alias("_pkey"), *PRODUCT_FEATURES)
    keyed = df.withColumn("_pkey", F.col(key) if key else F.col("product_id"))
    return keyed.join(lookup, "_pkey", "left").drop("_pkey")


def row_medians(current: DataFrame, stats: DataFrame) -> dict[str, float | None]:
    """Median of each joined statistic over shipment rows (a product counts once per shipment).

    Every current shipment of a product carries that product's statistics, and shipments
    without a product (or statistic) carry nulls, which medians skip; so the row-weighted median
    is the median over the product table with each product weighted by its shipment count —
    one row per product is ranked instead of one row per shipment, and no join is needed.
    ``current`` is kept in the signature for callers whose statistics lack the counts.
    """
    if "shipments" not in stats.columns:
        counts = current.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("shipments"))
        stats = stats.join(counts, "product_id")
    return exact_medians(stats, PRODUCT_FEATURES, weight="shipments")


def product_medians(stats: DataFrame) -> dict[str, float | None]:
    """Median of each statistic over products, each product once (the original scorer's fill)."""
    return exact_medians(stats, PRODUCT_FEATURES)


def product_features(current: DataFrame, stats: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Product statistics per shipment with gaps filled from ``fills``; product_freq as double."""
    joined = with_product_stats(current.select("shipment_id", "product_id"), stats)
    return joined.select(
        "shipment_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(fills.get(c)).cast("double")).alias(c) for c in PRODUCT_FEATURES],
    )
