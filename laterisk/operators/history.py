"""Delivery history: merge loads into current shipments, derive labels and calendar features.

The history holds one row per *load* of a shipment record; a shipment is loaded again when its
status changes and some loads are exact repeats. Training and reports read the *current* table:
one row per shipment, the latest load winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.sources.schemas import SHIPMENT_COLUMNS

# Order that decides the current row of a shipment: latest load, then the greatest status text,
# then the latest actual delivery date (nulls lowest). Rows tied on all three are ordered by the
# remaining columns in table order, greatest first and nulls lowest, so the choice is total and
# reruns always pick the same row (a row with a value beats a copy that lost it).
_PRECEDENCE = ["loaded_at", "delivery_status", "actual_delivery_date"]
_REST = [c for c in SHIPMENT_COLUMNS if c not in _PRECEDENCE and c != "shipment_id"]


def latest_load() -> Column:
    """Aggregate: the load that decides the current row, as a struct of every column but shipment_id."""
    return F.max(F.struct(*_PRECEDENCE, *_REST))


def current_shipments(history: DataFrame) -> DataFrame:
    """One current row per shipment_id with ``versions`` = number of distinct loaded rows.

    One shuffle by shipment and one sort serve both steps: the last load of a shipment is its greatest,
    and its dense rank counts the distinct ones. Sorting by a hash of the id first settles most
    comparisons without reading the ids, which have long common beginnings.
    """
    loads = Window.partitionBy(F.xxhash64("shipment_id"), "shipment_id").orderBy(*_PRECEDENCE, *_REST)
    ranked = history.select(*SHIPMENT_COLUMNS).repartition("shipment_id").select(
        "*", F.dense_rank().over(loads).cast("long").alias("versions"), F.lead(F.lit(True)).over(loads).alias("_replaced")
    )
    return ranked.where("_replaced is null").select(
        "shipment_id", *[c for c in SHIPMENT_COLUMNS if c != "shipment_id"], "versions"
    )


def status_history(history: DataFrame) -> DataFrame:
    """Periods of unbroken status per shipment: valid_from, valid_to (null for the last) and loads.

    Of loads at the same moment the greatest status counts, as in ``current_shipments``.
    """
    loads = history.groupBy("shipment_id", "loaded_at").agg(F.max("delivery_status").alias("delivery_status"))
    by_time = Window.partitionBy("shipment_id").orderBy("loaded_at")
    same = F.lag("delivery_status").over(by_time).eqNullSafe(F.col("delivery_status"))
    starts = loads.withColumn("starts", (~same | (F.row_number().over(by_time) == 1)).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(by_time))
    periods = runs.groupBy("shipment_id", "run").agg(
        F.first("delivery_status").alias("delivery_status"), F.min("loaded_at").alias("valid_from"), F.count("*").alias("loads")
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("shipment_id").orderBy("valid_from"))
    return periods.select("shipment_id", "delivery_status", "valid_from", next_start.alias("valid_to"), "loads")


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``is_delayed`` and ``delay_days``."""
    return df.select("*", C.is_delayed().alias("is_delayed"), C.delay_days().alias("delay_days"))


def shipment_labels(current: DataFrame) -> DataFrame:
    return current.select(
        "shipment_id", C.is_delayed().alias("is_delayed"), C.delay_days().alias("delay_days")
    )


# Columns that carry the label; no model input may contain them.
LEAKING_COLUMNS = ["is_delayed", "delay_days", "delivery_status"]


def model_inputs(df: DataFrame) -> DataFrame:
    """Drop the label and every column derived from it."""
    return df.drop(*[c for c in LEAKING_COLUMNS if c in df.columns])


def with_temporal(df: DataFrame) -> DataFrame:
    return df.select("*", *C.temporal_columns())


def temporal_features(current: DataFrame) -> DataFrame:
    return current.select("shipment_id", *C.temporal_columns())
