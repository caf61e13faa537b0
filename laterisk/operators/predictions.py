"""Predictions keyed by shipment: the latest scored line of each uploaded shipment id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laterisk.functions.columns import clean_text

LINE_FIELDS = ["received_at", "upload_id", "line_no", "pred_prob", "pred_delayed"]


def latest_per_shipment(scored: DataFrame) -> DataFrame:
    """One row per non-null shipment_id: the line with the latest received_at, then highest
    upload_id, then line_no; ``lines`` counts the distinct scored lines of the shipment.

    ``max(struct)`` is associative and commutative, so merging uploads one at a time in any
    order gives the same table, and the partial aggregation combines a busy shipment map-side.
    """
    lines = scored.where(F.col("shipment_id").isNotNull()).dropDuplicates(["upload_id", "line_no"])
    agg = lines.groupBy("shipment_id").agg(
        F.max(F.struct(*LINE_FIELDS)).alias("_l"), F.count(F.lit(1)).alias("lines")
    )
    return agg.select(
        "shipment_id",
        F.col("_l.upload_id").alias("upload_id"),
        F.col("_l.line_no").alias("line_no"),
        F.col("_l.received_at").alias("received_at"),
        F.col("_l.pred_prob").alias("pred_prob"),
        F.col("_l.pred_delayed").alias("pred_delayed"),
        "lines",
    )


MIN_ROUTE_SHIPMENTS = 30


def advised_carriers(critical: DataFrame, labelled: DataFrame, min_shipments: int = MIN_ROUTE_SHIPMENTS) -> DataFrame:
    """Each critical line's carrier and the best one on its route, with their delay rates.

    The best carrier has the lowest delay rate among those with at least ``min_shipments`` current
    shipments on the route; ties go to more shipments, then to the smaller name.
    """
    route = ["origin_city", "destination_city"]
    rates = (
        labelled.select(*[clean_text(c).alias(c) for c in [*route, "logistics_company"]], "is_delayed")
        .where("origin_city is not null and destination_city is not null and logistics_company is not null")
        .groupBy(*route, "logistics_company")
        .agg(F.avg("is_delayed").alias("rate"), F.count("*").alias("n"))
    )
    order = F.struct("rate", (-F.col("n")).alias("fewer"), F.col("logistics_company").alias("name"))
    best = rates.where(F.col("n") >= min_shipments).groupBy(*route).agg(F.min(order).alias("best"))
    lines = critical.select("upload_id", "line_no", *[clean_text(f"raw_{c}").alias(c) for c in [*route, "logistics_company"]])
    return (
        lines.join(rates, [*route, "logistics_company"], "left")
        .join(best, route, "left")
        .select(
            "upload_id",
            "line_no",
            F.col("logistics_company").alias("current_carrier"),
            F.col("rate").alias("current_delay_rate"),
            F.col("best.name").alias("advised_carrier"),
            F.col("best.rate").alias("advised_delay_rate"),
        )
    )
