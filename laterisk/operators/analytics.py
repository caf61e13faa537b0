"""Operational reports over the delivery history: carrier and supplier scorecards, route and
monthly trends, service-level quantiles, data-quality counts and weather effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators.cities import city_side
from laterisk.operators.joins import bounded_dimension
from laterisk.sources.schemas import SHIPMENT_COLUMNS


def carrier_scorecard(labelled: DataFrame) -> DataFrame:
    late = F.when(F.col("delay_days") > 0, 1.0).when(F.col("delay_days").isNotNull(), 0.0)
    return labelled.groupBy("logistics_company").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(F.col("is_delayed").cast("double")).alias("delay_rate"),
        F.avg(F.col("delay_days").cast("double")).alias("mean_delay_days"),
        F.avg(late).alias("late_share"),
        F.avg("shipping_cost_ngn").alias("mean_cost"),
    )


def supplier_scorecard(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("quantity").alias("units"),
        F.avg(F.col("is_delayed").cast("double")).alias("delay_rate"),
        F.avg(C.planned_delay().cast("double")).alias("mean_planned_delay"),
        F.countDistinct("product_id").alias("products"),
    )


def route_delay_stats(labelled: DataFrame, cities: DataFrame) -> DataFrame:
    """Per stored (origin, destination): volume, delay rate, mean delay days, distance.

    Rows are aggregated per route first; the distance is then computed once per route from
    the size-checked city dimension rather than once per shipment.
    """
    routes = (
        labelled.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
        .groupBy("origin_city", "destination_city")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg(F.col("is_delayed").cast("double")).alias("delay_rate"),
            F.avg(F.col("delay_days").cast("double")).alias("mean_delay_days"),
        )
    )
    dim = bounded_dimension(cities)
    joined = routes.join(city_side(dim, "origin_city", "o"), "origin_city", "left").join(
        city_side(dim, "destination_city", "d"), "destination_city", "left"
    )
    return joined.select(
        "origin_city",
        "destination_city",
        "shipments",
        "delay_rate",
        "mean_delay_days",
        C.haversine_km("o_lat", "o_lon", "d_lat", "d_lon").alias("distance_km"),
    )


def monthly_delay_trend(labelled: DataFrame) -> DataFrame:
    """Monthly delay rate and its three-calendar-month moving rate.

    The moving window runs over the monthly table (one row per month), not over shipments.
    """
    month = F.trunc("ship_date", "month")
    monthly = (
        labelled.where(F.col("ship_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum("is_delayed").cast("long").alias("delayed"))
    )
    idx = F.year("month") * 12 + F.month("month")
    w = Window.orderBy(idx).rangeBetween(-2, 0)
    return monthly.select(
        "month",
        "shipments",
        "delayed",
        (F.col("delayed") / F.col("shipments")).alias("delay_rate"),
        (F.sum("delayed").over(w) / F.sum("shipments").over(w)).alias("moving_rate"),
    )


def delay_days_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of delay days per carrier from mergeable sketches."""
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return (
        labelled.where(F.col("delay_days").isNotNull())
        .groupBy("logistics_company")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "logistics_company",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def distinct_products_approx(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct products per ship month (HyperLogLog++ sketches)."""
    return (
        history.where(F.col("ship_date").isNotNull())
        .groupBy(F.trunc("ship_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("product_id", rsd).alias("products"))
    )


def product_delay_topk(current: DataFrame, stats: DataFrame, k: int = 20, min_shipments: int = 30) -> DataFrame:
    """The k products with the highest delay rate among those with enough current shipments.

    ``orderBy().limit(k)`` plans a distributed top-k (each partition keeps its k best); the
    rank is numbered over those k rows only.
    """
    counts = current.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("shipments"))
    eligible = counts.where(F.col("shipments") >= min_shipments).join(stats.select("product_id", "product_delay_rate"), "product_id")
    order = [F.col("product_delay_rate").desc(), F.col("shipments").desc(), F.col("product_id").asc()]
    top = eligible.orderBy(*order).limit(k)
    return top.select("product_id", "shipments", "product_delay_rate", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def late_loads(history: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Distinct history rows loaded more than ``min_lag_days`` after shipping, with the lag."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("ship_date"))
    return (
        history.select(*SHIPMENT_COLUMNS)
        .dropDuplicates()
        .where(F.col("ship_date").isNotNull())
        .select("shipment_id", "loaded_at", "ship_date", lag.cast("int").alias("lag_days"), "delivery_status")
        .where(F.col("lag_days") > min_lag_days)
    )


DATA_QUALITY_CHECKS = [
    "exact_repeat",
    "reloaded_shipment",
    "null_ship_date",
    "null_product",
    "negative_quantity",
    "actual_before_ship",
    "unknown_status",
    "unknown_origin",
]


def data_quality_summary(history: DataFrame, cities: DataFrame) -> DataFrame:
    """(check, rows) for every dirty-data check of the history.

    Rows are first grouped into distinct rows with their copy counts (partial aggregation), so
    the row-level checks are weighted sums over distinct rows; the reload count is one more
    aggregation per shipment. No join between the two results: each yields its own rows.
    """
    copies = history.select(*SHIPMENT_COLUMNS).groupBy(*SHIPMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    known = bounded_dimension(cities.select(F.col("city").alias("origin_city")).distinct()).withColumn("_known", F.lit(True))
    rows = copies.join(known, "origin_city", "left")
    w = F.col("_copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    row_checks = rows.agg(
        F.coalesce(F.sum(w - 1), F.lit(0)).cast("long").alias("exact_repeat"),
        weighted(F.col("ship_date").isNull()).alias("null_ship_date"),
        weighted(F.col("product_id").isNull()).alias("null_product"),
        weighted(F.col("quantity") < 0).alias("negative_quantity"),
        weighted(F.col("actual_delivery_date") < F.col("ship_date")).alias("actual_before_ship"),
        weighted(~F.coalesce(F.col("delivery_status").isin(*C.KNOWN_STATUSES), F.lit(False))).alias("unknown_status"),
        weighted(F.col("origin_city").isNull() | F.col("_known").isNull()).alias("unknown_origin"),
    )
    reloads = (
        copies.groupBy("shipment_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("reloaded_shipment"))
    )
    names = [c for c in DATA_QUALITY_CHECKS if c != "reloaded_shipment"]
    long_rows = row_checks.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in names])).alias("_c")
    ).select("_c.check", "_c.rows")
    return long_rows.unionByName(reloads.select(F.lit("reloaded_shipment").alias("check"), F.col("reloaded_shipment").alias("rows")))


def weather_delay_by_condition(labelled: DataFrame, weather: DataFrame) -> DataFrame:
    """Delay rate by the weather condition at the origin city on the ship date.

    Weather readings are reduced to one per (city, day) — the smallest condition, then the
    smallest rainfall, nulls last — and joined to shipments on (origin_city, ship_date). The
    reading table is bounded by cities × days, independent of the shipment volume.
    """
    pick = F.min(
        F.struct(
            F.col("condition").isNull().alias("_cn"),
            F.col("condition"),
            F.col("rainfall_mm").isNull().alias("_rn"),
            F.col("rainfall_mm"),
        )
    )
    daily = (
        weather.select("city", "observed_on", "condition", "rainfall_mm")
        .dropDuplicates()
        .groupBy("city", "observed_on")
        .agg(pick.alias("_w"))
        .select(
            F.col("city").alias("origin_city"),
            F.col("observed_on").alias("ship_date"),
            F.lit(True).alias("_matched"),
            F.col("_w.condition").alias("condition"),
            F.col("_w.rainfall_mm").alias("rainfall_mm"),
        )
    )
    joined = labelled.select("origin_city", "ship_date", "is_delayed").join(
        bounded_dimension(daily, 1_000_000), ["origin_city", "ship_date"], "left"
    )
    return joined.groupBy("condition").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(F.col("is_delayed").cast("double")).alias("delay_rate"),
        F.avg(F.when(F.col("_matched"), F.col("rainfall_mm"))).alias("mean_rainfall_mm"),
    )


def carrier_route_matrix(labelled: DataFrame) -> DataFrame:
    """Per carrier and stored route (both cities known): volume, delay rate and mean delay days,
    to compare carriers on the same lanes. One aggregation with map-side combine."""
    return (
        labelled.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
        .groupBy("logistics_company", "origin_city", "destination_city")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg(F.col("is_delayed").cast("double")).alias("delay_rate"),
            F.avg(F.col("delay_days").cast("double")).alias("mean_delay_days"),
        )
    )
