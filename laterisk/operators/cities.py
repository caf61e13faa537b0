"""City dimension and the geographic features built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators.joins import bounded_dimension

CITY_ATTRIBUTES = ["latitude", "longitude", "region", "population"]


def city_info(weather: DataFrame) -> DataFrame:
    """First known latitude, longitude, region and population of each city text.

    Each attribute is chosen independently: the value of the earliest reading where that
    attribute is not null (ties on the day go to the smallest value, so the result never depends
    on file order or partitioning). One hash aggregation with partial combine per city.
    """
    aggs = [
        F.min(F.when(F.col(c).isNotNull(), F.struct("observed_on", c)))[c].alias(c)
        for c in CITY_ATTRIBUTES
    ]
    return weather.groupBy("city").agg(*aggs)


def city_side(cities: DataFrame, key: str, prefix: str) -> DataFrame:
    return cities.select(
        F.col("city").alias(key),
        F.lit(True).alias(f"{prefix}_known"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_lon"),
        F.col("region").alias(f"{prefix}_region"),
        F.col("population").alias(f"{prefix}_population"),
    )


GEO_COLUMNS = [
    "origin_lat",
    "origin_lon",
    "origin_region",
    "origin_population",
    "dest_lat",
    "dest_lon",
    "dest_region",
    "dest_population",
    "distance_km",
]


def with_geo(
    df: DataFrame,
    cities: DataFrame,
    origin: str = "origin_city",
    destination: str = "destination_city",
    trim_keys: bool = False,
) -> DataFrame:
    """Attach origin and destination attributes and the route distance; rows never change.

    Two left equi-joins against the size-checked city dimension (broadcast when bounded). An
    unknown or null city gives nulls. With ``trim_keys`` the city texts are trimmed before
    matching (uploaded text); the stored columns themselves are left as they are.
    """
    dim = bounded_dimension(cities)
    o_key, d_key = "_origin_key", "_dest_key"
    o_expr = F.trim(F.col(origin)) if trim_keys else F.col(origin)
    d_expr = F.trim(F.col(destination)) if trim_keys else F.col(destination)
    keyed = df.withColumns({o_key: o_expr, d_key: d_expr})
    joined = keyed.join(city_side(dim, o_key, "origin"), o_key, "left").join(city_side(dim, d_key, "dest"), d_key, "left")
    return joined.withColumn(
        "distance_km", C.haversine_km("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    ).drop(o_key, d_key)


def geo_features(current: DataFrame, cities: DataFrame) -> DataFrame:
    return with_geo(current, cities).select("shipment_id", *GEO_COLUMNS)
