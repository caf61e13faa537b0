"""Scalar column expressions shared by the operators.

Everything here is a native Spark expression, so it stays inside whole-stage code generation;
no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Statuses a shipment record may carry, exactly as written by a clean source.
KNOWN_STATUSES = ["delivered", "in_transit", "delayed", "cancelled"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- labels


def is_delayed(status: str | Column = "delivery_status") -> Column:
    """1 when the status is exactly 'delayed', else 0 (a null status is 0, not null)."""
    return F.coalesce(col_(status) == F.lit("delayed"), F.lit(False)).cast("int")


def delay_days(
    status: str | Column = "delivery_status",
    actual: str | Column = "actual_delivery_date",
    expected: str | Column = "expected_delivery_date",
) -> Column:
    """Actual minus expected delivery day, only for delivered or delayed shipments."""
    return F.when(
        col_(status).isin("delivered", "delayed"), F.datediff(col_(actual), col_(expected))
    ).cast("int")


# ---------------------------------------------------------------- calendar features


def planned_delay(
    expected: str | Column = "expected_delivery_date", ship: str | Column = "ship_date"
) -> Column:
    return F.datediff(col_(expected), col_(ship)).cast("int")


def ship_month(ship: str | Column = "ship_date") -> Column:
    return F.month(col_(ship)).cast("int")


def ship_dayofweek(ship: str | Column = "ship_date") -> Column:
    """Day of week with Monday 0 … Sunday 6 (not Spark's dayofweek, where Sunday is 1)."""
    return F.weekday(col_(ship)).cast("int")


def ship_quarter(ship: str | Column = "ship_date") -> Column:
    return F.quarter(col_(ship)).cast("int")


def ship_season(ship: str | Column = "ship_date") -> Column:
    """Winter 0 (Dec–Feb), spring 1, summer 2, everything else 3 — a null date included."""
    m = F.month(col_(ship))
    return (
        F.when(m.isin(12, 1, 2), 0)
        .when(m.isin(3, 4, 5), 1)
        .when(m.isin(6, 7, 8), 2)
        .otherwise(3)
        .cast("int")
    )


TEMPORAL_FEATURES = ["planned_delay", "ship_month", "ship_dayofweek", "ship_quarter", "ship_season"]


def temporal_columns(ship: str = "ship_date", expected: str = "expected_delivery_date") -> list[Column]:
    return [
        planned_delay(expected, ship).alias("planned_delay"),
        ship_month(ship).alias("ship_month"),
        ship_dayofweek(ship).alias("ship_dayofweek"),
        ship_quarter(ship).alias("ship_quarter"),
        ship_season(ship).alias("ship_season"),
    ]


# ---------------------------------------------------------------- geography


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km; null when any coordinate is null."""
    phi1, phi2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = F.radians(col_(lat2) - col_(lat1))
    dlmb = F.radians(col_(lon2) - col_(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


# ---------------------------------------------------------------- text


def clean_text(c: str | Column) -> Column:
    """Trim blanks; an empty text becomes null."""
    t = F.trim(col_(c))
    return F.when(t != F.lit(""), t)


def text_or_nan(c: str | Column) -> Column:
    """A categorical value as text, null read as 'nan' (the encoders' null token)."""
    return F.coalesce(col_(c).cast("string"), F.lit("nan"))


# ---------------------------------------------------------------- risk presentation


def risk_pct(prob: str | Column = "pred_prob") -> Column:
    """Probability as a percentage rounded to one decimal, halves to even (62.25 → 62.2)."""
    return F.bround(col_(prob) * 100.0, 1)


def predicted_status(pred: str | Column = "pred_delayed") -> Column:
    return F.when(col_(pred) == 1, F.lit("Delayed")).otherwise(F.lit("On Time"))


def classify(prob: str | Column = "pred_prob", threshold: float = 0.5) -> Column:
    """1 when the probability reaches the threshold (>=), else 0."""
    return (col_(prob) >= F.lit(threshold)).cast("int")


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


# Map projection used by the density view: metres on a local equirectangular plane
# centred on the map's reference latitude.
MAP_CENTER_LAT = 9.082
METRES_PER_DEGREE = 111320.0


def hex_cell(lat: str | Column, lon: str | Column, radius_m: float = 20000.0) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon of the given radius containing the point."""
    x = F.lit(METRES_PER_DEGREE * math.cos(math.radians(MAP_CENTER_LAT))) * col_(lon)
    y = F.lit(METRES_PER_DEGREE) * col_(lat)
    qf = (F.lit(math.sqrt(3.0) / 3.0) * x - y / 3.0) / radius_m
    rf = (F.lit(2.0 / 3.0) * y) / radius_m
    sf = -qf - rf
    # round() is half away from zero in Spark, as required
    q, r, s = F.round(qf), F.round(rf), F.round(sf)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s - sf)
    q_fixed = F.when((dq > dr) & (dq > ds), -r - s).otherwise(q)
    r_fixed = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s).otherwise(r)
    return q_fixed.cast("long"), r_fixed.cast("long")
