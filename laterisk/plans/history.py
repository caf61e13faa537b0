"""Queries over the delivery history: current rows, labels, calendar, city and product features.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame over the whole tables.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named like the tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laterisk.operators import cities, history, point_in_time, products
from laterisk.operators.joins import materialize
from laterisk.operators.quantiles import medians_frame
from laterisk.sources import tables

# ---------------------------------------------------------------- shared inputs


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_shipments(tables.read_shipments(spark, data_dir))


def current_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table written once, for plans that scan it several times."""
    return materialize(current(spark, data_dir))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.city_info(tables.read_city_weather(spark, data_dir))


def fitted_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_stats(current(spark, data_dir))


# DuckDB text of the current-shipment merge, reused by the other reference queries.
LOAD_ORDER = """loaded_at DESC, delivery_status DESC NULLS LAST,
                      actual_delivery_date DESC NULLS LAST, product_id DESC NULLS LAST,
                      supplier_name DESC NULLS LAST, origin_city DESC NULLS LAST,
                      destination_city DESC NULLS LAST, ship_date DESC NULLS LAST,
                      expected_delivery_date DESC NULLS LAST, quantity DESC NULLS LAST,
                      shipping_cost_ngn DESC NULLS LAST, logistics_company DESC NULLS LAST"""

CURRENT_CTE = f"""
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS versions,
           row_number() OVER (PARTITION BY shipment_id
             ORDER BY {LOAD_ORDER}) AS rn
    FROM (SELECT DISTINCT * FROM shipments)
  ) WHERE rn = 1
)"""

LABELS_CTE = """
labelled AS (
  SELECT *, CAST(coalesce(delivery_status = 'delayed', false) AS INTEGER) AS is_delayed,
         CASE WHEN delivery_status IN ('delivered', 'delayed')
              THEN CAST(date_diff('day', expected_delivery_date, actual_delivery_date) AS INTEGER) END AS delay_days
  FROM current
)"""

CITY_INFO_CTE = """
city_info AS (
  SELECT city,
    (min({'d': observed_on, 'v': latitude}) FILTER (WHERE latitude IS NOT NULL)).v AS latitude,
    (min({'d': observed_on, 'v': longitude}) FILTER (WHERE longitude IS NOT NULL)).v AS longitude,
    (min({'d': observed_on, 'v': region}) FILTER (WHERE region IS NOT NULL)).v AS region,
    (min({'d': observed_on, 'v': population}) FILTER (WHERE population IS NOT NULL)).v AS population
  FROM city_weather GROUP BY city
)"""

PRODUCT_STATS_CTE = """
product_stats AS (
  SELECT product_id,
    count(quantity) AS product_freq,
    avg(CAST(quantity AS DOUBLE)) AS product_avg_qty,
    avg(shipping_cost_ngn) AS product_avg_cost,
    avg(CAST(date_diff('day', ship_date, expected_delivery_date) AS DOUBLE)) AS product_avg_planned_delay,
    avg(CASE WHEN delivery_status = 'delayed' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS product_delay_rate
  FROM current WHERE product_id IS NOT NULL GROUP BY product_id
)"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


# ---------------------------------------------------------------- shipment_current


def shipment_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per shipment: the latest load wins; ``versions`` counts distinct loads."""
    return current(spark, data_dir)


SHIPMENT_CURRENT_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current"


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment's status periods, to see what was known at any past moment."""
    return history.status_history(tables.read_shipments(spark, data_dir))


SHIPMENT_STATUS_HISTORY_SQL = """
WITH loads AS (
  SELECT shipment_id, loaded_at, max(delivery_status) AS delivery_status FROM shipments GROUP BY 1, 2
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at)
    - row_number() OVER (PARTITION BY shipment_id, delivery_status ORDER BY loaded_at) AS run FROM loads
),
periods AS (
  SELECT shipment_id, delivery_status, min(loaded_at) AS valid_from, count(*) AS loads FROM runs GROUP BY 1, 2, run
)
SELECT shipment_id, delivery_status, valid_from,
  lead(valid_from) OVER (PARTITION BY shipment_id ORDER BY valid_from) AS valid_to, loads
FROM periods
"""


# ---------------------------------------------------------------- labels and calendar


def shipment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay label (status exactly 'delayed') and delay days per current shipment."""
    return history.shipment_labels(current(spark, data_dir))


SHIPMENT_LABELS_SQL = f"WITH {CURRENT_CTE}, {LABELS_CTE} SELECT shipment_id, is_delayed, delay_days FROM labelled"


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned lead time and ship-date calendar features per current shipment."""
    return history.temporal_features(current(spark, data_dir))


TEMPORAL_SELECT_SQL = """
    CAST(date_diff('day', ship_date, expected_delivery_date) AS INTEGER) AS planned_delay,
    CAST(month(ship_date) AS INTEGER) AS ship_month,
    CAST(isodow(ship_date) - 1 AS INTEGER) AS ship_dayofweek,
    CAST(quarter(ship_date) AS INTEGER) AS ship_quarter,
    CAST(CASE WHEN month(ship_date) IN (12, 1, 2) THEN 0 WHEN month(ship_date) IN (3, 4, 5) THEN 1
              WHEN month(ship_date) IN (6, 7, 8) THEN 2 ELSE 3 END AS INTEGER) AS ship_season"""

TEMPORAL_FEATURES_SQL = f"WITH {CURRENT_CTE} SELECT shipment_id, {TEMPORAL_SELECT_SQL} FROM current"


# ---------------------------------------------------------------- cities


def city_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """First known coordinates, region and population of every city text in the weather feed."""
    return city_dimension(spark, data_dir)


CITY_INFO_SQL = f"WITH {CITY_INFO_CTE} SELECT * FROM city_info"


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin/destination attributes and great-circle route distance per current shipment."""
    return cities.geo_features(current(spark, data_dir), city_dimension(spark, data_dir))


GEO_FEATURES_SQL = f"""
WITH {CURRENT_CTE}, {CITY_INFO_CTE}
SELECT c.shipment_id,
  o.latitude AS origin_lat, o.longitude AS origin_lon, o.region AS origin_region, o.population AS origin_population,
  d.latitude AS dest_lat, d.longitude AS dest_lon, d.region AS dest_region, d.population AS dest_population,
  {haversine_sql('o.latitude', 'o.longitude', 'd.latitude', 'd.longitude')} AS distance_km
FROM current c
LEFT JOIN city_info o ON c.origin_city = o.city
LEFT JOIN city_info d ON c.destination_city = d.city
"""


# ---------------------------------------------------------------- products


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product frequency, averages and delay rate over current shipments."""
    return fitted_product_stats(spark, data_dir).select("product_id", *products.PRODUCT_FEATURES)


PRODUCT_STATS_SQL = f"WITH {CURRENT_CTE}, {PRODUCT_STATS_CTE} SELECT * FROM product_stats"


def _median_rows_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS feature, median(CAST({c} AS DOUBLE)) AS median FROM {source}"
        for c in products.PRODUCT_FEATURES
    )


def row_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each joined product statistic over shipment rows (training fill)."""
    cur = current_materialized(spark, data_dir)
    return medians_frame(spark, products.row_medians(cur, products.product_stats(cur)))


ROW_MEDIANS_SQL = f"""
WITH {CURRENT_CTE}, {PRODUCT_STATS_CTE},
joined AS (SELECT s.* FROM current c LEFT JOIN product_stats s ON c.product_id = s.product_id)
{_median_rows_sql('joined')}
"""


def product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each product statistic across products (the original scorer's fill)."""
    return medians_frame(spark, products.product_medians(fitted_product_stats(spark, data_dir)))


PRODUCT_MEDIANS_SQL = f"WITH {CURRENT_CTE}, {PRODUCT_STATS_CTE} {_median_rows_sql('product_stats')}"


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product statistics per current shipment, gaps filled with the row-weighted medians."""
    cur = current_materialized(spark, data_dir)
    stats = products.product_stats(cur)
    return products.product_features(cur, stats, products.row_medians(cur, stats))


PRODUCT_FEATURES_SQL = f"""
WITH {CURRENT_CTE}, {PRODUCT_STATS_CTE},
joined AS (SELECT c.shipment_id, s.* EXCLUDE (product_id) FROM current c LEFT JOIN product_stats s ON c.product_id = s.product_id),
med AS (SELECT {', '.join(f'median(CAST({c} AS DOUBLE)) AS {c}' for c in products.PRODUCT_FEATURES)} FROM joined)
SELECT j.shipment_id, {', '.join(f'coalesce(CAST(j.{c} AS DOUBLE), med.{c}) AS {c}' for c in products.PRODUCT_FEATURES)}
FROM joined j, med
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose product statistics hold only what was known before the shipment left."""
    return point_in_time.point_in_time_features(tables.read_shipments(spark, data_dir))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {CURRENT_CTE},
days AS (SELECT DISTINCT ship_date AS day FROM current WHERE ship_date IS NOT NULL),
known AS (
  SELECT day, shipment_id, product_id, quantity, shipping_cost_ngn, delivery_status,
    date_diff('day', ship_date, expected_delivery_date) AS planned_delay
  FROM days JOIN (SELECT DISTINCT * FROM shipments) ON loaded_at < day
  QUALIFY row_number() OVER (PARTITION BY day, shipment_id ORDER BY {LOAD_ORDER}) = 1
)
SELECT c.shipment_id, c.ship_date,
  count(k.quantity) AS product_freq,
  avg(CAST(k.quantity AS DOUBLE)) AS product_avg_qty,
  avg(k.shipping_cost_ngn) AS product_avg_cost,
  avg(CAST(k.planned_delay AS DOUBLE)) AS product_avg_planned_delay,
  avg(CAST(coalesce(k.delivery_status = 'delayed', false) AS INTEGER)) FILTER (WHERE k.shipment_id IS NOT NULL) AS product_delay_rate,
  any_value(CAST(coalesce(c.delivery_status = 'delayed', false) AS INTEGER)) AS is_delayed
FROM current c LEFT JOIN known k ON k.day = c.ship_date AND k.product_id = c.product_id AND k.shipment_id <> c.shipment_id
WHERE c.ship_date IS NOT NULL
GROUP BY c.shipment_id, c.ship_date
"""
