"""Operational report queries over the delivery history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laterisk.operators import analytics as A
from laterisk.operators.history import with_labels
from laterisk.operators.products import product_stats
from laterisk.plans.history import (
    CITY_INFO_CTE,
    CURRENT_CTE,
    LABELS_CTE,
    PRODUCT_STATS_CTE,
    city_dimension,
    current,
    haversine_sql,
)
from laterisk.sources import tables


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(current(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate, mean delay days, late share and mean cost per carrier."""
    return A.carrier_scorecard(_labelled(spark, data_dir))


CARRIER_SCORECARD_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE}
SELECT logistics_company, count(*) AS shipments, avg(CAST(is_delayed AS DOUBLE)) AS delay_rate,
  avg(CAST(delay_days AS DOUBLE)) AS mean_delay_days,
  avg(CASE WHEN delay_days > 0 THEN 1.0 WHEN delay_days IS NOT NULL THEN 0.0 END)::DOUBLE AS late_share,
  avg(shipping_cost_ngn) AS mean_cost
FROM labelled GROUP BY logistics_company
"""


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, units, delay rate, planned lead time and product count per supplier."""
    return A.supplier_scorecard(_labelled(spark, data_dir))


SUPPLIER_SCORECARD_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE}
SELECT supplier_name, count(*) AS shipments, CAST(sum(quantity) AS BIGINT) AS units, avg(CAST(is_delayed AS DOUBLE)) AS delay_rate,
  avg(CAST(date_diff('day', ship_date, expected_delivery_date) AS DOUBLE)) AS mean_planned_delay,
  count(DISTINCT product_id) AS products
FROM labelled GROUP BY supplier_name
"""


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, delay rate, mean delay days and distance per stored route."""
    return A.route_delay_stats(_labelled(spark, data_dir), city_dimension(spark, data_dir))


ROUTE_DELAY_STATS_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE}, {CITY_INFO_CTE}
SELECT l.origin_city, l.destination_city, count(*) AS shipments, avg(CAST(l.is_delayed AS DOUBLE)) AS delay_rate,
  avg(CAST(l.delay_days AS DOUBLE)) AS mean_delay_days,
  any_value({haversine_sql('o.latitude', 'o.longitude', 'd.latitude', 'd.longitude')}) AS distance_km
FROM labelled l LEFT JOIN city_info o ON l.origin_city = o.city LEFT JOIN city_info d ON l.destination_city = d.city
WHERE l.origin_city IS NOT NULL AND l.destination_city IS NOT NULL
GROUP BY l.origin_city, l.destination_city
"""


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay rate by ship month with a three-month moving rate."""
    return A.monthly_delay_trend(_labelled(spark, data_dir))


MONTHLY_DELAY_TREND_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE},
m AS (SELECT CAST(date_trunc('month', ship_date) AS DATE) AS month, count(*) AS shipments, CAST(sum(is_delayed) AS BIGINT) AS delayed
      FROM labelled WHERE ship_date IS NOT NULL GROUP BY 1)
SELECT month, shipments, delayed, delayed / shipments AS delay_rate,
  sum(delayed) OVER w / sum(shipments) OVER w AS moving_rate
FROM m WINDOW w AS (ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def delay_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of delay days per carrier."""
    return A.delay_days_quantiles(_labelled(spark, data_dir))


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct products shipped per month over all history rows."""
    return A.distinct_products_approx(tables.read_shipments(spark, data_dir))


def product_delay_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the highest delay rate among those with 30+ current shipments."""
    cur = current(spark, data_dir)
    return A.product_delay_topk(cur, product_stats(cur))


PRODUCT_DELAY_TOPK_SQL = f"""
WITH {CURRENT_CTE}, {PRODUCT_STATS_CTE},
c AS (SELECT product_id, count(*) AS shipments FROM current WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 30)
SELECT c.product_id, c.shipments, s.product_delay_rate,
  CAST(row_number() OVER (ORDER BY s.product_delay_rate DESC, c.shipments DESC, c.product_id) AS INTEGER) AS rank
FROM c JOIN product_stats s USING (product_id)
ORDER BY rank LIMIT 20
"""


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct history rows loaded more than 30 days after shipping, with the lag."""
    return A.late_loads(tables.read_shipments(spark, data_dir))


LATE_LOADS_SQL = """
SELECT shipment_id, loaded_at, ship_date, CAST(date_diff('day', ship_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days, delivery_status
FROM (SELECT DISTINCT * FROM shipments)
WHERE ship_date IS NOT NULL AND date_diff('day', ship_date, CAST(loaded_at AS DATE)) > 30
"""


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matching each dirty-data check of the delivery history."""
    return A.data_quality_summary(tables.read_shipments(spark, data_dir), city_dimension(spark, data_dir))


DATA_QUALITY_SUMMARY_SQL = f"""
WITH {CITY_INFO_CTE},
d AS (SELECT DISTINCT * FROM shipments)
SELECT 'exact_repeat' AS "check", (SELECT count(*) FROM shipments) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'reloaded_shipment', (SELECT count(*) FROM d) - (SELECT count(DISTINCT shipment_id) FROM d)
UNION ALL SELECT 'null_ship_date', count(*) FILTER (WHERE ship_date IS NULL) FROM shipments
UNION ALL SELECT 'null_product', count(*) FILTER (WHERE product_id IS NULL) FROM shipments
UNION ALL SELECT 'negative_quantity', count(*) FILTER (WHERE quantity < 0) FROM shipments
UNION ALL SELECT 'actual_before_ship', count(*) FILTER (WHERE actual_delivery_date < ship_date) FROM shipments
UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE delivery_status IS NULL OR delivery_status NOT IN ('delivered', 'in_transit', 'delayed', 'cancelled')) FROM shipments
UNION ALL SELECT 'unknown_origin', count(*) FILTER (WHERE origin_city IS NULL OR origin_city NOT IN (SELECT city FROM city_info)) FROM shipments
"""


def weather_delay_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate and mean rainfall by the origin's weather condition on the ship date."""
    return A.weather_delay_by_condition(_labelled(spark, data_dir), tables.read_city_weather(spark, data_dir))


WEATHER_DELAY_BY_CONDITION_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE},
w AS (SELECT city, observed_on, condition, rainfall_mm,
        row_number() OVER (PARTITION BY city, observed_on ORDER BY condition ASC NULLS LAST, rainfall_mm ASC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM city_weather)),
j AS (SELECT l.is_delayed, w.condition, w.rainfall_mm, w.city IS NOT NULL AS matched
      FROM labelled l LEFT JOIN w ON w.city = l.origin_city AND w.observed_on = l.ship_date AND w.rn = 1)
SELECT condition, count(*) AS shipments, avg(CAST(is_delayed AS DOUBLE)) AS delay_rate, avg(rainfall_mm) FILTER (WHERE matched) AS mean_rainfall_mm
FROM j GROUP BY condition
"""


def carrier_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, delay rate and mean delay days per carrier on each stored route."""
    return A.carrier_route_matrix(_labelled(spark, data_dir))


CARRIER_ROUTE_MATRIX_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE}
SELECT logistics_company, origin_city, destination_city, count(*) AS shipments,
  avg(CAST(is_delayed AS DOUBLE)) AS delay_rate, avg(CAST(delay_days AS DOUBLE)) AS mean_delay_days
FROM labelled WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
GROUP BY 1, 2, 3
"""
