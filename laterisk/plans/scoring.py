"""Queries over uploaded shipment batches: parsing, scoring with the published model, and the
review tables built on the scores (risk report, critical list, map layers, explanations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators import encoding, explain, linear, uploads
from laterisk.plans.history import (
    CITY_INFO_CTE,
    CURRENT_CTE,
    LABELS_CTE,
    PRODUCT_STATS_CTE,
    TEMPORAL_SELECT_SQL,
    city_dimension,
    current,
    haversine_sql,
)
from laterisk.operators.history import with_labels
from laterisk.operators.predictions import advised_carriers, latest_per_shipment
from laterisk.operators.products import product_stats
from laterisk.session import work_path
from laterisk.sources import predictions_csv, tables
from laterisk.sources.schemas import CATEGORICAL_COLUMNS, PAYLOAD_COLUMNS

# ---------------------------------------------------------------- shared inputs


def scoring_state(spark: SparkSession, data_dir: str, stats: DataFrame | None = None):
    """Fitted state the scorer needs: product statistics (unless given), city dimension, latest model."""
    stats = stats if stats is not None else product_stats(current(spark, data_dir))
    cities = city_dimension(spark, data_dir)
    model = linear.latest_model(tables.read_model_weights(spark, data_dir))
    return stats, cities, model


def good_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good upload lines (one per upload_id, line_no) with the raw payload carried along."""
    lines = uploads.distinct_lines(tables.read_uploads(spark, data_dir))
    return uploads.typed_lines(lines, keep_raw=PAYLOAD_COLUMNS)


def model_frame(spark: SparkSession, data_dir: str, stats: DataFrame | None = None):
    stats, cities, model = scoring_state(spark, data_dir, stats)
    return linear.with_model_inputs(good_lines(spark, data_dir), stats, cities), model


def scored_lines(spark: SparkSession, data_dir: str, stats: DataFrame | None = None) -> DataFrame:
    frame, model = model_frame(spark, data_dir, stats)
    return linear.score(frame, model)


# ---------------------------------------------------------------- DuckDB reference text

LINES_CTE = """
lines AS (SELECT DISTINCT ON (upload_id, line_no) * FROM shipment_uploads ORDER BY upload_id, line_no),
parsed AS (
  SELECT *,
    CASE
      WHEN nullif(trim(ship_date), '') IS NOT NULL AND NOT coalesce(regexp_full_match(trim(ship_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(ship_date), '%Y-%m-%d') IS NOT NULL, false) THEN 'ship_date'
      WHEN nullif(trim(expected_delivery_date), '') IS NOT NULL AND NOT coalesce(regexp_full_match(trim(expected_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(expected_delivery_date), '%Y-%m-%d') IS NOT NULL, false) THEN 'expected_delivery_date'
      WHEN nullif(trim(actual_delivery_date), '') IS NOT NULL AND NOT coalesce(regexp_full_match(trim(actual_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(actual_delivery_date), '%Y-%m-%d') IS NOT NULL, false) THEN 'actual_delivery_date'
      WHEN nullif(trim(quantity), '') IS NOT NULL AND NOT regexp_full_match(trim(quantity), '-?[0-9]+(\\.0+)?') THEN 'quantity'
      WHEN nullif(trim(shipping_cost_ngn), '') IS NOT NULL AND NOT regexp_full_match(trim(shipping_cost_ngn), '-?[0-9]+(\\.[0-9]+)?') THEN 'shipping_cost_ngn'
    END AS reason
  FROM lines
),
typed AS (
  SELECT upload_id, line_no, received_at,
    {raw_columns},
    nullif(trim(shipment_id), '') AS shipment_id, nullif(trim(product_id), '') AS product_id,
    nullif(trim(supplier_name), '') AS supplier_name, nullif(trim(origin_city), '') AS origin_city,
    nullif(trim(destination_city), '') AS destination_city, nullif(trim(logistics_company), '') AS logistics_company,
    nullif(trim(delivery_status), '') AS delivery_status,
    CAST(try_strptime(nullif(trim(ship_date), ''), '%Y-%m-%d') AS DATE) AS ship_date,
    CAST(try_strptime(nullif(trim(expected_delivery_date), ''), '%Y-%m-%d') AS DATE) AS expected_delivery_date,
    CAST(try_strptime(nullif(trim(actual_delivery_date), ''), '%Y-%m-%d') AS DATE) AS actual_delivery_date,
    CAST(regexp_extract(nullif(trim(quantity), ''), '^(-?[0-9]+)', 1) AS BIGINT) AS quantity,
    CAST(nullif(trim(shipping_cost_ngn), '') AS DOUBLE) AS shipping_cost_ngn
  FROM parsed WHERE reason IS NULL
)""".replace("{raw_columns}", ", ".join(f"{c} AS raw_{c}" for c in PAYLOAD_COLUMNS))

NUMERIC_INPUTS_SQL = [
    "quantity",
    "shipping_cost_ngn",
    "planned_delay",
    "ship_month",
    "ship_dayofweek",
    "ship_quarter",
    "ship_season",
    "product_freq",
    "product_avg_qty",
    "product_avg_cost",
    "product_avg_planned_delay",
    "product_delay_rate",
    "distance_km",
]
TEXT_INPUTS_SQL = [
    "product_id",
    "supplier_name",
    "origin_city",
    "destination_city",
    "logistics_company",
    "origin_region",
    "dest_region",
]


def _feats_cte(source: str) -> str:
    return f"""
feats AS (
  SELECT t.*, {TEMPORAL_SELECT_SQL.replace('ship_date', 't.ship_date').replace('expected_delivery_date', 't.expected_delivery_date')},
    s.product_freq, s.product_avg_qty, s.product_avg_cost, s.product_avg_planned_delay, s.product_delay_rate,
    o.city IS NOT NULL AS origin_known, d.city IS NOT NULL AS dest_known,
    o.latitude AS origin_lat, o.longitude AS origin_lon, o.region AS origin_region,
    d.latitude AS dest_lat, d.longitude AS dest_lon, d.region AS dest_region,
    {haversine_sql('o.latitude', 'o.longitude', 'd.latitude', 'd.longitude')} AS distance_km
  FROM {source} t
  LEFT JOIN product_stats s ON t.product_id = s.product_id
  LEFT JOIN city_info o ON t.origin_city = o.city
  LEFT JOIN city_info d ON t.destination_city = d.city
)"""


def _x_sql() -> str:
    numeric = " ".join(f"WHEN '{c}' THEN coalesce(CAST(f.{c} AS DOUBLE), w.fill)" for c in NUMERIC_INPUTS_SQL)
    text = " ".join(
        f"WHEN '{c}' THEN CASE WHEN f.{c} = substr(w.term, position('=' IN w.term) + 1) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END"
        for c in TEXT_INPUTS_SQL
    )
    return (
        f"CASE WHEN position('=' IN w.term) > 0 THEN (CASE split_part(w.term, '=', 1) {text} ELSE CAST(0 AS DOUBLE) END)"
        f" ELSE (CASE w.term {numeric} ELSE CAST(0 AS DOUBLE) END) END"
    )


MODEL_CTE = f"""
latest AS (SELECT model_version FROM model_weights ORDER BY trained_at DESC, model_version DESC LIMIT 1),
terms AS (SELECT DISTINCT ON (term) term, weight, center, scale, fill FROM model_weights
          WHERE model_version = (SELECT model_version FROM latest) AND term <> '(intercept)' ORDER BY term),
icpt AS (SELECT coalesce(sum(weight), 0) AS b FROM (SELECT DISTINCT ON (term) weight FROM model_weights
          WHERE model_version = (SELECT model_version FROM latest) AND term = '(intercept)' ORDER BY term)),
xz AS (
  SELECT *, coalesce((x - center) / CASE WHEN scale IS NULL OR scale = 0 THEN 1 ELSE scale END, 0) AS z
  FROM (SELECT f.upload_id, f.line_no, w.term, w.weight, w.center, w.scale, {_x_sql()} AS x FROM feats f CROSS JOIN terms w)
),
margins AS (
  SELECT upload_id, line_no, (SELECT b FROM icpt) + sum(weight * z) AS margin FROM xz GROUP BY upload_id, line_no
),
scored AS (
  SELECT f.*, (SELECT model_version FROM latest) AS model_version, m.margin,
         1 / (1 + exp(-m.margin)) AS pred_prob,
         CASE WHEN 1 / (1 + exp(-m.margin)) >= 0.5 THEN 1 ELSE 0 END AS pred_delayed
  FROM feats f JOIN margins m USING (upload_id, line_no)
)"""

SCORED_CTES = f"{CURRENT_CTE}, {PRODUCT_STATS_CTE}, {CITY_INFO_CTE}, {LINES_CTE}, {_feats_cte('typed')}, {MODEL_CTE}"


# ---------------------------------------------------------------- parsing and batch checks


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status of every distinct upload line: ok, first bad column and its original text."""
    return uploads.quarantine_report(uploads.distinct_lines(tables.read_uploads(spark, data_dir)))


UPLOAD_QUARANTINE_SQL = f"""
WITH {LINES_CTE}
SELECT upload_id, line_no, reason IS NULL AS ok, reason,
  CASE reason WHEN 'ship_date' THEN ship_date WHEN 'expected_delivery_date' THEN expected_delivery_date
    WHEN 'actual_delivery_date' THEN actual_delivery_date WHEN 'quantity' THEN quantity
    WHEN 'shipping_cost_ngn' THEN shipping_cost_ngn END AS bad_value
FROM parsed
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival and reason: quarantined lines and the uploads they came in."""
    lines = uploads.with_parse_status(uploads.distinct_lines(tables.read_uploads(spark, data_dir)))
    return (
        lines.where(~F.col("ok"))
        .groupBy(F.to_date("received_at").alias("received_day"), "reason")
        .agg(F.count("*").alias("lines"), F.countDistinct("upload_id").alias("uploads"))
    )


QUARANTINE_SUMMARY_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(received_at AS DATE) AS received_day, reason, count(*) AS lines, count(DISTINCT upload_id) AS uploads
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def upload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload columns that are empty on every line of each upload."""
    return uploads.schema_check(tables.read_uploads(spark, data_dir))


UPLOAD_SCHEMA_CHECK_SQL = f"""
WITH per AS (
  SELECT upload_id, {', '.join(f"max(CASE WHEN nullif(trim({c}), '') IS NOT NULL THEN 1 ELSE 0 END) AS h_{c}" for c in PAYLOAD_COLUMNS)}
  FROM shipment_uploads GROUP BY upload_id
)
SELECT upload_id, list_filter([{', '.join(f"CASE WHEN h_{c} = 0 THEN '{c}' END" for c in PAYLOAD_COLUMNS)}], lambda x: x IS NOT NULL) AS missing,
  len(list_filter([{', '.join(f"CASE WHEN h_{c} = 0 THEN '{c}' END" for c in PAYLOAD_COLUMNS)}], lambda x: x IS NOT NULL)) = 0 AS ok
FROM per
"""


def upload_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: size, arrival time, lag behind its latest ship date, out-of-order flag."""
    return uploads.arrival_lag(tables.read_uploads(spark, data_dir))


UPLOAD_ARRIVAL_LAG_SQL = f"""
WITH {LINES_CTE},
per AS (
  SELECT upload_id, count(*) AS lines, max(received_at) AS received_at,
    max(CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(trim(ship_date), '%Y-%m-%d') AS DATE) END) AS max_ship_date
  FROM lines GROUP BY upload_id
)
SELECT upload_id, lines, received_at, max_ship_date,
  CAST(date_diff('day', max_ship_date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days,
  coalesce(max(received_at) OVER (ORDER BY upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > received_at, false) AS out_of_order
FROM per
"""


# ---------------------------------------------------------------- scoring


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay probability and class of every good upload line under the latest published model."""
    return scored_lines(spark, data_dir).select(
        "upload_id", "line_no", F.col("raw_shipment_id").alias("shipment_id"), "model_version", "pred_prob", "pred_delayed"
    )


SCORE_UPLOADS_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, raw_shipment_id AS shipment_id, model_version, pred_prob, pred_delayed FROM scored
"""


def aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and standardised input of every model term for every good upload line."""
    frame, model = model_frame(spark, data_dir)
    return linear.aligned_terms(frame, model, ["upload_id", "line_no"])


ALIGNED_FEATURES_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, term, x, z FROM xz
"""


# ---------------------------------------------------------------- review tables


def _risk(df: DataFrame) -> DataFrame:
    return df.withColumn("risk_pct", C.risk_pct())


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay risk percent (one decimal, halves to even) and predicted status per scored line."""
    return _risk(scored_lines(spark, data_dir)).select(
        "upload_id",
        "line_no",
        F.col("raw_shipment_id").alias("shipment_id"),
        F.col("raw_origin_city").alias("origin_city"),
        F.col("raw_destination_city").alias("destination_city"),
        "risk_pct",
        C.predicted_status().alias("predicted_status"),
    )


RISK_REPORT_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, raw_shipment_id AS shipment_id, raw_origin_city AS origin_city,
  raw_destination_city AS destination_city, round_even(pred_prob * 100, 1) AS risk_pct,
  CASE WHEN pred_delayed = 1 THEN 'Delayed' ELSE 'On Time' END AS predicted_status
FROM scored
"""


def executive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten risk-report rows by shipment id (nulls last), upload and line."""
    report = risk_report(spark, data_dir)
    top = report.orderBy(F.col("shipment_id").asc_nulls_last(), "upload_id", "line_no").limit(10)
    return top.select("shipment_id", "origin_city", "destination_city", "risk_pct", "predicted_status")


EXECUTIVE_PREVIEW_SQL = f"""
WITH {SCORED_CTES}
SELECT raw_shipment_id AS shipment_id, raw_origin_city AS origin_city, raw_destination_city AS destination_city,
  round_even(pred_prob * 100, 1) AS risk_pct, CASE WHEN pred_delayed = 1 THEN 'Delayed' ELSE 'On Time' END AS predicted_status
FROM scored ORDER BY raw_shipment_id ASC NULLS LAST, upload_id, line_no LIMIT 10
"""


def critical(scored: DataFrame, cut: float = 80.0) -> DataFrame:
    return _risk(scored).where(F.col("risk_pct") > F.lit(cut))


def critical_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines whose rounded risk is above 80 %, with the uploaded carrier text."""
    return critical(scored_lines(spark, data_dir)).select(
        "upload_id",
        "line_no",
        F.col("raw_shipment_id").alias("shipment_id"),
        "risk_pct",
        F.col("raw_logistics_company").alias("logistics_company"),
    )


CRITICAL_SHIPMENTS_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, raw_shipment_id AS shipment_id, round_even(pred_prob * 100, 1) AS risk_pct,
  raw_logistics_company AS logistics_company
FROM scored WHERE round_even(pred_prob * 100, 1) > 80
"""


def reroute_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each critical line the carrier with the lowest delay rate on its route, beside its own."""
    return advised_carriers(critical(scored_lines(spark, data_dir)), with_labels(current(spark, data_dir)))


REROUTE_ADVICE_SQL = f"""
WITH {SCORED_CTES}, {LABELS_CTE},
rates AS (
  SELECT nullif(trim(origin_city), '') AS o, nullif(trim(destination_city), '') AS d,
    nullif(trim(logistics_company), '') AS c, avg(is_delayed) AS rate, count(*) AS n
  FROM labelled GROUP BY 1, 2, 3
),
best AS (SELECT DISTINCT ON (o, d) * FROM rates WHERE n >= 30 AND c IS NOT NULL ORDER BY o, d, rate, n DESC, c)
SELECT upload_id, line_no, nullif(trim(s.raw_logistics_company), '') AS current_carrier, r.rate AS current_delay_rate,
  b.c AS advised_carrier, b.rate AS advised_delay_rate
FROM scored s
LEFT JOIN rates r ON r.o = nullif(trim(s.raw_origin_city), '') AND r.d = nullif(trim(s.raw_destination_city), '')
  AND r.c = nullif(trim(s.raw_logistics_company), '')
LEFT JOIN best b ON b.o = nullif(trim(s.raw_origin_city), '') AND b.d = nullif(trim(s.raw_destination_city), '')
WHERE round_even(pred_prob * 100, 1) > 80
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines, predicted delays and critical lines of the scoring run (one row)."""
    s = _risk(scored_lines(spark, data_dir))
    return s.agg(
        F.count(F.lit(1)).alias("scored"),
        F.coalesce(F.sum("pred_delayed"), F.lit(0)).cast("long").alias("predicted_delays"),
        F.count(F.when(F.col("risk_pct") > 80, 1)).alias("critical"),
    )


STATUS_COUNTS_SQL = f"""
WITH {SCORED_CTES}
SELECT count(*) AS scored, coalesce(sum(pred_delayed), 0) AS predicted_delays,
  count(*) FILTER (WHERE round_even(pred_prob * 100, 1) > 80) AS critical
FROM scored
"""

HIGH_CONFIDENCE = 0.80
MEDIUM_CONFIDENCE = 0.60


def confidence_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, risk score and confidence level per scored line."""
    s = scored_lines(spark, data_dir)
    p = F.col("pred_prob")
    conf = F.greatest(p, F.lit(1.0) - p)
    return s.select(
        "upload_id",
        "line_no",
        F.lit("single").alias("prediction_system"),
        F.lit("is_delayed").alias("prediction_target"),
        F.when(p >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("predicted_delay_class"),
        p.alias("delay_probability"),
        (p * 100.0).alias("risk_score"),
        (F.lit(1.0) - p).alias("probability_00"),
        p.alias("probability_10"),
        conf.alias("prediction_confidence"),
        F.when(conf >= HIGH_CONFIDENCE, F.lit("High confidence"))
        .when(conf >= MEDIUM_CONFIDENCE, F.lit("Medium confidence"))
        .otherwise(F.lit("Low confidence"))
        .alias("confidence_level"),
    )


CONFIDENCE_LEVELS_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, 'single' AS prediction_system, 'is_delayed' AS prediction_target,
  CASE WHEN pred_prob >= 0.5 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS predicted_delay_class,
  pred_prob AS delay_probability, pred_prob * 100 AS risk_score, 1 - pred_prob AS probability_00, pred_prob AS probability_10,
  greatest(pred_prob, 1 - pred_prob) AS prediction_confidence,
  CASE WHEN greatest(pred_prob, 1 - pred_prob) >= 0.8 THEN 'High confidence'
       WHEN greatest(pred_prob, 1 - pred_prob) >= 0.6 THEN 'Medium confidence' ELSE 'Low confidence' END AS confidence_level
FROM scored
"""


# ---------------------------------------------------------------- map layers


def route_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination coordinates, risk, red channel and width per routable line."""
    s = _risk(scored_lines(spark, data_dir))
    routable = s.where(
        F.col("origin_known")
        & F.col("dest_known")
        & F.col("origin_lat").isNotNull()
        & F.col("origin_lon").isNotNull()
        & F.col("dest_lat").isNotNull()
        & F.col("dest_lon").isNotNull()
    )
    return routable.select(
        "upload_id",
        "line_no",
        F.col("origin_lat").alias("start_lat"),
        F.col("origin_lon").alias("start_lon"),
        F.col("dest_lat").alias("end_lat"),
        F.col("dest_lon").alias("end_lon"),
        "risk_pct",
        (F.col("risk_pct") * 2.5).alias("red"),
        F.least(F.greatest(F.col("risk_pct"), F.lit(2.0)), F.lit(10.0)).alias("width"),
    )


ROUTE_ARCS_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, origin_lat AS start_lat, origin_lon AS start_lon, dest_lat AS end_lat, dest_lon AS end_lon,
  round_even(pred_prob * 100, 1) AS risk_pct, round_even(pred_prob * 100, 1) * 2.5 AS red,
  least(greatest(round_even(pred_prob * 100, 1), 2.0), 10.0) AS width
FROM scored
WHERE origin_known AND dest_known AND origin_lat IS NOT NULL AND origin_lon IS NOT NULL
  AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
"""


def _origin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_lines(spark, data_dir)
    return s.where(F.col("origin_known")).select(
        "upload_id",
        "line_no",
        "origin_city",
        F.col("origin_lat").alias("latitude"),
        F.col("origin_lon").alias("longitude"),
    )


def origin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin city coordinates of every scored line whose trimmed origin is a known city."""
    return _origin_points(spark, data_dir)


ORIGIN_POINTS_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, origin_city, origin_lat AS latitude, origin_lon AS longitude FROM scored WHERE origin_known
"""

HEX_RADIUS_M = 20000.0
MAX_ELEVATION = 3000.0


def hex_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines per 20 km hexagon around their origin, with a 0–3000 height.

    The counts are one partial aggregation per cell; the min/max scaling runs over the cell
    table, whose size is bounded by the map area, not by the number of lines.
    """
    pts = _origin_points(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    q, r = C.hex_cell("latitude", "longitude", HEX_RADIUS_M)
    cells = pts.select(q.alias("q"), r.alias("r")).groupBy("q", "r").agg(F.count(F.lit(1)).alias("points"))
    allc = Window.partitionBy()
    lo, hi = F.min("points").over(allc), F.max("points").over(allc)
    elevation = F.when(hi == lo, F.lit(0.0)).otherwise(F.lit(MAX_ELEVATION) * (F.col("points") - lo) / (hi - lo))
    return cells.select("q", "r", "points", elevation.cast("double").alias("elevation"))


def _hex_sql() -> str:
    import math

    k = 111320.0 * math.cos(math.radians(9.082))
    return f"""
pts AS (SELECT {k!r} * origin_lon AS x, 111320.0 * origin_lat AS y FROM scored
        WHERE origin_known AND origin_lat IS NOT NULL AND origin_lon IS NOT NULL),
fr AS (SELECT (sqrt(3) / 3 * x - y / 3) / 20000.0 AS qf, (2.0 / 3 * y) / 20000.0 AS rf FROM pts),
rd AS (SELECT qf, rf, -qf - rf AS sf, round(qf) AS q, round(rf) AS r, round(-qf - rf) AS s FROM fr),
fx AS (SELECT CASE WHEN abs(q - qf) > abs(r - rf) AND abs(q - qf) > abs(s - sf) THEN -r - s ELSE q END AS q,
              CASE WHEN abs(q - qf) > abs(r - rf) AND abs(q - qf) > abs(s - sf) THEN r
                   WHEN abs(r - rf) > abs(s - sf) THEN -q - s ELSE r END AS r FROM rd),
cells AS (SELECT CAST(q AS BIGINT) AS q, CAST(r AS BIGINT) AS r, count(*) AS points FROM fx GROUP BY 1, 2)"""


HEX_DENSITY_SQL = f"""
WITH {SCORED_CTES}, {_hex_sql()}
SELECT q, r, points,
  CASE WHEN max(points) OVER () = min(points) OVER () THEN 0.0
       ELSE 3000.0 * (points - min(points) OVER ()) / (max(points) OVER () - min(points) OVER ()) END AS elevation
FROM cells
"""


# ---------------------------------------------------------------- encoders on uploads


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of good upload lines that the training vocabulary never saw."""
    vocab = encoding.vocabularies(current(spark, data_dir), CATEGORICAL_COLUMNS)
    return encoding.unseen_values(good_lines(spark, data_dir), vocab, CATEGORICAL_COLUMNS, "upload_id")


UNSEEN_CATEGORIES_SQL = f"""
WITH {CURRENT_CTE}, {LINES_CTE},
vocab AS (
  SELECT DISTINCT "column", value FROM (
    {' UNION ALL '.join(f"SELECT '{c}' AS \"column\", coalesce({c}, 'nan') AS value FROM current" for c in CATEGORICAL_COLUMNS)})
),
long AS ({' UNION ALL '.join(f"SELECT upload_id, line_no, '{c}' AS \"column\", coalesce({c}, 'nan') AS value FROM typed" for c in CATEGORICAL_COLUMNS)})
SELECT l."column", l.value, count(*) AS lines, count(DISTINCT upload_id) AS uploads
FROM long l ANTI JOIN vocab v ON v."column" = l."column" AND v.value = l.value
GROUP BY l."column", l.value
"""


def one_hot_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of good upload lines against each upload's own vocabulary (parity option)."""
    return encoding.one_hot_per_batch(good_lines(spark, data_dir), CATEGORICAL_COLUMNS, "upload_id", ["upload_id", "line_no"])


ONE_HOT_BATCH_SQL = f"""
WITH {LINES_CTE},
long AS ({' UNION ALL '.join(f"SELECT upload_id, line_no, '{c}' AS \"column\", {c} AS value FROM typed" for c in CATEGORICAL_COLUMNS)})
SELECT upload_id, line_no, "column", value FROM (
  SELECT *, min(value) OVER (PARTITION BY upload_id, "column") AS first_value FROM long WHERE value IS NOT NULL
) WHERE value <> first_value
"""


# ---------------------------------------------------------------- one prediction per shipment


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prediction per uploaded shipment id, newer uploads merged over older ones."""
    return latest_per_shipment(scored_lines(spark, data_dir).withColumn("shipment_id", F.col("raw_shipment_id")))


PREDICTION_UPSERT_SQL = f"""
WITH {SCORED_CTES}
SELECT shipment_id, upload_id, line_no, received_at, pred_prob, pred_delayed, lines FROM (
  SELECT raw_shipment_id AS shipment_id, upload_id, line_no, received_at, pred_prob, pred_delayed,
    count(*) OVER (PARTITION BY raw_shipment_id) AS lines,
    row_number() OVER (PARTITION BY raw_shipment_id ORDER BY received_at DESC, upload_id DESC, line_no DESC) AS rn
  FROM scored WHERE raw_shipment_id IS NOT NULL
) WHERE rn = 1
"""


# ---------------------------------------------------------------- explanations


def _contributions(spark: SparkSession, data_dir: str, sample: int | None = None) -> DataFrame:
    frame, model = model_frame(spark, data_dir)
    return explain.linear_contributions(frame, model, ["upload_id", "line_no"], sample=sample)


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line, per-term contribution to the margin, centred on the mean over all lines."""
    return _contributions(spark, data_dir)


CONTRIB_CTE = """
means AS (SELECT term, avg(z) AS m FROM xz GROUP BY term),
base AS (SELECT (SELECT b FROM icpt) + sum(t.weight * means.m) AS base FROM means JOIN terms t USING (term)),
contrib AS (
  SELECT xz.upload_id, xz.line_no, xz.term, xz.weight * (xz.z - means.m) AS contribution,
         (SELECT base FROM base) AS base
  FROM xz JOIN means USING (term)
)"""

LINEAR_CONTRIBUTIONS_SQL = f"WITH {SCORED_CTES}, {CONTRIB_CTE} SELECT * FROM contrib"


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms ranked by mean absolute contribution over all scored lines."""
    return explain.global_importance(_contributions(spark, data_dir))


GLOBAL_IMPORTANCE_SQL = f"""
WITH {SCORED_CTES}, {CONTRIB_CTE},
imp AS (SELECT term, avg(abs(contribution)) AS importance FROM contrib GROUP BY term)
SELECT term, importance, CAST(row_number() OVER (ORDER BY importance DESC, term) AS INTEGER) AS rank FROM imp
"""


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-ranked terms by mean absolute contribution."""
    return global_importance(spark, data_dir).where(F.col("rank") <= 20)


TOP_FEATURES_SQL = f"SELECT * FROM ({GLOBAL_IMPORTANCE_SQL}) WHERE rank <= 20"


def explain_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions of the first 200 scored lines by (upload_id, line_no)."""
    return _contributions(spark, data_dir, sample=200)


EXPLAIN_SAMPLE_SQL = f"""
WITH {SCORED_CTES}, {CONTRIB_CTE},
sample AS (SELECT upload_id, line_no FROM scored ORDER BY upload_id, line_no LIMIT 200)
SELECT c.* FROM contrib c JOIN sample USING (upload_id, line_no)
"""


# ---------------------------------------------------------------- CSV output


def predictions_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scored lines with their uploaded text as header CSV files and read them back."""
    s = scored_lines(spark, data_dir)
    out = s.select("upload_id", "line_no", *[F.col(f"raw_{c}").alias(c) for c in PAYLOAD_COLUMNS], "pred_prob", "pred_delayed")
    path = work_path(spark, "predictions-csv")
    predictions_csv.write_predictions_csv(out, path)
    return predictions_csv.read_predictions_csv(spark, path)


PREDICTIONS_CSV_ROUNDTRIP_SQL = f"""
WITH {SCORED_CTES}
SELECT upload_id, line_no, {', '.join(f'raw_{c} AS {c}' for c in PAYLOAD_COLUMNS)}, pred_prob, pred_delayed FROM scored
"""
