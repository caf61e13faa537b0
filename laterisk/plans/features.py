"""Queries that fit and apply the feature encoders, imputers and scaler on current shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laterisk.functions.columns import TEMPORAL_FEATURES
from laterisk.operators import cities, encoding, products, scaling, split
from laterisk.operators.history import with_labels
from laterisk.operators.joins import materialize
from laterisk.operators.quantiles import medians_frame
from laterisk.plans.history import (
    CITY_INFO_CTE,
    CURRENT_CTE,
    LABELS_CTE,
    PRODUCT_STATS_CTE,
    TEMPORAL_SELECT_SQL,
    city_dimension,
    current,
    current_materialized,
)
from laterisk.sources.schemas import CATEGORICAL_COLUMNS, GEO_CATEGORICAL_COLUMNS

VOCAB_COLUMNS = CATEGORICAL_COLUMNS + GEO_CATEGORICAL_COLUMNS


# ---------------------------------------------------------------- fitted pieces, shared


def fitted_vocabularies(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    cur = cur if cur is not None else current(spark, data_dir)
    geo = cities.with_geo(cur.select(*CATEGORICAL_COLUMNS), city_dimension(spark, data_dir))
    return encoding.vocabularies(geo, VOCAB_COLUMNS)


def training_features(spark: SparkSession, data_dir: str, extra: list[str] | None = None):
    """(current, base feature table) with product fills and vocabularies fitted on current rows."""
    cur = current_materialized(spark, data_dir)
    stats = materialize(products.product_stats(cur))
    fills = products.row_medians(cur, stats)
    vocab = encoding.vocabularies(cur, CATEGORICAL_COLUMNS)
    return cur, scaling.base_features(cur, stats, fills, vocab, extra)


# ---------------------------------------------------------------- vocabularies and encoders


def vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabulary with codes of each categorical column, regions included."""
    return fitted_vocabularies(spark, data_dir)


VOCAB_CTE = """
vocab AS (
  SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT "column", value FROM (
    SELECT 'supplier_name' AS "column", coalesce(supplier_name, 'nan') AS value FROM vsrc UNION ALL
    SELECT 'origin_city', coalesce(origin_city, 'nan') FROM vsrc UNION ALL
    SELECT 'destination_city', coalesce(destination_city, 'nan') FROM vsrc UNION ALL
    SELECT 'logistics_company', coalesce(logistics_company, 'nan') FROM vsrc UNION ALL
    SELECT 'origin_region', coalesce(origin_region, 'nan') FROM vsrc UNION ALL
    SELECT 'dest_region', coalesce(dest_region, 'nan') FROM vsrc))
)"""

VSRC_CTE = """
vsrc AS (
  SELECT c.*, o.region AS origin_region, d.region AS dest_region
  FROM current c LEFT JOIN city_info o ON c.origin_city = o.city LEFT JOIN city_info d ON c.destination_city = d.city
)"""

VOCABULARIES_SQL = f"WITH {CURRENT_CTE}, {CITY_INFO_CTE}, {VSRC_CTE}, {VOCAB_CTE} SELECT * FROM vocab"


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary code of each categorical value of every current shipment."""
    cur = current(spark, data_dir)
    vocab = encoding.vocabularies(cur, CATEGORICAL_COLUMNS)
    return encoding.label_codes(cur, vocab, CATEGORICAL_COLUMNS)


def _code_joins(alias: str = "c") -> str:
    return " ".join(
        f"LEFT JOIN vocab v_{c} ON v_{c}.\"column\" = '{c}' AND v_{c}.value = coalesce({alias}.{c}, 'nan')"
        for c in CATEGORICAL_COLUMNS
    )


LABEL_CODES_SQL = f"""
WITH {CURRENT_CTE}, {CITY_INFO_CTE}, {VSRC_CTE}, {VOCAB_CTE}
SELECT c.shipment_id, {', '.join(f'v_{c}.code AS {c}_le' for c in CATEGORICAL_COLUMNS)}
FROM current c {_code_joins()}
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse one-hot indicators of current shipments against the training vocabulary."""
    cur = current(spark, data_dir)
    vocab = encoding.vocabularies(cur, CATEGORICAL_COLUMNS)
    return encoding.one_hot_long(cur, vocab, CATEGORICAL_COLUMNS, ["shipment_id"])


ONE_HOT_SQL = f"""
WITH {CURRENT_CTE}, {CITY_INFO_CTE}, {VSRC_CTE}, {VOCAB_CTE},
long AS ({' UNION ALL '.join(f"SELECT shipment_id, '{c}' AS \"column\", {c} AS value FROM current" for c in CATEGORICAL_COLUMNS)})
SELECT l.shipment_id, l."column", l.value FROM long l
JOIN vocab v ON v."column" = l."column" AND v.value = l.value
WHERE l.value IS NOT NULL AND v.code > 0
"""


# ---------------------------------------------------------------- medians and scaler

FEATURES_CTE = f"""
rowmed AS (
  SELECT {', '.join(f'median(CAST(s.{c} AS DOUBLE)) AS {c}' for c in products.PRODUCT_FEATURES)}
  FROM current c LEFT JOIN product_stats s ON c.product_id = s.product_id
),
features AS (
  SELECT c.shipment_id, CAST(coalesce(c.delivery_status = 'delayed', false) AS INTEGER) AS is_delayed,
    CAST(c.quantity AS DOUBLE) AS quantity, c.shipping_cost_ngn,
    {', '.join(f'CAST(t.{c} AS DOUBLE) AS {c}' for c in TEMPORAL_FEATURES)},
    {', '.join(f'coalesce(CAST(s.{c} AS DOUBLE), m.{c}) AS {c}' for c in products.PRODUCT_FEATURES)},
    {', '.join(f'CAST(v_{c}.code AS DOUBLE) AS {c}_le' for c in CATEGORICAL_COLUMNS)}
  FROM current c
  JOIN (SELECT shipment_id, {TEMPORAL_SELECT_SQL} FROM current) t ON t.shipment_id = c.shipment_id
  LEFT JOIN product_stats s ON c.product_id = s.product_id
  CROSS JOIN rowmed m
  {_code_joins()}
)"""

ALL_FEATURE_CTES = f"{CURRENT_CTE}, {CITY_INFO_CTE}, {VSRC_CTE}, {VOCAB_CTE}, {PRODUCT_STATS_CTE}, {FEATURES_CTE}"

FEATURE_MEDIANS_SQL = f"""
WITH {ALL_FEATURE_CTES}
{' UNION ALL '.join(f"SELECT '{c}' AS feature, median({c}) AS median FROM features" for c in scaling.BASE_FEATURES)}
"""

FITTED_MEDIANS_CTE = f"""
fmed AS (SELECT {', '.join(f'median({c}) AS {c}' for c in scaling.BASE_FEATURES)} FROM features),
filled AS (SELECT f.shipment_id, f.is_delayed, {', '.join(f'coalesce(f.{c}, fmed.{c}) AS {c}' for c in scaling.BASE_FEATURES)}
           FROM features f CROSS JOIN fmed)"""

SCALER_FIT_SQL = f"""
WITH {ALL_FEATURE_CTES}, {FITTED_MEDIANS_CTE}
{' UNION ALL '.join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) IS NULL OR stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM filled"
    for c in scaling.BASE_FEATURES)}
"""

SCALED_HISTORY_SQL = f"""
WITH {ALL_FEATURE_CTES}, {FITTED_MEDIANS_CTE},
sc AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) IS NULL OR stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM filled"
    for c in scaling.BASE_FEATURES)})
{' UNION ALL '.join(
    f"SELECT f.shipment_id, '{c}' AS feature, (f.{c} - sc.mean) / sc.scale AS value FROM filled f JOIN sc ON sc.feature = '{c}'"
    for c in scaling.BASE_FEATURES)}
"""


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric base feature over current shipments."""
    _, feats = training_features(spark, data_dir)
    return medians_frame(spark, scaling.feature_medians(feats))


def feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the base features by a rank search that stops early."""
    _, feats = training_features(spark, data_dir)
    return scaling.feature_medians_approx(feats)


def fitted_scaler(spark: SparkSession, data_dir: str):
    _, feats = training_features(spark, data_dir)
    feats = materialize(feats)
    medians = scaling.feature_medians(feats)
    return feats, medians, scaling.scaler_fit(feats, medians)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each base feature after median fill."""
    return fitted_scaler(spark, data_dir)[2]


def scaled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised value of each base feature of every current shipment (long form)."""
    feats, medians, scaler = fitted_scaler(spark, data_dir)
    return scaling.scaled_long(feats, medians, scaling.scaler_dict(scaler))


# ---------------------------------------------------------------- labels, weights and split


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(current(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights and the positive-class weight of the delay label."""
    return split.class_weights(_labelled(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE},
c AS (SELECT is_delayed, count(*) AS rows FROM labelled GROUP BY is_delayed)
SELECT is_delayed, rows, (SELECT sum(rows) FROM c) / (2.0 * rows) AS weight,
  CASE WHEN coalesce((SELECT sum(rows) FROM c WHERE is_delayed = 1), 0) = 0 THEN 1.0
       ELSE CAST(coalesce((SELECT sum(rows) FROM c WHERE is_delayed = 0), 0) AS DOUBLE) / (SELECT sum(rows) FROM c WHERE is_delayed = 1) END AS scale_pos
FROM c
"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, training rows and held-out rows per label class of the 80/20 split."""
    return split.split_counts(_labelled(spark, data_dir))


SPLIT_COUNTS_SQL = f"""
WITH {CURRENT_CTE}, {LABELS_CTE},
c AS (SELECT is_delayed, count(*) AS rows FROM labelled GROUP BY is_delayed)
SELECT is_delayed, rows, rows - CAST(floor((rows * 4 + 10) / 20) AS BIGINT) AS train_rows,
       CAST(floor((rows * 4 + 10) / 20) AS BIGINT) AS test_rows FROM c
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training/held-out flag per current shipment, 20 % held out within each label class."""
    return split.stratified_split(_labelled(spark, data_dir))
