"""Explicit schemas of every table the library reads or writes.

Sources are always read with these schemas: no inference pass over the data, stable plans,
and the same schema for batch and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve shipment payload columns, in upload order.
PAYLOAD_COLUMNS = [
    "shipment_id",
    "product_id",
    "supplier_name",
    "origin_city",
    "destination_city",
    "ship_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "quantity",
    "shipping_cost_ngn",
    "logistics_company",
    "delivery_status",
]

DATE_COLUMNS = ["ship_date", "expected_delivery_date", "actual_delivery_date"]

# Categorical model inputs of the base feature set, and the two added by the geo variant.
CATEGORICAL_COLUMNS = ["supplier_name", "origin_city", "destination_city", "logistics_company"]
GEO_CATEGORICAL_COLUMNS = ["origin_region", "dest_region"]

SHIPMENTS = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("expected_delivery_date", T.DateType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("shipping_cost_ngn", T.DoubleType()),
        T.StructField("logistics_company", T.StringType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SHIPMENT_COLUMNS = [f.name for f in SHIPMENTS.fields]

SHIPMENT_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PAYLOAD_COLUMNS]
)

CITY_WEATHER = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("observed_on", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("rainfall_mm", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("condition", T.StringType()),
    ]
)

MODEL_WEIGHTS = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("term", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("fill", T.DoubleType()),
    ]
)

CANDIDATE_METRICS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("test_positives", T.LongType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

PRODUCT_STATS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_freq", T.LongType()),
        T.StructField("product_avg_qty", T.DoubleType()),
        T.StructField("product_avg_cost", T.DoubleType()),
        T.StructField("product_avg_planned_delay", T.DoubleType()),
        T.StructField("product_delay_rate", T.DoubleType()),
    ]
)

VOCABULARIES = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

FEATURE_MEDIANS = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("median", T.DoubleType())]
)

SCALER = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

FEATURE_COLUMNS = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType())]
)

TABLE_SCHEMAS = {
    "shipments": SHIPMENTS,
    "shipment_uploads": SHIPMENT_UPLOADS,
    "city_weather": CITY_WEATHER,
    "model_weights": MODEL_WEIGHTS,
    "candidate_metrics": CANDIDATE_METRICS,
}
