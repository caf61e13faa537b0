"""Readers of the input tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part files). Tables are
read with their explicit schema, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.sources.schemas import PAYLOAD_COLUMNS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_uploads")


def read_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_weather")


def read_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights")


def read_candidate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_metrics")


def check_columns(df: DataFrame, required: list[str] | None = None) -> None:
    """Raise listing every required column the frame lacks (metadata only, no job)."""
    required = PAYLOAD_COLUMNS if required is None else required
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def read_upload_csv(spark: SparkSession, path: str, upload_id: int, received_at) -> DataFrame:
    """One uploaded CSV file (header, comma, UTF-8) as upload lines with 0-based ``line_no``.

    Columns are matched by their header names (in any order) and read as text without type
    inference, so parsing and quarantine follow the same rules as any other upload; a missing
    payload column fails clearly. A quote inside a quoted value is written twice. Line numbers follow
    the file order: a file with line breaks inside values is read by one task, which counts them.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "UTF-8").csv(path)
    check_columns(raw)
    line_no = F.monotonically_increasing_id().cast("int")
    return raw.select(
        F.lit(upload_id).cast("long").alias("upload_id"),
        F.lit(received_at).cast("timestamp").alias("received_at"),
        line_no.alias("line_no"),
        *[F.col(c).cast("string").alias(c) for c in PAYLOAD_COLUMNS],
    )
