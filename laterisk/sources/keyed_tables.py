"""Upserted tables kept as an append-only log of distinct rows plus a derived current table.

``rows/`` holds every distinct row ever merged; a merge appends only rows not yet present
(an anti-join with null-safe equality), so rerunning a merge after a stop appends nothing twice.
The current table is then derived from the whole log and published as a new committed version
(``current/<version>/`` + a row in ``commits/``), so readers never see a half-written table and
the result does not depend on the order in which batches were merged.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def merge(
    spark: SparkSession,
    batch: DataFrame,
    table_dir: str,
    derive: Callable[[DataFrame], DataFrame],
    key: list[str] | None = None,
) -> str:
    """Append the batch's new rows to the log and publish ``derive(log)`` as the current table.

    Rows are new when no logged row equals them on ``key`` (all columns by default).
    Returns the published version.
    """
    rows_path = os.path.join(table_dir, "rows")
    existing = _read(spark, rows_path, batch.schema)
    fresh = batch.dropDuplicates(key) if key else batch.dropDuplicates()
    if existing is not None:
        if key:
            fresh = fresh.join(existing.select(*key), key, "left_anti")
        else:
            fresh = fresh.subtract(existing)
    fresh.write.mode("append").parquet(rows_path)
    log = spark.read.schema(batch.schema).parquet(rows_path)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    derive(log).write.mode("errorifexists").parquet(os.path.join(table_dir, "current", version))
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "commits"))
    return version


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed current table."""
    commits = _read(spark, os.path.join(table_dir, "commits"), "version string")
    if commits is None:
        raise FileNotFoundError(f"no current table has been published under {table_dir}")
    version = commits.agg(F.max("version")).collect()[0][0]
    return spark.read.parquet(os.path.join(table_dir, "current", version))
