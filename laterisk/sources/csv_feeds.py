"""Delivery history and weather from CSV files (header, comma, UTF-8), typed strictly.

Columns are found by name in each file's own header. A value without quotes that is empty is null, a
quoted one is an empty text; a quote inside quotes is written twice. A record that doesn't fit the
column types, or has too few or too many values, is set aside with its text.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laterisk.session import work_path
from laterisk.sources.schemas import TABLE_SCHEMAS
from laterisk.sources.tables import table_path

FEEDS = ["shipments", "city_weather"]
RECORD = "_record"  # text of a record that doesn't fit
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "nullValue": "﷐",  # stands for nulls inside the reader; no text may hold this code point
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd[' ']['T']HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
    "maxCharsPerColumn": "-1",
}


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their first line."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    numbered = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line"))
    headers = numbered.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    first = headers.groupBy("header").agg(F.collect_list("file").alias("files"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.collect():
        names = next(csv.reader([row.header.removeprefix("﻿")]), [])
        found.setdefault(tuple(names), []).extend(row.files)
    return found


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, ``_record`` and ``file`` of every record under ``path``.

    ``_record`` is null where all values fit. Fails, naming the columns, if a file lacks some. Write
    the result before selecting from it: Spark only checks the values of columns that are read.
    """
    wanted = {f.name: f.dataType for f in schema.fields}
    parts = []
    for names, files in files_by_header(spark, path).items():
        missing = [c for c in wanted if c not in names]
        if missing:
            raise ValueError(f"{files[0]} lacks required columns: {', '.join(missing)}")
        # Columns that the table doesn't have, or has already, are read as text and dropped.
        fields = [
            T.StructField(n, wanted[n]) if n in wanted and n not in names[:i] else T.StructField(f"_other{i}", T.StringType())
            for i, n in enumerate(names)
        ]
        typed = T.StructType([*fields, T.StructField(RECORD, T.StringType())])
        rows = spark.read.schema(typed).options(**_CSV_OPTIONS, header="true", columnNameOfCorruptRecord=RECORD).csv(files)
        parts.append(rows.select("*", F.col("_metadata.file_path").alias("file")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(RECORD, T.StringType()), T.StructField("file", T.StringType())]))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole


def import_csv(spark: SparkSession, path: str, table: str, output: str) -> None:
    """Write the records under ``path`` as ``table`` in the folder ``output``, and those that don't fit,
    with their text and file, as ``set_aside/<table>`` beside it."""
    schema = TABLE_SCHEMAS[table]
    staged = work_path(spark, f"{table}-records")
    read_typed_csv(spark, path, schema).write.parquet(staged)
    records = spark.read.parquet(staged)
    fits = F.col(RECORD).isNull()
    records.where(fits).select(*schema.fieldNames()).write.parquet(table_path(output, table))
    aside = records.where(~fits).select("file", F.col(RECORD).alias("record"))
    aside.write.parquet(os.path.join(output, "set_aside", table))


def import_feeds(spark: SparkSession, shipments: str, city_weather: str, output: str) -> None:
    """Import both feeds that training reads; ``output`` then serves as its folder of tables."""
    for table, path in zip(FEEDS, (shipments, city_weather)):
        import_csv(spark, path, table, output)
