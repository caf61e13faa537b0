"""Raw upload batches: de-duplication, strict parsing, quarantine and batch-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.functions import parsing as P
from laterisk.operators.running import running_aggregates
from laterisk.sources.schemas import CATEGORICAL_COLUMNS, PAYLOAD_COLUMNS

LINE_KEY = ["upload_id", "line_no"]
TEXT_COLUMNS = ["shipment_id", "product_id", *CATEGORICAL_COLUMNS, "delivery_status"]


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no); repeated copies of a line are identical."""
    return uploads.dropDuplicates(LINE_KEY)


def with_parse_status(lines: DataFrame) -> DataFrame:
    """Add ``ok``, ``reason`` (first unparsable column) and ``bad_value`` (its original text)."""
    return lines.select(
        "*",
        P.first_bad_column().alias("reason"),
        P.first_bad_value().alias("bad_value"),
    ).withColumn("ok", F.col("reason").isNull())


def quarantine_report(lines: DataFrame) -> DataFrame:
    return with_parse_status(lines).select(*LINE_KEY, "ok", "reason", "bad_value")


def typed_lines(lines: DataFrame, keep_raw: list[str] = (), good_only: bool = True) -> DataFrame:
    """Good lines as typed shipment rows: texts trimmed (blank → null), dates, numbers parsed.

    ``keep_raw`` payload columns are also carried unchanged as ``raw_<column>``. With
    ``good_only=False`` every line is kept with its ``ok`` flag (bad values parse to null).
    """
    parsed = with_parse_status(lines)
    good = parsed.where(F.col("ok")) if good_only else parsed
    return good.select(
        *LINE_KEY,
        "received_at",
        *([] if good_only else ["ok"]),
        *[F.col(c).alias(f"raw_{c}") for c in keep_raw],
        *[C.clean_text(c).alias(c) for c in TEXT_COLUMNS],
        *[P.parse_date(c).alias(c) for c in ("ship_date", "expected_delivery_date", "actual_delivery_date")],
        P.parse_integral("quantity").alias("quantity"),
        P.parse_number("shipping_cost_ngn").alias("shipping_cost_ngn"),
    )


def schema_check(uploads: DataFrame) -> DataFrame:
    """Per upload: payload columns null or blank on every line, in payload order; ok if none.

    One aggregation per upload with partial combine, so a 5,000-line batch costs as much as
    any other.
    """
    seen = uploads.groupBy("upload_id").agg(
        *[F.max(C.clean_text(c).isNotNull().cast("int")).alias(f"_has_{i}") for i, c in enumerate(PAYLOAD_COLUMNS)]
    )
    flagged = F.array(
        *[F.when(F.coalesce(F.col(f"_has_{i}"), F.lit(0)) == 0, F.lit(c)) for i, c in enumerate(PAYLOAD_COLUMNS)]
    )
    missing = F.filter(flagged, lambda x: x.isNotNull())
    return seen.select("upload_id", missing.alias("missing")).withColumn("ok", F.size("missing") == 0)


def arrival_lag(uploads: DataFrame) -> DataFrame:
    """Per upload: distinct lines, arrival time, latest valid ship date, lag, out-of-order flag.

    An upload is out of order when some upload with a lower id arrived later; that is a running
    maximum of arrival time in upload-id order, computed with the distributed prefix operator.
    """
    per_upload = distinct_lines(uploads).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("received_at").alias("received_at"),
        F.max(P.parse_date("ship_date")).alias("max_ship_date"),
    )
    ordered = running_aggregates(
        per_upload.withColumn("_arrival", F.unix_micros("received_at")), ["upload_id"], maxes=["_arrival"]
    )
    return ordered.select(
        "upload_id",
        "lines",
        "received_at",
        "max_ship_date",
        F.datediff(F.to_date("received_at"), F.col("max_ship_date")).alias("lag_days"),
        F.coalesce(F.col("prev_max__arrival") > F.col("_arrival"), F.lit(False)).alias("out_of_order"),
    )
