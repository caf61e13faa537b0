"""Batch scoring of uploaded shipment lines with the newest published linear model.

    python -m laterisk.jobs.score --uploads <dir> --state <state dir> --output <dir> [--threshold 0.5]

Reads the upload lines with an explicit schema, checks the payload columns are present, flags
uploads whose required columns are empty on every line (``<output>/upload_checks``), sets
unparsable lines aside in ``<output>/quarantine`` with their reason, writes the typed good lines
(``<output>/good_lines``), scores them with
the newest committed state (product statistics, city table, model weights) and writes
``<output>/predictions`` (Parquet) and ``<output>/predictions_csv`` (header CSV) with the
uploaded columns passed through unchanged.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import functions as F

from laterisk.jobs.common import session
from laterisk.operators import linear, uploads
from laterisk.plans.saved_model import load_winner, score_lines
from laterisk.sources import predictions_csv
from laterisk.sources import state as state_io
from laterisk.sources.schemas import PAYLOAD_COLUMNS, SHIPMENT_UPLOADS
from laterisk.sources.tables import check_columns, read_upload_csv


def score_job(
    spark,
    upload_path: str,
    state_dir: str,
    output: str,
    threshold: float = 0.5,
    csv_upload: tuple | None = None,
    trained: bool = False,
) -> None:
    """Score a folder of upload lines (Parquet), or one uploaded CSV file when ``csv_upload`` is
    (upload_id, received_at). ``trained`` takes the winner that a training run saved under
    ``state_dir`` instead of the newest published linear model."""
    if csv_upload is not None:
        raw = read_upload_csv(spark, upload_path, *csv_upload)
    else:
        raw = spark.read.schema(SHIPMENT_UPLOADS).parquet(upload_path)
    check_columns(raw)
    if trained:
        winner = load_winner(spark, state_dir)
    else:
        state = state_io.load_state(spark, state_dir, ["product_stats", "city_info", "model_weights"])
        model = linear.latest_model(state["model_weights"])
    uploads.schema_check(raw).write.mode("errorifexists").parquet(os.path.join(output, "upload_checks"))
    lines = uploads.distinct_lines(raw)
    bad = uploads.with_parse_status(lines).where(~F.col("ok")).select("upload_id", "line_no", "received_at", "reason", "bad_value")
    bad.write.mode("errorifexists").parquet(os.path.join(output, "quarantine"))
    typed = uploads.typed_lines(lines, keep_raw=PAYLOAD_COLUMNS)
    # typed values beside the uploaded text (raw_*); scoring reads this written copy
    typed.write.mode("errorifexists").parquet(os.path.join(output, "good_lines"))
    typed = spark.read.parquet(os.path.join(output, "good_lines"))
    if trained:
        keys = ["upload_id", "line_no", "received_at", *[f"raw_{c}" for c in PAYLOAD_COLUMNS]]
        scored = score_lines(typed, *winner, keys, threshold).withColumnRenamed("model_name", "model_version")
    else:
        scored = linear.score(linear.with_model_inputs(typed, state["product_stats"], state["city_info"]), model, threshold)
    preds = scored.select(
        "upload_id", "line_no", "received_at", *[F.col(f"raw_{c}").alias(c) for c in PAYLOAD_COLUMNS], "model_version", "pred_prob", "pred_delayed"
    )
    preds.write.mode("errorifexists").parquet(os.path.join(output, "predictions"))
    written = spark.read.parquet(os.path.join(output, "predictions"))
    predictions_csv.write_predictions_csv(written, os.path.join(output, "predictions_csv"))


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--uploads", required=True)
    ap.add_argument("--state", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--threshold", type=float, default=0.5)
    ap.add_argument("--trained", action="store_true", help="the state was saved by a training run")
    ap.add_argument("--csv", action="store_true", help="the upload is one CSV file with a header")
    ap.add_argument("--upload-id", type=int, default=0)
    ap.add_argument("--received-at", default=None, help="arrival time of a CSV upload (default: now)")
    args = ap.parse_args(argv)
    spark = session("laterisk-score")
    csv_upload = None
    if args.csv:
        import datetime as dt

        received = args.received_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        csv_upload = (args.upload_id, received)
    score_job(spark, args.uploads, args.state, args.output, args.threshold, csv_upload, args.trained)


if __name__ == "__main__":
    main()
