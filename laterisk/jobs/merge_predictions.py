"""Merge scored upload lines into the predictions table keyed by shipment_id.

    python -m laterisk.jobs.merge_predictions --predictions <scored lines> --table <table dir>

Lines are logged once per (upload_id, line_no); the published table keeps, per uploaded
shipment id, the line with the latest received_at, then the highest upload_id and line_no.
"""

from __future__ import annotations

import argparse

from laterisk.jobs.common import session
from laterisk.operators.predictions import latest_per_shipment
from laterisk.sources import keyed_tables

LINE_COLUMNS = ["upload_id", "line_no", "received_at", "shipment_id", "pred_prob", "pred_delayed"]


def merge_predictions(spark, scored, table_dir: str) -> str:
    return keyed_tables.merge(spark, scored.select(*LINE_COLUMNS), table_dir, latest_per_shipment, key=["upload_id", "line_no"])


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--predictions", required=True)
    ap.add_argument("--table", required=True)
    args = ap.parse_args(argv)
    spark = session("laterisk-merge-predictions")
    print(merge_predictions(spark, spark.read.parquet(args.predictions), args.table))


if __name__ == "__main__":
    main()
