"""Merge newly loaded delivery-history rows into the current-shipments table.

    python -m laterisk.jobs.merge_history --loads <parquet of new loads> --table <table dir>

Newer loads replace older rows of the same shipment; rerunning after a stop, or merging rows
already merged, leaves the table unchanged.
"""

from __future__ import annotations

import argparse

from laterisk.jobs.common import session
from laterisk.operators.history import current_shipments
from laterisk.sources import keyed_tables
from laterisk.sources.schemas import SHIPMENT_COLUMNS, SHIPMENTS


def merge_loads(spark, loads, table_dir: str) -> str:
    return keyed_tables.merge(spark, loads.select(*SHIPMENT_COLUMNS), table_dir, current_shipments)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--loads", required=True)
    ap.add_argument("--table", required=True)
    args = ap.parse_args(argv)
    spark = session("laterisk-merge-history")
    print(merge_loads(spark, spark.read.schema(SHIPMENTS).parquet(args.loads), args.table))


if __name__ == "__main__":
    main()
