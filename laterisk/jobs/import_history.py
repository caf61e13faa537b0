"""Import the delivery history and the weather feed from CSV files.

    python -m laterisk.jobs.import_history --shipments <csv files> --weather <csv files> --output <tables dir>

Training then reads its tables from the output folder. Records that don't fit the column types are in
``<output>/set_aside``, with their text.
"""

from __future__ import annotations

import argparse

from laterisk.jobs.common import session
from laterisk.sources.csv_feeds import import_feeds


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--shipments", required=True)
    ap.add_argument("--weather", required=True)
    ap.add_argument("--output", required=True)
    args = ap.parse_args(argv)
    import_feeds(session("laterisk-import"), args.shipments, args.weather, args.output)


if __name__ == "__main__":
    main()
