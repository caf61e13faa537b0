"""Whole training run: label current shipments, split 80/20 per class, build base and geo
features fitted on the training rows, fit the four candidates, evaluate them on the held-out
rows, decide on geographic features, and persist state, models and the governance report.

    python -m laterisk.jobs.train --data <tables dir> --output <dir>
"""

from __future__ import annotations

import argparse
import os

from laterisk.jobs.common import session
from laterisk.plans.training import train_delay_model


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--data", required=True)
    ap.add_argument("--output", required=True)
    args = ap.parse_args(argv)
    spark = session("laterisk-train")
    board = train_delay_model(spark, args.data, args.output)
    board.write.mode("errorifexists").parquet(os.path.join(args.output, "leaderboard"))


if __name__ == "__main__":
    main()
