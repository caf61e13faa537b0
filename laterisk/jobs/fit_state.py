"""Fit the scoring state from the delivery history and weather feed, and publish it.

    python -m laterisk.jobs.fit_state --data <tables dir> --state <state dir>

Writes a new committed version of: city_info, product_stats, vocabularies, medians, scaler,
feature_columns and the published model weights.
"""

from __future__ import annotations

import argparse

from laterisk.jobs.common import session
from laterisk.plans.training import fitted_state
from laterisk.sources import state as state_io
from laterisk.sources import tables


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--data", required=True, help="folder holding shipments, city_weather and model_weights")
    ap.add_argument("--state", required=True, help="state folder to publish a new version into")
    args = ap.parse_args(argv)
    spark = session("laterisk-fit-state")
    state = fitted_state(spark, args.data)
    state["model_weights"] = tables.read_model_weights(spark, args.data)
    version = state_io.save_state(spark, state, args.state)
    print(f"committed state version {version}")


if __name__ == "__main__":
    main()
