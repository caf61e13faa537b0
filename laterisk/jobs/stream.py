"""Streaming scorer: scores upload files as they land in an inbox folder.

    python -m laterisk.jobs.stream --inbox <dir> --state <state dir> --output <dir> --checkpoint <dir>

The fitted state is fixed for the run. Progress is checkpointed: a restart resumes after the
last committed micro-batch and appends to ``<output>/predictions``; bad lines go to
``<output>/quarantine``. With ``--once`` the job processes what is present and stops.
"""

from __future__ import annotations

import argparse

from laterisk.jobs.common import session
from laterisk.operators import linear
from laterisk.sources import state as state_io
from laterisk.streaming.uploads import run_scoring_stream


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--inbox", required=True)
    ap.add_argument("--state", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--threshold", type=float, default=0.5)
    ap.add_argument("--max-files-per-trigger", type=int, default=None)
    args = ap.parse_args(argv)
    spark = session("laterisk-stream")
    state = state_io.load_state(spark, args.state, ["product_stats", "city_info", "model_weights"])
    model = linear.latest_model(state["model_weights"])
    run_scoring_stream(
        spark, args.inbox, state["product_stats"], state["city_info"], model, args.output, args.checkpoint,
        args.threshold, args.max_files_per_trigger,
    )


if __name__ == "__main__":
    main()
