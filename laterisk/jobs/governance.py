"""Write the governance report of every training run as JSON documents.

    python -m laterisk.jobs.governance --metrics <candidate_metrics parquet> --output <dir>

One document per run: the geo decision and its sentence, the winning candidate with its headline
metrics and the selection sentence, and every candidate's metrics (nulls left out).
"""

from __future__ import annotations

import argparse

from laterisk.jobs.common import session
from laterisk.operators import governance as G
from laterisk.sources import governance_json
from laterisk.sources.schemas import CANDIDATE_METRICS


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--metrics", required=True)
    ap.add_argument("--output", required=True)
    args = ap.parse_args(argv)
    spark = session("laterisk-governance")
    evals = G.distinct_evaluations(spark.read.schema(CANDIDATE_METRICS).parquet(args.metrics))
    decided = G.decisions(evals)
    docs = governance_json.report_documents(evals, decided, G.selection_narratives(evals, decided))
    governance_json.write_reports(docs, args.output)


if __name__ == "__main__":
    main()
