"""Train the base logistic model on the delivery history and publish it as the newest model version.

    python -m laterisk.jobs.publish_model --data <tables dir> --state <state dir>

The scoring jobs take it from the state folder the next time they start.
"""

from __future__ import annotations

import argparse

from laterisk.jobs.common import session
from laterisk.plans.training import publish_linear_model


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--data", required=True, help="folder holding shipments, city_weather and model_weights")
    ap.add_argument("--state", required=True, help="state folder to publish a new version into")
    args = ap.parse_args(argv)
    terms = publish_linear_model(session("laterisk-publish-model"), args.data, args.state)
    print(f"published model version {terms.first()['model_version']}")


if __name__ == "__main__":
    main()
