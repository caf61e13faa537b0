import pytest

from laterisk.plans import governance as G
from tests.oracle import assert_same

CASES = [
    ("governance_decisions", G.governance_decisions, G.GOVERNANCE_DECISIONS_SQL, ["run_id"]),
    ("leaderboard", G.leaderboard, G.LEADERBOARD_SQL, ["run_id", "candidate"]),
    ("selection_narrative", G.selection_narrative, G.SELECTION_NARRATIVE_SQL, ["run_id"]),
    ("governance_long", G.governance_long, G.GOVERNANCE_LONG_SQL, ["run_id", "model", "metric"]),
    ("metrics_trend", G.metrics_trend, G.METRICS_TREND_SQL, ["month", "candidate"]),
    ("governance_report_roundtrip", G.governance_report_roundtrip, G.GOVERNANCE_REPORT_ROUNDTRIP_SQL, ["run_id"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_same(fn(spark, sf001), sql, sf001, keys)
