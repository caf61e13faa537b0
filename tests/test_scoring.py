import pytest

from laterisk.plans import scoring as S
from tests.oracle import assert_same

CASES = [
    ("upload_quarantine", S.upload_quarantine, S.UPLOAD_QUARANTINE_SQL, ["upload_id", "line_no"]),
    ("upload_schema_check", S.upload_schema_check, S.UPLOAD_SCHEMA_CHECK_SQL, ["upload_id"]),
    ("upload_arrival_lag", S.upload_arrival_lag, S.UPLOAD_ARRIVAL_LAG_SQL, ["upload_id"]),
    ("score_uploads", S.score_uploads, S.SCORE_UPLOADS_SQL, ["upload_id", "line_no"]),
    ("aligned_features", S.aligned_features, S.ALIGNED_FEATURES_SQL, ["upload_id", "line_no", "term"]),
    ("risk_report", S.risk_report, S.RISK_REPORT_SQL, ["upload_id", "line_no"]),
    ("executive_preview", S.executive_preview, S.EXECUTIVE_PREVIEW_SQL, None),
    ("critical_shipments", S.critical_shipments, S.CRITICAL_SHIPMENTS_SQL, ["upload_id", "line_no"]),
    ("status_counts", S.status_counts, S.STATUS_COUNTS_SQL, None),
    ("confidence_levels", S.confidence_levels, S.CONFIDENCE_LEVELS_SQL, ["upload_id", "line_no"]),
    ("route_arcs", S.route_arcs, S.ROUTE_ARCS_SQL, ["upload_id", "line_no"]),
    ("origin_points", S.origin_points, S.ORIGIN_POINTS_SQL, ["upload_id", "line_no"]),
    ("hex_density", S.hex_density, S.HEX_DENSITY_SQL, ["q", "r"]),
    ("unseen_categories", S.unseen_categories, S.UNSEEN_CATEGORIES_SQL, ["column", "value"]),
    ("one_hot_batch", S.one_hot_batch, S.ONE_HOT_BATCH_SQL, ["upload_id", "line_no", "column"]),
    ("prediction_upsert", S.prediction_upsert, S.PREDICTION_UPSERT_SQL, ["shipment_id"]),
    ("linear_contributions", S.linear_contributions, S.LINEAR_CONTRIBUTIONS_SQL, ["upload_id", "line_no", "term"]),
    ("global_importance", S.global_importance, S.GLOBAL_IMPORTANCE_SQL, ["term"]),
    ("top_features", S.top_features, S.TOP_FEATURES_SQL, ["term"]),
    ("quarantine_summary", S.quarantine_summary, S.QUARANTINE_SUMMARY_SQL, ["received_day", "reason"]),
    ("reroute_advice", S.reroute_advice, S.REROUTE_ADVICE_SQL, ["upload_id", "line_no"]),
    ("explain_sample", S.explain_sample, S.EXPLAIN_SAMPLE_SQL, ["upload_id", "line_no", "term"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_same(fn(spark, sf001), sql, sf001, keys)


def test_predictions_csv_roundtrip(spark, sf001):
    assert_same(S.predictions_csv_roundtrip(spark, sf001), S.PREDICTIONS_CSV_ROUNDTRIP_SQL, sf001, ["upload_id", "line_no"], tol=1e-12)
