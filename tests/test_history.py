import pytest

from laterisk.plans import history as H
from tests.oracle import assert_same

CASES = [
    ("shipment_current", H.shipment_current, H.SHIPMENT_CURRENT_SQL, ["shipment_id"]),
    ("shipment_labels", H.shipment_labels, H.SHIPMENT_LABELS_SQL, ["shipment_id"]),
    ("temporal_features", H.temporal_features, H.TEMPORAL_FEATURES_SQL, ["shipment_id"]),
    ("city_info", H.city_info, H.CITY_INFO_SQL, ["city"]),
    ("geo_features", H.geo_features, H.GEO_FEATURES_SQL, ["shipment_id"]),
    ("product_stats", H.product_stats, H.PRODUCT_STATS_SQL, ["product_id"]),
    ("row_medians", H.row_medians, H.ROW_MEDIANS_SQL, ["feature"]),
    ("product_medians", H.product_medians, H.PRODUCT_MEDIANS_SQL, ["feature"]),
    ("shipment_status_history", H.shipment_status_history, H.SHIPMENT_STATUS_HISTORY_SQL, ["shipment_id", "valid_from"]),
    ("product_features", H.product_features, H.PRODUCT_FEATURES_SQL, ["shipment_id"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_same(fn(spark, sf001), sql, sf001, keys)


def test_current_shipments_take_one_sort(spark, sf0001, capsys):
    H.current(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.count(" Sort [") == 1 and "SortAggregate" not in plan
