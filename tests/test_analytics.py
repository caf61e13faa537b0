import math

import pytest
from pyspark.sql import functions as F

from laterisk.plans import analytics as A
from tests.oracle import assert_same, duck
from laterisk.plans.history import CURRENT_CTE, LABELS_CTE

CASES = [
    ("carrier_scorecard", A.carrier_scorecard, A.CARRIER_SCORECARD_SQL, ["logistics_company"]),
    ("supplier_scorecard", A.supplier_scorecard, A.SUPPLIER_SCORECARD_SQL, ["supplier_name"]),
    ("route_delay_stats", A.route_delay_stats, A.ROUTE_DELAY_STATS_SQL, ["origin_city", "destination_city"]),
    ("monthly_delay_trend", A.monthly_delay_trend, A.MONTHLY_DELAY_TREND_SQL, ["month"]),
    ("product_delay_topk", A.product_delay_topk, A.PRODUCT_DELAY_TOPK_SQL, ["product_id"]),
    ("late_loads", A.late_loads, A.LATE_LOADS_SQL, None),
    ("data_quality_summary", A.data_quality_summary, A.DATA_QUALITY_SUMMARY_SQL, ["check"]),
    ("weather_delay_by_condition", A.weather_delay_by_condition, A.WEATHER_DELAY_BY_CONDITION_SQL, ["condition"]),
    ("carrier_route_matrix", A.carrier_route_matrix, A.CARRIER_ROUTE_MATRIX_SQL, ["logistics_company", "origin_city", "destination_city"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_same(fn(spark, sf001), sql, sf001, keys)


def test_delay_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["logistics_company"]: r for r in A.delay_days_quantiles(spark, sf001).collect()}
    vals = duck(f"WITH {CURRENT_CTE}, {LABELS_CTE} SELECT logistics_company, delay_days FROM labelled WHERE delay_days IS NOT NULL", sf001)
    groups = {}
    for k, v in zip(vals["logistics_company"], vals["delay_days"]):
        groups.setdefault(None if k is None or (isinstance(k, float) and math.isnan(k)) else k, []).append(int(v))
    assert set(got) == set(groups)
    for k, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = 0.01 * n
            positions = [i + 1 for i, x in enumerate(xs) if x == got[k][col]]
            assert any(abs(p - target) <= slack for p in positions), (k, col)


def test_distinct_products_within_five_percent(spark, sf001):
    got = {r["month"]: r for r in A.distinct_products_approx(spark, sf001).collect()}
    want = duck("SELECT CAST(date_trunc('month', ship_date) AS DATE) AS month, count(*) AS rows, count(DISTINCT product_id) AS products "
                "FROM shipments WHERE ship_date IS NOT NULL GROUP BY 1", sf001)
    assert len(got) == len(want)
    for m, rows, products in zip(want["month"], want["rows"], want["products"]):
        r = got[m.date()]
        assert r["rows"] == rows
        assert abs(r["products"] - products) <= 0.05 * products
