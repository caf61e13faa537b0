import pytest

from laterisk.plans import features as P
from tests.oracle import assert_same

CASES = [
    ("vocabularies", P.vocabularies, P.VOCABULARIES_SQL, ["column", "value"]),
    ("label_codes", P.label_codes, P.LABEL_CODES_SQL, ["shipment_id"]),
    ("one_hot", P.one_hot, P.ONE_HOT_SQL, ["shipment_id", "column"]),
    ("feature_medians", P.feature_medians, P.FEATURE_MEDIANS_SQL, ["feature"]),
    ("scaler_fit", P.scaler_fit, P.SCALER_FIT_SQL, ["feature"]),
    ("scaled_history", P.scaled_history, P.SCALED_HISTORY_SQL, ["shipment_id", "feature"]),
    ("class_weights", P.class_weights, P.CLASS_WEIGHTS_SQL, ["is_delayed"]),
    ("split_counts", P.split_counts, P.SPLIT_COUNTS_SQL, ["is_delayed"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_same(fn(spark, sf001), sql, sf001, keys)


def test_stratified_split_counts_and_determinism(spark, sf001):
    a = P.stratified_split(spark, sf001)
    counts = {r["is_delayed"]: (r["rows"], r["test_rows"]) for r in P.split_counts(spark, sf001).collect()}
    got = {r["is_delayed"]: (r["n"], r["t"]) for r in a.groupBy("is_delayed").agg(
        __import__("pyspark.sql.functions", fromlist=["count"]).count("*").alias("n"),
        __import__("pyspark.sql.functions", fromlist=["sum"]).sum(a.in_test.cast("int")).alias("t")).collect()}
    assert got == counts
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.stratified_split(spark, sf001)
        held_a = {r[0] for r in a.where("in_test").select("shipment_id").collect()}
        held_b = {r[0] for r in b.where("in_test").select("shipment_id").collect()}
        assert held_a == held_b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_approx_medians_within_rank_tolerance(spark, sf001):
    exact = {r["feature"]: r["median"] for r in P.feature_medians(spark, sf001).collect()}
    approx = {r["feature"]: r["median"] for r in P.feature_medians_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for f in exact:
        if exact[f] is None:
            assert approx[f] is None
        else:
            assert abs(approx[f] - exact[f]) <= 0.02 * max(1.0, abs(exact[f]))
