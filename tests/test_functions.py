"""Scalar rules on small frames built here (dates, texts and coordinates are made up)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.functions import parsing as P


def test_season_for_every_month_and_null(spark):
    rows = [(dt.date(2024, m, 15),) for m in range(1, 13)] + [(None,)]
    df = spark.createDataFrame(rows, "d date")
    got = [r[0] for r in df.select(C.ship_season("d")).collect()]
    assert got == [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0, 3]


def test_day_of_week_starts_monday_at_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(7)], "d date")
    assert [r[0] for r in df.select(C.ship_dayofweek("d")).collect()] == [0, 1, 2, 3, 4, 5, 6]


def test_label_is_exact_status_and_null_is_zero(spark):
    df = spark.createDataFrame([("delayed",), ("Delayed",), (" delayed",), (None,), ("delivered",)], "s string")
    assert [r[0] for r in df.select(C.is_delayed("s")).collect()] == [1, 0, 0, 0, 0]


def test_delay_days_only_for_delivered_or_delayed(spark):
    df = spark.createDataFrame(
        [("delivered", dt.date(2024, 1, 3), dt.date(2024, 1, 5)), ("delayed", dt.date(2024, 1, 9), dt.date(2024, 1, 5)),
         ("in_transit", dt.date(2024, 1, 9), dt.date(2024, 1, 5)), ("delivered", None, dt.date(2024, 1, 5))],
        "s string, a date, e date",
    )
    assert [r[0] for r in df.select(C.delay_days("s", "a", "e")).collect()] == [-2, 4, None, None]


def test_risk_percent_rounds_half_to_even(spark):
    # probabilities whose percentage is an exact binary tie at the second decimal
    df = spark.createDataFrame([(0.5625,), (0.1875,), (0.8125,), (0.0625,)], "p double")
    got = [r[0] for r in df.select(C.risk_pct("p")).collect()]
    assert got == [56.2, 18.8, 81.2, 6.2]


def test_classify_uses_greater_or_equal(spark):
    df = spark.createDataFrame([(0.5,), (0.4999999,), (0.9,)], "p double")
    assert [r[0] for r in df.select(C.classify("p", 0.5)).collect()] == [1, 0, 1]


def test_haversine_identities(spark):
    df = spark.createDataFrame(
        [(6.45, 3.39, 6.45, 3.39), (10.0, 20.0, -10.0, -160.0), (1.0, 2.0, 3.0, 4.0), (3.0, 4.0, 1.0, 2.0), (None, 1.0, 2.0, 3.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(C.haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    # antipodal: a rounds to 1 and sqrt(1 - a) loses precision in the stated formula
    assert abs(got[1] - math.pi * 6371.0) < 1e-3
    assert abs(got[2] - got[3]) < 1e-9
    assert got[4] is None


@pytest.mark.parametrize(
    "text,date_ok,value",
    [("2024-02-29", True, dt.date(2024, 2, 29)), ("2023-02-29", False, None), (" 2024-01-05 ", True, dt.date(2024, 1, 5)),
     ("16/02/2024", False, None), ("not available", False, None), ("", True, None), (None, True, None), ("2024-1-5", False, None)],
)
def test_strict_dates(spark, text, date_ok, value):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(P.parse_date("t").alias("v"), P.date_is_bad("t").alias("bad")).collect()[0]
    assert r["v"] == value and r["bad"] == (not date_ok)


@pytest.mark.parametrize(
    "text,qty,qty_bad,num,num_bad",
    [("12.0", 12, False, 12.0, False), (" 45 ", 45, False, 45.0, False), ("n/a", None, True, None, True), ("", None, False, None, False),
     ("-3", -3, False, -3.0, False), ("12.5", None, True, 12.5, False), ("NGN 100", None, True, None, True), ("+4", None, True, None, True),
     ("1,000", None, True, None, True)],
)
def test_strict_numbers(spark, text, qty, qty_bad, num, num_bad):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(
        P.parse_integral("t").alias("q"), P.integral_is_bad("t").alias("qb"), P.parse_number("t").alias("n"), P.number_is_bad("t").alias("nb")
    ).collect()[0]
    assert (r["q"], r["qb"], r["n"], r["nb"]) == (qty, qty_bad, num, num_bad)


def test_first_bad_column_follows_column_order(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "bad", "x", "n/a", "1"), ("2024-01-01", "2024-01-02", None, "4.5", "NGN 1"), ("2024-01-01", "2024-01-02", None, "4", "1.5")],
        "ship_date string, expected_delivery_date string, actual_delivery_date string, quantity string, shipping_cost_ngn string",
    )
    got = [(r[0], r[1]) for r in df.select(P.first_bad_column(), P.first_bad_value()).collect()]
    assert got == [("expected_delivery_date", "bad"), ("quantity", "4.5"), (None, None)]


def test_hex_cell_of_origin_and_neighbours(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.5), (0.3, 0.0), (-0.3, -0.2)], "lat double, lon double")
    q, r = C.hex_cell("lat", "lon")
    got = [(a, b) for a, b in df.select(q, r).collect()]
    assert got[0] == (0, 0)
    for a, b in got:
        assert isinstance(a, int) and isinstance(b, int)
    # the cube coordinates must satisfy q + r + s = 0 with s the rounded third axis, so the
    # fixed cell is always one of the two or three nearest candidates — check against a reference
    size, k = 20000.0, 111320.0 * math.cos(math.radians(9.082))
    for (lat, lon), (a, b) in zip([(0.0, 0.0), (0.0, 0.5), (0.3, 0.0), (-0.3, -0.2)], got):
        x, y = k * lon, 111320.0 * lat
        qf, rf = (math.sqrt(3) / 3 * x - y / 3) / size, (2 / 3 * y) / size
        sf = -qf - rf

        def rnd(v):
            return math.floor(abs(v) + 0.5) * (1 if v >= 0 else -1)

        qq, rr, ss = rnd(qf), rnd(rf), rnd(sf)
        dq, dr, ds = abs(qq - qf), abs(rr - rf), abs(ss - sf)
        if dq > dr and dq > ds:
            qq = -rr - ss
        elif dr > ds:
            rr = -qq - ss
        assert (a, b) == (qq, rr)


def test_clean_text_blank_is_null(spark):
    df = spark.createDataFrame([("  a b ",), ("   ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(C.clean_text("t")).collect()] == ["a b", None, None, None]


def test_text_or_nan(spark):
    df = spark.createDataFrame([("x",), (None,)], "t string")
    assert [r[0] for r in df.select(C.text_or_nan("t")).collect()] == ["x", "nan"]


def test_sigmoid_matches_python(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (2.5,)], "m double")
    got = [r[0] for r in df.select(C.sigmoid(F.col("m"))).collect()]
    for m, p in zip([-3.0, 0.0, 2.5], got):
        assert abs(p - 1 / (1 + math.exp(-m))) < 1e-15
