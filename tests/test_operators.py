"""Operators on small frames built here, against brute-force Python (all rows are made up)."""

import datetime as dt
import random

import numpy as np
from laterisk.operators import history, running
from laterisk.sources.schemas import SHIPMENTS


def _load(sid, loaded, status, actual=None, product="P1"):
    return (sid, product, "S", "A", "B", dt.date(2024, 1, 1), dt.date(2024, 1, 5), actual, 3, 10.0, "C", status, loaded)


def test_current_row_precedence_and_versions(spark):
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    rows = [
        _load("a", t1, "in_transit"),
        _load("a", t2, "delivered", dt.date(2024, 1, 6)),
        _load("a", t2, "delivered", dt.date(2024, 1, 6)),  # exact repeat
        _load("b", t2, "delayed"),
        _load("b", t2, "delivered"),  # same load time: greatest status text wins ('delivered')
        _load("c", t1, None),
        _load("c", t1, None, dt.date(2024, 1, 4)),  # same time and status: latest actual date wins
        _load("d", t1, "delivered", None, None),
        _load("d", t1, "delivered", None, "P9"),  # tied on the three keys: the row with a value wins
    ]
    cur = {r["shipment_id"]: r for r in history.current_shipments(spark.createDataFrame(rows, SHIPMENTS)).collect()}
    assert cur["a"]["delivery_status"] == "delivered" and cur["a"]["versions"] == 2
    assert cur["b"]["delivery_status"] == "delivered" and cur["b"]["versions"] == 2
    assert cur["c"]["actual_delivery_date"] == dt.date(2024, 1, 4)
    assert cur["d"]["product_id"] == "P9"


def test_running_sums_and_previous_max_across_partitions(spark):
    rng = random.Random(11)
    rows = [(g, float(i), rng.randint(0, 5), rng.randint(0, 1000)) for g in ("x", "y") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, t double, v long, m long")
    out = running.running_aggregates(df, ["t"], sums=["v"], maxes=["m"], group="g", partitions=7).collect()
    by = {}
    for r in out:
        by.setdefault(r["g"], []).append(r)
    for g, rs in by.items():
        rs.sort(key=lambda r: r["t"])
        cum, best = 0, None
        for r in rs:
            cum += r["v"]
            assert r["cum_v"] == cum
            assert r["prev_max_m"] == best
            best = r["m"] if best is None else max(best, r["m"])


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _brute_ap(scores, labels):
    P = sum(labels)
    ap, prev_r = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        flagged = [y for s, y in zip(scores, labels) if s >= t]
        p, r = sum(flagged) / len(flagged), sum(flagged) / P
        ap += (r - prev_r) * p
        prev_r = r
    return ap


def test_schema_check_and_per_upload_one_hot_on_made_up_uploads(spark):
    from laterisk.operators import encoding, uploads
    from laterisk.sources.schemas import CATEGORICAL_COLUMNS, PAYLOAD_COLUMNS, SHIPMENT_UPLOADS

    t = dt.datetime(2024, 5, 1)

    def line(uid, no, product, supplier):
        values = dict(zip(PAYLOAD_COLUMNS, [f"SH{uid}{no}", product, supplier, "A", "B", "2024-01-01", "2024-01-03", None, "1", "2.0", "C", "delivered"]))
        return (uid, t, no, *[values[c] for c in PAYLOAD_COLUMNS])

    rows = [line(1, 0, "  ", "S2"), line(1, 1, None, "S1"), line(2, 0, "P", "S9")]
    df = spark.createDataFrame(rows, SHIPMENT_UPLOADS)
    checks = {r["upload_id"]: (list(r["missing"]), r["ok"]) for r in uploads.schema_check(df).collect()}
    assert checks == {1: (["product_id", "actual_delivery_date"], False), 2: (["actual_delivery_date"], False)}
    typed = uploads.typed_lines(uploads.distinct_lines(df))
    hot = encoding.one_hot_per_batch(typed, CATEGORICAL_COLUMNS, "upload_id", ["upload_id", "line_no"]).collect()
    assert [(r["upload_id"], r["line_no"], r["column"], r["value"]) for r in hot] == [(1, 0, "supplier_name", "S2")]


def test_running_aggregates_hold_in_any_plan(spark):
    from laterisk.operators.running import running_aggregates

    df = spark.createDataFrame([(i, (i * 7) % 13) for i in range(60)], "k int, v int")
    run = running_aggregates(df, ["k"], sums=["v"], maxes=["v"], partitions=6)
    values = [(i * 7) % 13 for i in range(60)]
    want = {i: (sum(values[: i + 1]), max(values[:i], default=None)) for i in range(60)}
    for frame in (run, run.coalesce(1), run.unionByName(run).distinct()):
        assert {r["k"]: (r["cum_v"], r["prev_max_v"]) for r in frame.collect()} == want
