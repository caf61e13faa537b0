"""Explanations of linear scores over made-up lines."""

import datetime as dt

from laterisk.operators import linear

NOW = dt.datetime(2024, 1, 1)
# A numeric term without a fill, one with, and an indicator.
WEIGHTS = [
    ("v1", NOW, "(intercept)", 0.4, None, None, None),
    ("v1", NOW, "planned_delay", 0.7, 3.0, 2.0, None),
    ("v1", NOW, "quantity", -0.2, 10.0, 0.0, 8.0),
    ("v1", NOW, "supplier_name=A", 1.1, 0.5, 0.5, None),
]


def test_a_model_of_twenty_thousand_terms_scores(spark):
    terms = [linear.Term(f"supplier_name=s{i}", i / 1000, 0.5, 2.0, None) for i in range(20_000)]
    terms += [linear.Term("quantity", 0.1, 1.0, 0.0, 3.0), linear.Term("unknown=x", 2.0, 0.5, 1.0, None), linear.Term("origin_city=A", 1.0, None, None, None)]
    model = linear.LinearModel("v", NOW, 0.2, tuple(terms))
    other = linear.LinearModel("w", NOW, 1.0, (linear.Term("supplier_name=s5", 3.0, 0.0, 1.0, None),))
    rows = [(1, 4, "s5", "A"), (2, None, "s19999", None), (3, 4, None, "B"), (4, 4, "new", "A")]
    lines = spark.createDataFrame(rows, "line_no int, quantity long, supplier_name string, origin_city string")
    constant = 0.2 - sum(i / 1000 for i in range(20_000)) / 4 - 1.0
    want = {1: constant + 0.3 + 0.0025, 2: constant + 0.2 + 19.999 / 2, 3: constant + 0.3, 4: constant + 0.3}
    found = linear.score(lines, model)
    assert found.columns[:4] == lines.columns and found.count() == 4
    assert all(abs(r.margin - want[r.line_no]) < 1e-6 for r in found.collect())
    both = {(r.line_no, r.model_version): r.margin for r in linear.score_all_versions(lines, {"w": other, "v": model}).collect()}
    assert len(both) == 8 and both[1, "w"] == 4.0 and both[2, "w"] == 1.0
    assert all(abs(both[i, "v"] - m) < 1e-6 for i, m in want.items())
