import random

import pytest
from laterisk.operators.point_in_time import known_periods
from laterisk.sources.tables import read_shipments


def test_known_periods_are_found_in_one_shuffle(spark, sf0001):
    periods = known_periods(read_shipments(spark, sf0001))
    assert periods._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def nearest_rising(points):
    """score -> value of the nearest non-decreasing function, by its min-max formula."""
    scores = sorted({p for p, _ in points})
    late = [sum(y for p, y in points if p == s) for s in scores]
    rows = [sum(p == s for p, _ in points) for s in scores]
    mean = lambda a, b: sum(late[a : b + 1]) / sum(rows[a : b + 1])
    n = len(scores)
    return {s: max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i, s in enumerate(scores)}
