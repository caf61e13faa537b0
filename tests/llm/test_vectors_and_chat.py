import numpy as np
from pyspark.sql import functions as F

from laterisk.llm.bit_sliced_search import highest_products
from laterisk.llm.chat import Template, escaped, formatted_conversations, read_conversations, unescaped
from laterisk.llm.projected_neighbours import ProjectedSearch, approximate_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(spark):
    data = np.random.default_rng(1).standard_normal((600, 16)).astype("f4")
    data[100:150] = data[100]  # ties
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, []), (904, [0.0] * 16), (905, [1.0, 2.0])]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(i, v, 0) for i, v in odd]
    return data.astype(float), spark.createDataFrame(rows, SCHEMA)


def by_query(found):
    result = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return result


def test_neighbours_are_found(spark):
    data, table = vectors(spark)
    found = by_query(approximate_neighbours(spark, table, F.col("vec_id") % 50 == 0, 10))
    assert set(found) == set(range(0, 600, 50))
    hits = 0
    for q, rows in found.items():
        distance = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        hits += len({i for i, _ in rows} & set(best.tolist()))
        assert all(abs(s - distance[i]) < 1e-12 for i, s in rows)
    assert hits >= 0.9 * 10 * len(found)
    assert approximate_neighbours(spark, table.limit(0), F.lit(True)).count() == 0


def test_index_spares_most_distances():
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((300, 32))[rng.integers(0, 300, 20_000)] + 0.3 * rng.standard_normal((20_000, 32))
    ids = np.arange(len(rows))
    search, hits = ProjectedSearch(), 0
    # Two blocks in turn: the second only adds rows that beat the best of the first.
    parts = [search(ids[half], rows[half], ids[:40], rows[:40], 10) for half in (slice(0, 10_000), slice(10_000, None))]
    query, found, score = map(np.concatenate, zip(*parts))
    for q in range(40):
        distance = np.sqrt(((rows - rows[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = query == q
        assert np.allclose(score[own], distance[found[own]])
        best = found[own][np.lexsort((found[own], score[own]))[:10]]
        hits += len(set(best.tolist()) & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 400 and search.verified < 0.5 * 40 * len(rows)


def best_products(data, q, k):
    """Ids and scores of the k highest rows of (id, vector) but for those with id q."""
    whole = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in data]
    own = next(v for i, v in whole if i == q)
    return sorted(((i, int(v @ own)) for i, v in whole if i != q and len(v) == len(own)), key=lambda r: (-r[1], r[0]))[:k]


def test_products_are_exact(spark):
    data, table = vectors(spark)
    found = by_query(highest_products(spark, table, F.col("vec_id") % 50 == 0, 20))
    rows = [*enumerate(data), (904, [0.0] * 16)]
    assert found == {q: best_products(rows, q, 20) for q in range(0, 600, 50)}


def test_products_of_few_or_equal_vectors(spark):
    some = np.random.default_rng(2).standard_normal((20, 4)).astype("f4").tolist()
    for data in ([], [[0.5, 1.0]], [[0.5, 1.0]] * 30, [[0.0, 0.0]] * 3, some):
        rows = list(enumerate(data))
        table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
        # The last row lies alone in a part of its own.
        parts = table.where(F.col("vec_id") < len(rows) - 1).coalesce(1).union(table.where(F.col("vec_id") == len(rows) - 1))
        found = by_query(highest_products(spark, parts, F.lit(True), 5))
        assert found == {i: best_products(rows, i, 5) for i, _ in rows if len(rows) > 1}


def test_chat_reads_back(spark):
    # Made-up turns that quote the template's own marks.
    odd = ["<|end|>\n", "<\\|user|>", "<|\\\\>", "|\\>", "</s>[INST] ok [/INST]", ""]
    assert all(unescaped(escaped(t)) == t and "<|" not in escaped(t) for t in odd)
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)]
    rows += [(2, 0, "assistant", None), (2, 0, None, "x"), (None, None, "user", "a"), (3, 1, "assistant", "b"), (3, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = formatted_conversations(table)
    read = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r[2], r[3]) for r in rows[:6]]
    assert read[1].trained == "".join(odd[1::2]) and [t.text for t in read[3].turns] == ["a", "b"]
    assert {r.conv_id: r.misplaced for r in formatted.collect()} == {1: None, 2: 0, 3: None, None: None}
    assert Template().trained == ("assistant",) and len(read) == 4
