"""Draws, quality rules and ranked search against plain versions over made-up documents."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from laterisk.llm import ranked_search
from laterisk.llm.importance_sampling import drawn_documents, importance_draw
from laterisk.llm.quality_rules import RULES, fastest_order, passes, with_text_statistics, with_verdict
from laterisk.llm.ranked_search import Best, ScoredList, ranked_documents, search_block

# The last two columns are named like some that the operators use inside.
SCHEMA = "doc_id long, text string, rank string, item_id string"
ODD = ["", " \n\t", "!?", "Ümlaut ümlaut a1 A1", "x" * 5000, "a b c " * 3000, "one\x85two three\r\nfour", "\n\nsame\nsame\n \nsame "]


def documents():
    pick = random.Random(3)
    common, rare = ["the", "of", "and", "To"], [f"w{i}" for i in range(150)]
    texts = [" ".join(pick.choices(common, k=n) + pick.choices(rare, k=n // 2)) for n in range(1, 240)]
    rows = [(i, t, None, None) for i, t in enumerate([*texts, *ODD, None, texts[100], texts[100]])]
    return [*rows, rows[50]]


def plain_words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c.group().lower(), w) for w in found]


def plain_draw(docs, target, percent):
    def buckets(text):
        words = plain_words(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    all_docs = Counter(b for d in docs for b in buckets(d[1]))
    wanted = Counter(b for t in target for b in buckets(t))
    s, t = all_docs.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc in docs:
        found = buckets(doc[1])
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((all_docs[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(found) if found else 0
        share = (int(sha256(f"7:{doc[0]}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((doc[0], len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    able = sorted((r for r in rows if (r[1] + 1) // 2 >= 20), key=lambda r: (-r[3], r[0]))
    ranks = [(*r, i + 1) for i, r in enumerate(able[: percent * len(able) // 100])]
    return ranks, Counter(rows)


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_draw_equals_a_full_sort(spark, percent):
    docs, target = documents(), ["w1 w2 w3 the w4", None, ""]
    table = spark.createDataFrame(docs, SCHEMA)
    found = importance_draw(spark, table, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    ranks, all_rows = plain_draw(docs, target, percent)
    assert sorted((tuple(r) for r in rows if r.rank), key=lambda r: r[4]) == ranks
    assert Counter(tuple(r)[:4] for r in rows) == all_rows
    drawn = drawn_documents(table, found)
    assert drawn.columns == table.columns and {r.doc_id for r in drawn.collect()} == {r[0] for r in ranks}


def test_draw_takes_missing_ids_and_empty_tables(spark):
    text = "some words " * 20
    docs = spark.createDataFrame([(None, text), (None, text), (1, None)], "doc_id long, text string")
    found = importance_draw(spark, docs, docs.select("text").limit(0), 50).collect()
    assert sorted((str(r.doc_id), r.rank) for r in found if r.rank) == [("None", 1)] and len(found) == 3
    assert importance_draw(spark, docs.limit(0), docs).count() == 0


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    triples = list(zip(words, words[1:], words[2:]))
    times = Counter(triples)
    repeated = {i + j for i, t in enumerate(triples) if times[t] > 1 for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark):
    texts = [*ODD, None, "a b c a b c", "a a a a", "a b c d a b c", "x y", "🙂 <b>|</b> 🙂 #1", *[d[1] for d in documents()[::20]]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = with_text_statistics(table)
    found = {r[0]: tuple(r)[2:] for r in counted.collect()}
    assert found == {i: plain_statistics(t) for i, t in enumerate(texts)}
    assert counted.where("n_repeat_words > 100 and n_words > 200").count() == sum(
        n[5] > 100 and n[0] > 200 for n in map(plain_statistics, texts)
    )


# Made-up texts: one that every rule passes, and one that each rule rejects.
GOOD = " ".join(f"{a}{b}ord" for a in "bcdfghklmn" for b in "aeiou") + " goes on."
BAD = {
    "many symbols": GOOD.replace(" ", "% "),
    "words of odd length": " ".join(f"{a} {b}" for a in "abcdef" for b in "ghijklmn"),
    "repeated lines": "\n".join([GOOD[:200], GOOD[200:], *["Home"] * 9]),
    "many exclamation marks": GOOD.replace(" ", "! "),
    "mostly capitals": GOOD.upper(),
    "many digits": " ".join(f"ab{i}{i}" for i in range(100, 160)),
}


def test_each_rule_rejects_its_text(spark):
    texts = {"good": GOOD, "none": None, "empty": "", "short": GOOD[:50], "repeats": "on and on it goes " * 30, **BAD}
    table = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = with_verdict(table)
    assert {r.name for r in found.where("kept").collect()} == {"good"}
    assert {r.name for r in found.where("base_failed").collect()} == {"none", "empty", "short", "repeats"}
    counted = with_text_statistics(table)
    for name in BAD:
        assert name in {r.name for r in counted.where(RULES[name]).collect()}
        assert not counted.where("name = 'good'").where(RULES[name]).count()
    assert with_verdict(table.limit(0)).count() == 0


def test_order_of_rules_changes_no_verdict(spark):
    rows = with_text_statistics(spark.createDataFrame([(t,) for t in [GOOD, *BAD.values()]], "text string"))
    order = fastest_order(rows, RULES)
    assert sorted(order) == sorted(RULES)
    verdicts = [rows.select(passes(RULES, o)).collect() for o in (order, order[::-1])]
    assert verdicts[0] == verdicts[1]
    assert rows.where(passes({}, [])).count() == rows.count()


def test_a_rule_that_rejects_all_runs_first(spark):
    rules = {"costly": "length(regexp_replace(text, '(a|b)+c', '')) < 0", "rejects": "n > 0"}
    sample = spark.range(1, 3000).select(F.col("id").alias("n"), F.lit("ab " * 500).alias("text"))
    assert fastest_order(sample, rules) == ["rejects", "costly"]


def plain_search(docs, items, k):
    counts = [Counter(plain_words(d[1])) for d in docs]
    sizes = [c.total() for c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(w for c in counts for w in c)
    found = []
    for item, words in items.items():
        scored = []
        for doc, count, size in zip(docs, counts, sizes):
            score = 0
            for w in words & count.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
                score += weight * (10**9 * count[w] // (1000 * count[w] + 20 * (50 + 50 * size * n // total)))
            if score > 0 and doc[0] is not None:
                scored.append((-score, doc[0]))
        found += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(found)


def test_block_search_skips_no_result(monkeypatch):
    monkeypatch.setattr(ranked_search, "STEP", 50)
    rng = np.random.default_rng(4)
    ids = rng.permutation(1000)
    for k in (1, 20, 2000):
        best, total = Best(k), np.zeros(1000, np.int64)
        lists = []
        for size, high in [(900, 5), (800, 9), (500, 30), (15, 90), (9, 200), (3, 900)]:
            docs = np.sort(rng.choice(1000, size, replace=False))
            lists.append(ScoredList(docs, rng.integers(0, high, size)))
            total[docs] += lists[-1].scores
        search_block(lists, ids, best)
        order = np.lexsort((ids, -total))
        order = order[total[order] > 0][:k]
        assert best.ids.tolist() == ids[order].tolist() and best.scores.tolist() == total[order].tolist()


def test_search_equals_scoring_every_document(spark, monkeypatch):
    docs = [*documents(), (None, "w1 w2", None, None)]
    texts = [(1, "The w1 W2 w3"), (2, "of the and to"), (3, "unknown"), (4, None), (5, "w9"), (5, "w8 w9"), (None, "w1"), (6, "")]
    items = {1: {"the", "w1", "w2", "w3"}, 2: {"of", "the", "and", "to"}, 5: {"w8", "w9"}}
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    queries = spark.createDataFrame(texts, "item_id int, text string")
    assert sorted(map(tuple, ranked_documents(spark, table, queries, 10).collect())) == plain_search(docs, items, 10)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 3)
    assert sorted(map(tuple, ranked_documents(spark, table, queries, 400).collect())) == plain_search(docs, items, 400)
    assert ranked_documents(spark, table.limit(0), queries).count() == ranked_documents(spark, table, queries.limit(0)).count() == 0
