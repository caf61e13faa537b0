import random
from collections import Counter, defaultdict

from pyspark.sql import Row

from laterisk.llm.languages import fit_languages, language_of
from laterisk.llm.mixing import mixed_sources, repeated
from laterisk.llm.near_duplicates import aligned_share, duplicate_classes, linked_texts, longest_rise, one_of_each
from laterisk.llm.sharding import read_shards, shuffled_shards, write_shards
from laterisk.llm.queries import document_shards
from laterisk.llm.toxicity import fit_toxicity, toxicity_score
from laterisk.llm.words import word_hashes

SCHEMA = "doc_id long, text string, source string, shard string"


def words(seed, n, letters="abcdefgh"):
    pick = random.Random(seed).choice
    return ["".join(pick(letters) for _ in range(5)) for _ in range(n)]


def test_shards_hold_every_row_once(spark):
    rows = [(i, None if i % 9 == 0 else f"t{i % 5}", None, "old") for i in range(101)]
    found = shuffled_shards(spark, spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted(((r[0], r[1]) for r in rows), key=lambda r: r[0])
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {12, 13}
    assert shuffled_shards(spark, spark.createDataFrame([], SCHEMA), 8).count() == 0


def test_written_shards_are_what_the_query_reads(spark, tmp_path):
    docs = spark.createDataFrame([(i, None if i % 9 == 0 else f"t{i}") for i in range(101)], "doc_id long, text string")
    shards = shuffled_shards(spark, docs, 8)
    write_shards(shards, str(tmp_path / "shards"))
    assert {p.name for p in (tmp_path / "shards").glob("shard=*")} == {f"shard={i}" for i in range(8)}
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = [r.slot for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        assert slots == sorted(slots)
    back = read_shards(spark, str(tmp_path / "shards"), shards.schema)
    assert sorted(map(str, back.select(shards.columns).collect())) == sorted(map(str, shards.collect()))

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_shards(spark, str(tmp_path))
    assert found.count() == 101 and all("/shards-" in f and "/shard=" in f for f in found.inputFiles())
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert document_shards(spark, str(tmp_path / "none")).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(words(i, i % 7)), [None, "a", "b", "c"][min(i % 11, 3)], "old") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixed_sources(spark, docs).collect()
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.turns * r.size + r.cut_words
        target[r.source] = r.target
        assert r.turns * r.size + r.cut_words <= 2 * r.size and r.cut_words <= r.size
    assert len(found) == 300 and all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in found)) < 1e-6
    assert sorted(map(str, found)) == sorted(map(str, mixed_sources(spark, docs.repartition(5)).collect()))
    assert repeated(mixed_sources(spark, docs)).columns == docs.columns


def test_copies_share_a_class(spark):
    base = words(1, 200)
    near = [*base[:90], "other", *base[91:]]
    texts = [" ".join(base), " ".join(near), " ".join(words(2, 200)), " ".join(base).upper(), None, None, "", "", "!"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in duplicate_classes(spark, docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    assert duplicate_classes(spark, docs.limit(0)).count() == 0


def test_one_document_of_each_class_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "q r s t u v"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in one_of_each(spark, docs).collect()) == ["1", "3", "None"]


def test_different_texts_under_one_id_all_stay(spark):
    base = words(1, 100)
    texts = [(1, base), (1, words(2, 100)), (2, words(3, 100)), (3, [*base[:-2], "other"]), (1, base)]
    rows = [(i, " ".join(t)) for i, t in texts] + [(1, None), (1, None)]
    found = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(str(Row(doc_id=i, text=t)) for i, t in {*rows} - {rows[3]})


def test_alignment_follows_order():
    a, b = (word_hashes(" ".join(words(s, 100))) for s in (1, 2))
    assert aligned_share(a, a) == 1 and aligned_share(a, b) == 0
    assert aligned_share(a, a[::-1].copy()) == 0
    assert longest_rise([3, 1, 2, 5, 4]) == [1, 2, 4]


def test_long_text_hashes_like_its_parts():
    text = " ".join(words(4, 200_000))
    assert len(text) > 2**20 and word_hashes(text)[-1] == word_hashes(text[-5:])[0]
    assert len(word_hashes(text)) == 200_000 and len(word_hashes(None)) == 0


def test_toxicity_finds_marked_words(spark):
    # Made-up texts: those with "vile" are labelled toxic.
    texts = [" ".join(words(i, 30) + ["vile"] * (i % 3 == 0)) for i in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (201, None)], "doc_id long, toxic int")
    weights = fit_toxicity(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(spark, weights).alias("s")).collect()}
    assert all((score[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300))
    assert 0 <= score[300] == score[301] < 0.3


def test_languages_of_held_out_texts(spark):
    rows = [(i, " ".join(words(i, 20, "abcde" if i % 2 else "vwxyz")), "x" if i % 2 else "y") for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, "x"), (91, "12 !", None)], "doc_id long, text string, lang string")
    languages = fit_languages(docs.where("doc_id < 40"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", language_of(spark, languages).alias("f")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and all(0 <= f.score <= 1 for f in found.values())
    assert found[90].lang_pred == found[91].lang_pred == "und"
    none = language_of(spark, fit_languages(docs.limit(0)))
    assert {r[0].lang_pred for r in docs.select(none).collect()} == {"und"}


def test_slow_drift_stays_one_class(spark):
    # Each text differs from the one before in a few words, and the last shares none with the first.
    chain = [words(9, 120)]
    for i in range(1, 41):
        chain.append([*chain[-1][:], *words(100 + i, 3)][3:])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(chain)], "doc_id long, text string")
    assert not set(chain[0]) & set(chain[-1])
    assert {r.class_id for r in duplicate_classes(spark, docs).collect()} == {0}


def test_like_texts_of_a_bucket_are_linked_whatever_its_leader(spark):
    # All share one bucket, and its leader is like none of the others; each pair of near copies is alone.
    texts = {b"a": words(6, 100)}
    for i in range(12):
        base = words(20 + i, 100 + 9 * i)
        texts[b"b%02d" % i], texts[b"c%02d" % (i * 5 % 12)] = base, [*base[:-3], *words(50 + i, 3)]
    pack = lambda t: bytearray((word_hashes(" ".join(t)) >> 32).astype("<u4").tobytes())
    table = spark.createDataFrame([(bytearray(d), pack(t)) for d, t in texts.items()], "digest binary, words binary")
    rows = [(1, bytearray(d), len(t), bytearray(b"a")) for d, t in texts.items() if d != b"a"]
    buckets = spark.createDataFrame(rows, "sketch long, digest binary, n_words int, leader binary")
    for block_words in (1 << 20, 300):
        found = {bytes(r.digest): bytes(r.root) for r in linked_texts(spark, buckets, table, block_words).collect()}
        assert found == {d: b"b%02d" % i for i in range(12) for d in (b"b%02d" % i, b"c%02d" % (i * 5 % 12))}
