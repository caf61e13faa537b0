import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from laterisk.llm import bpe
from laterisk.llm.token_counts import LongestMatch, with_token_counts

ODD = ["", " ", "  a  b ", "a\n b", "aaaaaaa aaa", "don't 'll", "中文 é 😀 12³", "x" * 5000, " \t x", None]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_ranks_path())


def test_encoder_agrees_with_public_tokenizer(ranks):
    known = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3).choice
    texts = [t or "" for t in ODD]
    texts += ["".join(pick([" ", "a", "the", "ing", "\n", "é", "1", "!", "'s"]) for _ in range(25)) for _ in range(500)]
    for text, ids in zip(texts, bpe.Encoder(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)


def test_round_trip_keeps_rows_and_other_columns(spark):
    rows = [(i, t, "old") for i, t in enumerate([*ODD, "a b", "a b"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = bpe.with_token_ids(spark, docs, bpe.default_ranks_path()).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {i: t or "" for i, t, _ in rows}
    assert bpe.with_token_ids(spark, docs.limit(0), bpe.default_ranks_path()).count() == 0


def test_a_batch_of_long_texts_is_encoded_in_parts(spark):
    texts = [f"{i} " * (bpe.REPLAYED_CHARS // 7) for i in range(10)]
    parts = list(bpe.some_at_a_time(texts))
    assert len(parts) > 2 and [t for part in parts for t in part] == texts
    assert all(sum(map(len, part[:-1])) < bpe.REPLAYED_CHARS for part in parts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = bpe.with_token_ids(spark, docs, bpe.default_ranks_path()).select("doc_id", F.sha2("decoded", 256).alias("d"))
    assert dict(map(tuple, found.collect())) == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}


def test_longest_match_counts_like_plain_search():
    tokens = [b"a", b"b", b"ab", b"abcd", b"bc", b"c", b"cab"]
    pick = random.Random(5).choice
    for _ in range(300):
        word = bytes(pick(b"abcd") for _ in range(9))
        rest, n = word, 0
        while rest:
            best = max((t for t in tokens if rest.startswith(t)), key=len, default=None)
            if best is None:  # an unmatched rest makes the word one unknown token
                n = 1
                break
            rest, n = rest[len(best) :], n + 1
        assert LongestMatch(tokens).count(word) == n


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    counts = [r.n_tokens for r in with_token_counts(spark, docs, bpe.default_ranks_path()).collect()]
    assert counts[0] == counts[-1] == 0 and all(n > 0 for n in counts[1:-1])


def test_ids_hash_natively(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    row = bpe.with_token_ids(spark, docs, bpe.default_ranks_path()).select(
        F.sha2("decoded", 256).alias("d"), bpe.n_tokens(F.col("token_ids")).alias("n")
    ).first()
    assert (row.d, row.n) == (hashlib.sha256(b"a b").hexdigest(), 2)
