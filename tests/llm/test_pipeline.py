import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laterisk.llm import bpe

LABELS = "doc_id long, quality int, toxic int"
# Made-up documents: "vile" marks the toxic ones. The last column's name is one that stages use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def documents():
    rows = []
    for i in range(80):
        words = [f"{'abcde'[i % 5]}{'xyz'[j % 3]}{'klmno'[i * j % 5]}{'pqrst'[i // 5 % 5]}" for j in range(20)]
        rows.append((i, " ".join(words + ["vile"] * (i % 4 == 0)), "en", "ab"[i % 2], 80, "s"))
    odd = [None, "", " ", "12 !", "one", rows[1][1], "long " * 50_000]
    rows += [(100 + i, t, None, None, None, None) for i, t in enumerate(odd)]
    return [*rows, rows[2], (None, "text without an id", "en", "a", 1, None)]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(i, 1, int(i % 4 == 0)) for i in range(80)] + [(None, None, None), (3, 1, 0)]
    spark.createDataFrame(labels, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, folder, name, stage):
    docs = spark.createDataFrame(documents(), SCHEMA)
    found = stage(spark, docs, folder)
    assert found.count() > 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_turn(spark, folder):
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert found[106] > 50_000 - 1 and None in found
    assert not {100, 101, 103} & set(found)  # no letters, so no language


def test_documents_stay_if_no_language_is_known(spark, folder):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.drop_unknown_language(spark, docs, folder)
    assert docs.count() - kept.count() == 4  # those without letters


def test_token_ids_decode_to_the_texts(spark, folder):
    docs = spark.createDataFrame(documents(), SCHEMA).where("doc_id is not null").distinct()
    by_id = {i: b for b, i in bpe.read_ranks(bpe.default_ranks_path()).items()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in corpus_pipeline.encode(spark, docs, folder).collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.n_tokens and b"".join(by_id[i] for i in ids).decode() == texts[r.doc_id]
