"""Queries over the tables ``documents``, ``labels``, ``embeddings`` and ``conversations``.

Each applies one operator of this package to a whole table in a data folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.llm import bpe
from laterisk.llm.bit_sliced_search import highest_products
from laterisk.llm.importance_sampling import importance_draw
from laterisk.llm.languages import fit_languages, language_of
from laterisk.llm.mixing import mixed_sources
from laterisk.llm.near_duplicates import duplicate_classes
from laterisk.llm.projected_neighbours import approximate_neighbours
from laterisk.llm.quality_rules import with_verdict
from laterisk.llm.ranked_search import ranked_documents
from laterisk.llm.sharding import read_shards, shuffled_shards, write_shards
from laterisk.llm.token_counts import with_token_counts
from laterisk.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from laterisk.session import work_path

N_SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """A fourth of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token ids of each document as little-endian 32-bit numbers, with their count and digests."""
    coded = bpe.with_token_ids(spark, docs.select("doc_id", "text"), bpe.default_ranks_path())
    return coded.select(
        "doc_id",
        bpe.n_tokens("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    return encoded(spark, table(spark, data_dir, "documents")).drop("token_ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the documents in a random order as eight even shards; shard and slot of each, read from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    shards = shuffled_shards(spark, docs, N_SHARDS)
    path = work_path(spark, "shards")
    write_shards(shards, path)
    return read_shards(spark, path, shards.schema).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def greedy_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document by greedy longest match, a cheap estimate of its training cost."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(spark, docs, bpe.default_ranks_path()).select("doc_id", "n_tokens")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of exact and near copies that each document belongs to."""
    return duplicate_classes(spark, table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    taken = F.col("turns") * F.col("size") + F.col("cut_words")
    return mixed_sources(spark, docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth embedding."""
    return approximate_neighbours(spark, table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest integer inner products of every twentieth embedding."""
    return highest_products(spark, table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of documents that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from the languages of documents that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    languages = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(spark, languages).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of each document in a draw of documents that resemble the benchmark."""
    docs, target = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return importance_draw(spark, docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the quality rules."""
    found = with_verdict(table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_documents(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
