"""Prepares a table of documents for language-model training, stage by stage.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` in the data folder and applies ``STAGES``.
Each stage works on all that the one before it kept, and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.llm.languages import UNKNOWN, fit_languages, language_of
from laterisk.llm.mixing import mixed_sources, repeated
from laterisk.llm.near_duplicates import one_of_each
from laterisk.llm.queries import encoded, held_out, table
from laterisk.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from laterisk.operators.joins import materialize
from laterisk.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold."""
    weights = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return docs.where(toxicity_score(spark, weights) < THRESHOLD)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go.

    If the table names no language, none can be told apart and every text with letters stays.
    """
    languages = materialize(fit_languages(docs.where(~held_out())))
    if languages.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(spark, languages).lang_pred != UNKNOWN)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of exact and near copies."""
    return one_of_each(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix by source weights takes them.

    The mix adds columns of its own, so those of the documents are renamed until it is done.
    """
    own = docs.toDF(*(f"document_{c}" for c in docs.columns))
    mix = mixed_sources(spark, own, "document_doc_id", "document_text", "document_source")
    return repeated(mix).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with their count and digests."""
    return encoded(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
