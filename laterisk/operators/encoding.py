"""Categorical encoders fitted on training rows: sorted vocabularies, codes and one-hot indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laterisk.functions.columns import text_or_nan
from laterisk.operators.joins import bounded_dimension


def _long(df: DataFrame, columns: list[str], keys: list[str], null_as_nan: bool) -> DataFrame:
    """(keys…, column, value) rows, one per input row and categorical column."""
    value = (lambda c: text_or_nan(c)) if null_as_nan else (lambda c: F.col(c).cast("string"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), value(c).alias("value")) for c in columns])
    return df.select(*keys, F.explode(pairs).alias("_p")).select(*keys, "_p.column", "_p.value")


def vocabularies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, code): distinct values per column sorted by code point, null as 'nan'.

    The distinct step is a partial aggregation; codes come from a window per column over the
    distinct values only, whose number is the vocabulary size, not the row count.
    """
    distinct = _long(df, columns, [], True).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def with_codes(df: DataFrame, vocab: DataFrame, columns: list[str], trim: bool = False) -> DataFrame:
    """Add ``<column>_le`` = vocabulary code of each value (null read as 'nan'; unknown → null)."""
    dim = bounded_dimension(vocab)
    out = df
    for c in columns:
        key = f"_{c}_key"
        src = F.trim(F.col(c)) if trim else F.col(c)
        lookup = dim.where(F.col("column") == c).select(F.col("value").alias(key), F.col("code").alias(f"{c}_le"))
        out = out.withColumn(key, text_or_nan(src)).join(lookup, key, "left").drop(key)
    return out


def label_codes(current: DataFrame, vocab: DataFrame, columns: list[str]) -> DataFrame:
    return with_codes(current.select("shipment_id", *columns), vocab, columns).select(
        "shipment_id", *[f"{c}_le" for c in columns]
    )


def one_hot_long(df: DataFrame, vocab: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Sparse one-hot: one (keys…, column, value) row per indicator that is 1.

    The first vocabulary value of each column (code 0) has no indicator, and a null sets none.
    """
    dim = bounded_dimension(vocab.where(F.col("code") > 0).select("column", "value"))
    long = _long(df, columns, keys, False).where(F.col("value").isNotNull())
    return long.join(dim, ["column", "value"], "left_semi").select(*keys, "column", "value")


def one_hot_per_batch(lines: DataFrame, columns: list[str], batch: str, keys: list[str]) -> DataFrame:
    """One-hot against each batch's own vocabulary, dropping that batch's first value.

    The first value per (batch, column) is a partial aggregation (a hot batch is combined
    map-side), joined back on (batch, column); AQE splits a skewed batch's partition.
    """
    long = _long(lines, columns, keys, False).where(F.col("value").isNotNull())
    firsts = long.groupBy(batch, "column").agg(F.min("value").alias("_first"))
    kept = long.join(firsts, [batch, "column"]).where(F.col("value") != F.col("_first"))
    return kept.select(*keys, "column", "value")


def unseen_values(lines: DataFrame, vocab: DataFrame, columns: list[str], batch: str) -> DataFrame:
    """Values of categorical columns absent from the vocabulary: (column, value, lines, batches)."""
    dim = bounded_dimension(vocab.select("column", "value"))
    long = _long(lines, columns, [batch], True)
    missing = long.join(dim, ["column", "value"], "left_anti")
    return missing.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct(batch).alias("uploads")
    )
