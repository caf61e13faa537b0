"""Scoring with published linear models.

A model version is a small table of terms (intercept, numeric features, ``column=value``
indicators) with weights, centring, scaling and fill values. The term table is collected under a
size bound. A version's numeric terms become one native expression, and its indicators one small
lookup table per text column:

    margin = intercept + Σ weight · (x − center) / scale,   pred_prob = 1 / (1 + e^−margin)

so scoring is a projection over broadcast lookups — no join of lines to terms, no per-row Python, no
shuffle of the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators.cities import with_geo
from laterisk.operators.joins import collect_bounded
from laterisk.operators.products import with_product_stats

INTERCEPT = "(intercept)"
MAX_MODEL_TERMS = 50_000

# Inputs a numeric term may name, and text columns a ``column=value`` term may test.
NUMERIC_TERM_INPUTS = [
    "quantity",
    "shipping_cost_ngn",
    *C.TEMPORAL_FEATURES,
    "product_freq",
    "product_avg_qty",
    "product_avg_cost",
    "product_avg_planned_delay",
    "product_delay_rate",
    "distance_km",
]
TEXT_TERM_INPUTS = [
    "product_id",
    "supplier_name",
    "origin_city",
    "destination_city",
    "logistics_company",
    "origin_region",
    "dest_region",
]


@dataclass(frozen=True)
class Term:
    name: str
    weight: float
    center: float | None
    scale: float | None
    fill: float | None

    @property
    def divisor(self) -> float:
        return 1.0 if self.scale is None or self.scale == 0 else float(self.scale)


@dataclass(frozen=True)
class LinearModel:
    version: str
    trained_at: object
    intercept: float
    terms: tuple[Term, ...]


def load_models(weights: DataFrame) -> dict[str, LinearModel]:
    """Every published version, keyed by name (term tables are small and size-checked)."""
    rows = collect_bounded(weights.dropDuplicates(["model_version", "term"]), MAX_MODEL_TERMS, "model_weights")
    by_version: dict[str, list] = {}
    for r in rows:
        by_version.setdefault(r["model_version"], []).append(r)
    models = {}
    for version, rs in by_version.items():
        intercept = sum(r["weight"] for r in rs if r["term"] == INTERCEPT)
        terms = tuple(
            Term(r["term"], r["weight"], r["center"], r["scale"], r["fill"])
            for r in sorted(rs, key=lambda r: r["term"])
            if r["term"] != INTERCEPT
        )
        models[version] = LinearModel(version, max(r["trained_at"] for r in rs), intercept, terms)
    return models


def latest_model(weights: DataFrame) -> LinearModel:
    """The version with the latest training time; fails clearly when none is published."""
    models = load_models(weights)
    if not models:
        raise ValueError("no published model version: model_weights is empty")
    return max(models.values(), key=lambda m: (m.trained_at, m.version))


def term_input(term: Term, columns: list[str]) -> Column:
    """x of a term: the feature (its fill when null), a 0/1 indicator, or 0 for an absent column."""
    if "=" in term.name:
        column, value = term.name.split("=", 1)
        if column not in columns or column not in TEXT_TERM_INPUTS:
            return F.lit(0.0)
        return F.when(F.col(column) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))
    if term.name not in columns or term.name not in NUMERIC_TERM_INPUTS:
        return F.lit(0.0)
    return F.coalesce(F.col(term.name).cast("double"), F.lit(term.fill).cast("double"))


def term_z(term: Term, x: Column) -> Column:
    """The standardised input; 0, which adds nothing, for a term without a center and for an input
    that is missing and has no fill."""
    if term.center is None:
        return F.lit(0.0)
    return F.coalesce((x - F.lit(float(term.center))) / F.lit(term.divisor), F.lit(0.0))


def with_margins(df: DataFrame, models: list[LinearModel]) -> DataFrame:
    """Add ``_margins``: intercept plus weighted standardised inputs under each model, in order.

    Numeric terms are added up in one expression. The weights of a text column's values are a small
    table that is looked up by value, so the plan grows with the columns, not with the terms.
    """
    fixed = [F.lit(0.0)] * len(models)
    effects: dict[str, dict[str, list[float]]] = {}
    for k, model in enumerate(models):
        constant, numbers = float(model.intercept), []
        for t in model.terms:
            if "=" not in t.name:
                numbers.append(F.lit(float(t.weight)) * term_z(t, term_input(t, df.columns)))
            elif t.center is not None:
                constant -= t.weight * t.center / t.divisor
                column, value = t.name.split("=", 1)
                if column in df.columns and column in TEXT_TERM_INPUTS:
                    effects.setdefault(column, {}).setdefault(value, [0.0] * len(models))[k] += t.weight / t.divisor
        fixed[k] = sum(numbers, F.lit(constant))
    out = df
    for column, by_value in effects.items():
        # At most one row per model term, so the table is small enough for every executor.
        lookup = df.sparkSession.createDataFrame(list(by_value.items()), f"_value_{column} string, _effects_{column} array<double>")
        out = out.join(F.broadcast(lookup), F.col(column) == F.col(f"_value_{column}"), "left")
    margins = [sum((F.coalesce(F.get(f"_effects_{c}", F.lit(k)), F.lit(0.0)) for c in effects), total) for k, total in enumerate(fixed)]
    return out.select(*df.columns, F.array(*margins).alias("_margins"))


def with_model_inputs(typed: DataFrame, stats: DataFrame, cities: DataFrame) -> DataFrame:
    """Every input a term can name: shipment numbers, calendar features, the product's history
    statistics (shuffle join — the catalogue grows with the data) and city attributes and route
    distance (size-checked broadcast of the city dimension)."""
    df = typed.select("*", *C.temporal_columns())
    df = with_product_stats(df, stats)
    return with_geo(df, cities)


def score(df: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """Add model_version, margin, pred_prob and pred_delayed (pred_prob >= threshold)."""
    scored = with_margins(df, [model]).withColumn("model_version", F.lit(model.version)).withColumn("margin", F.col("_margins")[0])
    return (
        scored.drop("_margins")
        .withColumn("pred_prob", C.sigmoid(F.col("margin")))
        .withColumn("pred_delayed", C.classify("pred_prob", threshold))
    )


def score_all_versions(df: DataFrame, models: dict[str, LinearModel], threshold: float = 0.5) -> DataFrame:
    """One row per input row and version (a narrow explode of per-version margins)."""
    versions = sorted(models)
    known = with_margins(df, [models[v] for v in versions])
    each = F.arrays_zip(F.lit(versions).alias("model_version"), F.col("_margins").alias("margin"))
    out = known.select(*df.columns, F.inline(each))
    return out.withColumn("pred_prob", C.sigmoid(F.col("margin"))).withColumn(
        "pred_delayed", C.classify("pred_prob", threshold)
    )


def aligned_terms(df: DataFrame, model: LinearModel, keys: list[str]) -> DataFrame:
    """(keys…, term, x, z): every non-intercept term of the model for every row."""
    cols = df.columns
    pairs = F.array(
        *[
            F.struct(F.lit(t.name).alias("term"), term_input(t, cols).alias("x"), term_z(t, term_input(t, cols)).alias("z"))
            for t in model.terms
        ]
    )
    return df.select(*keys, F.explode(pairs).alias("_t")).select(*keys, "_t.term", "_t.x", "_t.z")
