"""Fits the base logistic model as a table of terms, in the form in which scorers read models."""

from __future__ import annotations

import time
import uuid

from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators import models, scaling
from laterisk.operators.joins import collect_bounded, materialize
from laterisk.operators.linear import INTERCEPT, MAX_MODEL_TERMS
from laterisk.operators.products import product_stats, with_product_stats
from laterisk.sources.schemas import CATEGORICAL_COLUMNS

NUMBERS = scaling.NUMERIC_BASE_FEATURES


def value_counts(rows: DataFrame) -> dict[str, dict[str, int]]:
    """How many rows have each value of each text column; values in order of their code points."""
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL_COLUMNS]))
    counts = rows.select(each).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    found: dict[str, dict[str, int]] = {c: {} for c in CATEGORICAL_COLUMNS}
    for r in sorted(collect_bounded(counts, MAX_MODEL_TERMS, "values of the text columns")):
        found[r["column"]][r["value"]] = r["n"]
    return found


def fit_terms(current: DataFrame) -> list[tuple]:
    """(term, weight, center, scale, fill) of the class-balanced logistic model of the current shipments.

    Its inputs are the numeric base features and an indicator for every trimmed value of the text
    columns but the first of each. Indicators enter the fit without centring, so that a row stores only
    those it has; the intercept makes up for it.
    """
    texts = [C.clean_text(c).alias(c) for c in CATEGORICAL_COLUMNS]
    inputs = current.select("product_id", C.is_delayed().alias("is_delayed"), "quantity", "shipping_cost_ngn", *texts, *C.temporal_columns())
    joined = with_product_stats(inputs, product_stats(current))
    rows = materialize(joined.select("is_delayed", *CATEGORICAL_COLUMNS, *[F.col(c).cast("double").alias(c) for c in NUMBERS]))
    medians = scaling.feature_medians(rows, NUMBERS)
    scaler = scaling.scaler_dict(scaling.scaler_fit(rows, medians, NUMBERS))
    n_rows = rows.count()
    values = {c: list(counts.items())[1:] for c, counts in value_counts(rows).items()}
    values = {c: counts for c, counts in values.items() if counts}

    # A number without any value in the history has no median and counts 0.
    numbers = [F.coalesce(x, F.lit(0.0)).alias(f"_{c}") for c, x in zip(NUMBERS, scaling.scaled_columns(medians, scaler, NUMBERS))]
    data = rows.select("is_delayed", *values, *numbers)
    parts = [f"_{c}" for c in NUMBERS]
    indicators = []
    if values:
        # Other values, and missing ones, get the last index, which the encoder leaves out.
        codes, ones = [f"_code_{c}" for c in values], [f"_ones_{c}" for c in values]
        for (column, counts), code in zip(values.items(), codes):
            data = StringIndexerModel.from_labels([v for v, _ in counts], column, code, handleInvalid="keep").transform(data)
        data = OneHotEncoder(inputCols=codes, outputCols=ones).fit(data).transform(data)
        parts += ones
        for column, counts in values.items():
            for value, n in counts:
                share = n / n_rows
                indicators.append((f"{column}={value}", share, (share * (1 - share)) ** 0.5 or 1.0))
    data = VectorAssembler(inputCols=parts, outputCol="_inputs").transform(data)
    factors = [1.0] * len(NUMBERS) + [1 / scale for _, _, scale in indicators]
    model = models.fit_logistic(ElementwiseProduct(scalingVec=factors, inputCol="_inputs", outputCol="features").transform(data))

    weights = model.coefficients.toArray().tolist()
    terms = [(c, w, *scaler[c], medians[c]) for c, w in zip(NUMBERS, weights)]
    terms += [(term, w, share, scale, None) for (term, share, scale), w in zip(indicators, weights[len(NUMBERS) :])]
    centred = sum(w * share / scale for _, w, share, scale, _ in terms[len(NUMBERS) :])
    return [(INTERCEPT, float(model.intercept) + centred, None, None, None), *terms]


def new_version(current: DataFrame, published: DataFrame) -> DataFrame:
    """The model of the current shipments as a version that is newer than all ``published`` ones."""
    newest = published.agg(F.max(F.unix_micros("trained_at"))).first()[0] or 0
    trained_at = max(time.time_ns() // 1000, newest + 1_000_000)
    terms = current.sparkSession.createDataFrame(fit_terms(current), "term string, weight double, center double, scale double, fill double")
    version = f"linear-{trained_at}-{uuid.uuid4().hex[:8]}"
    return terms.select(F.lit(version).alias("model_version"), F.timestamp_micros(F.lit(trained_at)).alias("trained_at"), *terms.columns)
