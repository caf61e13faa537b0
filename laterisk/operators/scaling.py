"""Numeric base features of the delay models: assembly, median fill and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laterisk.functions import columns as C
from laterisk.operators.encoding import with_codes
from laterisk.operators.products import PRODUCT_FEATURES, with_product_stats
from laterisk.operators.quantiles import approx_medians, exact_medians
from laterisk.sources.schemas import CATEGORICAL_COLUMNS

# Base feature order: shipment numbers, calendar, product statistics, then category codes.
NUMERIC_BASE_FEATURES = ["quantity", "shipping_cost_ngn", *C.TEMPORAL_FEATURES, *PRODUCT_FEATURES]
CODE_FEATURES = [f"{c}_le" for c in CATEGORICAL_COLUMNS]
BASE_FEATURES = NUMERIC_BASE_FEATURES + CODE_FEATURES


def base_features(
    current: DataFrame, stats: DataFrame, product_fills: dict, vocab: DataFrame, extra: list[str] | None = None
) -> DataFrame:
    """shipment_id, the label and the 16 base features (doubles), one row per shipment.

    Product statistics come from a left join filled with ``product_fills``; category codes from
    the broadcast vocabulary. ``extra`` columns of ``current`` are carried along.
    """
    extra = extra or []
    df = current.select(
        "shipment_id",
        C.is_delayed().alias("is_delayed"),
        "quantity",
        "shipping_cost_ngn",
        "product_id",
        *CATEGORICAL_COLUMNS,
        *[c for c in extra if c not in CATEGORICAL_COLUMNS],
        *C.temporal_columns(),
    )
    df = with_product_stats(df, stats)
    df = with_codes(df, vocab, CATEGORICAL_COLUMNS)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(product_fills.get(c)).cast("double")) for c in PRODUCT_FEATURES}
    feats = [filled[c].alias(c) if c in filled else F.col(c).cast("double").alias(c) for c in BASE_FEATURES]
    carried = [c for c in extra if c not in BASE_FEATURES]
    return df.select("shipment_id", "is_delayed", *carried, *feats)


def feature_medians(features: DataFrame, columns: list[str] = BASE_FEATURES) -> dict[str, float | None]:
    return exact_medians(features, columns)


def feature_medians_approx(features: DataFrame, columns: list[str] = BASE_FEATURES, accuracy: int = 100_000) -> DataFrame:
    return approx_medians(features, columns, accuracy)


def filled(features: DataFrame, medians: dict, columns: list[str]) -> list:
    return [F.coalesce(quoted(c), F.lit(medians.get(c)).cast("double")).alias(c) for c in columns]


def scaler_fit(features: DataFrame, medians: dict, columns: list[str] = BASE_FEATURES) -> DataFrame:
    """(feature, mean, scale): mean and population std after median fill; 0 or no values → 1.

    One global aggregation with partial combine; the result is one row per feature.
    """
    f = features.select(*filled(features, medians, columns))
    row = f.agg(
        *[F.avg(quoted(c)).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(quoted(c)).alias(f"s_{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"m_{i}").alias("mean"),
                F.when(F.col(f"s_{i}").isNull() | (F.col(f"s_{i}") == 0), F.lit(1.0)).otherwise(F.col(f"s_{i}")).alias("scale"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.explode(pairs).alias("s")).select("s.feature", "s.mean", "s.scale")


def quoted(name: str):
    """Column reference that survives dots and other punctuation in a feature name."""
    return F.col("`" + name.replace("`", "``") + "`")


def scaled_columns(medians: dict, scaler: dict, columns: list[str]) -> list:
    """(x or its median − mean) / scale for each feature, as native expressions."""
    out = []
    for c in columns:
        mean, scale = scaler[c]
        x = F.coalesce(quoted(c), F.lit(medians.get(c)).cast("double"))
        out.append(((x - F.lit(mean).cast("double")) / F.lit(scale if scale else 1.0)).alias(c))
    return out


def scaled_long(features: DataFrame, medians: dict, scaler: dict, columns: list[str] = BASE_FEATURES) -> DataFrame:
    """(shipment_id, feature, value) with the standardised value of every base feature."""
    wide = features.select("shipment_id", *scaled_columns(medians, scaler, columns))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    return wide.select("shipment_id", F.explode(pairs).alias("p")).select("shipment_id", "p.feature", "p.value")


def scaler_dict(scaler: DataFrame) -> dict:
    return {r["feature"]: (r["mean"], r["scale"]) for r in scaler.collect()}


SCALER_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("mean", T.DoubleType()), T.StructField("scale", T.DoubleType())]
)
