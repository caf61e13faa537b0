"""Model fitting queries: the logistic and boosted delay classifiers and the training job."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators import encoding, forward, metrics, models, preprocess, publishing, scaling, split, treeshap, uploads
from laterisk.operators import governance as G
from laterisk.operators.history import with_labels
from laterisk.operators.joins import collect_bounded, materialize
from laterisk.operators.products import product_stats, row_medians
from laterisk.operators.quantiles import medians_frame
from laterisk.plans.features import ALL_FEATURE_CTES, fitted_vocabularies, training_features
from laterisk.plans.history import city_dimension, current, current_materialized
from laterisk.plans.saved_model import explain_lines, load_winner, save_winner, score_lines, with_probability
from laterisk.plans.scoring import good_lines
from laterisk.session import work_path
from laterisk.sources import governance_json, tables
from laterisk.sources import state as state_io
from laterisk.sources.schemas import CATEGORICAL_COLUMNS, PAYLOAD_COLUMNS

LOGISTIC_FEATURES = scaling.NUMERIC_BASE_FEATURES  # the 12 numeric base features


def standardised_history(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current shipments with the base features filled and standardised (medians and scaler
    fitted on all 16 base features of the current shipments)."""
    _, feats = training_features(spark, data_dir)
    feats = materialize(feats)
    medians = scaling.feature_medians(feats)
    scaler = scaling.scaler_dict(scaling.scaler_fit(feats, medians))
    return feats.select("shipment_id", "is_delayed", *scaling.scaled_columns(medians, scaler, columns))


def logistic_fit(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression on the 12 numeric features.

    The fitted model is written as a version of the fitted state, and its terms are read from there.
    """
    data = standardised_history(spark, data_dir, LOGISTIC_FEATURES)
    model = models.fit_logistic(data, LOGISTIC_FEATURES)
    state_dir = state_dir or work_path(spark, "logistic-state")
    version = state_io.save_state(spark, {"terms": models.logistic_terms(model, LOGISTIC_FEATURES, spark)}, state_dir, model)
    return state_io.load_version(spark, state_dir, version, ["terms"])["terms"]


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree delay classifier (100 trees, depth 5, rate 0.1, positives weighted
    negatives/positives) on the 16 standardised base features: feature importances and size."""
    data = standardised_history(spark, data_dir, scaling.BASE_FEATURES)
    model = models.fit_boosted(data, scaling.BASE_FEATURES)
    sizes = len(model.trees), model.total_nodes
    rows = [(f, float(v), *sizes) for f, v in zip(scaling.BASE_FEATURES, model.importances)]
    return spark.createDataFrame(rows, "feature string, importance double, trees int, total_nodes int").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int")
    )


def fitted_state(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every table the scorer needs, fitted on the current shipments and the weather feed."""
    cur = current_materialized(spark, data_dir)
    stats = materialize(product_stats(cur))
    fills = row_medians(cur, stats)
    vocab = fitted_vocabularies(spark, data_dir, cur)
    feats = materialize(scaling.base_features(cur, stats, fills, encoding.vocabularies(cur, CATEGORICAL_COLUMNS)))
    medians = scaling.feature_medians(feats)
    return {
        "city_info": city_dimension(spark, data_dir),
        "product_stats": stats,
        "vocabularies": vocab,
        "medians": medians_frame(spark, medians),
        "scaler": scaling.scaler_fit(feats, medians),
        "feature_columns": spark.createDataFrame(list(enumerate(scaling.BASE_FEATURES)), "position int, feature string"),
    }


def fitted_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted state as tables, load the newest committed version back, count rows."""
    state = fitted_state(spark, data_dir)
    target = work_path(spark, "fitted-state")
    state_io.save_state(spark, state, target)
    loaded = state_io.load_state(spark, target)
    counts = [(name, loaded[name].count()) for name in state_io.STATE_TABLES]
    return spark.createDataFrame(counts, "state_table string, rows bigint")


FITTED_STATE_ROUNDTRIP_SQL = f"""
WITH {ALL_FEATURE_CTES}
SELECT 'city_info' AS state_table, (SELECT count(*) FROM city_info) AS rows
UNION ALL SELECT 'product_stats', (SELECT count(*) FROM product_stats)
UNION ALL SELECT 'vocabularies', (SELECT count(*) FROM vocab)
UNION ALL SELECT 'medians', {len(scaling.BASE_FEATURES)}
UNION ALL SELECT 'scaler', {len(scaling.BASE_FEATURES)}
UNION ALL SELECT 'feature_columns', {len(scaling.BASE_FEATURES)}
"""


def publish_linear_model(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Terms of the base logistic model, published as the newest model version.

    The scoring state in ``state_dir`` gets a new version with this model beside those published
    before: the ones of its newest version or, if it has none, of ``data_dir``. Batch and streaming
    scorers take the newest model of the state.
    """
    state_dir = state_dir or work_path(spark, "scoring-state")
    try:
        published = state_io.load_state(spark, state_dir, ["model_weights"])["model_weights"]
    except FileNotFoundError:
        published = tables.read_model_weights(spark, data_dir)
    model = publishing.new_version(current_materialized(spark, data_dir), published)
    state = fitted_state(spark, data_dir) | {"model_weights": published.unionByName(model)}
    version = state_io.save_state(spark, state, state_dir)
    weights = state_io.load_version(spark, state_dir, version, ["model_weights"])["model_weights"]
    return weights.where(F.col("model_version") == model.first()["model_version"])


# ---------------------------------------------------------------- candidates and the training run

CANDIDATES = [("LR_Base", "logistic", False), ("LR_Geo", "logistic", True), ("XGB_Base", "boosted", False), ("XGB_Geo", "boosted", True)]
BOOSTED_TREES = 100


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shipments with the exact 80/20 stratified ``in_test`` flag, written once."""
    cur = current_materialized(spark, data_dir)
    flag = split.held_out_flag(with_labels(cur))
    return materialize(cur.withColumn("is_delayed", C.is_delayed()).withColumn("in_test", flag))


def transformed(spark: SparkSession, data_dir: str, geo: bool, rows: DataFrame | None = None):
    """(preprocessor fitted on training rows, standardised train rows, standardised test rows)."""
    rows = rows if rows is not None else split_rows(spark, data_dir)
    train, test = rows.where(~F.col("in_test")), rows.where(F.col("in_test"))
    pre = preprocess.fit(train, city_dimension(spark, data_dir), geo)
    return pre, preprocess.transform(pre, train), preprocess.transform(pre, test)


def prepared(spark: SparkSession, data_dir: str, geo: bool, rows: DataFrame | None = None):
    """As ``transformed``, with the rows written once, for those who read them several times."""
    pre, train, test = transformed(spark, data_dir, geo, rows)
    return pre, materialize(train), materialize(test)


def _fit(kind: str, train: DataFrame, pre: preprocess.Preprocessor, trees: int):
    """(model, its preprocessor). Trees read numbers and category codes, not the indicators."""
    if kind == "logistic":
        return models.fit_logistic(train), pre
    return models.fit_boosted(preprocess.numeric_part(train, pre), trees=trees), pre.numeric_only()


def _positive_probability(model, data: DataFrame) -> DataFrame:
    return model.transform(data).select("shipment_id", "is_delayed", vector_to_array("probability")[1].alias("pred_prob"))


def candidate_scores(spark: SparkSession, data_dir: str, trees: int = BOOSTED_TREES):
    """Fit the four candidates on the training rows; held-out scores and fitted pieces."""
    rows = split_rows(spark, data_dir)
    scored, fitted = [], {}
    for geo in (False, True):
        pre, train, test = prepared(spark, data_dir, geo, rows)
        for name, kind, g in CANDIDATES:
            if g != geo:
                continue
            fitted[name] = model, own = _fit(kind, train, pre, trees)
            rows_of = test if own is pre else preprocess.numeric_part(test, pre)
            scored.append(_positive_probability(model, rows_of).withColumn("candidate", F.lit(name)))
    all_scores = scored[0]
    for s in scored[1:]:
        all_scores = all_scores.unionByName(s)
    return materialize(all_scores), fitted


def evaluation_table(scores: DataFrame) -> DataFrame:
    """(candidate, feature_set, roc_auc, pr_auc, precision, recall, test_rows, test_positives)."""
    auc = metrics.roc_auc(scores, "candidate")
    ap = metrics.average_precision(scores, "candidate")
    pr = metrics.precision_recall(metrics.confusion(scores, "candidate"), "candidate")
    out = auc.join(ap, "candidate").join(pr, "candidate")
    return out.select(
        "candidate",
        F.when(F.col("candidate").contains("Geo"), F.lit("Geo")).otherwise(F.lit("Base")).alias("feature_set"),
        "roc_auc",
        F.col("average_precision").alias("pr_auc"),
        "precision",
        "recall",
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.col("positives").alias("test_positives"),
    )


def evaluate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC, average precision, precision and recall of the four candidates."""
    scores, _ = candidate_scores(spark, data_dir)
    return evaluation_table(scores)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered standardised feature vectors of training and held-out rows, base and geo."""
    rows = split_rows(spark, data_dir)
    parts = []
    for geo in (False, True):
        pre, train, test = transformed(spark, data_dir, geo, rows)
        variant = "geo" if geo else "base"
        for frame, in_test in ((train, False), (test, True)):
            centred = F.transform(vector_to_array("features"), lambda x, i: x - F.get(F.lit(pre.means), i))
            parts.append(
                frame.select(
                    "shipment_id",
                    F.lit(variant).alias("variant"),
                    F.lit(in_test).alias("in_test"),
                    "is_delayed",
                    centred.alias("features"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_delay_model(
    spark: SparkSession, data_dir: str, output: str | None = None, trees: int = BOOSTED_TREES
) -> DataFrame:
    """Whole training run: split, features, four candidates, evaluation and governance decision.
    The winner's model and preprocessing go to ``output/state`` as one version, the report to
    ``output/report`` (a fresh work folder by default)."""
    output = output or work_path(spark, "training-run")
    scores, fitted = candidate_scores(spark, data_dir, trees)
    table = materialize(evaluation_table(scores))
    evals = table.select(F.lit(0).cast("long").alias("run_id"), F.current_timestamp().alias("run_at"), *table.columns)
    decided = G.decisions(evals)
    winner = collect_bounded(decided, 1, "decision")[0]
    narratives = G.selection_narratives(evals, decided)
    governance_json.write_reports(governance_json.report_documents(evals, decided, narratives), os.path.join(output, "report"))
    name = winner["best_model_name"]
    if name is None:
        raise ValueError("no candidate ranks held-out shipments at all; nothing to save")
    save_winner(spark, name, winner["use_geo"], *fitted[name], os.path.join(output, "state"))
    for name, (model, _) in fitted.items():
        model.write().save(os.path.join(output, "models", name))
    return G.leaderboard(evals, decided).join(decided.select("run_id", "use_geo"), "run_id").drop("run_id")


def retrain_and_score(spark: SparkSession, data_dir: str, trees: int = BOOSTED_TREES) -> DataFrame:
    """Train on the delivery history, save the winner, load it again and score the upload lines."""
    output = work_path(spark, "retrained")
    train_delay_model(spark, data_dir, output, trees)
    name, pre, model = load_winner(spark, os.path.join(output, "state"))
    bad = uploads.with_parse_status(uploads.distinct_lines(tables.read_uploads(spark, data_dir))).where(~F.col("ok"))
    bad.select("upload_id", "line_no", "received_at", "reason", "bad_value").write.parquet(os.path.join(output, "quarantine"))
    lines = good_lines(spark, data_dir)
    keys = ["upload_id", "line_no", *[f"raw_{c}" for c in PAYLOAD_COLUMNS]]
    score_lines(lines, name, pre, model, keys).write.parquet(os.path.join(output, "predictions"))
    return spark.read.parquet(os.path.join(output, "predictions")).select(
        "upload_id", "line_no", F.col("raw_shipment_id").alias("shipment_id"), "model_name", "pred_prob", "pred_delayed"
    )


LINE_KEYS = ["upload_id", "line_no"]


def explain_saved_model(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, trees: int = BOOSTED_TREES
) -> DataFrame:
    """Contribution of every input to each good upload line's log-odds of delay under the saved winner.

    ``state_dir`` is the state of a training run; without it, one is run first.
    """
    if state_dir is None:
        output = work_path(spark, "trained")
        train_delay_model(spark, data_dir, output, trees)
        state_dir = os.path.join(output, "state")
    return explain_lines(good_lines(spark, data_dir), *load_winner(spark, state_dir), LINE_KEYS)


def forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, how well the logistic model of all earlier shipments ranks those of the quarter."""
    return forward.forward_backtest(current(spark, data_dir))


def _boosted_state(spark: SparkSession, data_dir: str) -> str:
    """State folder of a boosted model of the base features, fitted on the training rows."""
    pre, train, _ = prepared(spark, data_dir, geo=False)
    state_dir = work_path(spark, "boosted-state")
    save_winner(spark, "XGB_Base", False, *_fit("boosted", train, pre, BOOSTED_TREES), state_dir)
    return state_dir


def model_score(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upload lines scored by a saved model, by default a boosted one trained on the history first."""
    winner = load_winner(spark, state_dir or _boosted_state(spark, data_dir))
    return score_lines(good_lines(spark, data_dir), *winner, LINE_KEYS).withColumnRenamed("model_name", "model")


def tree_contributions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Exact Shapley contribution of every feature to a saved boosted model's margin, per line.

    Without ``state_dir``, a boosted model is trained on the history first.
    """
    name, pre, model = load_winner(spark, state_dir or _boosted_state(spark, data_dir))
    if not name.startswith("XGB"):
        raise ValueError(f"the saved model {name} has no trees")
    return treeshap.contributions(with_probability(good_lines(spark, data_dir), pre, model, LINE_KEYS), model, pre.features, LINE_KEYS)
