"""Queries over training-run evaluations: decisions, leaderboard, narratives and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laterisk.operators import governance as G
from laterisk.session import work_path
from laterisk.sources import governance_json, tables


def _evals(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.distinct_evaluations(tables.read_candidate_metrics(spark, data_dir))


def governance_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: keep geographic features or not, the winning candidate and the geo sentence."""
    return G.decisions(_evals(spark, data_dir))


EVALS_CTE = "ev AS (SELECT DISTINCT ON (run_id, candidate) * FROM candidate_metrics ORDER BY run_id, candidate)"

DECISIONS_CTE = f"""
{EVALS_CTE},
per AS (
  SELECT run_id,
    coalesce(max(coalesce(roc_auc, 0)) FILTER (WHERE candidate LIKE '%Geo%'), 0) AS best_geo,
    coalesce(max(coalesce(roc_auc, 0)) FILTER (WHERE candidate NOT LIKE '%Geo%'), 0) AS best_base
  FROM ev GROUP BY run_id
),
dec AS (
  SELECT run_id, g AS geo_improvement, coalesce(g > 0.005, false) AS use_geo
  FROM (SELECT run_id, CASE WHEN best_base <> 0 THEN (best_geo - best_base) / best_base END AS g FROM per)
),
win AS (
  SELECT d.run_id, e.candidate, coalesce(e.roc_auc, 0) AS auc,
    row_number() OVER (PARTITION BY d.run_id ORDER BY coalesce(e.roc_auc, 0) DESC,
                       CASE WHEN e.candidate LIKE 'LR%' THEN 0 ELSE 1 END, e.candidate DESC) AS rn
  FROM dec d JOIN ev e ON e.run_id = d.run_id AND (e.candidate LIKE '%Geo%') = d.use_geo AND coalesce(e.roc_auc, 0) > 0
),
decisions AS (
  SELECT d.run_id, d.geo_improvement, d.use_geo, w.candidate AS best_model_name, w.auc AS best_roc_auc,
    CASE WHEN d.geo_improvement IS NULL THEN NULL
         WHEN d.use_geo THEN 'Geolocation features significantly improved estimated delivery prediction (ROC-AUC) by '
              || printf('%.1f%%', d.geo_improvement * 100) || '. They have been integrated.'
         ELSE 'Geolocation features provided limited predictive contribution (' || printf('%.1f%%', d.geo_improvement * 100)
              || ') and were autonomously excluded to improve robustness and prevent overfitting.' END AS geo_narrative
  FROM dec d LEFT JOIN win w ON w.run_id = d.run_id AND w.rn = 1
)"""

GOVERNANCE_DECISIONS_SQL = f"WITH {DECISIONS_CTE} SELECT * FROM decisions"


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates of every run with metrics, feature set and the winner flagged."""
    evals = _evals(spark, data_dir)
    return G.leaderboard(evals, G.decisions(evals))


LEADERBOARD_SQL = f"""
WITH {DECISIONS_CTE}
SELECT e.run_id, e.candidate, CASE WHEN e.candidate LIKE '%Geo%' THEN 'Geo' ELSE 'Base' END AS feature_set,
  e.roc_auc, e.pr_auc, e.precision, e.recall, coalesce(e.candidate = d.best_model_name, false) AS is_winner
FROM ev e LEFT JOIN decisions d ON d.run_id = e.run_id
"""


def selection_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run with a winner: the model-selection sentence and the winner's metrics."""
    evals = _evals(spark, data_dir)
    return G.selection_narratives(evals, G.decisions(evals))


SELECTION_NARRATIVE_SQL = f"""
WITH {DECISIONS_CTE}
SELECT d.run_id, d.best_model_name,
  CASE WHEN d.best_model_name LIKE '%XGB%' THEN 'Advanced Gradient Boosting (XGBoost)' ELSE 'Logistic Regression' END
    || ' was selected automatically as the optimal algorithm because it achieved the highest Validation ROC-AUC ('
    || printf('%.3f', coalesce(e.roc_auc, 0)) || '), surpassing linear baseline models.' AS narrative,
  coalesce(e.roc_auc, 0) AS roc_auc, coalesce(e.precision, 0) AS precision, coalesce(e.recall, 0) AS recall
FROM decisions d JOIN ev e ON e.run_id = d.run_id AND e.candidate = d.best_model_name
"""


def governance_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run, model and non-null metric."""
    return G.long_metrics(_evals(spark, data_dir))


GOVERNANCE_LONG_SQL = f"""
WITH {EVALS_CTE}
SELECT * FROM (
  {' UNION ALL '.join(f"SELECT run_id, candidate AS model, '{m}' AS metric, {m} AS value FROM ev" for m in G.METRICS)}
) WHERE value IS NOT NULL
"""


def metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly candidate quality across training runs, with the month's geo wins."""
    evals = _evals(spark, data_dir)
    return G.monthly_trend(evals, G.decisions(evals))


METRICS_TREND_SQL = f"""
WITH {DECISIONS_CTE},
monthly AS (SELECT CAST(date_trunc('month', run_at) AS DATE) AS month, candidate, count(DISTINCT run_id) AS runs,
          avg(roc_auc) AS mean_roc_auc, max(roc_auc) AS max_roc_auc FROM ev GROUP BY ALL),
rm AS (SELECT run_id, min(CAST(date_trunc('month', run_at) AS DATE)) AS month FROM ev GROUP BY run_id),
wins AS (SELECT rm.month, count(*) FILTER (WHERE d.use_geo) AS geo_wins FROM rm JOIN decisions d USING (run_id) GROUP BY rm.month)
SELECT p.month, p.candidate, p.runs, p.mean_roc_auc, p.max_roc_auc, coalesce(w.geo_wins, 0) AS geo_wins
FROM monthly p LEFT JOIN wins w USING (month)
"""


def governance_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report document per run as JSON, read back with defaults for missing fields."""
    evals = _evals(spark, data_dir)
    decided = G.decisions(evals)
    docs = governance_json.report_documents(evals, decided, G.selection_narratives(evals, decided))
    path = work_path(spark, "governance-reports")
    governance_json.write_reports(docs, path)
    back = governance_json.read_reports(spark, path)
    return back.select("run_id", "best_model_name", "use_geo", "roc_auc", "precision", "recall", "models")


GOVERNANCE_REPORT_ROUNDTRIP_SQL = f"""
WITH {DECISIONS_CTE}
SELECT d.run_id, coalesce(d.best_model_name, '') AS best_model_name, d.use_geo,
  coalesce(e.roc_auc, 0) AS roc_auc, coalesce(e.precision, 0) AS precision, coalesce(e.recall, 0) AS recall,
  CAST((SELECT count(*) FROM ev x WHERE x.run_id = d.run_id) AS INTEGER) AS models
FROM decisions d LEFT JOIN ev e ON e.run_id = d.run_id AND e.candidate = d.best_model_name
"""

