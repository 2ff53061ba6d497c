"""Evaluation reports over stored held-out predictions of several models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.operators import calibration, intervals, metrics, scorecards
from sparkrisk.sources.tables import read_table


def _outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_outputs")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(_outputs(spark, tables_dir))


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.precision_recall_f1(_outputs(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_outputs(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(_outputs(spark, tables_dir))


def evaluation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.evaluation_summary(_outputs(spark, tables_dir)).drop("rows")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.compare_models(_outputs(spark, tables_dir))


def approval_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved applicants, and how many of them are high risk, at every score cutoff of each model."""
    return scorecards.approval_cutoffs(_outputs(spark, tables_dir))


def calibrated_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's scores as probabilities that match the observed share of high-risk applicants."""
    return calibration.calibrate(_outputs(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95 % confidence intervals of each model's metrics."""
    return intervals.metric_intervals(_outputs(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SHARE_CORRECT_SQL = """SELECT model, count(*) AS rows,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM model_outputs GROUP BY model"""

_COUNTS_SQL = """SELECT model,
  count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
  count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
  count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
FROM {source} GROUP BY model"""

_PRF_SQL = """SELECT model, tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ({counts})"""

POSITIVE_CLASS_SCORES_SQL = _PRF_SQL.format(counts=_COUNTS_SQL.format(source="model_outputs"))

PER_CLASS_REPORT_SQL = """WITH classes AS (
  SELECT DISTINCT model, label AS cls FROM model_outputs
  UNION SELECT DISTINCT model, prediction FROM model_outputs),
c AS (SELECT k.model, CAST(k.cls AS VARCHAR) AS item,
        count(*) FILTER (WHERE o.label = k.cls AND o.prediction = k.cls) AS tp,
        count(*) FILTER (WHERE o.prediction = k.cls) AS predicted,
        count(*) FILTER (WHERE o.label = k.cls) AS support
      FROM classes k JOIN model_outputs o ON o.model = k.model GROUP BY k.model, k.cls),
p AS (SELECT model, item,
        CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
        CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2 * tp / (predicted + support) END AS f1,
        support FROM c),
a AS (SELECT model, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS acc, count(*) AS n
      FROM model_outputs GROUP BY model)
SELECT model, item, precision, recall, f1, support FROM p
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n FROM a
UNION ALL SELECT p.model, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(a.n)
  FROM p JOIN a USING (model) GROUP BY p.model
UNION ALL SELECT p.model, 'weighted avg', sum(precision * support) / sum(support),
  sum(recall * support) / sum(support), sum(f1 * support) / sum(support), any_value(a.n)
  FROM p JOIN a USING (model) GROUP BY p.model"""

_AUC_SQL = """WITH s AS (SELECT model, probability AS p,
        count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM {source} WHERE probability IS NOT NULL GROUP BY model, probability),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY p
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT model, sum(pos * (below + neg / 2.0)) AS area, sum(pos) AS np, sum(neg) AS nn
      FROM c GROUP BY model),
m AS (SELECT model, count(*) FILTER (WHERE probability IS NULL) AS miss FROM {source} GROUP BY model)
SELECT m.model, CASE WHEN miss = 0 AND np > 0 AND nn > 0 THEN area / (np * nn) END AS roc_auc
FROM m LEFT JOIN a USING (model)"""

EXACT_ROC_AUC_SQL = _AUC_SQL.format(source="model_outputs")


def _summary_sql(source: str) -> str:
    return f"""SELECT acc.model, acc.rows, acc.accuracy, prf.precision, prf.recall, prf.f1, auc.roc_auc
FROM (SELECT model, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM {source} GROUP BY model) acc
JOIN ({_PRF_SQL.format(counts=_COUNTS_SQL.format(source=source))}) prf USING (model)
JOIN ({_AUC_SQL.format(source=source)}) auc USING (model)"""


PER_MODEL_SUMMARY_SQL = (
    "SELECT model, accuracy, precision, recall, f1, roc_auc FROM ("
    + _summary_sql("model_outputs")
    + ")"
)

SHARED_ROWS_RANKING_SQL = f"""WITH shared AS (
  SELECT * FROM model_outputs WHERE row_id IN (
    SELECT row_id FROM model_outputs GROUP BY row_id
    HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM model_outputs)))
SELECT *, CAST(row_number() OVER (ORDER BY f1 DESC, model) AS INT) AS rank
FROM ({_summary_sql("shared")})"""


APPROVALS_PER_CUTOFF_SQL = """WITH s AS (
  SELECT model, probability AS cutoff, count(*) AS n, count(*) FILTER (WHERE label = 1) AS bad,
    count(*) FILTER (WHERE label = 0) AS good
  FROM model_outputs WHERE probability IS NOT NULL AND NOT isnan(probability) GROUP BY 1, 2),
r AS (SELECT model, cutoff, sum(n) OVER w AS approved, sum(bad) OVER w AS bad, sum(good) OVER w AS good,
    sum(n) OVER m AS all_rows, sum(bad) OVER m AS all_bad, sum(good) OVER m AS all_good
  FROM s WINDOW w AS (PARTITION BY model ORDER BY cutoff), m AS (PARTITION BY model))
SELECT model, cutoff, CAST(approved AS BIGINT), CAST(bad AS BIGINT), approved / all_rows, bad / approved,
  good / nullif(all_good, 0) - bad / nullif(all_bad, 0) FROM r"""
