"""Metric jobs over scored rows.

To check the evaluation jobs independently of any trained model, scored rows
are built from the complete narrow rows with a fixed, readable linear score:

    score = 2 PSSM_r1_3_T + PSSM_r2_-1_L + 2 PredCN_central_2 + (4 if PredSS_r1_4 = 'H') - PSSM_r1_-2_R
    prediction = 1 if score > 6 else 0;  label = class

``score_linear_model`` scores the assembled vectors with a fixed logistic
model, as a trained model would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.operators import intervals, metrics
from rescon.plans import inputs
from rescon.plans import narrow as narrow_plans
from rescon.plans.narrow import _ASSEMBLED
from rescon.sources.narrow import SCANNED_NARROW_SQL

# Stand-in score: weights of the linear rule above and its decision threshold.
STANDIN_THRESHOLD = 6
# Fixed logistic model: intercept and one weight per feature, in vector order.
LINEAR_INTERCEPT = -2.0
LINEAR_WEIGHTS = (0.5, -0.4, 0.2, 10.0, 0.1, -0.1)


def standin_scored(complete: DataFrame) -> DataFrame:
    score = (
        2 * F.col("pssm_r1_3_t").cast("double")
        + F.col("pssm_r2_m1_l")
        + 2.0 * F.col("predcn_central_2")
        + F.when(F.col("predss_r1_4") == "H", F.lit(4)).otherwise(F.lit(0))
        - F.col("pssm_r1_m2_r")
    )
    return complete.select(
        "file",
        "line_no",
        score.cast("double").alias("score"),
        F.when(score > STANDIN_THRESHOLD, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        F.col("class").cast("double").alias("label"),
    )


def standin_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored row per complete narrow row: file, line_no, score, prediction, label."""
    return standin_scored(inputs.narrow_complete(spark, tables_dir))


def prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prediction, label) of the scored rows as floats rounded half up."""
    return metrics.prediction_pairs(standin_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four rows (label, prediction, n)."""
    return metrics.confusion_matrix(standin_scores(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent predicted correctly, to three decimals."""
    return metrics.accuracy(standin_scores(spark, tables_dir))


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of class 1."""
    return metrics.f1_score(standin_scores(spark, tables_dir))


def recall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of class 1."""
    return metrics.recall_score(standin_scores(spark, tables_dir))


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the score."""
    return metrics.auc_roc(standin_scores(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, F1, recall and ROC area with 95% intervals."""
    return intervals.metric_intervals(standin_scores(spark, tables_dir))


def auc_roc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area from a curve of at most 1,000 score thresholds."""
    return metrics.auc_roc_binned(standin_scores(spark, tables_dir), buckets=1000)


def metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All figures in one row."""
    return metrics.metrics_summary(standin_scores(spark, tables_dir))


def linear_scored(assembled: DataFrame, intercept: float = LINEAR_INTERCEPT,
                  weights=LINEAR_WEIGHTS, features: str = "features") -> DataFrame:
    """Raw scores, probabilities and predictions of a fixed binary logistic model."""
    x = F.col(features)
    margin = F.lit(intercept)
    for k, w in enumerate(weights):
        margin = margin + F.lit(w) * x[k]
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_margin")))
    return (
        assembled.withColumn("_margin", margin)
        .withColumn("_p", p)
        .select(
            "file",
            "line_no",
            F.array(-F.col("_margin"), F.col("_margin")).alias("raw"),
            F.array(F.lit(1.0) - F.col("_p"), F.col("_p")).alias("probability"),
            F.when(F.col("_p") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        )
    )


def score_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete narrow rows scored by the fixed logistic model."""
    return linear_scored(narrow_plans.assemble_features(spark, tables_dir))


# ---------------------------------------------------------------------------
# Independent DuckDB statements over a view ``narrow_lines``.

_SCORED = f"""{SCANNED_NARROW_SQL},
scored AS (SELECT file, line_no, CAST(s AS DOUBLE) AS score,
                  CAST(CASE WHEN s > 6 THEN 1 ELSE 0 END AS DOUBLE) AS prediction, CAST(class AS DOUBLE) AS label
           FROM (SELECT *, 2 * pssm_r1_3_t + pssm_r2_m1_l + 2 * predcn_central_2
                           + CASE WHEN predss_r1_4 = 'H' THEN 4 ELSE 0 END - pssm_r1_m2_r AS s
                 FROM complete_rows)),
cm AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
              count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
              count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
              count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp
       FROM scored),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q
      FROM scored GROUP BY score),
below AS (SELECT *, coalesce(sum(q) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb
          FROM g),
auc AS (SELECT CASE WHEN sum(p) > 0 AND sum(q) > 0
                    THEN CAST(sum(p * (qb + q / 2.0)) AS DOUBLE) / (CAST(sum(p) AS DOUBLE) * CAST(sum(q) AS DOUBLE))
               END AS auc
        FROM below)"""

_ACC = "round(100.0 * (tp + tn) / nullif(n, 0), 3)"
_F1 = "CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0)"
_RECALL = "CAST(tp AS DOUBLE) / nullif(tp + fn, 0)"

STANDIN_SCORES_SQL = f"WITH {_SCORED} SELECT file, line_no, score, prediction, label FROM scored"

PREDICTION_PAIRS_SQL = f"""WITH {_SCORED}
SELECT CAST(round(prediction) AS FLOAT) AS prediction, CAST(round(label) AS FLOAT) AS label FROM scored"""

CONFUSION_MATRIX_SQL = f"""WITH {_SCORED}
SELECT CAST(0 AS DOUBLE) AS label, CAST(0 AS DOUBLE) AS prediction, tn AS n FROM cm UNION ALL
SELECT 0, 1, fp FROM cm UNION ALL SELECT 1, 0, fn FROM cm UNION ALL SELECT 1, 1, tp FROM cm"""

ACCURACY_SQL = f"WITH {_SCORED} SELECT {_ACC} AS accuracy_pct FROM cm"
F1_SCORE_SQL = f"WITH {_SCORED} SELECT {_F1} AS f1 FROM cm"
RECALL_SCORE_SQL = f"WITH {_SCORED} SELECT {_RECALL} AS recall FROM cm"
AUC_ROC_SQL = f"WITH {_SCORED} SELECT auc FROM auc"

METRICS_SUMMARY_SQL = f"""WITH {_SCORED}
SELECT n, tn, fp, fn, tp, {_ACC} AS accuracy_pct, {_F1} AS f1, {_RECALL} AS recall, auc FROM cm, auc"""

SCORE_LINEAR_MODEL_SQL = f"""WITH {_ASSEMBLED},
m AS (SELECT file, line_no,
             -2.0 + 0.5 * features[1] + -0.4 * features[2] + 0.2 * features[3] + 10.0 * features[4]
             + 0.1 * features[5] + -0.1 * features[6] AS margin
      FROM assembled)
SELECT file, line_no, [-margin, margin] AS raw,
       [1.0 - 1.0 / (1.0 + exp(-margin)), 1.0 / (1.0 + exp(-margin))] AS probability,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM m"""
