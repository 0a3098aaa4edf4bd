"""Evaluation of the upstream churn model against observed 30-day churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import evaluate
from cohortkit.sources.tables import read_table

PREDICT_DT = "2024-09-30"


def churn_rows(spark: SparkSession, folder: str, predict_dt: str = PREDICT_DT) -> DataFrame:
    """y (observed churn), y_score (predicted probability) and y_pred (> 0.5)."""
    scores = read_table(spark, folder, "churn_scores", ["predict_dt", "churn_prob", "churned_30d"])
    rows = scores.where((F.col("predict_dt") == predict_dt) & F.col("churned_30d").isNotNull()
                        & F.col("churn_prob").isNotNull())
    return rows.select(F.col("churned_30d").alias("y"), F.col("churn_prob").alias("y_score"),
                       evaluate.predict_label(F.col("churn_prob"), 0.5).alias("y_pred"))


def churn_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, rates, ROC AUC, average precision and KS."""
    return evaluate.binary_report(churn_rows(spark, folder))


_ROWS = ("WITH r AS (SELECT churned_30d AS y, churn_prob AS s FROM churn_scores WHERE predict_dt = '2024-09-30' "
         "AND churned_30d IS NOT NULL AND churn_prob IS NOT NULL),\n"
         "g AS (SELECT s, CAST(sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos, "
         "CAST(sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS BIGINT) AS neg FROM r GROUP BY s),\n"
         "c AS (SELECT s, pos, neg, CAST(sum(pos) OVER (ORDER BY s DESC) AS BIGINT) AS tp, "
         "CAST(sum(neg) OVER (ORDER BY s DESC) AS BIGINT) AS fp, "
         "CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER) AS point FROM g),\n"
         "t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g)\n")

CHURN_MODEL_EVALUATION_SQL = _ROWS + """,
m AS (SELECT CASE WHEN P > 0 AND N > 0 THEN sum(neg * (tp - pos / 2.0)) / (P * N) END AS roc_auc,
             CASE WHEN P > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision,
             CASE WHEN P > 0 AND N > 0 THEN max(abs(tp / P - fp / N)) END AS ks
      FROM c, t GROUP BY P, N),
k AS (SELECT count(*) AS n,
             CAST(sum(CASE WHEN y = 0 AND NOT s > 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
             CAST(sum(CASE WHEN y = 0 AND s > 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
             CAST(sum(CASE WHEN y = 1 AND NOT s > 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
             CAST(sum(CASE WHEN y = 1 AND s > 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS tp FROM r),
k2 AS (SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
              CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM k)
SELECT n, tn, fp, fn, tp, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       roc_auc, average_precision, ks
FROM k2, m
"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the churn model, all distinct thresholds kept."""
    return evaluate.roc_curve(churn_rows(spark, folder), "y", "y_score")


ROC_CURVE_SQL = _ROWS + """
SELECT 0::INTEGER AS point, 'inf'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr,
       0::BIGINT AS tp, 0::BIGINT AS fp FROM t
UNION ALL
SELECT point, s, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END, tp, fp FROM c, t
"""


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points of the churn model."""
    return evaluate.pr_curve(churn_rows(spark, folder), "y", "y_score")


PR_CURVE_SQL = _ROWS + """
SELECT point, s AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM c, t
"""


def curve_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """The churn ROC curve thinned to about 100 points."""
    points = roc_curve(spark, folder).select("point", "fpr", "tpr")
    return evaluate.downsample_curve(points, "point", 100)


def score_density_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel densities of the churn score per observed class on a 200-point grid."""
    return evaluate.class_densities(churn_rows(spark, folder), "y", "y_score", 200)


CURVE_DOWNSAMPLE_SQL = "WITH roc AS (" + ROC_CURVE_SQL + """),
k AS (SELECT count(*) AS K, max(point) AS last FROM roc)
SELECT point, fpr, tpr FROM roc, k
WHERE K <= 100 OR point % (K // 100) = 0 OR point = last
"""

SCORE_DENSITY_BY_CLASS_SQL = """
WITH r AS (SELECT churned_30d AS y, churn_prob AS s FROM churn_scores WHERE predict_dt = '2024-09-30'
           AND churned_30d IS NOT NULL AND churn_prob IS NOT NULL),
c AS (SELECT y, count(*) AS n, stddev_samp(s) AS sd FROM r GROUP BY y),
h AS (SELECT y, n, CASE WHEN n >= 2 AND sd > 0 THEN sd * pow(n, -0.2) END AS h FROM c),
m AS (SELECT min(s) AS lo, max(s) AS hi FROM r),
g AS (SELECT i AS grid_index, lo + (hi - lo) * i / 199 AS x FROM m, range(200) t(i)),
d AS (SELECT r.y, g.grid_index, sum(exp(-((g.x - r.s) * (g.x - r.s)) / (2 * h.h * h.h))) AS k
      FROM r JOIN h ON r.y = h.y CROSS JOIN g WHERE h.h IS NOT NULL GROUP BY 1, 2)
SELECT CAST(h.y AS INTEGER) AS y, CAST(g.grid_index AS INTEGER) AS grid_index, g.x,
       CASE WHEN h.h IS NOT NULL THEN d.k / (h.n * h.h * sqrt(2 * pi())) END AS density
FROM h CROSS JOIN g LEFT JOIN d ON d.y = h.y AND d.grid_index = g.grid_index
"""
