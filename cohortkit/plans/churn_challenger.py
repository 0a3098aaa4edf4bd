"""A new churn model on the member features, held against the upstream score.

The challenger gets every column of the member sources, and each member is scored by trees that never saw that
member, so both models are measured on rows that are new to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import evaluate, trees
from cohortkit.plans.exposure_training import LOGIN_FEATURES, USAGE_FEATURES
from cohortkit.sources.tables import read_table
from cohortkit.storage import work_dir, written

PREDICT_DT = "2024-09-30"
PROFILE = ["gender", "age", "city", "category", "spending_level", "member_level", "income"]


def scored_members(spark: SparkSession, folder: str, predict_dt: str = PREDICT_DT) -> DataFrame:
    """member_id, churn_prob and churned_30d of the members with both, next to all their features of that date."""
    key = F.col("member_id").cast("string").alias("member_id")
    scores = read_table(spark, folder, "churn_scores", [key, "predict_dt", "churn_prob", "churned_30d"]).where(
        (F.col("predict_dt") == predict_dt) & F.col("churn_prob").isNotNull() & F.col("churned_30d").isNotNull()).drop("predict_dt")
    login = read_table(spark, folder, "login_labels", [key, "snapshot_dt", *LOGIN_FEATURES]).where(
        F.col("snapshot_dt") == predict_dt).distinct().drop("snapshot_dt")
    usage = (read_table(spark, folder, "coupon_usage", [key, "updated_ts", *USAGE_FEATURES]).groupBy("member_id")
             .agg(F.max_by(F.struct(*USAGE_FEATURES), "updated_ts").alias("latest")).select("member_id", "latest.*"))
    profile = read_table(spark, folder, "members", [key, *PROFILE])
    return scores.join(login, "member_id", "left").join(usage, "member_id", "left").join(profile, "member_id", "left")


def compare_models(members: DataFrame, params: trees.TreeParams = trees.TreeParams()) -> DataFrame:
    """Metrics of churn_prob and of a new model on all other columns of ``members``, against churned_30d.

    The new model and the score that it gives each member are written to the shared folder.
    """
    spark = members.sparkSession
    table, features = trees.default_features(members, "churned_30d", ["member_id", "churn_prob"])
    table = written(table, "challenger-table")
    scores = written(trees.out_of_fold_scores(table, "member_id", features, "churned_30d", ["churned_30d"], params=params,
                                              model_dir=work_dir(spark, "challenger-model")), "challenger-scores")
    rows = None
    for name, df, score in (("upstream", table, "churn_prob"), ("challenger", scores, "y_score")):
        metrics = evaluate.curve_metrics(df, "churned_30d", score).crossJoin(df.agg(F.count("*").alias("n")))
        row = metrics.select(F.lit(name).alias("model"), "n", "roc_auc", "average_precision", "ks")
        rows = row if rows is None else rows.unionAll(row)
    return rows


def churn_model_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream churn score and challenger model side by side, on the same members."""
    return compare_models(scored_members(spark, folder))
