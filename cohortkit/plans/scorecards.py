"""Scorecards on campaign features and on the coupon-exposure training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import c, lookup
from cohortkit.operators import evaluate, sampling, scorecard, woe
from cohortkit.plans.exposure_training import training_table
from cohortkit.sources.tables import read_table
from cohortkit.storage import cut_lineage

FEATURES = ["age", "consumption_90d", "activity_30d"]
FIXED_CARD = scorecard.ScoreCard(FEATURES, [0.02, 0.01, 0.08], -2.5)


def scorecard_points(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign rows scored by a fixed scorecard (600 points at odds 50, 20 to double)."""
    df = read_table(spark, folder, "campaign_assignments", ["member_id", "campaign_id"] + FEATURES)
    return FIXED_CARD.score(df).select("member_id", "campaign_id", "y_score", "score")


def _points_sql() -> str:
    import math
    b = 20 / math.log(2)
    a = 600 - b * math.log(50)
    m = "(0.02 * age + 0.01 * consumption_90d + 0.08 * activity_30d - 2.5)"
    ok = " AND ".join(f"{x} IS NOT NULL AND NOT isnan({x})" for x in FEATURES)
    return (f"SELECT member_id, campaign_id, CASE WHEN {ok} THEN 1 / (1 + exp(-{m})) END AS y_score, "
            f"CASE WHEN {ok} THEN CAST(round_even({a!r} + {b!r} * {m}, 0) AS INTEGER) END AS score "
            f"FROM campaign_assignments")


SCORECARD_POINTS_SQL = _points_sql()


def scorecard_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Loss of the balanced L2 logistic fit of conversion by iteration (≤ 101 points)."""
    df = read_table(spark, folder, "campaign_assignments", FEATURES + ["converted"])
    model = scorecard.fit_logistic(df, FEATURES, "converted", C=1.0, max_iter=1000)
    pts = scorecard.thin_history(list(model.summary.objectiveHistory), 100)
    return spark.createDataFrame(pts, "iteration int, loss double")


SCORE_FEATURES = ["start_days_30d", "app_coupon_list_bw_days_30d", "all_coupon_used_times", "psm_360d"]


def train_score_eval(df: DataFrame, features, label: str, seed: int = 42) -> DataFrame:
    """Split 80/20 by a seeded order, fit quantile bins and WOE on train (null
    and NaN form one extra bin), fit the scorecard, score both parts and
    report n, auc, ks, log_loss, average_precision and mean_score per part."""
    parts = cut_lineage(sampling.split_random(df, "8:2", seed))
    train = parts.where(F.col("part") == 0)
    specs = woe.fit_bins(train, features, label, method="quantile", n_bins=10, min_samples=0.05)
    # WOE per bin, with the missing bin as one more bin at index n_bins
    y = (c(label) != 0).cast("int")
    stacked = F.array(*[F.struct(F.lit(f).alias("feature"),
                                 F.coalesce(specs[f].bin_id(), F.lit(specs[f].n_bins)).alias("bin_id"))
                        for f in features])
    counts = (train.where(c(label).isNotNull()).select(F.inline(stacked), y.alias("_y"))
                   .groupBy("feature", "bin_id").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("pos"))
                   .collect())
    tot = {f: [0, 0] for f in features}
    cells = {}
    for r in counts:
        cells[(r["feature"], r["bin_id"])] = (r["pos"], r["n"] - r["pos"])
        tot[r["feature"]][0] += r["pos"]
        tot[r["feature"]][1] += r["n"] - r["pos"]
    import math
    woe_values = {}
    for f in features:
        P, N = tot[f]
        vals = []
        for b in range(specs[f].n_bins + 1):
            pos, neg = cells.get((f, b), (0, 0))
            p, q = (pos + 0.5) / (P + 0.5), (neg + 0.5) / (N + 0.5)
            vals.append(math.log(p / q))
        woe_values[f] = vals
    enc = parts
    for f in features:
        bid = F.coalesce(specs[f].bin_id(), F.lit(specs[f].n_bins))
        enc = enc.withColumn(f"{f}_woe", lookup(bid, woe_values[f], "double"))
    woe_cols = [f"{f}_woe" for f in features]
    card = scorecard.fit_scorecard(enc.where(F.col("part") == 0), woe_cols, label, C=1.0, max_iter=1000)
    scored = card.score(enc, "p", "points").withColumn("y", (c(label) != 0).cast("int"))
    out = None
    for part, name in ((0, "train"), (1, "test")):
        rows = scored.where(F.col("part") == part)
        m = evaluate.curve_metrics(rows, "y", "p")
        agg = rows.agg(F.count(F.lit(1)).alias("n"), evaluate.log_loss(rows, "y", "p").alias("log_loss"),
                       F.avg("points").alias("mean_score"))
        one = agg.crossJoin(m).select(F.lit(name).alias("part"), "n", F.col("roc_auc").alias("auc"), "ks",
                                      "log_loss", "average_precision", "mean_score")
        out = one if out is None else out.unionByName(one)
    return out


def scorecard_train_score_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard on WOE-encoded exposure features: train/test metrics."""
    table = cut_lineage(training_table(spark, folder))
    return train_score_eval(table, SCORE_FEATURES, "label_value")
