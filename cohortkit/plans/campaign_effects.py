"""What campaigns changed: spend before and after, and how well the coupon model picks members who order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import valid_number
from cohortkit.operators.primitives import global_cumsum
from cohortkit.plans.tree_models import SNAPSHOT_DT, tree_dump_sql_scoring
from cohortkit.sources.tables import read_table
from cohortkit.storage import cut_lineage

WINDOW_DAYS = 14


def spend_around(starts: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Spend of ``orders`` (member_id, order_ts, amount) in the ``days`` before and from each of the distinct
    ``starts`` (member_id, assigned_ts): pre and post, only where there are orders.

    Members and periods of ``days`` are joined, so a member with many orders is spread over its periods."""
    def period(ts):
        return F.floor(F.date_diff(ts, F.lit("1970-01-01").cast("date")) / days)

    near = starts.withColumn("period", F.explode(F.sequence(period("assigned_ts") - 1, period("assigned_ts") + 1)))
    length = F.make_dt_interval(F.lit(days))
    before = F.col("order_ts") < F.col("assigned_ts")
    return (near.join(orders.withColumn("period", period("order_ts")), ["member_id", "period"])
            .where((F.col("order_ts") >= F.col("assigned_ts") - length) & (F.col("order_ts") < F.col("assigned_ts") + length))
            .groupBy("member_id", "assigned_ts")
            .agg(F.sum(F.when(before, F.col("amount")).otherwise(0.0)).alias("pre"),
                 F.sum(F.when(~before, F.col("amount")).otherwise(0.0)).alias("post")))


def campaign_diff_in_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of every campaign on shop spend: change after assignment, treatment minus control.

    One row per campaign. An arm without members gives null means and effect, one with a single
    member a null standard error."""
    rows = (read_table(spark, folder, "campaign_assignments").distinct().withColumn("arm", F.lower("arm"))
            .where(F.col("arm").isin("treatment", "control")).select("campaign_id", "member_id", "assigned_ts", "arm"))
    orders = (read_table(spark, folder, "member_orders", ["order_id", "member_id", "order_ts", "amount", "status"])
              .dropDuplicates(["order_id"]).where("status IS DISTINCT FROM 'cancelled'")
              .select("member_id", "order_ts", F.when(valid_number(F.col("amount")), F.col("amount")).otherwise(0.0).alias("amount")))
    spend = spend_around(rows.select("member_id", "assigned_ts").distinct(), orders)
    rows = rows.join(spend, ["member_id", "assigned_ts"], "left").fillna(0.0, ["pre", "post"])

    def of(arm: str, value):
        return F.when(F.col("arm") == arm, value)

    change = F.col("post") - F.col("pre")
    arms = rows.groupBy("campaign_id").agg(
        *[F.count(of(arm, 1)).alias(f"n_{name}") for arm, name in (("treatment", "treated"), ("control", "control"))],
        *[F.avg(of(arm, F.col(x))).alias(f"{name}_{x}")
          for arm, name in (("treatment", "treated"), ("control", "control")) for x in ("pre", "post")],
        *[F.when(F.count(of(arm, 1)) > 1, F.var_samp(of(arm, change))).alias(f"v_{arm}") for arm in ("treatment", "control")])
    effect = F.col("treated_post") - F.col("treated_pre") - (F.col("control_post") - F.col("control_pre"))
    error = F.sqrt(F.try_divide("v_treatment", "n_treated") + F.try_divide("v_control", "n_control"))
    return arms.select("campaign_id", "n_treated", "n_control", "treated_pre", "treated_post", "control_pre", "control_post",
                       effect.alias("effect"), error.alias("std_error"))


CAMPAIGN_DIFF_IN_DIFF_SQL = """
WITH a AS (SELECT row_number() OVER () AS k, * FROM (SELECT DISTINCT * FROM campaign_assignments
                                                     WHERE lower(arm) IN ('treatment', 'control'))),
o AS (SELECT DISTINCT order_id, member_id, order_ts, CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount
      FROM member_orders WHERE status IS DISTINCT FROM 'cancelled'),
s AS (SELECT a.k, any_value(a.campaign_id) AS campaign_id, any_value(lower(a.arm)) AS arm,
             coalesce(sum(o.amount) FILTER (WHERE o.order_ts < a.assigned_ts), 0) AS pre,
             coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= a.assigned_ts), 0) AS post
      FROM a LEFT JOIN o ON a.member_id = o.member_id AND o.order_ts >= a.assigned_ts - INTERVAL 14 DAY
                        AND o.order_ts < a.assigned_ts + INTERVAL 14 DAY
      GROUP BY a.k),
c AS (SELECT campaign_id, count(*) FILTER (WHERE arm = 'treatment') AS n_treated,
             count(*) FILTER (WHERE arm = 'control') AS n_control,
             avg(pre) FILTER (WHERE arm = 'treatment') AS treated_pre, avg(post) FILTER (WHERE arm = 'treatment') AS treated_post,
             avg(pre) FILTER (WHERE arm = 'control') AS control_pre, avg(post) FILTER (WHERE arm = 'control') AS control_post,
             var_samp(post - pre) FILTER (WHERE arm = 'treatment') AS vt, var_samp(post - pre) FILTER (WHERE arm = 'control') AS vc
      FROM s GROUP BY campaign_id)
SELECT campaign_id, n_treated, n_control, treated_pre, treated_post, control_pre, control_post,
       (treated_post - treated_pre) - (control_post - control_pre) AS effect,
       sqrt(vt / n_treated + vc / n_control) AS std_error
FROM c
"""


def decile_report(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per score decile of the members: members, exposures, orders, order_rate, lift and captured orders.

    ``scores`` has member_id and score, ``outcomes`` one row per exposure with member_id and ordered (0 or 1).
    A member's decile follows from the number with a higher score, so equal scores share one."""
    counted = outcomes.groupBy("member_id").agg(F.count("*").alias("exposures"), F.sum("ordered").alias("orders"))
    by_score = cut_lineage(scores.join(counted, "member_id", "left").groupBy((-F.col("score")).alias("rank")).agg(
        F.count("*").alias("members"), F.coalesce(F.sum("exposures"), F.lit(0)).alias("exposures"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")))
    higher = F.col("upto") - F.col("members")
    total = by_score.agg(F.sum("members").alias("all_members"), F.sum("exposures").alias("all_exposures"),
                         F.sum("orders").alias("all_orders"))
    ranked = global_cumsum(by_score, ["rank"], ["members"], ["upto"]).crossJoin(F.broadcast(total))
    names = ["members", "exposures", "orders"]
    deciles = (ranked.groupBy((1 + F.floor(10 * higher / F.col("all_members"))).cast("int").alias("decile"),
                              "all_exposures", "all_orders").agg(*[F.sum(x).alias(x) for x in names]))
    # at most ten rows
    before = deciles.select(F.col("decile").alias("lower"), F.col("orders").alias("found"))
    captured = (deciles.join(F.broadcast(before), F.col("lower") <= F.col("decile"))
                .groupBy(*deciles.columns).agg(F.sum("found").alias("found")))
    rate = F.try_divide("orders", "exposures")
    return captured.select("decile", *names, rate.alias("order_rate"),
                           F.try_divide(rate, F.try_divide("all_orders", "all_exposures")).alias("lift"),
                           F.try_divide("found", "all_orders").alias("captured"))


def coupon_model_decile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The stored coupon model against real coupon orders of its snapshot date, by score decile."""
    scores = tree_dump_sql_scoring(spark, folder).select("member_id", F.round("probability", 6).alias("score")).dropna()
    shown = (read_table(spark, folder, "coupon_exposures", ["expose_id", "member_id", "dt", "position_id", "label_value"])
             .where((F.col("dt") == SNAPSHOT_DT) & (F.col("position_id") == "W101") & F.col("label_value").isin(0, 1, 2))
             .dropDuplicates(["expose_id"]))
    return decile_report(scores, shown.select(F.col("member_id").cast("string").alias("member_id"),
                                              (F.col("label_value") == 0).cast("int").alias("ordered")))
