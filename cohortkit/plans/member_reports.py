"""Descriptive member and campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import read_table


def campaign_conversion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign, arm (lower-cased) and member level: members, conversions,
    conversion rate over members with a known outcome, and spend after
    assignment (total and per converted member). Exact repeats count once; a
    member missing from the member table forms the null level."""
    assignments = read_table(spark, folder, "campaign_assignments",
                             ["member_id", "campaign_id", "arm", "converted", "spend_after"]).distinct()
    levels = read_table(spark, folder, "members", ["member_id", "member_level"])
    rows = assignments.join(levels, "member_id", "left").withColumn("arm", F.lower("arm"))
    return (rows.groupBy("campaign_id", "arm", "member_level")
                .agg(F.count_distinct("member_id").alias("n_members"),
                     F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("conversions"),
                     F.avg("converted").alias("conversion_rate"),
                     F.sum("spend_after").alias("spend_after"),
                     F.try_divide(F.sum("spend_after"), F.sum("converted").cast("double")).alias("spend_per_conversion")))


CAMPAIGN_CONVERSION_BY_SEGMENT_SQL = """
WITH a AS (SELECT DISTINCT member_id, campaign_id, arm, converted, spend_after FROM campaign_assignments)
SELECT a.campaign_id, lower(a.arm) AS arm, m.member_level, count(DISTINCT a.member_id) AS n_members,
       CAST(coalesce(sum(a.converted), 0) AS BIGINT) AS conversions, avg(a.converted) AS conversion_rate,
       sum(a.spend_after) AS spend_after,
       CASE WHEN sum(a.converted) = 0 THEN NULL ELSE sum(a.spend_after) / sum(a.converted) END AS spend_per_conversion
FROM a LEFT JOIN members m ON a.member_id = m.member_id
GROUP BY 1, 2, 3
"""


def member_order_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per member from shop orders.

    Re-delivered orders (same order_id) count once; cancelled orders are left
    out. frequency = paid orders; monetary = Σ amount of paid and refunded
    orders (refunds are negative; unknown amounts ignored); recency_days =
    whole days from the member's last paid order to the latest order time in
    the table. Members with only refunds have null recency."""
    orders = read_table(spark, folder, "member_orders",
                        ["order_id", "member_id", "order_ts", "amount", "status"]).dropDuplicates(["order_id"])
    kept = orders.where(F.col("status") != "cancelled")
    as_of = orders.agg(F.max("order_ts").alias("as_of"))
    paid = F.col("status") == "paid"
    per = kept.groupBy("member_id").agg(
        F.sum(F.when(paid, 1).otherwise(0)).cast("bigint").alias("frequency"),
        F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("monetary"),
        F.max(F.when(paid, F.col("order_ts"))).alias("last_order_ts"))
    # one row: the reference time
    out = per.crossJoin(F.broadcast(as_of))
    return out.select("member_id", "frequency", "monetary", "last_order_ts",
                      F.floor((F.unix_micros(F.col("as_of").cast("timestamp"))
                               - F.unix_micros(F.col("last_order_ts").cast("timestamp"))) / 86_400_000_000)
                       .cast("int").alias("recency_days"))


MEMBER_ORDER_RFM_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM member_orders) WHERE rn = 1),
k AS (SELECT * FROM o WHERE status <> 'cancelled'),
t AS (SELECT max(order_ts) AS as_of FROM o)
SELECT member_id, CAST(sum(CASE WHEN status = 'paid' THEN 1 ELSE 0 END) AS BIGINT) AS frequency,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS monetary,
       max(CASE WHEN status = 'paid' THEN order_ts END) AS last_order_ts,
       CAST(floor((epoch_us(max(t.as_of)) - epoch_us(max(CASE WHEN status = 'paid' THEN order_ts END))) / 86400000000) AS INTEGER)
         AS recency_days
FROM k, t GROUP BY member_id
"""


INTERNAL_ACCOUNTS = ("10000000001",)


def coupon_exposure_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and pop-up slot: exposures, members reached and the label
    funnel (popped without order, ordered elsewhere, ordered with the coupon),
    with the coupon-order rate among labelled exposures.

    Re-delivered exposures (same expose_id) count once, internal test
    accounts are left out, and slot codes are trimmed and upper-cased so
    ' w101' and 'W101' are one slot; a missing slot is its own row."""
    exp = (read_table(spark, folder, "coupon_exposures", ["expose_id", "member_id", "campaign_id", "position_id",
                                                           "label_value"])
           .dropDuplicates(["expose_id"])
           .where(~F.col("member_id").isin(*INTERNAL_ACCOUNTS))
           .withColumn("position_id", F.upper(F.trim("position_id"))))
    lab = F.col("label_value")
    labelled = lab.isin(0, 1, 2)
    return (exp.groupBy("campaign_id", "position_id")
               .agg(F.count(F.lit(1)).alias("exposures"), F.count_distinct("member_id").alias("members"),
                    F.sum(F.when(lab == 1, 1).otherwise(0)).cast("bigint").alias("popped_no_order"),
                    F.sum(F.when(lab == 2, 1).otherwise(0)).cast("bigint").alias("ordered_elsewhere"),
                    F.sum(F.when(lab == 0, 1).otherwise(0)).cast("bigint").alias("ordered_with_coupon"),
                    F.try_divide(F.sum(F.when(lab == 0, 1).otherwise(0)).cast("double"),
                                 F.sum(F.when(labelled, 1).otherwise(0)).cast("double")).alias("coupon_order_rate")))


COUPON_EXPOSURE_FUNNEL_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY expose_id) AS rn FROM coupon_exposures) WHERE rn = 1
           AND member_id <> '10000000001')
SELECT campaign_id, upper(trim(position_id)) AS position_id, count(*) AS exposures, count(DISTINCT member_id) AS members,
       CAST(sum(CASE WHEN label_value = 1 THEN 1 ELSE 0 END) AS BIGINT) AS popped_no_order,
       CAST(sum(CASE WHEN label_value = 2 THEN 1 ELSE 0 END) AS BIGINT) AS ordered_elsewhere,
       CAST(sum(CASE WHEN label_value = 0 THEN 1 ELSE 0 END) AS BIGINT) AS ordered_with_coupon,
       CASE WHEN sum(CASE WHEN label_value IN (0, 1, 2) THEN 1 ELSE 0 END) = 0 THEN NULL
            ELSE sum(CASE WHEN label_value = 0 THEN 1 ELSE 0 END) / sum(CASE WHEN label_value IN (0, 1, 2) THEN 1 ELSE 0 END)
       END AS coupon_order_rate
FROM e GROUP BY 1, 2
"""
