"""Filters, SQL, conditional columns, encoding, joins, unions, sampling,
splits, A/B report and table export over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import c, case_when, relative_diff
from cohortkit.functions.predicates import where
from cohortkit.operators import encode, relational, sampling
from cohortkit.sources.tables import export_table, read_table
from cohortkit.storage import work_dir

EXPOSURE_PREDICATE = ("label_value IN (0, 1),\n channel = 'app' OR channel IS NULL, "
                      "position_id <> 'W101,W102'")


def where_comma_text(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures filtered by a comma-separated predicate text."""
    return where(read_table(spark, folder, "coupon_exposures"), EXPOSURE_PREDICATE)


WHERE_COMMA_TEXT_SQL = """
SELECT * FROM coupon_exposures
WHERE (label_value IN (0, 1)) AND (channel = 'app' OR channel IS NULL) AND (position_id <> 'W101,W102')
"""

CHANNEL_SUMMARY_SQL = ("SELECT channel, COUNT(*) AS n_rows, COUNT(DISTINCT member_id) AS n_members, "
                       "SUM(CASE WHEN label_value = 0 THEN 1 ELSE 0 END) AS n_coupon_orders "
                       "FROM self WHERE label_value IN (0, 1, 2) GROUP BY channel")


def sql_over_table(spark: SparkSession, folder: str) -> DataFrame:
    """A user SQL text run over the exposure table bound as ``self``."""
    return relational.run_sql_on(read_table(spark, folder, "coupon_exposures"), CHANNEL_SUMMARY_SQL)


SQL_OVER_TABLE_SQL = ("SELECT channel, COUNT(*) AS n_rows, COUNT(DISTINCT member_id) AS n_members, "
                      "CAST(SUM(CASE WHEN label_value = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_coupon_orders "
                      "FROM coupon_exposures WHERE label_value IN (0, 1, 2) GROUP BY channel")

ORDER_BANDS = [("amount < 0", "refund"), ("amount < 30", "small"), ("amount < 80", "medium"),
               ("amount >= 80", "large")]


def case_when_column(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with an amount band from an ordered condition list."""
    orders = read_table(spark, folder, "member_orders", ["order_id", "amount"])
    return orders.withColumn("order_band", case_when(ORDER_BANDS, "unknown"))


CASE_WHEN_COLUMN_SQL = """
SELECT order_id, amount,
       CASE WHEN amount < 0 THEN 'refund' WHEN amount < 30 THEN 'small' WHEN amount < 80 THEN 'medium'
            WHEN amount >= 80 THEN 'large' ELSE 'unknown' END AS order_band
FROM member_orders
"""


def label_encode_with_mapping(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Members with city and category codes, and the written mapping table."""
    members = read_table(spark, folder, "members", ["member_id", "city", "category", "age"])
    encoded, mapping = encode.label_encode(members, ["city", "category", "age"])
    path = work_dir(spark, "label-mapping")
    mapping.write.parquet(path)
    out = encoded.select("member_id", "city", "city_encoded", "category", "category_encoded", "age")
    return out, spark.read.parquet(path)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Members with city and category encoded as integer codes."""
    return label_encode_with_mapping(spark, folder)[0]


LABEL_ENCODE_SQL = """
SELECT member_id, city,
       CAST(coalesce((SELECT count(DISTINCT m.city) FROM members m WHERE m.city < members.city), 0)
            - CASE WHEN city IS NULL THEN 1 ELSE 0 END AS INTEGER) AS city_encoded,
       category,
       CAST(coalesce((SELECT count(DISTINCT m.category) FROM members m WHERE m.category < members.category), 0)
            - CASE WHEN category IS NULL THEN 1 ELSE 0 END AS INTEGER) AS category_encoded,
       age
FROM members
"""


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Members ⋈ login labels ⋈ churn scores on member_id as text."""
    frames = [read_table(spark, folder, "members", ["member_id", "city", "member_level"]),
              read_table(spark, folder, "login_labels", ["member_id", "snapshot_dt", "start_days_30d"]),
              read_table(spark, folder, "churn_scores", ["member_id", "predict_dt", "churn_prob"])]
    return relational.multi_join(frames, "member_id", "inner", "string")


JOIN_INNER_SQL = """
SELECT m.member_id, m.city, m.member_level, l.snapshot_dt, l.start_days_30d, s.predict_dt, s.churn_prob
FROM members m JOIN login_labels l ON m.member_id = l.member_id
JOIN churn_scores s ON m.member_id = CAST(s.member_id AS VARCHAR)
"""


def join_full(spark: SparkSession, folder: str) -> DataFrame:
    """Members ⟗ coupon usage on member_id."""
    frames = [read_table(spark, folder, "members", ["member_id", "city"]),
              read_table(spark, folder, "coupon_usage", ["member_id", "updated_ts", "psm_360d"])]
    return relational.multi_join(frames, "member_id", "full", "string").select(
        "member_id", "city", "updated_ts", "psm_360d")


JOIN_FULL_SQL = """
SELECT coalesce(m.member_id, u.member_id) AS member_id, m.city, u.updated_ts, u.psm_360d
FROM members m FULL OUTER JOIN coupon_usage u ON m.member_id = u.member_id
"""


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures of members with at least one order."""
    frames = [read_table(spark, folder, "coupon_exposures"),
              read_table(spark, folder, "member_orders", ["member_id"])]
    return relational.multi_join(frames, "member_id", "semi")


JOIN_SEMI_SQL = """
SELECT * FROM coupon_exposures e
WHERE EXISTS (SELECT 1 FROM member_orders o WHERE o.member_id = e.member_id)
"""


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Members never shown a coupon."""
    frames = [read_table(spark, folder, "members"),
              read_table(spark, folder, "coupon_exposures", ["member_id"])]
    return relational.multi_join(frames, "member_id", "anti")


JOIN_ANTI_SQL = """
SELECT * FROM members m
WHERE NOT EXISTS (SELECT 1 FROM coupon_exposures e WHERE e.member_id = m.member_id)
"""


def join_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Every member paired with every campaign; the campaign list is broadcast
    after its size is checked."""
    members = read_table(spark, folder, "members", ["member_id", "member_level"])
    campaigns = read_table(spark, folder, "campaigns", ["campaign_id", "face_value"])
    return relational.cross_join(members, campaigns)


JOIN_CROSS_SQL = """
SELECT m.member_id, m.member_level, c.campaign_id, c.face_value FROM members m CROSS JOIN campaigns c
"""


def union_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """Login start days (INT) stacked over coupon use counts (BIGINT)."""
    a = read_table(spark, folder, "login_labels").select("member_id", F.col("start_days_30d").alias("n"))
    b = read_table(spark, folder, "coupon_usage").select("member_id", F.col("all_coupon_used_times").alias("n"))
    return relational.union_relaxed(a, b)


UNION_RELAXED_SQL = """
SELECT member_id, CAST(start_days_30d AS BIGINT) AS n FROM login_labels
UNION ALL SELECT member_id, all_coupon_used_times FROM coupon_usage
"""


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (member, campaign) pairs from exposures and orders."""
    a = read_table(spark, folder, "coupon_exposures", ["member_id", "campaign_id"])
    b = read_table(spark, folder, "member_orders", ["member_id", "campaign_id"])
    return relational.union_distinct(a, b)


UNION_DISTINCT_SQL = """
SELECT member_id, campaign_id FROM coupon_exposures UNION SELECT member_id, campaign_id FROM member_orders
"""


def union_by_name_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon usage stacked with login labels by column name."""
    return relational.union_by_name(read_table(spark, folder, "coupon_usage"),
                                    read_table(spark, folder, "login_labels"))


UNION_BY_NAME_MISSING_SQL = """
SELECT member_id, updated_ts, coupon_used_99_times, all_coupon_used_times, app_coupon_list_bw_days_30d, psm_360d,
       NULL::VARCHAR AS snapshot_dt, NULL::VARCHAR AS lucky_member_group_type, NULL::INTEGER AS is_alt_member,
       NULL::INTEGER AS start_days_30d, NULL::INTEGER AS is_start_no_order_prefer_user
FROM coupon_usage
UNION ALL
SELECT member_id, NULL, NULL, NULL, NULL, NULL, snapshot_dt, lucky_member_group_type, is_alt_member,
       start_days_30d, is_start_no_order_prefer_user
FROM login_labels
"""


def union_horizontal(spark: SparkSession, folder: str) -> DataFrame:
    """Members (by id) side by side with campaigns (by id)."""
    left = read_table(spark, folder, "members", ["member_id", "city"])
    right = read_table(spark, folder, "campaigns", ["campaign_id", "campaign_name"])
    return relational.union_horizontal(left, right, ["member_id"], ["campaign_id"])


UNION_HORIZONTAL_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY member_id) AS i, member_id, city FROM members),
r AS (SELECT row_number() OVER (ORDER BY campaign_id) AS i, campaign_id, campaign_name FROM campaigns)
SELECT coalesce(l.i, r.i) AS row_index, l.member_id, l.city, r.campaign_id, r.campaign_name
FROM l FULL OUTER JOIN r ON l.i = r.i
"""


def union_align(spark: SparkSession, folder: str) -> DataFrame:
    """Login snapshot and churn prediction aligned on (member_id, dt)."""
    left = read_table(spark, folder, "login_labels").select(
        "member_id", F.col("snapshot_dt").alias("dt"), "start_days_30d")
    right = read_table(spark, folder, "churn_scores").select(
        F.col("member_id").cast("string").alias("member_id"), F.col("predict_dt").alias("dt"), "churn_prob")
    return relational.union_align(left, right).select("member_id", "dt", "start_days_30d", "churn_prob")


UNION_ALIGN_SQL = """
SELECT coalesce(l.member_id, r.member_id) AS member_id, coalesce(l.dt, r.dt) AS dt, l.start_days_30d, r.churn_prob
FROM (SELECT member_id, snapshot_dt AS dt, start_days_30d FROM login_labels) l
FULL OUTER JOIN (SELECT CAST(member_id AS VARCHAR) AS member_id, predict_dt AS dt, churn_prob FROM churn_scores) r
ON l.member_id = r.member_id AND l.dt = r.dt
"""


def uniform_sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """1000 members drawn uniformly with seed 7."""
    return sampling.sample_exact(read_table(spark, folder, "members"), 1000, seed=7)


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First 500 orders by (order_ts, order_id)."""
    return sampling.head(read_table(spark, folder, "member_orders"), 500, ["order_ts", "order_id"])


HEAD_ROWS_SQL = "SELECT * FROM member_orders ORDER BY order_ts, order_id LIMIT 500"


def _write_parts(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write one folder per part and read the parts back."""
    path = work_dir(spark, name)
    df.write.partitionBy("part").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def random_split_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures split 7:2:1 at random (seed 11) into exact sizes."""
    parts = sampling.split_random(read_table(spark, folder, "coupon_exposures"), "7:2:1", seed=11)
    return _write_parts(spark, parts, "random-split")


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Orders split 7:2:1 into contiguous slices by (order_ts, order_id)."""
    orders = read_table(spark, folder, "member_orders", ["order_id", "member_id", "order_ts", "amount", "status"])
    parts = sampling.split_ordered(orders, "7:2:1", ["order_ts", "order_id"])
    return _write_parts(spark, parts, "ordered-split")


ORDERED_SPLIT_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY order_ts, order_id) AS rn, count(*) OVER () AS n FROM member_orders)
SELECT order_id, member_id, order_ts, amount, status,
       CAST(CASE WHEN rn <= floor(0.7 * n) THEN 0 WHEN rn <= floor(0.7 * n) + floor(0.2 * n) THEN 1 ELSE 2 END
            AS INTEGER) AS part
FROM r
"""


def ab_report(df: DataFrame, group_id: int) -> DataFrame:
    """Rows of one A/B test group with relative differences of drink users and drinks."""
    return (df.where(c("ab_test_group_id") == F.lit(group_id))
              .withColumn("diff_drink_users_pct", relative_diff(c("diff_drink_users"), c("control_drink_users")))
              .withColumn("diff_drinks_pct", relative_diff(c("diff_drinks"), c("control_drinks"))))


def ab_report_relative_diff(spark: SparkSession, folder: str) -> DataFrame:
    """A/B report for test group 1755, written and read back."""
    report = ab_report(read_table(spark, folder, "ab_daily_metrics"), 1755)
    path = work_dir(spark, "ab-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


AB_REPORT_RELATIVE_DIFF_SQL = """
SELECT *,
       CAST(diff_drink_users AS DOUBLE) / nullif(control_drink_users, 0) AS diff_drink_users_pct,
       CAST(diff_drinks AS DOUBLE) / nullif(control_drinks, 0) AS diff_drinks_pct
FROM ab_daily_metrics WHERE ab_test_group_id = 1755
"""


def table_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Orders exported as Parquet and CSV over an earlier export of the paid ones; the Parquet folder read back."""
    orders = read_table(spark, folder, "member_orders")
    root = work_dir(spark, "export")
    export_table(orders.where("status = 'paid'"), f"{root}/parquet", f"{root}/csv")
    export_table(orders, f"{root}/parquet", f"{root}/csv")
    return spark.read.parquet(f"{root}/parquet")


TABLE_EXPORT_ROUNDTRIP_SQL = "SELECT * FROM member_orders"
