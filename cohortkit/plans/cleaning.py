"""Missing values, scaling and outlier clipping on member and campaign tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import clean
from cohortkit.sources.tables import read_table

SCALED = ["age", "consumption_90d", "activity_30d"]


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Members with age ← mean, income ← median, category ← 'unknown'; a mean
    asked for the text column city is skipped."""
    members = read_table(spark, folder, "members")
    rules = [clean.FillRule("age", "mean"), clean.FillRule("income", "median"),
             clean.FillRule("category", "constant", "unknown"), clean.FillRule("city", "mean")]
    return clean.fill_missing(members, rules)


FILL_MISSING_VALUES_SQL = """
WITH s AS (
  SELECT avg(age) FILTER (WHERE NOT isnan(age)) AS m_age,
         quantile_cont(income, 0.5) FILTER (WHERE NOT isnan(income)) AS med_income
  FROM members)
SELECT member_id, register_ts, nickname, gender,
       CASE WHEN age IS NULL OR isnan(age) THEN s.m_age ELSE age END AS age,
       age_range, city,
       CASE WHEN category IS NULL OR category = '' THEN 'unknown' ELSE category END AS category,
       spending_level, member_level,
       CASE WHEN income IS NULL OR isnan(income) THEN s.med_income ELSE income END AS income
FROM members, s
"""


def fill_missing_min_max_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon usage with psm_360d ← min, all_coupon_used_times ← max,
    app_coupon_list_bw_days_30d ← mode, coupon_used_99_times ← −999."""
    usage = read_table(spark, folder, "coupon_usage")
    rules = [clean.FillRule("psm_360d", "min"), clean.FillRule("all_coupon_used_times", "max"),
             clean.FillRule("app_coupon_list_bw_days_30d", "mode"),
             clean.FillRule("coupon_used_99_times", "constant", -999)]
    return clean.fill_missing(usage, rules)


FILL_MISSING_MIN_MAX_MODE_SQL = """
WITH s AS (
  SELECT min(psm_360d) FILTER (WHERE NOT isnan(psm_360d)) AS mn,
         max(all_coupon_used_times) AS mx FROM coupon_usage),
m AS (
  SELECT app_coupon_list_bw_days_30d AS md FROM coupon_usage
  WHERE app_coupon_list_bw_days_30d IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)
SELECT member_id, updated_ts,
       coalesce(coupon_used_99_times, -999) AS coupon_used_99_times,
       coalesce(all_coupon_used_times, s.mx) AS all_coupon_used_times,
       coalesce(app_coupon_list_bw_days_30d, m.md) AS app_coupon_list_bw_days_30d,
       CASE WHEN psm_360d IS NULL OR isnan(psm_360d) THEN s.mn ELSE psm_360d END AS psm_360d
FROM coupon_usage, s, m
"""


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Members with a usable age and a non-empty nickname."""
    return clean.drop_missing(read_table(spark, folder, "members"), ["age", "nickname"])


DROP_MISSING_SQL = """
SELECT * FROM members
WHERE age IS NOT NULL AND NOT isnan(age) AND nickname IS NOT NULL AND nickname <> ''
"""


def _assignments(spark, folder):
    return read_table(spark, folder, "campaign_assignments", ["member_id", "campaign_id"] + SCALED)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign features rescaled to [0, 1]."""
    return clean.minmax_scale(_assignments(spark, folder), SCALED)


def _scaled_sql(kind: str) -> str:
    stats, exprs = [], []
    for x in SCALED:
        stats.append(f"min({x}) FILTER (WHERE NOT isnan({x})) AS mn_{x}, max({x}) FILTER (WHERE NOT isnan({x})) AS mx_{x}, "
                     f"avg({x}) FILTER (WHERE NOT isnan({x})) AS mu_{x}, stddev_samp({x}) FILTER (WHERE NOT isnan({x})) AS sd_{x}")
        if kind == "minmax":
            exprs.append(f"CASE WHEN mx_{x} = mn_{x} THEN NULL ELSE ({x} - mn_{x}) / (mx_{x} - mn_{x}) END AS {x}")
        else:
            exprs.append(f"CASE WHEN sd_{x} = 0 OR sd_{x} IS NULL THEN NULL ELSE ({x} - mu_{x}) / sd_{x} END AS {x}")
    return (f"WITH s AS (SELECT {', '.join(stats)} FROM campaign_assignments)\n"
            f"SELECT member_id, campaign_id, {', '.join(exprs)} FROM campaign_assignments, s")


MINMAX_SCALE_SQL = _scaled_sql("minmax")


def zscore_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign features standardised by mean and sample standard deviation."""
    return clean.zscore_scale(_assignments(spark, folder), SCALED)


ZSCORE_SCALE_SQL = _scaled_sql("zscore")


def iqr_clip(spark: SparkSession, folder: str) -> DataFrame:
    """consumption_90d clipped to its cohort's interquartile fences."""
    df = read_table(spark, folder, "campaign_assignments", ["member_id", "campaign_id", "arm", "consumption_90d"])
    return clean.iqr_clip(df, "consumption_90d", F.lower("arm"))


IQR_CLIP_SQL = """
WITH q AS (
  SELECT lower(arm) AS cohort,
         quantile_cont(consumption_90d, 0.25) FILTER (WHERE NOT isnan(consumption_90d)) AS q1,
         quantile_cont(consumption_90d, 0.75) FILTER (WHERE NOT isnan(consumption_90d)) AS q3
  FROM campaign_assignments GROUP BY 1)
SELECT a.member_id, a.campaign_id, a.arm,
       CASE WHEN a.consumption_90d IS NULL OR isnan(a.consumption_90d) OR q.q1 IS NULL THEN a.consumption_90d
            ELSE least(greatest(a.consumption_90d, q.q1 - 1.5 * (q.q3 - q.q1)), q.q3 + 1.5 * (q.q3 - q.q1)) END
         AS consumption_90d
FROM campaign_assignments a LEFT JOIN q ON lower(a.arm) IS NOT DISTINCT FROM q.cohort
"""
