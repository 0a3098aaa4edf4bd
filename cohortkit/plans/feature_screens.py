"""Correlation and information-value screens of member features against
the coupon-order label, over the unsampled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import correlation, woe
from cohortkit.plans.exposure_training import SCREEN_FEATURES, counted_training_rows
from cohortkit.plans.reference_sql import BINS_CTE, bin_of, quantile_edges_cte, valid

# the unsampled training rows of 2024-09-30 in plain SQL
TRAINING_ROWS_SQL = """
SELECT e.member_id, e.label_value, e.dt, l.lucky_member_group_type, l.is_alt_member, l.start_days_30d,
       l.is_start_no_order_prefer_user, u.coupon_used_99_times, u.all_coupon_used_times,
       u.app_coupon_list_bw_days_30d, u.psm_360d, c.active_user_churn_label
FROM (SELECT member_id, CASE label_value WHEN 1 THEN 0 WHEN 2 THEN 0 WHEN 0 THEN 1 WHEN -1 THEN -1 ELSE label_value END
             AS label_value, position_id, dt
      FROM coupon_exposures WHERE dt = '2024-09-30') e
LEFT JOIN (SELECT * FROM login_labels WHERE snapshot_dt = '2024-09-30') l ON e.member_id = l.member_id
LEFT JOIN coupon_usage u ON e.member_id = u.member_id
LEFT JOIN (SELECT CAST(member_id AS VARCHAR) AS member_id, active_user_churn_label FROM churn_scores
           WHERE predict_dt = '2024-09-30') c ON e.member_id = c.member_id
WHERE e.label_value IN (0, 1) AND e.position_id = 'W101'
"""


def correlation_feature_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman screen with threshold 0.15."""
    rows = counted_training_rows(spark, folder)
    return correlation.correlation_screen(rows, SCREEN_FEATURES, "label_value", 0.15, "exposures")


def iv_feature_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Information value per feature with strength tiers and rank."""
    rows = counted_training_rows(spark, folder)
    specs = woe.fit_bins(rows, SCREEN_FEATURES, "label_value", method="quantile", n_bins=10, min_samples=0.05, weight="exposures")
    table = woe.woe_table(rows, specs, "label_value", "exposures")
    return woe.iv_summary(table)


def _iv_feature_sql(feature: str) -> str:
    rows = f"({TRAINING_ROWS_SQL})"
    return (
        "(WITH " + quantile_edges_cte(rows, feature, 10, 0.05) + ",\n" + BINS_CTE + ",\n"
        f"r AS (SELECT {bin_of(feature)} AS bin, label_value AS y FROM {rows} t, e WHERE {valid(feature)}),\n"
        "c AS (SELECT bins.bin, count(r.y) AS count, coalesce(sum(CASE WHEN r.y <> 0 THEN 1 ELSE 0 END), 0) AS pos "
        "FROM bins LEFT JOIN r USING (bin) GROUP BY 1),\n"
        "t AS (SELECT sum(pos) AS P, sum(count - pos) AS N FROM c)\n"
        f"SELECT '{feature}' AS feature, CAST(count(*) AS INTEGER) AS n_bins, "
        "sum(((pos + 0.5) / (P + 0.5) - (count - pos + 0.5) / (N + 0.5)) * "
        "ln(((pos + 0.5) / (P + 0.5)) / ((count - pos + 0.5) / (N + 0.5)))) AS total_iv FROM c, t)")


IV_FEATURE_SCREEN_SQL = (
    "WITH f AS (" + "\nUNION ALL\n".join(f"SELECT * FROM {_iv_feature_sql(x)}" for x in SCREEN_FEATURES) + ")\n"
    "SELECT feature, n_bins, total_iv, CASE WHEN total_iv > 0 AND total_iv <= 0.1 THEN '(0,0.1]' "
    "WHEN total_iv > 0.1 AND total_iv <= 0.2 THEN '(0.1,0.2]' WHEN total_iv > 0.2 AND total_iv <= 0.3 THEN '(0.2,0.3]' "
    "WHEN total_iv > 0.3 AND total_iv <= 0.4 THEN '(0.3,0.4]' WHEN total_iv > 0.4 AND total_iv <= 0.5 THEN '(0.4,0.5]' "
    "WHEN total_iv > 0.5 AND total_iv <= 1 THEN '(0.5,1]' END AS tier, "
    "CAST(row_number() OVER (ORDER BY total_iv DESC, feature) AS INTEGER) AS rank FROM f")


def _corr_feature_sql(feature: str) -> str:
    return (
        f"(WITH r AS (SELECT CAST({feature} AS DOUBLE) AS x, CAST(label_value AS DOUBLE) AS y FROM ({TRAINING_ROWS_SQL}) t "
        f"WHERE {valid(f'CAST({feature} AS DOUBLE)')}),\n"
        "k AS (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx, "
        "rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM r)\n"
        f"SELECT '{feature}' AS feature, count(*) AS n, "
        "CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson, "
        "CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN corr(rx, ry) END AS spearman FROM k)")


CORRELATION_FEATURE_SCREEN_SQL = (
    "WITH f AS (" + "\nUNION ALL\n".join(f"SELECT * FROM {_corr_feature_sql(x)}" for x in SCREEN_FEATURES) + ")\n"
    "SELECT feature, n, pearson, spearman, coalesce(abs(pearson) > 0.15, false) AS keep_pearson, "
    "coalesce(abs(spearman) > 0.15, false) AS keep_spearman FROM f")
