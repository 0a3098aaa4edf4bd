"""Bin fitting, bin assignment, bin statistics and WOE/IV on campaign features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import binning, woe
from cohortkit.plans.reference_sql import BINS_CTE, bin_of, quantile_edges_cte, valid
from cohortkit.sources.tables import read_table

FEATURES = ["age", "consumption_90d", "activity_30d"]


def _assignments(spark, folder, cols=None):
    return read_table(spark, folder, "campaign_assignments", cols)


def edges_frame(spark: SparkSession, edges) -> DataFrame:
    return spark.createDataFrame([(i, float(e)) for i, e in enumerate(edges)], "edge_index int, edge double")


def equal_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width edges of consumption_90d."""
    spec = binning.fit_equal_width(_assignments(spark, folder, ["consumption_90d"]), "consumption_90d", 10)
    return edges_frame(spark, spec.edges)


def equal_freq_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-frequency edges of activity_30d (10 bins, minimum share 0.01)."""
    spec = binning.fit_equal_freq(_assignments(spark, folder, ["activity_30d"]), "activity_30d", 10, 0.01)
    return edges_frame(spark, spec.edges)


EQUAL_WIDTH_BINS_SQL = """
WITH f AS (SELECT consumption_90d AS x FROM campaign_assignments WHERE NOT isnan(consumption_90d)),
s AS (SELECT min(x) FILTER (WHERE isfinite(x)) - CASE WHEN bool_or(x = '-inf'::DOUBLE) THEN 1 ELSE 0 END AS lo,
             max(x) FILTER (WHERE isfinite(x)) + CASE WHEN bool_or(x = 'inf'::DOUBLE) THEN 1 ELSE 0 END AS hi FROM f)
SELECT CAST(i AS INTEGER) AS edge_index, CASE WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS edge
FROM s, range(11) t(i)
"""

EQUAL_FREQ_BINS_SQL = (
    "WITH " + quantile_edges_cte("campaign_assignments", "activity_30d", 10, 0.01) + "\n"
    "SELECT CAST(generate_subscripts(e, 1) - 1 AS INTEGER) AS edge_index, unnest(e) AS edge FROM e")


def chi2_merge_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square merged edges of consumption_90d against conversion."""
    df = _assignments(spark, folder, ["consumption_90d", "converted"])
    return edges_frame(spark, binning.fit_chi2(df, "consumption_90d", "converted", 10, 0.01, 0.1).edges)


def kmeans_bins(spark: SparkSession, folder: str) -> DataFrame:
    """1-D k-means edges of consumption_90d (k = 10, seed 42)."""
    df = _assignments(spark, folder, ["consumption_90d"])
    return edges_frame(spark, binning.fit_kmeans(df, "consumption_90d", 10, 42).edges)


def mdlp_bins(spark: SparkSession, folder: str) -> DataFrame:
    """MDLP edges of activity_30d against conversion."""
    df = _assignments(spark, folder, ["activity_30d", "converted"])
    return edges_frame(spark, binning.fit_mdlp(df, "activity_30d", "converted").edges)


def binning_method_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of the campaign features under each binning method, to choose how to bin them."""
    df = _assignments(spark, folder, FEATURES + ["converted"])
    return binning.method_histograms(df, FEATURES, ["equal_width", "equal_freq", "chi2", "mdlp"], "converted")


CUSTOM_EDGES = [float("-inf"), 20.0, 40.0, 80.0, 160.0, float("inf")]


def bin_assign(spark: SparkSession, folder: str) -> DataFrame:
    """consumption_90d assigned to custom bins with interval labels."""
    df = _assignments(spark, folder, ["member_id", "campaign_id", "consumption_90d"])
    spec = binning.BinSpec("consumption_90d", "custom", CUSTOM_EDGES)
    return binning.assign_bins(df, spec)


BIN_ASSIGN_SQL = """
SELECT member_id, campaign_id, consumption_90d,
       CASE WHEN consumption_90d IS NULL OR isnan(consumption_90d) THEN NULL
            WHEN consumption_90d < 20 THEN 0 WHEN consumption_90d < 40 THEN 1 WHEN consumption_90d < 80 THEN 2
            WHEN consumption_90d < 160 THEN 3 ELSE 4 END::INTEGER AS bin_id,
       CASE WHEN consumption_90d IS NULL OR isnan(consumption_90d) THEN NULL
            WHEN consumption_90d < 20 THEN '(-inf, 20.00)' WHEN consumption_90d < 40 THEN '[20.00, 40.00)'
            WHEN consumption_90d < 80 THEN '[40.00, 80.00)' WHEN consumption_90d < 160 THEN '[80.00, 160.00)'
            ELSE '[160.00, inf)' END AS bin_label
FROM campaign_assignments
"""


def bin_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bin statistics of consumption_90d over its equal-frequency bins."""
    df = _assignments(spark, folder, ["consumption_90d", "converted"])
    spec = binning.fit_equal_freq(df, "consumption_90d", 10, 0.01)
    return binning.bin_statistics(df, spec, "converted")


BIN_STATISTICS_SQL = (
    "WITH " + quantile_edges_cte("campaign_assignments", "consumption_90d", 10, 0.01) + ",\n"
    + BINS_CTE + ",\n"
    "r AS (SELECT " + bin_of("consumption_90d") + " AS bin, consumption_90d AS x, converted FROM campaign_assignments, e "
    "WHERE " + valid("consumption_90d") + "),\n"
    "a AS (SELECT bin, count(*) AS count, min(x) AS min, max(x) AS max, avg(x) AS mean, "
    "CAST(coalesce(sum(converted), 0) AS BIGINT) AS target_count, avg(converted) AS target_mean FROM r GROUP BY bin)\n"
    "SELECT CAST(bins.bin AS INTEGER) AS bin_id, coalesce(a.count, 0) AS count, a.min, a.max, a.mean, "
    "a.target_count, a.target_mean FROM bins LEFT JOIN a USING (bin)")


AUTO_FEATURES = ["age", "consumption_90d", "activity_30d", "spend_after"]


def auto_bin_method(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: skewness, chosen method and its 10-bin edges."""
    df = _assignments(spark, folder, AUTO_FEATURES)
    skew = binning.skewness(df, AUTO_FEATURES)
    rows = []
    freq = [f for f in AUTO_FEATURES if binning.choose_method(skew[f]) == "equal_freq"]
    fitted = binning.fit_equal_freq_many(df, freq, 10, 0.01) if freq else {}
    for f in AUTO_FEATURES:
        method = binning.choose_method(skew[f])
        spec = fitted[f] if method == "equal_freq" else binning.fit_equal_width(df, f, 10)
        rows.append((f, skew[f], method, spec.edges))
    return spark.createDataFrame(rows, "feature string, skewness double, method string, edges array<double>")


def _woe_model(spark, folder):
    df = _assignments(spark, folder, ["member_id", "campaign_id", "converted"] + FEATURES)
    model, table = woe.fit_woe(df, FEATURES, "converted", method="quantile", n_bins=10, min_samples=0.05)
    return df, model, table


def woe_iv_table(spark: SparkSession, folder: str) -> DataFrame:
    """WOE and IV per feature and bin of campaign features against conversion."""
    return _woe_model(spark, folder)[2]


def _woe_feature_sql(feature: str) -> str:
    rows = f"(SELECT * FROM campaign_assignments WHERE converted IS NOT NULL)"
    return (
        "(WITH " + quantile_edges_cte(rows, feature, 10, 0.05) + ",\n" + BINS_CTE + ",\n"
        "r AS (SELECT " + bin_of(feature) + " AS bin, converted AS y FROM campaign_assignments, e "
        "WHERE converted IS NOT NULL AND " + valid(feature) + "),\n"
        "c AS (SELECT bins.bin, bins.lower, bins.upper, count(r.y) AS count, "
        "coalesce(sum(CASE WHEN r.y <> 0 THEN 1 ELSE 0 END), 0) AS pos FROM bins LEFT JOIN r USING (bin) "
        "GROUP BY 1, 2, 3),\n"
        "t AS (SELECT sum(pos) AS P, sum(count - pos) AS N FROM c),\n"
        "w AS (SELECT c.*, count - pos AS neg, ln(((pos + 0.5) / (P + 0.5)) / ((count - pos + 0.5) / (N + 0.5))) AS woe, "
        "((pos + 0.5) / (P + 0.5) - (count - pos + 0.5) / (N + 0.5)) * ln(((pos + 0.5) / (P + 0.5)) / "
        "((count - pos + 0.5) / (N + 0.5))) AS iv FROM c, t)\n"
        f"SELECT '{feature}' AS feature, CAST(bin AS INTEGER) AS bin_id, printf('[%.2f, %.2f)', lower, upper) AS label, "
        "count, CAST(pos AS BIGINT) AS pos, CAST(neg AS BIGINT) AS neg, woe, iv, sum(iv) OVER () AS total_iv FROM w)")


WOE_IV_TABLE_SQL = "\nUNION ALL\n".join(f"SELECT * FROM {_woe_feature_sql(f)}" for f in FEATURES)


def woe_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign rows with features replaced by their bin's WOE."""
    df, model, _ = _woe_model(spark, folder)
    out = woe.woe_encode(df, model)
    return out.select("member_id", "campaign_id", "converted", *[F.col(f"{f}_woe") for f in FEATURES])
