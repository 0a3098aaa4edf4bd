"""Propensity scores, matching and balance checks for one campaign's
treatment and control arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import bin_id_expr, c, valid_number
from cohortkit.operators import matching, psm
from cohortkit.operators.binning import chi2_statistic
from cohortkit.operators.primitives import quantiles
from cohortkit.sources.tables import read_table
from cohortkit.storage import cut_lineage, work_dir, written

CAMPAIGN_ID = 880112
FEATURES = ["age", "consumption_90d", "activity_30d"]
CALIPER = 0.2


def campaign_rows(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN_ID) -> DataFrame:
    """Distinct rows of one campaign with cohort (lower-cased arm) and psm_label."""
    df = read_table(spark, folder, "campaign_assignments").where(F.col("campaign_id") == campaign_id).distinct()
    df = df.withColumn("cohort", F.lower("arm")).where(F.col("cohort").isin("treatment", "control"))
    return df.withColumn("psm_label", (F.col("cohort") == "treatment").cast("int"))


def complete(df: DataFrame, columns) -> DataFrame:
    ok = F.lit(True)
    for x in columns:
        ok = ok & valid_number(c(x))
    return df.where(ok)


def stand_in_score() -> F.Column:
    """A fixed score used to exercise matching exactly: σ(0.04·(age − 32) +
    0.01·(consumption_90d − 50) + 0.1·(activity_30d − 4))."""
    z = 0.04 * (c("age") - 32) + 0.01 * (c("consumption_90d") - 50) + 0.1 * (c("activity_30d") - 4)
    return 1.0 / (1.0 + F.exp(-z))


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return complete(campaign_rows(spark, folder), FEATURES).withColumn("psm_score", stand_in_score())


def _pool(rows: DataFrame, score: str = "psm_score", group_cols=()) -> DataFrame:
    return matching.pooled(rows.where(F.col("psm_label") == 1), rows.where(F.col("psm_label") == 0),
                           "member_id", score, group_cols)


def psm_null_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Missing feature counts per cohort; written, then the job fails if any."""
    counts = written(psm.null_counts(campaign_rows(spark, folder), FEATURES, "cohort"), "psm-null-counts")
    psm.check_no_missing(counts)
    return counts


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Propensity score of every campaign row (fails on missing features)."""
    rows = campaign_rows(spark, folder)
    psm.check_no_missing(psm.null_counts(rows, FEATURES, "cohort"))
    std, model = psm.fit_propensity(rows, FEATURES, "psm_label")
    model.write().save(work_dir(spark, "propensity-model"))
    return psm.propensity(std, model, FEATURES).select("member_id", "arm", "psm_label", "propensity_score")


def propensity_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by |standardised coefficient| of the propensity model."""
    rows = complete(campaign_rows(spark, folder), FEATURES)
    _, model = psm.fit_propensity(rows, FEATURES, "psm_label")
    return psm.coefficient_importance(spark, model, FEATURES)


def propensity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in scores of both cohorts on 20 shared bins."""
    return psm.distribution(scored_rows(spark, folder), "psm_score", "cohort", 20)


_STAND_IN_ROWS = """
WITH r AS (SELECT DISTINCT * FROM campaign_assignments WHERE campaign_id = 880112),
s AS (
  SELECT member_id, lower(arm) AS cohort,
         1 / (1 + exp(-(0.04 * (age - 32) + 0.01 * (consumption_90d - 50) + 0.1 * (activity_30d - 4)))) AS psm_score
  FROM r
  WHERE lower(arm) IN ('treatment', 'control')
    AND age IS NOT NULL AND NOT isnan(age) AND consumption_90d IS NOT NULL AND NOT isnan(consumption_90d)
    AND activity_30d IS NOT NULL AND NOT isnan(activity_30d))"""

PROPENSITY_DISTRIBUTION_SQL = _STAND_IN_ROWS + """,
m AS (SELECT min(psm_score) AS lo, max(psm_score) AS hi FROM s),
b AS (SELECT k.cohort, i AS bin, lo + i * ((hi - lo) / 20) AS lower,
             CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS upper
      FROM m, range(20) t(i), (VALUES ('treatment'), ('control')) k(cohort)),
c AS (SELECT b.cohort, b.bin, b.lower, b.upper, count(s.psm_score) AS count FROM b LEFT JOIN s
        ON s.cohort = b.cohort AND s.psm_score >= b.lower AND (s.psm_score < b.upper OR (b.bin = 19 AND s.psm_score <= b.upper))
      GROUP BY 1, 2, 3, 4)
SELECT cohort, CAST(bin AS INTEGER) AS bin, lower, upper, count,
       count / sum(count) OVER (PARTITION BY cohort) AS share,
       count / sum(count) OVER (PARTITION BY cohort) / (upper - lower) AS density
FROM c
"""


def cohort_distribution_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine, Manhattan, mean-absolute, Jensen–Shannon and Wasserstein similarity."""
    rows = scored_rows(spark, folder)
    sims = psm.histogram_similarity(psm.distribution(rows, "psm_score", "cohort", 20))
    w = psm.wasserstein(rows, "psm_score", "cohort")
    return sims.crossJoin(w).select("cosine", "manhattan_sim", "mean_abs_sim", "js_sim",
                                    F.exp(-F.col("w")).alias("wasserstein_sim"))


def nearest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_nearest(_pool(scored_rows(spark, folder)), CALIPER)


def match_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy nearest pairs within caliper 0.2, written and read back."""
    return written(nearest_pairs(spark, folder), "nearest-pairs")


def match_nearest_all_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy nearest pairs (stand-in score, caliper 0.2) for every campaign at
    once: the campaign is part of the matching group key, so campaigns (and
    score blocks inside them) are matched in parallel tasks."""
    df = read_table(spark, folder, "campaign_assignments").distinct()
    df = df.withColumn("cohort", F.lower("arm")).where(F.col("cohort").isin("treatment", "control"))
    df = complete(df.withColumn("psm_label", (F.col("cohort") == "treatment").cast("int")), FEATURES)
    rows = df.withColumn("psm_score", stand_in_score())
    pairs = matching.match_nearest(_pool(rows, group_cols=["campaign_id"]), CALIPER, ["campaign_id"])
    return pairs.select("campaign_id", "id_treated", "id_control", "score_treated", "score_control", "distance")


def match_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Radius matching pairs within caliper 0.2."""
    return matching.match_radius(_pool(scored_rows(spark, folder)), CALIPER)


def match_kernel(spark: SparkSession, folder: str) -> DataFrame:
    """Epanechnikov kernel matching, h = 0.2, k = 2."""
    return matching.match_kernel(_pool(scored_rows(spark, folder)), CALIPER, 2)


def match_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest matching inside 5 percentile strata of the pooled scores."""
    rows = scored_rows(spark, folder)
    edges = quantiles(rows, "psm_score", [i / 5 for i in range(6)])[0]
    rows = rows.withColumn("stratum", bin_id_expr(F.col("psm_score"), edges))
    pairs = matching.match_nearest(_pool(rows, group_cols=["stratum"]), CALIPER, ["stratum"])
    return pairs.select("stratum", "id_treated", "id_control", "score_treated", "score_control", "distance")


def _phases(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Rows tagged before (all) and after (rows in nearest pairs)."""
    pairs = cut_lineage(nearest_pairs(spark, folder))
    ids = (pairs.select(F.col("id_treated").alias("member_id"), F.lit(1).alias("psm_label"))
                .unionByName(pairs.select(F.col("id_control").alias("member_id"), F.lit(0).alias("psm_label"))))
    after = rows.join(ids, ["member_id", "psm_label"], "left_semi")
    return rows.withColumn("phase", F.lit("before")).unionByName(after.withColumn("phase", F.lit("after")))


def _long(rows: DataFrame, features) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), c(f).cast("double").alias("x")) for f in features])
    return rows.select("phase", F.col("psm_label").alias("label"), F.inline(pairs))


def balance_smd(spark: SparkSession, folder: str) -> DataFrame:
    """SMD before and after nearest matching, grades and improvement."""
    rows = scored_rows(spark, folder)
    smd = psm.smd_table(_long(_phases(spark, folder, rows), FEATURES))
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    b = smd.where(F.col("phase") == "before").select("feature", F.col("smd").alias("smd_before"))
    a = smd.where(F.col("phase") == "after").select("feature", F.col("smd").alias("smd_after"))
    out = names.join(b, "feature", "left").join(a, "feature", "left")
    return out.select("feature", "smd_before", "smd_after", psm.grade(F.col("smd_before")).alias("grade_before"),
                      psm.grade(F.col("smd_after")).alias("grade_after"),
                      F.when(F.col("smd_before") != 0,
                             (F.col("smd_before") - F.col("smd_after")) / F.col("smd_before") * 100)
                       .alias("improvement_pct"))


def balance_rank_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-sum z and p before and after matching for features with > 10 values."""
    rows = scored_rows(spark, folder)
    out = psm.rank_sum(_long(_phases(spark, folder, rows), FEATURES))
    return spark.createDataFrame(out, "feature string, phase string, z double, p_value double")


CATEGORICAL = ["member_level", "spending_level"]


def balance_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square of cohort × category before and after matching."""
    rows = scored_rows(spark, folder)
    members = read_table(spark, folder, "members", ["member_id"] + CATEGORICAL)
    tagged = _phases(spark, folder, rows).join(members, "member_id", "left")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), c(f).alias("v")) for f in CATEGORICAL])
    long = tagged.select("phase", F.col("psm_label").alias("label"), F.inline(pairs)).where(F.col("v").isNotNull())
    counts = long.groupBy("phase", "feature", "label", "v").count()
    nd = long.groupBy("phase", "feature").agg(F.count_distinct("v").alias("nd")).where(F.col("nd") <= 10)
    cells = counts.join(nd, ["phase", "feature"], "left_semi").collect()
    tables: dict = {}
    for r in cells:
        tables.setdefault((r["feature"], r["phase"]), {})[(r["label"], r["v"])] = r["count"]
    import numpy as np

    out = []
    for (feature, phase), cell in sorted(tables.items()):
        labels = sorted({k[0] for k in cell})
        values = sorted({k[1] for k in cell})
        t = np.array([[cell.get((lab, v), 0) for v in values] for lab in labels], dtype=float)
        dof = (len(labels) - 1) * (len(values) - 1)
        stat = chi2_statistic(t)
        out.append((feature, phase, stat, dof, psm.chi2_upper_tail(stat, dof) if dof > 0 else None))
    return spark.createDataFrame(out, "feature string, phase string, chi2 double, dof int, p_value double")


def balance_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histograms per feature, phase and cohort on the before-matching edges."""
    from cohortkit.operators.profile import equal_width_edges

    rows = scored_rows(spark, folder)
    tagged = cut_lineage(_phases(spark, folder, rows))
    long = _long(tagged.withColumn("cohort", F.col("cohort")), FEATURES).withColumn(
        "cohort", F.when(F.col("label") == 1, "treatment").otherwise("control"))
    bounds = (long.where(F.col("phase") == "before").groupBy("feature")
                  .agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect())
    grid, exprs = [], None
    for r in bounds:
        edges = equal_width_edges(r["lo"], r["hi"], 30)
        for ph in ("before", "after"):
            for co in ("treatment", "control"):
                grid += [(r["feature"], ph, co, i, float(a), float(b))
                         for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
        e = bin_id_expr(F.col("x"), edges)
        exprs = F.when(F.col("feature") == r["feature"], e) if exprs is None else exprs.when(F.col("feature") == r["feature"], e)
    counts = (long.withColumn("bin", exprs).where(F.col("bin").isNotNull())
                  .groupBy("feature", "phase", "cohort", "bin").agg(F.count(F.lit(1)).alias("count")))
    g = spark.createDataFrame(grid, "feature string, phase string, cohort string, bin int, lower double, upper double")
    return (g.join(counts, ["feature", "phase", "cohort", "bin"], "left")
             .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and match rates of nearest matching."""
    rows = scored_rows(spark, folder)
    pairs = nearest_pairs(spark, folder)
    n = rows.agg(F.sum("psm_label").alias("n_treated"), F.sum(1 - F.col("psm_label")).alias("n_control"))
    p = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("id_treated").alias("mt"),
                  F.count_distinct("id_control").alias("mc"))
    return p.crossJoin(n).select(
        F.col("n_pairs").cast("bigint"), F.col("n_treated").cast("bigint"), F.col("n_control").cast("bigint"),
        F.when(F.col("n_treated") > 0, F.col("mt") / F.col("n_treated")).alias("match_rate_treated"),
        F.when(F.col("n_control") > 0, F.col("mc") / F.col("n_control")).alias("match_rate_control"))


def campaign_psm_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion uplift of matched treated over matched control rows."""
    rows = complete(campaign_rows(spark, folder), FEATURES).where(F.col("converted").isNotNull())
    std, model = psm.fit_propensity(rows, FEATURES, "psm_label")
    scored = psm.propensity(std, model, FEATURES).select("member_id", "psm_label", "propensity_score")
    scored = cut_lineage(scored)
    pairs = matching.match_nearest(_pool(scored, "propensity_score"), CALIPER)
    pairs = written(pairs, "uplift-pairs")
    conv = rows.select("member_id", "psm_label", "converted")
    t = pairs.select(F.col("id_treated").alias("member_id"), F.lit(1).alias("psm_label"))
    k = pairs.select(F.col("id_control").alias("member_id"), F.lit(0).alias("psm_label"))
    matched = t.unionByName(k).join(conv, ["member_id", "psm_label"])
    rates = matched.agg(F.avg(F.when(F.col("psm_label") == 1, F.col("converted"))).alias("treated_rate"),
                        F.avg(F.when(F.col("psm_label") == 0, F.col("converted"))).alias("control_rate"))
    sizes = rows.agg(F.sum("psm_label").cast("bigint").alias("n_treated"),
                     F.sum(1 - F.col("psm_label")).cast("bigint").alias("n_control"))
    n_pairs = pairs.agg(F.count(F.lit(1)).alias("n_pairs"))
    out = sizes.crossJoin(n_pairs).crossJoin(rates)
    return out.select("n_treated", "n_control", F.col("n_pairs").cast("bigint"), "treated_rate", "control_rate",
                      F.when((F.col("control_rate") != 0) & (F.col("n_pairs") > 0),
                             (F.col("treated_rate") - F.col("control_rate")) / F.col("control_rate")).alias("lift"))


MATCH_RADIUS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM campaign_assignments WHERE campaign_id = 880112),
s AS (
  SELECT member_id, lower(arm) AS cohort,
         1 / (1 + exp(-(0.04 * (age - 32) + 0.01 * (consumption_90d - 50) + 0.1 * (activity_30d - 4)))) AS psm_score
  FROM r
  WHERE lower(arm) IN ('treatment', 'control')
    AND age IS NOT NULL AND NOT isnan(age) AND consumption_90d IS NOT NULL AND NOT isnan(consumption_90d)
    AND activity_30d IS NOT NULL AND NOT isnan(activity_30d)),
p AS (
  SELECT t.member_id AS id_treated, k.member_id AS id_control, t.psm_score AS score_treated,
         k.psm_score AS score_control, abs(t.psm_score - k.psm_score) AS distance,
         row_number() OVER (PARTITION BY k.member_id ORDER BY t.member_id) AS rn
  FROM s t JOIN s k ON t.cohort = 'treatment' AND k.cohort = 'control' AND abs(t.psm_score - k.psm_score) <= 0.2)
SELECT id_treated, id_control, score_treated, score_control, distance FROM p WHERE rn = 1
"""
