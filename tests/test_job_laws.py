"""Laws the shop-table jobs must satisfy, checked on the small and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import (campaign_matching, churn_evaluation, cleaning, cohort_similarity, profiling, tabular,
                             )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_minmax_law(spark, folder):
    out = cleaning.minmax_scale(spark, folder)
    for x in ("age", "consumption_90d", "activity_30d"):
        r = out.where(~F.isnan(x)).agg(F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
        assert r["lo"] == 0.0 and r["hi"] == 1.0


def test_sample_and_split_sizes(spark, folder):
    n = spark.read.parquet(f"{folder}/members.parquet").count()
    s = tabular.uniform_sample_exact(spark, folder)
    assert s.count() == min(1000, n) and s.select("member_id").distinct().count() == min(1000, n)
    parts = {r["part"]: r["count"] for r in tabular.random_split_exact(spark, folder).groupBy("part").count().collect()}
    total = spark.read.parquet(f"{folder}/coupon_exposures.parquet").count()
    assert parts.get(0, 0) == int(0.7 * total) and sum(parts.values()) == total


def test_rank_sum_law(spark, folder):
    out = profiling.average_rank(spark, folder)
    m = out.where(F.col("rank").isNotNull()).count()
    assert abs(out.agg(F.sum("rank")).collect()[0][0] - m * (m + 1) / 2) < 1e-6


def test_pr_curve_average_precision(spark, folder):
    pts = churn_evaluation.pr_curve(spark, folder).orderBy("point").collect()
    ap, prev = 0.0, 0.0
    for r in pts:
        ap += (r["recall"] - prev) * r["precision"]
        prev = r["recall"]
    ev = churn_evaluation.churn_model_evaluation(spark, folder).collect()[0]
    assert abs(ap - ev["average_precision"]) < 1e-9 and abs(prev - 1.0) < 1e-12


def test_matching_laws(spark, folder):
    for fn in (campaign_matching.match_nearest, campaign_matching.match_stratified):
        pairs = fn(spark, folder).collect()
        assert len({p["id_treated"] for p in pairs}) == len(pairs)
        assert len({p["id_control"] for p in pairs}) == len(pairs)
        assert all(p["distance"] <= 0.2 for p in pairs)
    radius = campaign_matching.match_radius(spark, folder).collect()
    assert len({p["id_control"] for p in radius}) == len(radius)
    kernel = campaign_matching.match_kernel(spark, folder).collect()
    assert all(0 < p["weight"] <= 1 for p in kernel)


def test_similarity_laws(spark, folder):
    rows = cohort_similarity.cohort_similarity_report(spark, folder).collect()
    assert all(r["kl"] >= 0 and 0 < r["similarity"] <= 1 for r in rows)
    sims = campaign_matching.cohort_distribution_similarity(spark, folder).collect()[0]
    assert all(0 <= sims[k] <= 1 + 1e-12 for k in sims.asDict())


def test_all_campaign_matching_equals_single_campaign(spark, folder):
    allc = campaign_matching.match_nearest_all_campaigns(spark, folder)
    one = sorted(tuple(r) for r in campaign_matching.match_nearest(spark, folder).collect())
    part = sorted(tuple(r)[1:] for r in allc.where(F.col("campaign_id") == campaign_matching.CAMPAIGN_ID).collect())
    assert part == one
    assert allc.groupBy("campaign_id", "id_treated").count().where("count > 1").count() == 0
