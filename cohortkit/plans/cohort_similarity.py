"""Similarity of a campaign's treatment and control cohorts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import similarity
from cohortkit.plans.campaign_matching import FEATURES, campaign_rows
from cohortkit.sources.tables import read_table


def centroid_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Centroid similarity of treatment vs control with member level and category."""
    rows = campaign_rows(spark, folder)
    members = read_table(spark, folder, "members", ["member_id", "member_level", "category"])
    joined = rows.join(members, "member_id", "left")
    return similarity.centroid_similarity(joined, "psm_label", FEATURES, ["member_level", "category"], 1, 0)


def cohort_similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Binned symmetric KL per feature and overall."""
    rows = campaign_rows(spark, folder)
    return similarity.binned_kl_report(rows, "psm_label", FEATURES, 1, 0, 10)


def cohort_similarity_with_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Binned symmetric KL per numeric feature, member level and category, and overall."""
    members = read_table(spark, folder, "members", ["member_id", "member_level", "category"]).distinct()
    rows = campaign_rows(spark, folder).join(members, "member_id", "left")
    text = ["member_level", "category"]
    return similarity.binned_kl_report(rows, "psm_label", FEATURES + text, 1, 0, 10, categorical=text)


def cohort_similarity_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Edges and both cohorts' shares of k-means bins, to see where treatment and control differ."""
    out = []
    for b in similarity.numeric_cohort_bins(campaign_rows(spark, folder), "psm_label", FEATURES, 1, 0, 10, method="kmeans"):
        if b.n_bins < 2 and len(b.edges) < 2:
            out.append((b.feature, 0, None, None, None, None, 0.0, 1.0))
            continue
        for i in range(b.n_bins):
            second = None if b.second is None else float(b.second[i])
            out.append((b.feature, i, b.edges[i], b.edges[i + 1], float(b.first[i]), second, b.kl, math.exp(-b.kl)))
    return spark.createDataFrame(out, "feature string, bin int, lower double, upper double, share1 double, "
                                      "share2 double, kl double, similarity double")
