import math

import numpy as np
import pytest

from cohortkit.operators import similarity


def test_symmetric_kl_fixture():
    kl = similarity.symmetric_kl(np.array([0.4, 0.4, 0.2]), np.array([0.2, 0.4, 0.4]))
    assert abs(kl - 0.138629) < 1e-6 and abs(math.exp(-kl) - 0.870551) < 1e-6


def test_kl_averages():
    assert abs(similarity.average_kl([0.1, 0.3], [1, 1], "arithmetic") - 0.2) < 1e-12
    assert abs(similarity.average_kl([0.1, 0.3], [3, 1], "weighted_average") - 0.15) < 1e-12
    h = similarity.average_kl([0.0, 1.0], [1, 1], "harmonic")
    assert abs(h - (2 / (1 + 0.5) - 1)) < 1e-12


def _cohorts(spark, shift=0.0, n=2000):
    rng = np.random.default_rng(9)
    rows = [(1, float(x), c) for x, c in zip(rng.normal(50, 10, n), rng.choice(list("abcde"), n))]
    rows += [(0, float(x) + shift, c) for x, c in zip(rng.normal(50, 10, n), rng.choice(list("abcde"), n))]
    return spark.createDataFrame(rows, "g int, x double, c string")


def test_identical_cohorts_score_high_and_shifted_low(spark):
    same = {r["feature"]: r for r in similarity.binned_kl_report(_cohorts(spark), "g", ["x", "c"],
                                                                 categorical=["c"]).collect()}
    assert same["__all__"]["similarity"] > 0.95
    far = {r["feature"]: r for r in similarity.binned_kl_report(_cohorts(spark, 40.0), "g", ["x"],
                                                                method="equal_width").collect()}
    assert far["x"]["similarity"] < 0.3


def test_new_categories_use_other_bin(spark):
    rows = [(1, "a")] * 5 + [(1, "b")] * 5 + [(0, "a")] * 8 + [(0, "z")] * 2
    df = spark.createDataFrame(rows, "g int, c string")
    out = {r["feature"]: r for r in similarity.binned_kl_report(df, "g", ["c"], categorical=["c"]).collect()}
    assert out["c"]["n_bins"] == 2 and out["c"]["kl"] > 0


def test_kmeans_bins_keep_every_feature(spark):
    df = _cohorts(spark)
    feature = [x for x in df.columns if x != "g"][0]
    with_constant = df.selectExpr("*", "1.0D AS constant", "CAST(NULL AS DOUBLE) AS missing")
    rows = {r["feature"]: r for r in similarity.binned_kl_report(
        with_constant, "g", [feature, "constant", "missing"], method="kmeans").collect()}
    assert (rows[feature]["n_bins"], rows["constant"]["n_bins"], rows["missing"]["n_bins"]) == (10, 1, 0)
    assert rows["constant"]["kl"] == rows["missing"]["kl"] == 0
    with pytest.raises(ValueError):
        similarity.binned_kl_report(df, "g", [feature], method="unknown")
