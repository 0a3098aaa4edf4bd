import math

import numpy as np
import pytest

from cohortkit.operators import binning, woe
from cohortkit.operators.binning import chi2_statistic


def test_equal_freq_one_to_ten(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "v double")
    spec = binning.fit_equal_freq(df, "v", 5, 0.01)
    assert np.allclose(spec.edges, [1, 2.8, 4.6, 6.4, 8.2, 10])


def test_equal_width_with_infinities(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("inf"),), (float("-inf"),), (None,)], "v double")
    spec = binning.fit_equal_width(df, "v", 4)
    assert spec.edges[0] == 0.0 and spec.edges[-1] == 4.0


def test_bin_assignment_edges_and_labels(spark):
    spec = binning.BinSpec("v", "custom", [float("-inf"), 20, 40, float("inf")])
    rows = [(5.0,), (20.0,), (39.9,), (40.0,), (1e9,), (None,), (float("nan"),)]
    out = binning.assign_bins(spark.createDataFrame(rows, "v double"), spec).collect()
    assert [r["bin_id"] for r in out] == [0, 1, 1, 2, 2, None, None]
    assert out[0]["bin_label"] == "(-inf, 20.00)" and out[1]["bin_label"] == "[20.00, 40.00)"
    assert out[3]["bin_label"] == "[40.00, inf)"


def test_chi2_statistic_yates():
    t = np.array([[10, 20], [30, 40]])
    # hand value with Yates correction: 0.44642857...
    assert abs(chi2_statistic(t) - 0.4464285714) < 1e-8


def _mdlp_reference(x, y):
    """Direct recursive MDLP over a sorted sample, for checking."""
    def ent(ys):
        n = len(ys)
        if n == 0:
            return 0.0
        p = np.bincount(ys, minlength=2) / n
        p = p[p > 0]
        return float(-(p * np.log2(p)).sum())

    cuts = []

    def split(xs, ys):
        n = len(xs)
        vals = np.unique(xs)
        best = None
        for c in vals[:-1]:
            left, right = ys[xs <= c], ys[xs > c]
            g = ent(ys) - len(left) / n * ent(left) - len(right) / n * ent(right)
            if best is None or g > best[0] + 1e-15:
                best = (g, c, left, right)
        if best is None:
            return
        g, c, left, right = best
        k = len(set(ys))
        k1, k2 = len(set(left)), len(set(right))
        delta = math.log2(3 ** k - 2) - (k * ent(ys) - k1 * ent(left) - k2 * ent(right))
        if g > (math.log2(n - 1) + delta) / n:
            cuts.append(float(c))
            split(xs[xs <= c], left)
            split(xs[xs > c], right)

    split(np.asarray(x), np.asarray(y))
    return sorted(cuts)


def test_mdlp_matches_direct_recursion(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.uniform(0, 10, 400), 1)
    y = ((x > 3) & (x < 7)).astype(int) ^ (rng.uniform(size=400) < 0.1).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, y int").repartition(4)
    spec = binning.fit_mdlp(df, "x", "y")
    assert spec.edges[1:-1] == _mdlp_reference(x, y)


def test_kmeans_edges_are_midpoints_of_cell_means(spark):
    rng = np.random.default_rng(2)
    vals = np.concatenate([rng.normal(0, 1, 200), rng.normal(10, 1, 200), rng.normal(30, 2, 200)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    spec = binning.fit_kmeans(df, "v", 3, 42)
    e = spec.edges
    means = [vals[(vals >= e[i]) & (vals < e[i + 1])].mean() for i in range(len(e) - 1)]
    for i in range(1, len(e) - 1):
        assert abs(e[i] - (means[i - 1] + means[i]) / 2) <= 1e-6 * max(1.0, abs(e[i]))


def test_unknown_method_and_missing_target(spark):
    df = spark.createDataFrame([(1.0, 0)], "v double, y int")
    with pytest.raises(ValueError):
        binning.fit(df, "v", "bogus")
    with pytest.raises(ValueError):
        binning.fit(df, "v", "chi2")


def test_woe_tiny(spark):
    rows = [(0.0, 1)] * 10 + [(0.0, 0)] * 40 + [(1.0, 1)] * 30 + [(1.0, 0)] * 20
    df = spark.createDataFrame(rows, "x double, y int")
    spec = {"x": binning.BinSpec("x", "custom", [0.0, 0.5, 1.0])}
    t = {r["bin_id"]: r for r in woe.woe_table(df, spec, "y").collect()}
    assert abs(t[0]["woe"] - (-0.948585)) < 1e-5 and abs(t[1]["woe"] - 0.798643) < 1e-5
    assert abs(t[0]["iv"] - 0.389074) < 1e-5 and abs(t[1]["iv"] - 0.330833) < 1e-5
    assert abs(t[0]["total_iv"] - 0.719907) < 1e-5


def test_iv_tiers():
    assert woe.iv_tier(0.05) == "(0,0.1]" and woe.iv_tier(0.1) == "(0,0.1]"
    assert woe.iv_tier(0.75) == "(0.5,1]" and woe.iv_tier(1.5) is None and woe.iv_tier(0.0) is None


def test_method_histograms_count_the_same_rows(spark):
    inf = float("inf")
    rows = [(float(i % 37), int(i % 37 > 20), 3.0) for i in range(400)] + [(inf, 1, 3.0), (-inf, 0, 3.0), (None, 1, 3.0), (5.0, None, 3.0)]
    df = spark.createDataFrame(rows, "x double, y int, same double")
    methods = ["equal_width", "equal_freq", "chi2", "mdlp", "kmeans"]
    got = binning.method_histograms(df, ["x", "same"], methods, "y").collect()
    for method in methods:
        bins = sorted((r["bin_id"], r["lower"], r["upper"], r["count"]) for r in got if r["feature"] == "x" and r["method"] == method)
        assert sum(b[3] for b in bins) == 402
        outside = 1 if method in ("mdlp", "kmeans") else 0
        assert (bins[0][1], bins[-1][2]) == (-1.0 - outside, 37.0 + outside)
    same = {r["method"]: (r["bin_id"], r["lower"], r["upper"], r["count"]) for r in got if r["feature"] == "same"}
    assert same["equal_width"] == (0, 3.0, 3.0, 403) and same["mdlp"] == (0, 2.0, 4.0, 403)
    with pytest.raises(ValueError):
        binning.method_histograms(df, ["x"], ["unknown"], "y")
