"""Similarity of two customer cohorts.

Centroid similarity and binned symmetric KL divergence. Rows are reduced by
Spark to per-cohort centroids or per-(feature, cohort, bin) counts; only
those few numbers are combined on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import bin_id_expr, c, valid_number
from cohortkit.operators.encode import label_encode
from cohortkit.operators.primitives import quantiles
from cohortkit.storage import cut_lineage


def centroid_similarity(df: DataFrame, group_col: str, numeric: Sequence[str], categorical: Sequence[str],
                        first=1, second=0) -> DataFrame:
    """One row: n_group1, n_group2, euclidean, cosine, similarity.

    Numeric features are standardised by group 1's mean and population std
    (std 0 leaves x − mean); categorical features are coded 0..k−1 over the
    sorted distinct values of both groups, null −1. Centroids are per-group
    means (missing numbers left out); similarity = (1/(1+euclid) + cosine)/2."""
    spark = df.sparkSession
    g1 = df.where(c(group_col) == first)
    stats = g1.agg(*[F.avg(F.when(valid_number(c(f)), c(f))).alias(f"m{i}") for i, f in enumerate(numeric)],
                   *[F.stddev_pop(F.when(valid_number(c(f)), c(f))).alias(f"s{i}")
                     for i, f in enumerate(numeric)]).collect()[0]
    enc, _ = label_encode(df, list(categorical))
    cols = []
    for i, f in enumerate(numeric):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        x = F.when(valid_number(c(f)), c(f).cast("double") - F.lit(m if m is not None else 0.0))
        cols.append(F.avg(x / F.lit(s) if s else x).alias(f))
    cols += [F.avg(F.col(f"{f}_encoded").cast("double")).alias(f) for f in categorical]
    rows = enc.groupBy(c(group_col).alias("_g")).agg(F.count(F.lit(1)).alias("_n"), *cols).collect()
    by = {r["_g"]: r for r in rows}
    names = list(numeric) + list(categorical)
    if first not in by or second not in by:
        return spark.createDataFrame([(by.get(first, {"_n": 0})["_n"] if first in by else 0,
                                       by[second]["_n"] if second in by else 0, None, None, None)],
                                     "n_group1 bigint, n_group2 bigint, euclidean double, cosine double, similarity double")
    a = np.array([by[first][f] if by[first][f] is not None else 0.0 for f in names], dtype=float)
    b = np.array([by[second][f] if by[second][f] is not None else 0.0 for f in names], dtype=float)
    euclid = float(np.linalg.norm(a - b))
    na, nb = float(np.linalg.norm(a)), float(np.linalg.norm(b))
    cosine = float(a @ b / (na * nb)) if na > 0 and nb > 0 else None
    sim = (1 / (1 + euclid) + cosine) / 2 if cosine is not None else None
    return spark.createDataFrame([(by[first]["_n"], by[second]["_n"], euclid, cosine, sim)],
                                 "n_group1 bigint, n_group2 bigint, euclidean double, cosine double, similarity double")


def _kl(p: np.ndarray, q: np.ndarray) -> float:
    v = p * np.log(p / q)
    v = v[np.isfinite(v)]
    return float(v.sum())


def symmetric_kl(p: np.ndarray, q: np.ndarray) -> float:
    """(KL(p‖q) + KL(q‖p)) / 2 with natural logs; non-finite terms count 0."""
    return (_kl(np.asarray(p, float), np.asarray(q, float)) + _kl(np.asarray(q, float), np.asarray(p, float))) / 2


def average_kl(kls: Sequence[float], weights: Sequence[float], how: str = "weighted_average") -> float:
    """Combine per-feature KLs: weighted by group-1 entropy (weights clipped
    at 1e-10 and normalised), arithmetic mean, or harmonic mean of (1 + KL) − 1."""
    kls = np.asarray(kls, float)
    if how == "weighted_average":
        w = np.maximum(np.asarray(weights, float), 1e-10)
        return float(np.dot(w / w.sum(), kls))
    if how == "arithmetic":
        return float(kls.mean())
    if how == "harmonic":
        return float(len(kls) / np.sum(1.0 / (1.0 + kls)) - 1.0)
    raise ValueError(f"unknown KL averaging {how!r}")


def _shares(counts: np.ndarray, widths: np.ndarray | None, smooth: float) -> np.ndarray:
    dens = counts / widths if widths is not None else counts.astype(float)
    total = dens.sum()
    p = dens / total if total > 0 else np.zeros(len(counts))
    p = p + smooth
    return p / p.sum()


@dataclass
class FeatureBins:
    """Bins of one feature with both cohorts' smoothed shares; no edges for text, no shares for a cohort without values."""

    feature: str
    n_bins: int
    edges: list[float] | None
    first: np.ndarray | None
    second: np.ndarray | None

    @property
    def kl(self) -> float:
        """Symmetric KL divergence; 0 if a cohort has no values in the bins."""
        return 0.0 if self.first is None or self.second is None else symmetric_kl(self.first, self.second)

    @property
    def entropy(self) -> float | None:
        return None if self.first is None else float(-(self.first * np.log(self.first)).sum())


def _cohort_edges(first: DataFrame, method: str, features: Sequence[str], n_bins: int) -> dict[str, list[float]]:
    """Edges of each feature that has values among the rows (feature, x) of the first cohort."""
    from cohortkit.operators.binning import fit_kmeans

    rows = first.where(F.col("feature").isin(list(features)))
    if method in ("equal_freq", "quantile"):
        found = quantiles(rows, "x", [j / n_bins for j in range(n_bins + 1)], group_col="feature")
        return {f: [float(v) for v in np.unique(np.asarray(q, dtype=float))] for f, q in found.items()}
    bounds = {r["feature"]: (r["lo"], r["hi"])
              for r in rows.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    if method == "equal_width":
        return {f: [float(v) for v in np.linspace(lo, hi, n_bins + 1)] for f, (lo, hi) in bounds.items()}
    if method == "kmeans":
        return {f: [lo, *fit_kmeans(rows.where(F.col("feature") == f), "x", n_bins).edges[1:-1], hi] if lo < hi else [lo]
                for f, (lo, hi) in bounds.items()}
    raise ValueError(f"unknown binning method {method!r}")


def numeric_cohort_bins(rows: DataFrame, group_col: str, features: Sequence[str], first=1, second=0,
                        n_bins: int = 10, smooth: float = 1e-10, method: str = "equal_freq") -> list[FeatureBins]:
    """Width-weighted shares of both cohorts in bins fitted on the first one.

    Bins are left-closed, the last one closed; values of the second cohort outside of them don't count."""
    from cohortkit.operators.binning import choose_method, skewness

    if not features:
        return []
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), c(f).cast("double").alias("x")) for f in features])
    long = cut_lineage(rows.where(c(group_col).isin(first, second))
                       .select((c(group_col) == first).cast("int").alias("g1"), F.inline(pairs)).where(valid_number(F.col("x"))))
    methods = dict.fromkeys(features, method)
    if method == "auto":
        methods = {f: choose_method(x) for f, x in skewness(rows.where(c(group_col) == first), features).items()}
    edges: dict[str, list[float]] = {}
    for name in sorted(set(methods.values())):
        edges |= _cohort_edges(long.where("g1 = 1"), name, [f for f in features if methods[f] == name], n_bins)
    counts: dict[tuple[str, int], np.ndarray] = {}
    if edges:
        place = F.coalesce(*[F.when((F.col("feature") == f) & F.col("x").between(e[0], e[-1]), bin_id_expr(F.col("x"), e))
                             for f, e in edges.items()])
        for r in long.withColumn("bin", place).where("bin IS NOT NULL").groupBy("feature", "g1", "bin").count().collect():
            k = max(len(edges[r["feature"]]) - 1, 1)
            counts.setdefault((r["feature"], r["g1"]), np.zeros(k))[r["bin"]] = r["count"]
    out = []
    for f in features:
        e = edges.get(f, [])
        widths = np.diff(e) if len(e) > 1 else np.ones(1)
        widths = np.where(widths > 0, widths, 1.0)
        shares = [_shares(counts[f, g], widths, smooth) if (f, g) in counts else None for g in (1, 0)]
        out.append(FeatureBins(f, max(len(e) - 1, 1) if e else 0, e, *shares))
    return out


def text_cohort_bins(rows: DataFrame, group_col: str, feature: str, first=1, second=0, n_bins: int = 10,
                     smooth: float = 1e-10) -> FeatureBins:
    """Shares of both cohorts in the values of a text feature; nulls are left out.

    With more than ``n_bins`` values in the first cohort, or new ones in the second, the first one's most frequent
    values have a bin each (ties: in code-point order) and all others share one."""
    is_first = c(group_col) == first
    counts = cut_lineage(rows.where(c(group_col).isin(first, second) & c(feature).isNotNull())
                         .groupBy(c(feature).cast("string").alias("v"))
                         .agg(F.count_if(is_first).alias("a"), F.count_if(~is_first).alias("b")))
    total = counts.agg(F.count_if(F.col("a") > 0).alias("k"), F.count_if(F.col("a") == 0).alias("new"),
                       F.sum("a").alias("a"), F.sum("b").alias("b")).collect()[0]
    k = total["k"]
    rest = k > n_bins or total["new"] > 0
    top = counts.where("a > 0").orderBy(F.desc("a"), "v").limit(min(n_bins - 1, k - 1) if rest and k else k).collect()
    shares = []
    for side in ("a", "b"):
        n = [r[side] for r in top]
        n += [total[side] - sum(n)] if rest and k else []
        shares.append(_shares(np.array(n, float), None, smooth) if sum(n) else None)
    return FeatureBins(feature, len(top) + (1 if rest and k else 0), None, *shares)


def binned_kl_report(df: DataFrame, group_col: str, features: Sequence[str], first=1, second=0,
                     n_bins: int = 10, smooth: float = 1e-10, method: str = "equal_freq",
                     categorical: Sequence[str] = (), kl_average: str = "weighted_average",
                     handle_outliers: bool = False) -> DataFrame:
    """Per feature: n_bins, symmetric KL of the two groups' bin shares,
    similarity = exp(−kl); plus an '__all__' row combining the kls.

    Numeric features use bins fitted on group 1 (equal_freq, equal_width, kmeans, or chosen by skewness
    with ``method="auto"``), text features their values. A feature without values in a group has kl 0; if
    group 1 has none, its weight is the smallest of the others. With ``handle_outliers`` numeric values are
    first clipped to each group's IQR fences."""
    from cohortkit.operators.clean import iqr_clip

    rows = df.where(c(group_col).isin(first, second))
    numeric = [f for f in features if f not in categorical]
    if handle_outliers:
        for f in numeric:
            rows = iqr_clip(rows, f, group_col)
    bins = numeric_cohort_bins(rows, group_col, numeric, first, second, n_bins, smooth, method)
    bins += [text_cohort_bins(rows, group_col, f, first, second, n_bins, smooth) for f in categorical]
    out = [(b.feature, b.n_bins, b.kl, math.exp(-b.kl)) for b in bins]
    if bins:
        least = min((b.entropy for b in bins if b.entropy is not None), default=0.0)
        weights = [least if b.entropy is None else b.entropy for b in bins]
        mean_kl = average_kl([b.kl for b in bins], weights, kl_average)
        out.append(("__all__", None, mean_kl, math.exp(-mean_kl)))
    return df.sparkSession.createDataFrame(out, "feature string, n_bins int, kl double, similarity double")
