"""Fitting bin edges for numeric features and applying them.

Edges are small driver-side lists. Apart from equal-width bins, which need the minimum and
maximum only, every method reads a ``ValueIndex``: rows are counted once by distinct value, and
percentiles, chi-square merging, k-means steps and entropy splits work from those counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import bin_id_expr, c, interval_labels, valid_number
from cohortkit.operators.value_index import ValueIndex, value_index

METHODS = ("equal_width", "equal_freq", "quantile", "chi2", "kmeans", "mdlp", "custom")


@dataclass
class BinSpec:
    """Fitted bins of one column: ascending edges (may start at −inf and end at +inf)."""

    column: str
    method: str
    edges: list[float] = field(default_factory=list)

    @property
    def n_bins(self) -> int:
        return max(len(self.edges) - 1, 1)

    def bin_id(self):
        return bin_id_expr(c(self.column), self.edges)

    def labels(self) -> list[str]:
        return interval_labels(self.edges)


def _finite_bounds(df: DataFrame, column: str):
    x = c(column).cast("double")
    finite = valid_number(x) & (F.abs(x) != F.lit(float("inf")))
    r = df.agg(F.min(F.when(finite, x)).alias("lo"), F.max(F.when(finite, x)).alias("hi"),
               F.max(F.when(x == F.lit(float("inf")), 1).otherwise(0)).alias("pinf"),
               F.max(F.when(x == F.lit(float("-inf")), 1).otherwise(0)).alias("ninf")).collect()[0]
    return r["lo"], r["hi"], bool(r["pinf"]), bool(r["ninf"])


def fit_equal_width(df: DataFrame, column: str, n_bins: int = 10) -> BinSpec:
    """Edges evenly spaced from min to max of the non-null, non-NaN values;
    +inf and −inf count as max + 1 and min − 1 of the finite values."""
    lo, hi, pinf, ninf = _finite_bounds(df, column)
    if lo is None:
        raise ValueError(f"column {column!r} has no finite values")
    lo = lo - 1 if ninf else lo
    hi = hi + 1 if pinf else hi
    return BinSpec(column, "equal_width", [float(x) for x in np.linspace(lo, hi, n_bins + 1)])


def n_quantile_bins(n: int, n_bins: int, min_samples: float) -> int:
    """Number of equal-frequency bins so each holds at least min_samples·N rows."""
    return max(2, min(n_bins, n // max(int(n * min_samples), 1)))


def fit_equal_freq(df: DataFrame, column: str, n_bins: int = 10, min_samples: float = 0.01) -> BinSpec:
    """Edges at linear percentiles j/k, j = 0..k, repeated edges merged."""
    return fit_equal_freq_many(df, [column], n_bins, min_samples)[column]


def equal_freq_edges(index: ValueIndex, columns: Sequence[str], n_bins: int = 10,
                     min_samples: float = 0.01) -> dict[str, list[float]]:
    """Equal-frequency edges of several indexed columns, read in one job."""
    shares = {}
    for name in columns:
        k = n_quantile_bins(index.column(name).rows, n_bins, min_samples)
        shares[name] = [j / k for j in range(k + 1)]
    return {name: [float(x) for x in np.unique(np.asarray(found, dtype=float))]
            for name, found in index.percentiles(shares).items()}


def fit_equal_freq_many(df: DataFrame, columns: Sequence[str], n_bins: int = 10,
                        min_samples: float = 0.01, weight: str | None = None) -> dict[str, BinSpec]:
    """Equal-frequency edges for several columns. A row counts ``weight`` times, if given; +inf and
    -inf count as max + 1 and min - 1 of the finite values."""
    edges = equal_freq_edges(value_index(df, columns, weight=weight), columns, n_bins, min_samples)
    return {name: BinSpec(name, "equal_freq", found) for name, found in edges.items()}


def chi2_statistic(table: np.ndarray) -> float:
    """Pearson chi-square of a contingency table, Yates-corrected when it has
    one degree of freedom; rows or columns without counts are ignored."""
    t = np.asarray(table, dtype=float)
    t = t[t.sum(axis=1) > 0][:, t.sum(axis=0) > 0] if t.size else t
    if t.ndim != 2 or t.shape[0] < 2 or t.shape[1] < 2:
        return 0.0
    expected = np.outer(t.sum(axis=1), t.sum(axis=0)) / t.sum()
    dof = (t.shape[0] - 1) * (t.shape[1] - 1)
    observed = t
    if dof == 1:
        diff = expected - observed
        observed = observed + np.minimum(0.5, np.abs(diff)) * np.sign(diff)
    return float(((observed - expected) ** 2 / expected).sum())


def merge_by_chi2(edges: Sequence[float], table: np.ndarray, threshold: float = 0.1) -> list[float]:
    """Remove inner edges of a (bin x class) table one at a time, that with the smallest chi-square of the
    merged table first (lowest edge on ties), while that statistic is at most ``threshold``."""
    edges, table = list(edges), np.asarray(table, dtype=float)
    while len(edges) > 2:
        best, best_i = None, None
        for i in range(1, len(edges) - 1):
            merged = np.vstack([table[:i - 1], table[i - 1] + table[i], table[i + 1:]])
            stat = chi2_statistic(merged)
            if best is None or stat < best:
                best, best_i = stat, i
        if best is None or best > threshold:
            break
        table = np.vstack([table[:best_i - 1], table[best_i - 1] + table[best_i], table[best_i + 1:]])
        del edges[best_i]
    return edges


def chi2_edges(index: ValueIndex, columns: Sequence[str], n_bins: int = 10, min_samples: float = 0.01,
               threshold: float = 0.1) -> dict[str, list[float]]:
    """Equal-frequency edges of several columns, merged by chi-square against the indexed target."""
    start = equal_freq_edges(index, columns, n_bins, min_samples)
    tables = index.bin_counts({(name, "start"): edges for name, edges in start.items()})
    return {name: merge_by_chi2(edges, tables[name, "start"], threshold) for name, edges in start.items()}


def fit_chi2(df: DataFrame, column: str, target: str, n_bins: int = 10, min_samples: float = 0.01,
             threshold: float = 0.1) -> BinSpec:
    """Start from equal-frequency edges and merge neighbouring bins that hardly differ in the binary target."""
    edges = chi2_edges(value_index(df, [column], target), [column], n_bins, min_samples, threshold)
    return BinSpec(column, "chi2", edges[column])


#: Groups of successive values from which k-means starts.
START_GROUPS = 4096


def _start_centres(index: ValueIndex, column: str, k: int, seed: int, max_iter: int) -> list[float]:
    """Centres of at most START_GROUPS groups of values with about equally many rows, by seeded k-means++."""
    rows = index.column(column).rows
    group = F.floor((F.col("c") - 1) * F.lit(START_GROUPS / rows))
    groups = (index.of([column]).groupBy(group.alias("g"))
              .agg(F.sum("n").alias("n"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("x")).orderBy("g").collect())
    x, n = np.array([r["x"] for r in groups], dtype=float), np.array([r["n"] for r in groups], dtype=float)
    random = np.random.default_rng(seed)
    centres = [x[random.choice(len(x), p=n / n.sum())]]
    while len(centres) < min(k, len(x)):
        far = n * np.min([(x - m) ** 2 for m in centres], axis=0)
        if not far.sum():
            break
        centres.append(x[random.choice(len(x), p=far / far.sum())])
    centres = np.unique(centres)
    for _ in range(max_iter):
        cell = np.searchsorted((centres[1:] + centres[:-1]) / 2, x, side="right")
        size = np.bincount(cell, n, len(centres))
        moved = (np.bincount(cell, n * x, len(centres)) / np.maximum(size, 1))[size > 0]
        if len(moved) == len(centres) and np.allclose(moved, centres, rtol=0, atol=1e-12 * max(1.0, float(np.ptp(x)))):
            break
        centres = np.unique(moved)
    return [float(m) for m in centres]


def kmeans_edges(index: ValueIndex, column: str, k: int = 10, seed: int = 42, max_iter: int = 1000) -> list[float]:
    """1-D k-means edges of an indexed column: -inf, midpoints of sorted centres, +inf.

    K-means over a bounded number of groups of values gives the start; Lloyd steps over the cells between
    midpoints (one aggregate of the index each) finish when no centre is further from its cell's mean than a
    billionth of the range. A missing centre is put on the value furthest from its own, so there are ``k``
    of them, or one for each distinct value if there are fewer. Raises if ``max_iter`` steps don't suffice."""
    values = index.of([column])
    wanted = values.select("value").limit(k).count()
    centres = _start_centres(index, column, k, seed, max_iter)
    for _ in range(max_iter):
        edges = [float("-inf")] + [(a + b) / 2 for a, b in zip(centres[:-1], centres[1:])] + [float("inf")]
        cells = (values.groupBy(bin_id_expr(F.col("value"), edges).alias("b"))
                 .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("m"), F.min("value").alias("lo"),
                      F.max("value").alias("hi")).orderBy("b").collect())
        means = [float(r["m"]) for r in cells]
        span = cells[-1]["hi"] - cells[0]["lo"]
        if len(means) < wanted:
            far = max((abs(x - r["m"]), x) for r in cells for x in (r["lo"], r["hi"]))[1]
            centres = sorted({*means, float(far)})
        elif len(means) == len(centres) and max(abs(a - b) for a, b in zip(means, centres)) <= 1e-9 * span:
            return edges
        else:
            centres = means
    raise RuntimeError(f"k-means bins of {column!r} did not settle in {max_iter} steps")


def fit_kmeans(df: DataFrame, column: str, k: int = 10, seed: int = 42, max_iter: int = 1000) -> BinSpec:
    """1-D k-means bins of the non-null, non-NaN values, repeats counted."""
    return BinSpec(column, "kmeans", kmeans_edges(value_index(df, [column]), column, k, seed, max_iter))


def _entropy(counts) -> float:
    n = float(sum(counts))
    if n <= 0:
        return 0.0
    return -sum((x / n) * math.log2(x / n) for x in counts if x > 0)


def _entropy_expr(a, b):
    n = a + b

    def term(x):
        return F.when(x > 0, -(x / n) * F.log2(x / n)).otherwise(F.lit(0.0))

    return F.when(n > 0, term(a) + term(b)).otherwise(F.lit(0.0))


@dataclass
class _Segment:
    """Values in (low, high] of a column, with class counts (zero, non-zero) up to both ends."""

    feature: str
    low: float
    high: float
    below: tuple[int, int]
    up_to: tuple[int, int]


def _accepted(segment: tuple[int, int], left: tuple[int, int], right: tuple[int, int]) -> bool:
    """Whether a split gains more than its description costs."""
    n = sum(segment)
    e, e1, e2 = _entropy(segment), _entropy(left), _entropy(right)
    k, k1, k2 = (sum(1 for x in part if x > 0) for part in (segment, left, right))
    gain = e - (sum(left) / n) * e1 - (sum(right) / n) * e2
    return n > 1 and gain > (math.log2(n - 1) + math.log2(3 ** k - 2) - (k * e - k1 * e1 - k2 * e2)) / n


def mdlp_edges(index: ValueIndex, columns: Sequence[str]) -> dict[str, list[float]]:
    """Recursive entropy splits of several columns with the Fayyad-Irani stopping rule, against a binary target.

    Candidate cuts are all distinct values. One job scores the candidates of all open segments of all columns
    and keeps the best of each (the smallest on ties), so there are as many jobs as levels of splits."""
    infinity = float("inf")
    opened = [_Segment(f, -infinity, infinity, (0, 0), (t.rows - t.positives, t.positives))
              for f, t in ((f, index.column(f)) for f in columns)]
    cuts: dict[str, list[float]] = {f: [] for f in columns}
    l0, l1, r0, r1 = (F.col(x) for x in ("l0", "l1", "r0", "r1"))
    n = l0 + l1 + r0 + r1
    loss = (l0 + l1) / n * _entropy_expr(l0, l1) + (r0 + r1) / n * _entropy_expr(r0, r1)
    while opened:
        rows = [(i, s.feature, s.low, s.high, *s.below, *s.up_to) for i, s in enumerate(opened)]
        segments = index.table.sparkSession.createDataFrame(
            rows, "s int, feature string, low double, high double, b0 bigint, b1 bigint, t0 bigint, t1 bigint")
        candidates = (index.table.join(F.broadcast(segments), "feature").where("value > low AND value < high")
                      .selectExpr("s", "value", "double(c - c1 - b0) l0", "double(c1 - b1) l1", "double(t0 - c + c1) r0",
                                  "double(t1 - c1) r1").where("r0 + r1 > 0"))
        best = candidates.groupBy("s").agg(F.max(F.struct((-loss).alias("gain"), (-F.col("value")).alias("first"), "value",
                                                          "l0", "l1")).alias("best"))
        following = []
        for r in best.collect():
            s, cut, left = opened[r["s"]], r["best"]["value"], (int(r["best"]["l0"]), int(r["best"]["l1"]))
            counts = (s.up_to[0] - s.below[0], s.up_to[1] - s.below[1])
            if _accepted(counts, left, (counts[0] - left[0], counts[1] - left[1])):
                cuts[s.feature].append(cut)
                middle = (s.below[0] + left[0], s.below[1] + left[1])
                following += [_Segment(s.feature, s.low, cut, s.below, middle), _Segment(s.feature, cut, s.high, middle, s.up_to)]
        opened = following
    return {f: [-infinity, *sorted(found), infinity] for f, found in cuts.items()}


def fit_mdlp(df: DataFrame, column: str, target: str) -> BinSpec:
    """Bins by recursive entropy splits against a binary target (0/1)."""
    return BinSpec(column, "mdlp", mdlp_edges(value_index(df, [column], target), [column])[column])


def skewness(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Population skewness m3 / m2^1.5 of each column's non-null, non-NaN values."""
    row = df.agg(*[F.skewness(F.when(valid_number(c(n)), c(n).cast("double"))).alias(f"s{i}")
                   for i, n in enumerate(columns)]).collect()[0]
    return {n: row[f"s{i}"] for i, n in enumerate(columns)}


def choose_method(skew: float | None) -> str:
    """Equal frequency for strongly skewed features (|skewness| > 2), else equal width."""
    return "equal_freq" if skew is not None and abs(skew) > 2 else "equal_width"


def fit(df: DataFrame, column: str, method: str = "equal_freq", n_bins: int = 10,
        target: str | None = None, edges: Sequence[float] | None = None, min_samples: float = 0.01,
        chi_merge_threshold: float = 0.1) -> BinSpec:
    """Fit bins by name of method; supervised methods need ``target``."""
    if method not in METHODS:
        raise ValueError(f"unknown binning method {method!r}")
    if method in ("chi2", "mdlp") and target is None:
        raise ValueError(f"method {method!r} needs a target column")
    if method == "custom":
        if not edges:
            raise ValueError("custom binning needs edges")
        return BinSpec(column, "custom", [float(e) for e in edges])
    if method == "equal_width":
        return fit_equal_width(df, column, n_bins)
    if method in ("equal_freq", "quantile"):
        return fit_equal_freq(df, column, n_bins, min_samples)
    if method == "chi2":
        return fit_chi2(df, column, target, n_bins, min_samples, chi_merge_threshold)
    if method == "kmeans":
        return fit_kmeans(df, column, n_bins)
    return fit_mdlp(df, column, target)


def assign_bins(df: DataFrame, spec: BinSpec, id_col: str = "bin_id", label_col: str | None = "bin_label") -> DataFrame:
    """Add the bin id (and its interval label) of every row; null/NaN → null."""
    from cohortkit.functions.columns import lookup

    out = df.withColumn(id_col, spec.bin_id())
    if label_col:
        out = out.withColumn(label_col, lookup(F.col(id_col), spec.labels()))
    return out


def bin_statistics(df: DataFrame, spec: BinSpec, target: str) -> DataFrame:
    """Per bin (empty bins included): count, min, max, mean of the feature,
    target_count = Σ target, target_mean over rows with a target."""
    spark = df.sparkSession
    x = c(spec.column).cast("double")
    stats = (df.where(valid_number(x))
               .groupBy(spec.bin_id().alias("bin_id"))
               .agg(F.count(F.lit(1)).alias("count"), F.min(x).alias("min"), F.max(x).alias("max"),
                    F.avg(x).alias("mean"), F.coalesce(F.sum(c(target)), F.lit(0)).cast("bigint").alias("target_count"),
                    F.avg(c(target).cast("double")).alias("target_mean")))
    bins = spark.createDataFrame([(i,) for i in range(spec.n_bins)], "bin_id int")
    out = bins.join(stats, "bin_id", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.select("bin_id", "count", "min", "max", "mean", "target_count", "target_mean")


def method_histograms(df: DataFrame, columns: Sequence[str], methods: Sequence[str], target: str, n_bins: int = 10,
                      min_samples: float = 0.05) -> DataFrame:
    """Counts of each column's values in the bins of several methods: feature, method, bin_id, lower, upper, count.

    Rows without a value or target are left out; +inf and −inf count as maximum + 1 and minimum − 1 of the
    finite values. Open outer edges are shown as minimum − 1 and maximum + 1. Empty bins are kept; a column
    without finite values has no rows."""
    unknown = set(methods) - (set(METHODS) - {"custom"})
    if unknown:
        raise ValueError(f"unknown binning method {sorted(unknown)}")
    index = value_index(df, columns, target)
    names = [name for name in columns if name in index.columns]
    varied = [name for name in names if index.columns[name].low < index.columns[name].high]
    edges: dict[tuple[str, str], list[float]] = {}
    for method in methods:
        if method == "equal_width":
            found = {f: np.linspace(index.columns[f].low, index.columns[f].high, n_bins + 1).tolist() for f in varied}
        elif method == "chi2":
            found = chi2_edges(index, varied, n_bins, min_samples)
        elif method == "kmeans":
            found = {f: kmeans_edges(index, f, n_bins) for f in varied}
        elif method == "mdlp":
            found = mdlp_edges(index, names)
        else:
            found = equal_freq_edges(index, varied, n_bins, min_samples)
        edges |= {(f, method): found.get(f) or [index.columns[f].low] * 2 for f in names}
    out = []
    for (name, method), counts in index.bin_counts(edges).items():
        column = index.columns[name]
        shown = [column.low - 1 if e == float("-inf") else column.high + 1 if e == float("inf") else e for e in edges[name, method]]
        out += [(name, method, i, a, b, int(sum(n))) for i, (a, b, n) in enumerate(zip(shown[:-1], shown[1:], counts, strict=True))]
    return df.sparkSession.createDataFrame(
        out, "feature string, method string, bin_id int, lower double, upper double, count bigint")
