"""Pearson and Spearman correlation of many features with one label.

Features are stacked into long form and counted by (feature, value, label) first. All statistics are weighted
ones over these cells, so neither a frequent value nor a frequent member weighs on one task, and
Spearman's average ranks come from a distributed running count over the distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import c, valid_number
from cohortkit.operators.primitives import global_cumsum
from cohortkit.storage import cut_lineage


def _average_ranks(cells: DataFrame, value: str, out: str) -> DataFrame:
    counts = cells.groupBy("feature", F.col(value).alias("_v")).agg(F.sum("w").alias("_c"))
    cum = global_cumsum(counts, ["_v"], ["_c"], ["_cum"], group_col="feature")
    ranks = cum.select(F.col("feature").alias("_f"), "_v", (F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias(out))
    return cells.join(ranks, (cells["feature"] == ranks["_f"]) & (cells[value] == ranks["_v"])).drop("_f", "_v")


def weighted_correlation(cells: DataFrame, x: str, y: str, out: str) -> DataFrame:
    """feature, n and the correlation of ``x`` and ``y`` over rows (feature, x, y, w) that each count ``w`` times.

    Deviations are taken from the means before they are squared, so large values don't cost precision. A
    constant side gives null.
    """
    means = cells.groupBy("feature").agg(F.sum("w").alias("n"), *(
        (F.sum(F.col(v) * F.col("w")) / F.sum("w")).alias(f"_mean_{i}") for i, v in enumerate((x, y))),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varied"))
    dx, dy = F.col(x) - F.col("_mean_0"), F.col(y) - F.col("_mean_1")
    sums = cells.join(F.broadcast(means), "feature").groupBy("feature").agg(  # one row a feature
        F.first("n").alias("n"), F.first("_varied").alias("_varied"), F.sum(F.col("w") * dx * dy).alias("_xy"),
        F.sum(F.col("w") * dx * dx).alias("_xx"), F.sum(F.col("w") * dy * dy).alias("_yy"))
    return sums.select("feature", "n", F.when(F.col("_varied"), F.try_divide("_xy", F.sqrt("_xx") * F.sqrt("_yy"))).alias(out))


def correlation_screen(df: DataFrame, features: Sequence[str], label: str, threshold: float = 0.15,
                       weight: str | None = None) -> DataFrame:
    """Per feature over rows where it is not null or NaN (and the label is
    set): n, pearson, spearman, keep_pearson, keep_spearman (|r| > threshold).
    A row counts ``weight`` times, if given. A constant feature gives null correlations and false flags."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), c(f).cast("double").alias("x")) for f in features])
    count = (c(weight) if weight else F.lit(1)).cast("bigint").alias("w")
    cells = cut_lineage(df.where(c(label).isNotNull()).select(F.inline(pairs), c(label).cast("double").alias("y"), count)
                        .where(valid_number(F.col("x"))).groupBy("feature", "x", "y").agg(F.sum("w").alias("w")))
    ranked = _average_ranks(_average_ranks(cells, "x", "rx"), "y", "ry")
    pearson = weighted_correlation(cells, "x", "y", "pearson")
    spearman = weighted_correlation(ranked, "rx", "ry", "spearman").drop("n")
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(pearson, "feature", "left").join(spearman, "feature", "left")
    return out.select("feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "pearson", "spearman",
                      F.coalesce(F.abs("pearson") > threshold, F.lit(False)).alias("keep_pearson"),
                      F.coalesce(F.abs("spearman") > threshold, F.lit(False)).alias("keep_spearman"))


def kept_features(screen: DataFrame, by: str = "pearson") -> list[str]:
    """Names flagged by the screen (a handful of rows)."""
    return [r["feature"] for r in screen.where(F.col(f"keep_{by}")).select("feature").collect()]
