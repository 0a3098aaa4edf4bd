"""Weight of evidence and information value.

All features are handled in one long-form pass: each row contributes one
(feature, bin, target) triple per feature, so every feature shares a single
shuffle of small partial aggregates. Encoding is a literal-array lookup by
bin id (no join, no value dictionary).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import c, lookup, valid_number
from cohortkit.operators.binning import BinSpec, fit, fit_equal_freq_many

IV_TIERS = [(0.0, 0.1, "(0,0.1]"), (0.1, 0.2, "(0.1,0.2]"), (0.2, 0.3, "(0.2,0.3]"),
            (0.3, 0.4, "(0.3,0.4]"), (0.4, 0.5, "(0.4,0.5]"), (0.5, 1.0, "(0.5,1]")]


@dataclass
class WoeModel:
    """Fitted bins and per-bin WOE for each feature."""

    specs: dict[str, BinSpec]
    woe: dict[str, list[float]]
    iv: dict[str, float]


def fit_bins(df: DataFrame, features: Sequence[str], target: str, method: str = "quantile",
             n_bins: int = 10, min_samples: float = 0.05, bins: dict | None = None,
             chi_merge_threshold: float = 0.1, weight: str | None = None) -> dict[str, BinSpec]:
    """Bins per feature, fitted on rows with a target; quantile bins for all
    features come from one long-form pass. With ``weight`` a row counts that many times, which
    quantile, equal-width and given bins allow."""
    if weight and method not in ("quantile", "equal_freq", "equal_width"):
        raise ValueError(f"{method!r} bins can't be fitted on weighted rows")
    bins = bins or {}
    rows = df.where(c(target).isNotNull())
    specs = {f: BinSpec(f, "custom", [float(e) for e in bins[f]]) for f in features if f in bins}
    rest = [f for f in features if f not in specs]
    if method in ("quantile", "equal_freq") and rest:
        specs.update(fit_equal_freq_many(rows, rest, n_bins, min_samples, weight))
    else:
        for f in rest:
            specs[f] = fit(rows, f, method, n_bins, target, min_samples=min_samples,
                           chi_merge_threshold=chi_merge_threshold)
    return specs


def woe_table(df: DataFrame, specs: dict[str, BinSpec], target: str, weight: str | None = None) -> DataFrame:
    """One row per feature and bin (empty bins included): feature, bin_id,
    label, count, pos, neg, woe, iv, total_iv.

    p = (pos + 0.5)/(P + 0.5), q = (neg + 0.5)/(N + 0.5) with the feature's
    totals; woe = ln(p/q); iv = (p − q)·woe; total_iv = Σ iv of the feature.
    A row counts ``weight`` times, if given."""
    spark = df.sparkSession
    features = list(specs)
    triples = F.array(*[F.struct(F.lit(f).alias("feature"), specs[f].bin_id().alias("bin_id"))
                        for f in features])
    y = c(target)
    counts = (df.where(y.isNotNull())
                .select(F.inline(triples), (y != 0).cast("int").alias("_y"), (c(weight) if weight else F.lit(1)).alias("_w"))
                .where(F.col("bin_id").isNotNull())
                .groupBy("feature", "bin_id")
                .agg(F.sum("_w").alias("count"), F.sum(F.col("_y") * F.col("_w")).alias("pos")))
    bins = spark.createDataFrame(
        [(f, i, lab) for f in features for i, lab in enumerate(specs[f].labels())],
        "feature string, bin_id int, label string")
    from pyspark.sql.window import Window

    # one row per feature and bin: windows over a feature's bins are small
    per_feature = Window.partitionBy("feature")
    t = (bins.join(counts, ["feature", "bin_id"], "left")
             .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
             .withColumn("pos", F.coalesce("pos", F.lit(0)).cast("bigint"))
             .withColumn("neg", (F.col("count") - F.col("pos")).cast("bigint"))
             .withColumn("P", F.sum("pos").over(per_feature))
             .withColumn("N", F.sum("neg").over(per_feature)))
    p = (F.col("pos") + 0.5) / (F.col("P") + 0.5)
    q = (F.col("neg") + 0.5) / (F.col("N") + 0.5)
    t = t.withColumn("woe", F.log(p / q)).withColumn("iv", (p - q) * F.col("woe"))
    t = t.withColumn("total_iv", F.sum("iv").over(per_feature))
    return t.select("feature", F.col("bin_id").cast("int"), "label", "count", "pos", "neg", "woe", "iv", "total_iv")


def fit_woe(df: DataFrame, features: Sequence[str], target: str, **bin_args) -> tuple[WoeModel, DataFrame]:
    """Fit bins and WOE; returns the model and its table."""
    if isinstance(features, str):
        features = [features]
    missing_cols = [f for f in features if f not in df.columns]
    if missing_cols:
        raise ValueError(f"columns not in the table: {missing_cols}")
    specs = fit_bins(df, features, target, **bin_args)
    table = woe_table(df, specs, target)
    rows = table.select("feature", "bin_id", "woe", "total_iv").collect()
    woe = {f: [0.0] * specs[f].n_bins for f in specs}
    iv = {}
    for r in rows:
        woe[r["feature"]][r["bin_id"]] = r["woe"]
        iv[r["feature"]] = r["total_iv"]
    return WoeModel(specs, woe, iv), table


def woe_encode(df: DataFrame, model: WoeModel, keep_original: bool = False, keep_bin: bool = False,
               keep_iv: bool = False, missing_woe: dict | None = None) -> DataFrame:
    """Add {feature}_woe (and optionally {feature}_bin, {feature}_iv) by bin
    id lookup; null/NaN features give null (or ``missing_woe[feature]``)."""
    out = df
    for f, spec in model.specs.items():
        bid = spec.bin_id()
        w = lookup(bid, model.woe[f], "double")
        if missing_woe and f in missing_woe:
            w = F.when(valid_number(c(f)), w).otherwise(F.lit(missing_woe[f]))
        out = out.withColumn(f"{f}_woe", w)
        if keep_bin:
            out = out.withColumn(f"{f}_bin", bid)
        if keep_iv:
            out = out.withColumn(f"{f}_iv", F.lit(model.iv[f]))
        if not keep_original:
            out = out.drop(f)
    return out


def iv_tier(total_iv: float | None) -> str | None:
    if total_iv is None or math.isnan(total_iv):
        return None
    for lo, hi, name in IV_TIERS:
        if lo < total_iv <= hi:
            return name
    return None


def iv_tier_expr(col) -> F.Column:
    expr = None
    for lo, hi, name in IV_TIERS:
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def iv_summary(table: DataFrame) -> DataFrame:
    """feature, n_bins, total_iv, tier, rank (by total_iv desc, ties by name)."""
    from pyspark.sql.window import Window

    per = table.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("n_bins"),
                                       F.first("total_iv").alias("total_iv"))
    # one row per feature: the window is over a handful of rows
    w = Window.orderBy(F.desc("total_iv"), F.asc("feature"))
    return per.select("feature", "n_bins", "total_iv", iv_tier_expr(F.col("total_iv")).alias("tier"),
                      F.row_number().over(w).cast("int").alias("rank"))
