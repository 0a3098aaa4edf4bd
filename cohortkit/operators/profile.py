"""Column profiles, value counts, distributions and histograms.

Every profile is one multi-column aggregate; per-bin counts are one grouped
aggregate joined to the (small, fixed-size) table of bins so empty bins stay.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import (FLOAT_TYPES, bin_id_expr, c, col_type, interval_labels,
                                         is_numeric, tilde_labels, valid_number)
from cohortkit.operators.primitives import quantiles, value_summary

PROFILE_SCHEMA = ("column string, max string, min string, mean double, null_count bigint, "
                  "n_unique bigint, std double")
EXACT_BELOW = 200


def _number_text(col):
    """Shortest round-trip decimal text of a double: Spark's own double-to-text
    form with the exponent written out when it appears."""
    s = col.cast("double").cast("string")
    sign, whole, part, power = (F.regexp_extract(s, r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$", i) for i in range(1, 5))
    power = power.try_cast("int")
    part = F.when(part == "0", F.lit("")).otherwise(part)
    digits = F.concat(whole, part)
    missing = power - F.length(part)  # zeros between the last digit and the point
    large = F.when(missing >= 0, F.concat(digits, F.repeat(F.lit("0"), missing), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(part))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def column_profile(df: DataFrame, columns: Sequence[str], approx_distinct: bool = False) -> DataFrame:
    """One row per column: column, max, min (as text), mean, null_count
    (null plus NaN), n_unique (distinct non-null non-NaN), std (sample).

    All statistics come from one aggregate. With ``approx_distinct`` the
    distinct counts use HyperLogLog++ (1 % relative error) and columns whose
    estimate is small are recounted exactly in a second, cheap aggregate.
    """
    aggs, meta = [], []
    for i, name in enumerate(columns):
        dt = col_type(df, name)
        x = c(name)
        numeric = is_numeric(df, name)
        valid = valid_number(x) if isinstance(dt, FLOAT_TYPES) else x.isNotNull()
        v = F.when(valid, x)
        aggs += [F.max(v).alias(f"mx{i}"), F.min(v).alias(f"mn{i}"),
                 F.sum(F.when(~valid, 1).otherwise(0)).alias(f"nc{i}")]
        if approx_distinct:
            aggs.append(F.approx_count_distinct(v, 0.01).alias(f"nu{i}"))
        else:
            aggs.append(F.count_distinct(v).alias(f"nu{i}"))
        if numeric:
            aggs += [F.avg(v.cast("double")).alias(f"mu{i}"), F.stddev_samp(v.cast("double")).alias(f"sd{i}")]
        meta.append((name, numeric, isinstance(dt, FLOAT_TYPES)))
    wide = df.agg(*aggs)
    if approx_distinct:
        est = wide.collect()[0].asDict()
        small = [i for i in range(len(columns)) if est[f"nu{i}"] < EXACT_BELOW]
        if small:
            exact = df.agg(*[F.count_distinct(F.when(
                valid_number(c(columns[i])) if meta[i][2] else c(columns[i]).isNotNull(),
                c(columns[i]))).alias(f"nu{i}") for i in small]).collect()[0].asDict()
            est.update(exact)
        spark = df.sparkSession
        wide = spark.createDataFrame([est], wide.schema) if est else wide
    structs = []
    for i, (name, numeric, floating) in enumerate(meta):
        mx, mn = F.col(f"mx{i}"), F.col(f"mn{i}")
        if floating:
            mx_t, mn_t = _number_text(mx), _number_text(mn)
        else:
            mx_t, mn_t = mx.cast("string"), mn.cast("string")
        structs.append(F.struct(
            F.lit(name).alias("column"), mx_t.alias("max"), mn_t.alias("min"),
            (F.col(f"mu{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
            F.col(f"nc{i}").cast("bigint").alias("null_count"),
            F.col(f"nu{i}").cast("bigint").alias("n_unique"),
            (F.col(f"sd{i}") if numeric else F.lit(None).cast("double")).alias("std")))
    return wide.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value (null is one value): value, count."""
    return df.groupBy(c(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))


def top_categories(df: DataFrame, column: str, n: int, others: str = "Others") -> DataFrame:
    """The n − 1 most frequent non-null values (ties by value), then one
    ``others`` row with the count of every other non-null value (0 if none).
    Columns: rank, value, count."""
    counts = df.where(c(column).isNotNull()).groupBy(c(column).cast("string").alias("value")).count()
    top = counts.orderBy(F.desc("count"), F.asc("value")).limit(max(n - 1, 0))
    from pyspark.sql.window import Window
    # at most n − 1 rows: a window over them is bounded
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("value"))))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("t"))
    top_sum = top.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("s"))
    rest = total.crossJoin(top_sum).select(F.lit(n).alias("rank"), F.lit(others).alias("value"),
                                           (F.col("t") - F.col("s")).alias("count"))
    return (ranked.select(F.col("rank").cast("int"), "value", F.col("count").cast("bigint"))
                  .unionByName(rest.select(F.col("rank").cast("int"), "value", F.col("count").cast("bigint"))))


def _bins_frame(spark, edges, with_labels=None):
    rows = []
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        row = [i, float(lo), float(hi)]
        if with_labels is not None:
            row.append(with_labels[i])
        rows.append(tuple(row))
    schema = "bin int, lower double, upper double" + (", label string" if with_labels is not None else "")
    return spark.createDataFrame(rows, schema)


def binned_counts(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str] | None = None,
                  group_col: str | None = None) -> DataFrame:
    """Counts of non-null, non-NaN values per bin of ascending ``edges``
    (left-closed, last bin closed, outside values in the end bins), one row per
    bin and group, empty bins included. Columns: [group], bin, lower, upper,
    [label], count."""
    spark = df.sparkSession
    bid = bin_id_expr(c(column), edges).alias("bin")
    keys = ([c(group_col).alias(group_col)] if group_col else []) + [bid]
    counts = df.where(valid_number(c(column))).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    bins = _bins_frame(spark, list(edges), labels)
    if group_col:
        groups = df.select(c(group_col).alias(group_col)).distinct()
        # the bin table is a fixed size (number of bins)
        bins = groups.crossJoin(F.broadcast(bins))
        on = [group_col, "bin"]
    else:
        on = ["bin"]
    out = bins.join(counts, on, "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    cols = ([group_col] if group_col else []) + ["bin", "lower", "upper"] + (["label"] if labels is not None else []) + ["count"]
    return out.select(*cols)


def equal_width_edges(lo: float, hi: float, n_bins: int) -> list[float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return [float(x) for x in np.linspace(lo, hi, n_bins + 1)]


def equal_width_distribution(df: DataFrame, column: str, n_bins: int = 10) -> DataFrame:
    """Counts over ``n_bins`` equal-width bins from min to max, with 'a~b' labels."""
    s = value_summary(df, column).get(0)
    if not s:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, label string, count bigint")
    edges = equal_width_edges(s["min"], s["max"], n_bins)
    return binned_counts(df, column, edges, tilde_labels(edges))


def merged_edges(values) -> list[float]:
    """Ascending edges with repeats removed."""
    return [float(x) for x in np.unique(np.asarray(values, dtype=float))]


def equal_freq_distribution(df: DataFrame, column: str, n_bins: int = 10) -> DataFrame:
    """Counts over bins whose edges are the linear percentiles 0, 1/n, …, 1
    (repeated edges merged), with 'a~b' labels."""
    q = quantiles(df, column, [j / n_bins for j in range(n_bins + 1)]).get(0)
    if not q:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, label string, count bigint")
    edges = merged_edges(q)
    if len(edges) == 1:
        edges = [edges[0], edges[0]]
    return binned_counts(df, column, edges, tilde_labels(edges))


def custom_bin_histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Counts over user edges widened to cover the data: the minimum is added
    as first edge when below it, the maximum as last edge when above it."""
    s = value_summary(df, column).get(0)
    e = sorted(float(x) for x in edges)
    if s:
        if s["min"] < e[0]:
            e = [float(s["min"])] + e
        if s["max"] > e[-1]:
            e = e + [float(s["max"])]
    return binned_counts(df, column, e)


def labelled_histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Histogram with '[a, b)' labels: bin_id, label, count, in bin order, plus
    a null bin for null or NaN values when there are any."""
    labels = interval_labels(list(edges))
    body = binned_counts(df, column, edges, labels).select(
        F.col("bin").alias("bin_id"), "label", "count")
    nulls = (df.where(~valid_number(c(column)))
               .agg(F.count(F.lit(1)).alias("count"))
               .where(F.col("count") > 0)
               .select(F.lit(None).cast("int").alias("bin_id"), F.lit(None).cast("string").alias("label"),
                       F.col("count").cast("bigint")))
    return body.unionByName(nulls)


def histograms(df: DataFrame, columns: Sequence[str], method: str = "equal_freq", n_bins: int = 10,
               custom_bins: dict | str | None = None, min_samples: float = 0.05) -> DataFrame:
    """Long-form histograms of several columns: column, bin_id, label, count.

    Numeric columns use fitted bins (``method``: equal_freq, equal_width, or
    custom edges per column, widened to the data's range), in bin order,
    empty bins kept, plus a null bin for missing values. Text columns give
    their n_bins − 1 most frequent values and an 'Others' row."""
    import json

    if method not in ("equal_freq", "equal_width"):
        raise ValueError(f"unknown histogram method {method!r}")
    from cohortkit.functions.columns import is_numeric
    from cohortkit.operators import binning

    if isinstance(custom_bins, str):
        custom_bins = json.loads(custom_bins)
    custom_bins = custom_bins or {}
    parts = []
    for name in columns:
        if is_numeric(df, name):
            if name in custom_bins:
                s = value_summary(df, name).get(0)
                e = sorted(float(x) for x in custom_bins[name])
                if s and s["min"] < e[0]:
                    e = [float(s["min"])] + e
                if s and s["max"] > e[-1]:
                    e = e + [float(s["max"])]
            elif method == "equal_width":
                e = binning.fit_equal_width(df, name, n_bins).edges
            else:
                e = binning.fit_equal_freq(df, name, n_bins, min_samples).edges
            if len(e) == 1:
                e = [e[0], e[0]]
            part = labelled_histogram(df, name, e)
        else:
            part = top_categories(df, name, n_bins).select(
                (F.col("rank") - 1).alias("bin_id"), F.col("value").alias("label"), "count")
        parts.append(part.select(F.lit(name).alias("column"), F.col("bin_id").cast("int"), "label",
                                 F.col("count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
