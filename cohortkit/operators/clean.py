"""Missing-value handling and scaling.

Fitting is one aggregate job over the whole table for all configured columns;
applying is one projection. Fitted values are a handful of numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import c, col_type, is_numeric, is_text, missing
from cohortkit.operators.primitives import quantiles

NUMERIC_METHODS = ("mean", "median", "min", "max", "mode")
METHODS = NUMERIC_METHODS + ("constant", "drop")


@dataclass(frozen=True)
class FillRule:
    """One missing-value rule: ``method`` is mean, median, min, max, mode,
    constant or drop; ``value`` is the constant for ``constant``."""

    column: str
    method: str
    value: object = None


def _rules(config) -> list[FillRule]:
    out = []
    for r in config:
        rule = r if isinstance(r, FillRule) else FillRule(r["col"], r["method"], r.get("fill_value"))
        if rule.method == "custom":
            rule = FillRule(rule.column, "constant", rule.value)
        if rule.method not in METHODS:
            raise ValueError(f"unknown missing-value method {rule.method!r} for {rule.column!r}")
        out.append(rule)
    return out


def _valid(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def fit_fill_values(df: DataFrame, rules: Sequence[FillRule]) -> dict:
    """Fitted fill value per rule index, from the whole table (one job for
    mean/min/max, one for medians, one per mode column)."""
    aggs, fitted = [], {}
    for i, r in enumerate(rules):
        if r.method not in NUMERIC_METHODS or not is_numeric(df, r.column):
            continue
        v = F.when(_valid(df, r.column), c(r.column).cast("double"))
        if r.method == "mean":
            aggs.append(F.avg(v).alias(f"r{i}"))
        elif r.method == "min":
            aggs.append(F.min(v).alias(f"r{i}"))
        elif r.method == "max":
            aggs.append(F.max(v).alias(f"r{i}"))
    if aggs:
        row = df.agg(*aggs).collect()[0]
        fitted.update({int(k[1:]): row[k] for k in row.asDict()})
    for i, r in enumerate(rules):
        if r.method == "median" and is_numeric(df, r.column):
            q = quantiles(df, r.column, [0.5])
            fitted[i] = q[0][0] if q else None
        elif r.method == "mode" and is_numeric(df, r.column):
            fitted[i] = mode_value(df, r.column)
    return fitted


def mode_value(df: DataFrame, name: str):
    """Most frequent non-missing value, the smallest on ties. Counting is a
    grouped aggregate; only the top row is taken."""
    counts = df.where(_valid(df, name)).groupBy(c(name).alias("v")).count()
    top = counts.orderBy(F.desc("count"), F.asc("v")).limit(1).collect()
    return top[0]["v"] if top else None


def fill_missing(df: DataFrame, config) -> DataFrame:
    """Apply missing-value rules in order. Numeric methods on a text column
    are skipped; for text, '' counts as missing. A numeric fill replaces null
    and NaN and keeps the column type; ``drop`` removes rows."""
    rules = _rules(config)
    fitted = fit_fill_values(df, rules)
    out = df
    for i, r in enumerate(rules):
        name, dt = r.column, col_type(df, r.column)
        if r.method == "drop":
            out = out.where(~missing(out, name))
            continue
        if r.method in NUMERIC_METHODS:
            if not is_numeric(df, name):
                continue
            value = fitted.get(i)
        else:
            value = r.value
        if value is None:
            continue
        if is_text(df, name):
            fill = F.lit(str(value))
        else:
            fill = F.lit(value).cast(dt)
        out = out.withColumn(name, F.when(missing(out, name), fill).otherwise(c(name)))
    return out


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing a value (null, NaN, or '' for text) in any column."""
    cond = F.lit(False)
    for name in columns:
        cond = cond | missing(df, name)
    return df.where(~cond)


def _moments(df: DataFrame, columns: Sequence[str]) -> dict:
    aggs = []
    for i, name in enumerate(columns):
        v = F.when(_valid(df, name), c(name).cast("double"))
        aggs += [F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                 F.avg(v).alias(f"avg{i}"), F.stddev_samp(v).alias(f"sd{i}")]
    return df.agg(*aggs).collect()[0].asDict()


def _numeric_columns(df: DataFrame, columns) -> list[str]:
    if columns is None:
        return [f.name for f in df.schema.fields if is_numeric(df, f.name)]
    unknown = [x for x in columns if x not in df.columns]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    return list(columns)


def minmax_scale(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(x − min)/(max − min) per column; null stays null, NaN stays NaN,
    a constant column gives null. Column order is kept."""
    cols = _numeric_columns(df, columns)
    m = _moments(df, cols)
    out = []
    for f in df.schema.fields:
        if f.name in cols:
            i = cols.index(f.name)
            lo, hi = m[f"min{i}"], m[f"max{i}"]
            if lo is None or hi == lo:
                e = F.lit(None).cast("double")
            else:
                e = (c(f.name).cast("double") - F.lit(lo)) / F.lit(hi - lo)
            out.append(e.alias(f.name))
        else:
            out.append(c(f.name))
    return df.select(*out)


def zscore_scale(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(x − mean)/s with the sample standard deviation; s = 0 or fewer than
    two values gives null. Column order is kept."""
    cols = _numeric_columns(df, columns)
    m = _moments(df, cols)
    out = []
    for f in df.schema.fields:
        if f.name in cols:
            i = cols.index(f.name)
            mu, sd = m[f"avg{i}"], m[f"sd{i}"]
            if mu is None or sd is None or sd == 0 or sd != sd:
                e = F.lit(None).cast("double")
            else:
                e = (c(f.name).cast("double") - F.lit(mu)) / F.lit(sd)
            out.append(e.alias(f.name))
        else:
            out.append(c(f.name))
    return df.select(*out)


def iqr_clip(df: DataFrame, column: str, group_col: Column | str | None = None) -> DataFrame:
    """Clip ``column`` to [Q1 − 1.5·IQR, Q3 + 1.5·IQR] of its group (linear
    percentiles over non-null, non-NaN values); null and NaN stay."""
    tmp = df.withColumn("_grp", F.col(group_col) if isinstance(group_col, str) else
                        (group_col if group_col is not None else F.lit(0)))
    qs = quantiles(tmp, column, [0.25, 0.75], group_col="_grp")
    rows = [(g, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) for g, (q1, q3) in qs.items()]
    spark = df.sparkSession
    gtype = tmp.schema["_grp"].dataType.simpleString()
    fences = spark.createDataFrame(rows, f"_grp {gtype}, _lo double, _hi double")
    x = c(column)
    # one row per group: a fixed-size side, broadcast
    joined = tmp.join(F.broadcast(fences), tmp["_grp"].eqNullSafe(fences["_grp"]), "left").drop(fences["_grp"])
    clipped = (F.when(x.isNull() | F.isnan(x) | F.col("_lo").isNull(), x)
                .otherwise(F.least(F.greatest(x, F.col("_lo")), F.col("_hi"))))
    return joined.withColumn(column, clipped.cast(col_type(df, column))).drop("_grp", "_lo", "_hi")
