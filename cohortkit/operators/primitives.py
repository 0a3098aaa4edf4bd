"""Ordered primitives that stay distributed.

Spark has no cheap global row order: a window without ``partitionBy`` moves
every row into one task. These helpers instead range-partition by the order,
sort inside each partition, keep that layout (persisted, memory and disk) for
the two passes that read it, and fix each partition up with per-partition
offsets. Only one row per partition reaches the driver. Range partitioning samples with fixed seeds and the sort is total
up to identical rows, so a partition recomputed after a lost executor holds
the same rows in an equivalent order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from cohortkit.runtime import ship_package

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _n_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_sorted(df: DataFrame, order_cols: Sequence[str | Column], n: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order_cols`` and keep that layout,
    so later passes see the same partitions."""
    keys = _cols(order_cols)
    return (df.repartitionByRange(n or _n_ranges(df), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))


def global_row_index(df: DataFrame, order_cols: Sequence[str | Column], name: str = "row_index") -> DataFrame:
    """Add ``name`` = 0..N-1 in the given order (ascending, nulls first).

    Rows equal in the order columns get consecutive indices in an arbitrary
    order, so the order should be total up to exact copies.
    """
    spark = df.sparkSession
    keys = _cols(order_cols)
    ranged = (df.repartitionByRange(_n_ranges(df), *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id())
                .persist(StorageLevel.MEMORY_AND_DISK))
    pid = F.shiftright(F.col("_mid"), _POS_BITS)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy(pid.alias("_p")).count().collect())
    offsets, run = [], 0
    for p, c in counts:
        offsets.append((int(p), run))
        run += int(c)
    off = spark.createDataFrame(offsets or [(0, 0)], "_p long, _off long")
    out = (ranged.withColumn("_p", pid)
                 .join(F.broadcast(off), "_p")
                 .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_POS_MASK))))
    return out.drop("_p", "_off", "_mid")


def _carries(summaries: DataFrame, names: Sequence[str], combine) -> dict:
    """What earlier partitions leave to the group that each range partition starts with.

    ``summaries`` has ``names`` per (_pid, _g). Partitions are ranges of sorted groups, so only the last
    group of one can go on in the next: one row per partition reaches the driver, however many groups there are."""
    group = F.struct("_g")
    rows = summaries.groupBy("_pid").agg(F.min(group).alias("first"),
                                         F.max_by(F.struct("_g", *names), group).alias("last")).collect()
    carried: dict = {}
    held = None
    for r in sorted(rows, key=lambda r: r["_pid"]):
        last, values = r["last"]["_g"], [r["last"][n] for n in names]
        if held is not None:
            carried[r["_pid"], held[0]] = held[1]
            if r["first"]["_g"] == last == held[0]:
                values = [combine(a, b) for a, b in zip(held[1], values)]
        held = (last, values)
    return carried


def global_cumsum(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                  out_cols: Sequence[str] | None = None, group_col: str | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in the given order, restarting
    for each value of ``group_col`` (null values add 0).

    The running sum inside a partition is a vectorised NumPy cumsum in
    ``mapInPandas``; partitions are stitched with the totals of the groups that
    cross their edges.
    """
    out_cols = list(out_cols or [f"{v}_cum" for v in value_cols])
    order = ([group_col] if group_col else []) + list(order_cols)
    ranged = range_sorted(df, order)
    gkey = F.col(group_col) if group_col else F.lit(0)
    sums = [F.sum(F.coalesce(F.col(v), F.lit(0))).alias(f"_s{i}") for i, v in enumerate(value_cols)]
    offsets = _carries(ranged.groupBy("_pid", gkey.alias("_g")).agg(*sums), [f"_s{i}" for i in range(len(sums))],
                       lambda a, b: a + b)
    types = {f.name: f.dataType for f in df.schema.fields}
    out_fields = []
    for v, o in zip(value_cols, out_cols):
        integral = isinstance(types[v], (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        out_fields.append(T.StructField(o, T.LongType() if integral else T.DoubleType()))
    schema = T.StructType(list(ranged.schema.fields) + out_fields)
    vcols, gname = list(value_cols), group_col

    def scan(batches):
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                for f in out_fields:
                    pdf[f.name] = pd.Series(dtype="int64" if isinstance(f.dataType, T.LongType) else "float64")
                yield pdf
                continue
            pid = int(pdf["_pid"].iat[0])
            groups = pdf[gname] if gname else pd.Series(0, index=pdf.index)
            gcodes, guniq = pd.factorize(groups, use_na_sentinel=False)
            for i, (v, f) in enumerate(zip(vcols, out_fields)):
                vals = pdf[v].fillna(0).to_numpy()
                cs = pd.Series(vals).groupby(gcodes).cumsum().to_numpy()
                base = np.array([offsets.get((pid, g), [0] * len(vcols))[i] + carry.get((g, i), 0)
                                 for g in guniq], dtype=np.float64 if cs.dtype.kind == "f" else np.int64)
                res = cs + base[gcodes]
                pdf[f.name] = res.astype("int64") if isinstance(f.dataType, T.LongType) else res.astype("float64")
                last = pd.Series(res).groupby(gcodes).last()
                for code, val in last.items():
                    key = guniq[code]
                    carry[(key, i)] = val - offsets.get((pid, key), [0] * len(vcols))[i]
            yield pdf

    ship_package(ranged.sparkSession)
    return ranged.mapInPandas(scan, schema).drop("_pid")


def average_rank(df: DataFrame, value_col: str, out_col: str = "rank") -> DataFrame:
    """Ascending average rank of ``value_col`` (ties share the mean rank);
    null and NaN get a null rank. Values are collapsed to distinct values
    before the ordered pass, so its size is the number of distinct values."""
    v = F.col(value_col)
    valid = v.isNotNull() & ~F.isnan(v.cast("double"))
    counts = df.where(valid).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    cum = global_cumsum(counts, ["_v"], ["_c"], ["_cum"])
    ranks = cum.select("_v", (F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias("_rank"))
    out = df.join(ranks, v.eqNullSafe(ranks["_v"]) & valid, "left")
    return out.drop("_v").withColumnRenamed("_rank", out_col)


def value_summary(df: DataFrame, value_col: str, group_col: str | None = None, weight: str | None = None) -> dict:
    """One job: per group n, min and max of the non-null, non-NaN values. A row counts
    ``weight`` times (a column of whole numbers), or once. Returns {group: dict}."""
    v = F.col(value_col).cast("double")
    valid = df.where(v.isNotNull() & ~F.isnan(v))
    g = F.col(group_col) if group_col else F.lit(0)
    rows = (valid.groupBy(g.alias("_g"))
                 .agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"))
                 .collect())
    return {r["_g"]: {"n": r["n"], "min": r["min"], "max": r["max"]} for r in rows}


def quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_col: str | None = None,
              summary: dict | None = None, weight: str | None = None) -> dict:
    """Exact linear-interpolated percentiles (NumPy's default) of the non-null,
    non-NaN values, per group. Returns {group: [q for each prob]}. A row stands for
    ``weight`` equal ones, if given.

    They are read off a distributed cumulative count over distinct values, so
    no buffer grows with the data.
    """
    probs = [float(p) for p in probs]
    summary = summary if summary is not None else value_summary(df, value_col, group_col, weight)
    if not summary:
        return {}
    v = F.col(value_col).cast("double")
    g = F.col(group_col) if group_col else F.lit(0)
    valid = df.where(v.isNotNull() & ~F.isnan(v)).select(g.alias("_g"), v.alias("_v"), *([F.col(weight).alias("_w")] if weight else []))
    return _quantiles_by_cumulative_count(valid, probs, {k: x["n"] for k, x in summary.items()})


def _quantiles_by_cumulative_count(valid: DataFrame, probs: list[float], n_by_group: dict) -> dict:
    spark = valid.sparkSession
    count = F.sum("_w") if "_w" in valid.columns else F.count(F.lit(1))
    counts = valid.groupBy("_g", "_v").agg(count.alias("_c"))
    cum = global_cumsum(counts, ["_v"], ["_c"], ["_cum"], group_col="_g")
    targets = []
    for g, n in n_by_group.items():
        for i, p in enumerate(probs):
            h = (n - 1) * p
            targets.append((g, i, int(math.floor(h)), "lo"))
            targets.append((g, i, int(math.ceil(h)), "hi"))
    gtype = valid.schema["_g"].dataType.simpleString()
    tdf = spark.createDataFrame(targets, f"_g {gtype}, _i int, _r long, _side string")
    hit = (cum.join(F.broadcast(tdf.withColumnRenamed("_g", "_tg")), F.col("_g").eqNullSafe(F.col("_tg")))
              .where((F.col("_cum") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("_cum")))
              .select("_g", "_i", "_side", "_v").collect())
    vals = {(r["_g"], r["_i"], r["_side"]): r["_v"] for r in hit}
    out = {}
    for g, n in n_by_group.items():
        qs = []
        for i, p in enumerate(probs):
            h = (n - 1) * p
            lo, hi = vals[(g, i, "lo")], vals[(g, i, "hi")]
            qs.append(lo + (h - math.floor(h)) * (hi - lo))
        out[g] = qs
    return out


def global_lag(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str,
               group_col: str) -> DataFrame:
    """``out_col`` = ``value_col`` of the previous row of the same group in the
    given order (null for a group's first row).

    Unlike a window partitioned by the group, a hot group is spread over
    several range partitions; each partition learns the last (group, value) of
    the partitions before it from one small per-partition summary."""
    ranged = range_sorted(df, [group_col] + list(order_cols))
    order_key = F.struct(F.col(group_col), *[F.col(c) for c in order_cols])
    lasts = (ranged.groupBy("_pid")
                   .agg(F.max_by(F.struct(F.col(group_col).alias("g"), F.col(value_col).alias("v")), order_key)
                        .alias("last"))
                   .collect())
    last_by_pid = {r["_pid"]: (r["last"]["g"], r["last"]["v"]) for r in lasts}
    pids = sorted(last_by_pid)
    carry_in: dict = {}
    prev = None
    for p in range(max(pids) + 2 if pids else 1):
        carry_in[p] = prev
        if p in last_by_pid:
            prev = last_by_pid[p]
    vtype = df.schema[value_col].dataType
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField(out_col, vtype)])
    gname, vname = group_col, value_col

    def scan(batches):
        carry = None
        first = True
        for pdf in batches:
            if pdf.empty:
                pdf[out_col] = pd.Series(dtype=object)
                yield pdf
                continue
            if first:
                carry = carry_in.get(int(pdf["_pid"].iat[0]))
                first = False
            shifted = pdf.groupby(gname, sort=False, dropna=False)[vname].shift(1)
            if carry is not None:
                g0 = pdf[gname].iat[0]
                same = (g0 == carry[0]) or (pd.isna(g0) and carry[0] is None)
                if same:
                    shifted.iat[0] = carry[1]
            pdf[out_col] = shifted
            carry = (pdf[gname].iat[-1], pdf[vname].iat[-1])
            yield pdf

    ship_package(ranged.sparkSession)
    return ranged.mapInPandas(scan, schema).drop("_pid")


def first_rows(df: DataFrame, order_cols: Sequence[str | Column], n: int, index_col: str | None = None) -> DataFrame:
    """The first n rows in the given order (ascending, nulls first), with an
    optional 0-based ``index_col``.

    Every partition keeps its own first n rows; only those are ordered
    globally, by the distributed row index, so no task merges them all."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))
    near = df.sortWithinPartitions(*_cols(order_cols)).withColumn("_place", place).where(F.col("_place") < n).drop("_place")
    name = index_col or "_first_rows_i"
    out = global_row_index(near, order_cols, name).where(F.col(name) < n)
    return out if index_col else out.drop(name)


def global_scan(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str, op: str,
                group_col: str | None = None) -> DataFrame:
    """Inclusive running ``min`` or forward fill (``last`` non-null value) of
    an integer column in the given order, restarting per ``group_col``.

    Like ``global_cumsum``: range-partitioned, one summary per partition on the
    driver, partitions stitched with those summaries."""
    if op not in ("min", "last"):
        raise ValueError(f"unknown scan {op!r}")
    order = ([group_col] if group_col else []) + list(order_cols)
    ranged = range_sorted(df, order)
    gkey = F.col(group_col) if group_col else F.lit(0)
    if op == "min":
        summary = F.min(value_col)
    else:
        summary = F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(),
                                                    F.struct(*[F.col(c) for c in order_cols])))
    def combine(earlier, later):
        if earlier is None or later is None:
            return earlier if later is None else later
        return later if op == "last" else min(earlier, later)

    carry_in = {k: v[0] for k, v in
                _carries(ranged.groupBy("_pid", gkey.alias("_g")).agg(summary.alias("_s")), ["_s"], combine).items()}
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField(out_col, T.LongType())])
    gname, vname = group_col, value_col

    def scan(batches):
        carry: dict = {}
        first = True
        pid = None
        for pdf in batches:
            if pdf.empty:
                pdf[out_col] = pd.Series(dtype="Int64")
                yield pdf
                continue
            if first:
                pid = int(pdf["_pid"].iat[0])
                first = False
            groups = pdf[gname] if gname else pd.Series(0, index=pdf.index)
            codes, uniq = pd.factorize(groups, use_na_sentinel=False)
            vals = pd.Series(pdf[vname].to_numpy(), dtype="Float64")
            seed = []
            for g in uniq:
                prev = carry[g] if g in carry else carry_in.get((pid, g))
                seed.append(prev)
            if op == "min":
                run = vals.groupby(codes).cummin().groupby(codes).ffill()
                base = pd.Series([seed[k] for k in codes], dtype="Float64")
                res = pd.concat([run, base], axis=1).min(axis=1, skipna=True)
            else:
                run = vals.groupby(codes).ffill()
                base = pd.Series([seed[k] for k in codes], dtype="Float64")
                res = run.fillna(base)
            pdf[out_col] = res.astype("Int64").to_numpy()
            last = pd.Series(res.to_numpy()).groupby(codes).last()
            for k, v in last.items():
                carry[uniq[k]] = None if pd.isna(v) else int(v)
            yield pdf

    ship_package(ranged.sparkSession)
    return ranged.mapInPandas(scan, schema).drop("_pid")
