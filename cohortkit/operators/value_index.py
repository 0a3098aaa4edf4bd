"""Distinct values of numeric columns in ascending order, with running counts.

Rows are counted once; percentiles, bin counts and every step of the iterative binning
methods then read this table, which is written once and has a row for each distinct value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import bin_id_expr, c, case_when, valid_number
from cohortkit.operators.primitives import global_cumsum
from cohortkit.storage import cut_lineage

INF = float("inf")


@dataclass
class Column:
    """Totals of one indexed column: rows, rows with a non-zero target, smallest and largest value."""

    rows: int
    positives: int
    low: float
    high: float


@dataclass
class ValueIndex:
    """``table`` has feature, value, n and n1 (rows with that value, and those of them with a non-zero
    target), c and c1 (both summed up to that value). ``columns`` has the features with finite values."""

    table: DataFrame
    columns: dict[str, Column]

    def of(self, features: Sequence[str]) -> DataFrame:
        return self.table.where(F.col("feature").isin(list(features)))

    def column(self, feature: str) -> Column:
        if feature not in self.columns:
            raise ValueError(f"column {feature!r} has no finite values")
        return self.columns[feature]

    def percentiles(self, probs: Mapping[str, Sequence[float]]) -> dict[str, list[float]]:
        """Linearly interpolated percentiles of several columns in one job, each with shares of its own."""
        places = {f: [(self.column(f).rows - 1) * float(p) for p in ps] for f, ps in probs.items()}
        wanted = sorted({(f, int(r)) for f, hs in places.items() for h in hs for r in (math.floor(h), math.ceil(h))})
        ranks = self.table.sparkSession.createDataFrame(wanted, "feature string, rank bigint")
        hits = self.table.join(F.broadcast(ranks), "feature").where("c - n <= rank AND rank < c")
        at = {(r["feature"], r["rank"]): r["value"] for r in hits.select("feature", "rank", "value").collect()}

        def value(feature: str, h: float) -> float:
            below, above = at[feature, math.floor(h)], at[feature, math.ceil(h)]
            return below + (h - math.floor(h)) * (above - below)

        return {f: [value(f, h) for h in hs] for f, hs in places.items()}

    def bin_counts(self, edges: Mapping[tuple[str, str], Sequence[float]]) -> dict[tuple[str, str], np.ndarray]:
        """Rows by bin and class (zero and non-zero target) for every (feature, name) in ``edges``, in one job."""
        out = {key: np.zeros((max(len(e) - 1, 1), 2), dtype=np.int64) for key, e in edges.items()}
        by_feature: dict[str, list] = {}
        for (feature, name), e in edges.items():
            by_feature.setdefault(feature, []).append(F.struct(F.lit(name).alias("name"), bin_id_expr(F.col("value"), e).alias("bin")))
        if not by_feature:
            return out
        bins = case_when([(F.col("feature") == f, F.array(*found)) for f, found in by_feature.items()])
        rows = (self.of(list(by_feature)).select("feature", "n", "n1", F.inline(bins)).groupBy("feature", "name", "bin")
                .agg(F.sum("n").alias("n"), F.sum("n1").alias("n1")))
        for r in rows.collect():
            out[r["feature"], r["name"]][r["bin"]] = (r["n"] - r["n1"], r["n1"])
        return out


def value_index(df: DataFrame, columns: Sequence[str], target: str | None = None, weight: str | None = None) -> ValueIndex:
    """Index the values of ``columns`` that are neither null nor NaN, in rows with a valid ``target``, if given.

    A row counts ``weight`` times (a column of whole numbers), or once. +inf and -inf count as maximum + 1
    and minimum - 1 of the finite values. Columns without finite values aren't indexed.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), c(name).cast("double").alias("value")) for name in columns])
    rows = df.where(valid_number(c(target))) if target else df
    times = (c(weight) if weight else F.lit(1)).cast("bigint")
    positive = F.when(c(target) != 0, times).otherwise(0) if target else F.lit(0)
    counts = (rows.select(F.inline(pairs), times.alias("n"), positive.cast("bigint").alias("n1")).where(valid_number(F.col("value")))
              .groupBy("feature", "value").agg(F.sum("n").alias("n"), F.sum("n1").alias("n1")).where("n > 0"))
    table = cut_lineage(global_cumsum(counts, ["value"], ["n", "n1"], ["c", "c1"], group_col="feature"))
    finite = F.when(F.abs("value") != F.lit(INF), F.col("value"))
    totals = table.groupBy("feature").agg(F.sum("n").alias("rows"), F.sum("n1").alias("positives"), F.min(finite).alias("low"),
                                          F.max(finite).alias("high"), F.min("value").alias("first"), F.max("value").alias("last"))
    found, moved = {}, []
    for r in totals.collect():
        if r["low"] is None:
            continue
        low, high = r["low"] - (r["first"] == -INF), r["high"] + (r["last"] == INF)
        found[r["feature"]] = Column(r["rows"], r["positives"], low, high)
        moved += [((F.col("feature") == r["feature"]) & (F.col("value") == F.lit(end)), F.lit(value))
                  for end, value, outside in ((-INF, low, r["first"]), (INF, high, r["last"])) if outside == end]
    if moved:
        table = table.withColumn("value", case_when(moved, F.col("value")))
    return ValueIndex(table, found)
