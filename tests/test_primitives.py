import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohortkit.operators.primitives import average_rank, global_cumsum, global_row_index, quantiles


def _frame(spark, values, parts):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v double").repartition(parts)


def test_global_row_index_is_dense_and_partition_independent(spark):
    vals = [3.0, 1.0, 2.0, 2.0, 5.0, 1.0, 9.0, 0.5] * 7
    seen = []
    for parts in (1, 4, 17):
        df = _frame(spark, vals, parts)
        got = global_row_index(df, ["v", "k"], "i").select("k", "i").collect()
        idx = sorted(r["i"] for r in got)
        assert idx == list(range(len(vals)))
        seen.append(sorted((r["k"], r["i"]) for r in got))
    assert seen[0] == seen[1] == seen[2]


def test_average_rank_matches_pandas(spark):
    rng = np.random.default_rng(3)
    vals = [float(x) for x in rng.integers(0, 20, 300)] + [float("nan"), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k long, v double").repartition(5)
    got = {r["k"]: r["rank"] for r in average_rank(df, "v").collect()}
    ref = pd.Series(vals[:300]).rank(method="average")
    for i in range(300):
        assert abs(got[i] - ref[i]) < 1e-9
    assert got[300] is None and got[301] is None


def test_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=1000)
    df = _frame(spark, [float(x) for x in vals], 6)
    probs = [0, 0.1, 0.25, 0.5, 0.9, 1]
    got = quantiles(df, "v", probs)[0]
    assert np.allclose(got, np.percentile(vals, [p * 100 for p in probs]), atol=1e-12)


def test_quantiles_by_cumulative_count_path(spark):
    from cohortkit.operators import primitives

    vals = [float(x % 37) for x in range(500)]
    df = _frame(spark, vals, 4)
    valid = df.select(F.lit(0).alias("_g"), F.col("v").alias("_v"))
    got = primitives._quantiles_by_cumulative_count(valid, [0.0, 0.33, 0.5, 1.0], {0: 500})[0]
    assert np.allclose(got, np.percentile(vals, [0, 33, 50, 100]))


def test_grouped_cumsum(spark):
    rows = [(g, i, float(i % 3)) for g in ("a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i long, v double").repartition(7)
    got = {(r["g"], r["i"]): r["c"] for r in global_cumsum(df, ["i"], ["v"], ["c"], group_col="g").collect()}
    for g in ("a", "b"):
        run = 0.0
        for i in range(40):
            run += i % 3
            assert got[(g, i)] == run


def test_global_lag_spans_partitions(spark):
    from cohortkit.operators.primitives import global_lag

    rows = [("hot", i) for i in range(0, 300, 3)] + [("a", i) for i in range(5)] + [("b", 7)]
    df = spark.createDataFrame(rows, "g string, t long").repartition(5)
    got = {(r["g"], r["t"]): r["p"] for r in global_lag(df, ["t"], "t", "p", "g").collect()}
    assert got[("hot", 0)] is None and got[("hot", 3)] == 0 and got[("hot", 297)] == 294
    assert got[("a", 0)] is None and got[("a", 4)] == 3 and got[("b", 7)] is None


def test_global_scan_min_and_last(spark):
    from cohortkit.operators.primitives import global_scan

    rows = [("g", i, (97 * i) % 50 if i % 4 else None) for i in range(200)] + [("h", i, i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, t long, v long").repartition(6)
    mins = {(r["g"], r["t"]): r["m"] for r in global_scan(df, ["t"], "v", "m", "min", "g").collect()}
    last = {(r["g"], r["t"]): r["l"] for r in global_scan(df, ["t"], "v", "l", "last", "g").collect()}
    run_min, run_last = None, None
    for g, t, v in rows[:200]:
        if v is not None:
            run_min = v if run_min is None else min(run_min, v)
            run_last = v
        assert mins[(g, t)] == run_min and last[(g, t)] == run_last
    assert mins[("h", 5)] == 0 and last[("h", 5)] == 5


def test_running_values_of_many_groups_and_a_hot_one(spark):
    from cohortkit.operators.primitives import global_cumsum, global_scan

    rows = [(None if g == 5 else f"g{g:03d}", t, (g * 7 + t * 3) % 11) for g in range(120) for t in range(400 if g == 60 else 3)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(5)
    sums = {(r["g"], r["t"]): r["s"] for r in global_cumsum(df, ["t"], ["v"], ["s"], "g").collect()}
    least = {(r["g"], r["t"]): r["m"] for r in global_scan(df, ["t"], "v", "m", "min", "g").collect()}
    total, low = {}, {}
    for g, t, v in rows:
        total[g], low[g] = total.get(g, 0) + v, min(low.get(g, v), v)
        assert (sums[g, t], least[g, t]) == (total[g], low[g])
