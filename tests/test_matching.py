import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import matching


def _pool(spark, t, c, parts=3):
    rows = [(1, f"t{i:04d}", float(s)) for i, s in enumerate(t)] + [(0, f"c{i:04d}", float(s)) for i, s in enumerate(c)]
    return spark.createDataFrame(rows, "_role int, _id string, _score double").repartition(parts)


def _sequential(t, c, caliper, capacity=1, strict=False):
    """The rule as stated: treated in id order, nearest free control, ties by id."""
    free = {f"c{i:04d}": s for i, s in enumerate(c)}
    pairs = []
    for i, s in enumerate(t):
        tid = f"t{i:04d}"
        for _ in range(capacity):
            if not free:
                break
            cid = min(free, key=lambda k: (abs(s - free[k]), k))
            d = abs(s - free[cid])
            if d > caliper or (strict and d >= caliper):
                break
            pairs.append((tid, cid))
            del free[cid]
    return pairs


@pytest.mark.parametrize("seed,caliper", [(0, 0.2), (1, 0.01), (2, 0.05)])
def test_nearest_equals_sequential_rule(spark, seed, caliper):
    rng = np.random.default_rng(seed)
    t = np.round(rng.beta(2, 2, 120), 3)
    c = np.round(rng.beta(2.2, 2.1, 200), 3)
    got = sorted((r["id_treated"], r["id_control"]) for r in matching.match_nearest(_pool(spark, t, c), caliper).collect())
    assert got == sorted(_sequential(t, c, caliper))


@pytest.mark.parametrize("n_treated,n_control,decimals,block_rows", [(300, 260, 2, 20), (250, 60, 6, 12), (90, 200, 1, 15)])
def test_nearest_over_many_blocks(spark, n_treated, n_control, decimals, block_rows):
    rng = np.random.default_rng(n_treated)
    t, c = np.round(rng.beta(2.5, 2, n_treated), decimals), np.round(rng.beta(2, 2.5, n_control), decimals)
    pairs = matching.match_nearest(_pool(spark, t, c), 0.2, block_rows=block_rows)
    assert sorted((r["id_treated"], r["id_control"]) for r in pairs.collect()) == sorted(_sequential(t, c, 0.2))


@pytest.mark.parametrize("common,caliper", [(0.5, 0.2), (0.0, 1.0), (1.0, 0.3)])
def test_common_score_is_spread_over_blocks(spark, common, caliper):
    rng = np.random.default_rng(int(10 * common))
    t, c = np.round(rng.uniform(size=70), 1), np.round(rng.uniform(size=50), 1)
    t[rng.uniform(size=70) < 0.3], c[rng.uniform(size=50) < 0.5] = common, common
    pairs = matching.match_nearest(_pool(spark, t, c), caliper, block_rows=7)
    assert sorted((r["id_treated"], r["id_control"]) for r in pairs.collect()) == sorted(_sequential(t, c, caliper))


def test_no_block_outgrows_its_size():
    numbers = list(range(100))
    scores = [0.1] * 5 + [0.5] * 80 + [0.7] * 15
    blocks = matching.Blocks([("g", scores[i], numbers[i]) for i in range(0, 100, 10)])
    at = blocks.locate(pd.Series(["g"] * 100), pd.Series(scores), pd.Series(numbers))
    assert np.bincount(at).max() <= 20 and (np.diff(at) >= 0).all()


def test_groups_are_matched_apart(spark):
    rng = np.random.default_rng(11)
    sides = {g: (np.round(rng.uniform(size=40), 2), np.round(rng.uniform(size=n), 2)) for g, n in (("a", 30), ("b", 50), ("c", 0))}
    pool = None
    for g, (t, c) in sides.items():
        part = _pool(spark, t, c).selectExpr(f"'{g}' AS g", "*")
        pool = part if pool is None else pool.unionByName(part)
    got = sorted((r["g"], r["id_treated"], r["id_control"])
                 for r in matching.match_nearest(pool, 0.1, ["g"], block_rows=10).collect())
    assert got == sorted((g, *pair) for g, (t, c) in sides.items() for pair in _sequential(t, c, 0.1))


def test_nearest_tiny(spark):
    got = sorted((r["score_treated"], r["score_control"])
                 for r in matching.match_nearest(_pool(spark, [0.30, 0.32], [0.31, 0.40]), 0.2).collect())
    assert got == [(0.30, 0.31), (0.32, 0.40)]


def test_radius_equals_sequential_rule(spark):
    rng = np.random.default_rng(7)
    t, c = np.round(rng.uniform(size=80), 2), np.round(rng.uniform(size=150), 2)
    got = sorted((r["id_treated"], r["id_control"]) for r in matching.match_radius(_pool(spark, t, c), 0.05).collect())
    free = {f"c{i:04d}": s for i, s in enumerate(c)}
    ref = []
    for i, s in enumerate(t):
        for cid in sorted(k for k, v in free.items() if abs(s - v) <= 0.05):
            ref.append((f"t{i:04d}", cid))
            del free[cid]
    assert got == sorted(ref)


def test_radius_tiny(spark):
    got = sorted((r["score_treated"], r["score_control"])
                 for r in matching.match_radius(_pool(spark, [0.30, 0.34], [0.31, 0.33, 0.36]), 0.05).collect())
    assert got == [(0.30, 0.31), (0.30, 0.33), (0.34, 0.36)]


@pytest.mark.parametrize("block_rows,kernel,reach", [(None, "epanechnikov", 0.2), (9, "epanechnikov", 0.2), (9, "gaussian", 9.0)])
def test_kernel_stop_rule(spark, block_rows, kernel, reach):
    rng = np.random.default_rng(3)
    t, c = np.round(rng.uniform(size=60), 3), np.round(rng.uniform(size=50), 3)
    got = [(r["id_treated"], r["id_control"]) for r in matching.match_kernel(_pool(spark, t, c), 0.2, 2, block_rows, kernel).collect()]
    ref = []
    free = {f"c{i:04d}": s for i, s in enumerate(c)}
    stop = False
    for i, s in enumerate(t):
        for _ in range(2):
            cands = [k for k in free if abs(s - free[k]) < reach]
            if not cands:
                break
            cid = min(cands, key=lambda k: (abs(s - free[k]), k))
            ref.append((f"t{i:04d}", cid))
            del free[cid]
            if len(ref) + 2 > len(c):
                stop = True
                break
        if stop:
            break
    assert sorted(got) == sorted(ref)


def test_kernel_weights(spark):
    pool = _pool(spark, [0.5], [0.6, 0.9])
    weight = {kernel: matching.match_kernel(pool, 0.2, 1, kernel=kernel).first()["weight"] for kernel in ("epanechnikov", "gaussian")}
    assert np.allclose([weight["epanechnikov"], weight["gaussian"]], [0.75, 0.8824969])  # exp(-1/8)
    with pytest.raises(ValueError):
        matching.match_kernel(pool, 0.2, 1, kernel="flat")


def test_empty_cohort_gives_no_pairs(spark):
    assert matching.match_nearest(_pool(spark, [0.5], []), 0.2).count() == 0


@pytest.mark.parametrize("caliper,decimals", [(0.2, 1), (0.05, 2), (0.013, 3)])
def test_radius_with_ties_and_edges(spark, caliper, decimals):
    rng = np.random.default_rng(int(caliper * 1000))
    t = np.round(rng.uniform(size=90), decimals)
    c = np.round(rng.uniform(size=140), decimals)
    got = sorted((r["id_treated"], r["id_control"]) for r in matching.match_radius(_pool(spark, t, c, 5), caliper).collect())
    ref = []
    for j, s in enumerate(c):
        near = [i for i, v in enumerate(t) if abs(v - s) <= caliper]
        if near:
            ref.append((f"t{min(near):04d}", f"c{j:04d}"))
    assert got == sorted(ref)
