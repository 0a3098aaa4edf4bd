import numpy as np
import pytest

from cohortkit.operators import binning
from cohortkit.operators.value_index import value_index

INF = float("inf")


@pytest.fixture(scope="module")
def index(spark):
    rows = [(2.0, 5, 1, 2), (1.0, 5, 0, 1), (2.0, 7, 0, 1), (None, 5, 1, 1), (float("nan"), 5, 1, 1), (INF, 5, 1, 1),
            (-INF, None, 0, 3), (9.0, 5, None, 1)]
    return value_index(spark.createDataFrame(rows, "x double, y int, t int, w int"), ["x", "y"], "t", "w")


def test_counts_run_up_over_distinct_values(index):
    got = [tuple(r) for r in index.of(["x"]).orderBy("value").select("value", "n", "n1", "c", "c1").collect()]
    # infinities stand one beyond the finite values 1 and 2; the row without a target is left out
    assert got == [(0.0, 3, 0, 3, 0), (1.0, 1, 0, 4, 0), (2.0, 3, 2, 7, 2), (3.0, 1, 1, 8, 3)]
    assert (index.column("x").low, index.column("x").high, index.column("x").rows) == (0.0, 3.0, 8)


def test_percentiles_of_several_columns(index):
    got = index.percentiles({"x": [0, 0.3, 0.5, 1], "y": [0.5, 0.99]})
    assert np.allclose(got["x"], np.percentile([0, 0, 0, 1, 2, 2, 2, 3], [0, 30, 50, 100]))
    assert np.allclose(got["y"], np.percentile([5] * 6 + [7], [50, 99]))


def test_bin_counts_by_class(index):
    got = index.bin_counts({("x", "two"): [0, 2, 3], ("y", "one"): [5, 7]})
    assert got["x", "two"].tolist() == [[4, 0], [1, 3]] and got["y", "one"].sum() == 7


def test_column_without_finite_values(spark):
    df = spark.createDataFrame([(INF, 1.0), (None, 2.0)], "x double, y double")
    with pytest.raises(ValueError):
        value_index(df, ["x", "y"]).column("x")
    assert binning.fit_equal_freq(df, "y", 2).edges == [1.0, 1.5, 2.0]


def test_columns_are_split_alone_as_together(spark):
    random = np.random.default_rng(4)
    x, z = random.integers(0, 50, 500), random.integers(0, 9, 500)
    t = (x > 30) | (z > 5)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x, z, t)], "x double, z double, t int")
    together = binning.mdlp_edges(value_index(df, ["x", "z"], "t"), ["x", "z"])
    assert together == {f: binning.fit_mdlp(df, f, "t").edges for f in ("x", "z")}
    assert together == {"x": [-INF, 30.0, INF], "z": [-INF, 5.0, INF]}


def test_kmeans_with_fewer_values_than_centres(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 4, 4, 10]], "v double")
    assert binning.fit_kmeans(df, "v", 10).edges == [-INF, 2.5, 7.0, INF]
