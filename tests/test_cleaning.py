import math

import pytest

from cohortkit.operators import clean


@pytest.fixture
def nan_df(spark):
    rows = [(2.0, "mate"), (9.0, None), (None, "chai"), (float("nan"), ""), (4.0, "cocoa")]
    return spark.createDataFrame(rows, "num_col double, str_col string")


def _col(df, name):
    return [r[name] for r in df.collect()]


def test_mean_median_min_max_fill(nan_df):
    for method, value in (("mean", 5.0), ("median", 4.0), ("min", 2.0), ("max", 9.0)):
        out = _col(clean.fill_missing(nan_df, [{"col": "num_col", "method": method}]), "num_col")
        assert [round(x, 6) for x in out] == [2.0, 9.0, value, value, 4.0]


def test_constant_fill_text_treats_empty_as_missing(nan_df):
    out = _col(clean.fill_missing(nan_df, [{"col": "str_col", "method": "custom", "fill_value": "MISSING"}]), "str_col")
    assert out == ["mate", "MISSING", "chai", "MISSING", "cocoa"]


def test_numeric_method_on_text_is_skipped(nan_df):
    out = _col(clean.fill_missing(nan_df, [{"col": "str_col", "method": "mean"}]), "str_col")
    assert out == ["mate", None, "chai", "", "cocoa"]


def test_drop_missing(nan_df):
    assert clean.drop_missing(nan_df, ["num_col", "str_col"]).count() == 2
    assert clean.drop_missing(nan_df, ["num_col"]).count() == 3


def test_unknown_method_raises(nan_df):
    with pytest.raises(ValueError):
        clean.fill_missing(nan_df, [{"col": "num_col", "method": "bogus"}])


def test_scaling(spark):
    df = spark.createDataFrame([(4 * i, 3 * i - 40, 7) for i in (9, 2, 5, 10)], "A long, B long, D long")
    mm = clean.minmax_scale(df).collect()
    assert [r["A"] for r in mm] == [0.875, 0.0, 0.375, 1.0]
    assert all(r["D"] is None for r in mm)
    z = [r["B"] for r in clean.zscore_scale(df, ["B"]).collect()]
    mean = sum(z) / 4
    sd = math.sqrt(sum((x - mean) ** 2 for x in z) / 3)
    assert abs(mean) < 1e-12 and abs(sd - 1) < 1e-12


def test_iqr_clip_per_group(spark):
    rows = [("a", float(x)) for x in [1, 2, 3, 4, 100]] + [("b", float(x)) for x in [10, 11, 12, 13, -50]]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {(r["g"], i): r["x"] for i, r in enumerate(clean.iqr_clip(df, "x", "g").orderBy("g").collect())}
    assert out[("a", 4)] == 4 + 1.5 * 2  # Q1 = 2, Q3 = 4
    assert out[("a", 0)] == 1.0
