"""Inputs of one class, constant columns, equal rows and extreme numbers."""

import pytest

from cohortkit.operators import correlation, profile


def test_constant_feature_has_no_correlation(spark):
    rows = spark.createDataFrame([(7.0, float(i), i % 2) for i in range(8)], "same double, x double, y int")
    found = {r["feature"]: r for r in correlation.correlation_screen(rows, ["same", "x"], "y").collect()}
    assert found["same"]["pearson"] is None and found["same"]["spearman"] is None
    assert not found["same"]["keep_pearson"] and not found["same"]["keep_spearman"]
    assert abs(found["x"]["pearson"] - 2 / 84**0.5) < 1e-12


def test_numbers_in_plain_decimals(spark):
    from pyspark.sql import functions as F

    values = [1e25, -2.5e-20, 1.25e7, 123456789.5, 0.5, 1e7, -1.0e20]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in rows.select(profile._number_text(F.col("v"))).collect()] == [
        "10000000000000000000000000.0", "-0.000000000000000000025", "12500000.0", "123456789.5", "0.5", "10000000.0",
        "-100000000000000000000.0"]


def test_unknown_histogram_method(spark):
    with pytest.raises(ValueError):
        profile.histograms(spark.range(3), ["id"], "by_hand")
