from cohortkit.operators import profile


def _visits(spark):
    rows = [(0, 2.5, "tea"), (5, 7.25, "tea"), (5, 0.5, "juice"), (None, 1.0, "milk"), (9, 3.0, None), (20, 4.0, "tea"),
            (11, 6.5, "juice")]
    return spark.createDataFrame(rows, "visits long, spend double, drink string")


def test_column_profile(spark):
    rows = {r["column"]: r for r in profile.column_profile(_visits(spark), ["visits", "spend", "drink"]).collect()}
    assert rows["visits"]["max"] == "20" and rows["visits"]["min"] == "0"
    assert rows["visits"]["null_count"] == 1 and rows["visits"]["n_unique"] == 5
    assert abs(rows["visits"]["mean"] - 50 / 6) < 1e-6
    assert rows["spend"]["max"] == "7.25"
    assert rows["drink"]["mean"] is None and rows["drink"]["std"] is None and rows["drink"]["n_unique"] == 3


def test_all_null_column(spark):
    df = spark.createDataFrame([(1, None)] * 10, "D long, F double")
    r = {x["column"]: x for x in profile.column_profile(df, ["D", "F"]).collect()}
    assert r["F"]["null_count"] == 10 and r["F"]["n_unique"] == 0 and r["F"]["max"] is None
    assert r["D"]["max"] == r["D"]["min"] == "1"


def test_equal_width_distribution(spark):
    out = profile.equal_width_distribution(_visits(spark), "visits", 5).orderBy("bin").collect()
    assert [r["count"] for r in out] == [1, 2, 2, 0, 1]
    assert out[0]["label"] == "0.00~4.00"


def test_top_categories(spark):
    df = spark.createDataFrame([(x,) for x in "aaabbcdde"] + [(None,)], "c string")
    out = [(r["rank"], r["value"], r["count"]) for r in profile.top_categories(df, "c", 3).orderBy("rank").collect()]
    assert out == [(1, "a", 3), (2, "b", 2), (3, "Others", 4)]


def test_value_counts_keeps_null(spark):
    df = spark.createDataFrame([("x",), (None,), (None,)], "c string")
    got = {r["value"]: r["count"] for r in profile.value_counts(df, "c").collect()}
    assert got == {"x": 1, None: 2}


def test_histograms_mixed_columns(spark):
    rows = [(20 + i, f"c{i % 4}") for i in range(40)]
    df = spark.createDataFrame(rows, "age long, city string")
    out = profile.histograms(df, ["age", "city"], custom_bins='{"age": [20, 30, 40, 50]}', n_bins=3).collect()
    ages = [(r["bin_id"], r["count"]) for r in out if r["column"] == "age"]
    assert sorted(ages) == [(0, 10), (1, 10), (2, 10), (3, 10)]
    cities = sorted((r["bin_id"], r["label"], r["count"]) for r in out if r["column"] == "city")
    assert cities == [(0, "c0", 10), (1, "c1", 10), (2, "Others", 20)]
