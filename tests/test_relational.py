import pytest

from cohortkit.functions.predicates import conjunction, split_top_level, where
from cohortkit.operators import relational


def test_split_top_level_keeps_parentheses_and_quotes():
    text = "label_value IN (0, 1),\n channel = 'app' OR channel IS NULL, position_id <> 'W101,W102'"
    assert split_top_level(text) == ["label_value IN (0, 1)", "channel = 'app' OR channel IS NULL",
                                     "position_id <> 'W101,W102'"]
    assert conjunction(["a = 1 OR b = 2", "c = 3"]) == "(a = 1 OR b = 2) AND (c = 3)"


def test_where_shops(spark):
    shops = spark.createDataFrame([("harbour", 12, "Kiel"), ("station", 48, "Kiel"), ("market", 60, "Jena"),
                                   ("campus", 8, "Jena")], "shop string, seats long, city string")
    assert where(shops, ["seats > 10"]).count() == 3
    assert [r["shop"] for r in where(shops, "seats > 20, city == 'Jena'").collect()] == ["market"]


def test_unions(spark):
    a = spark.createDataFrame([(70, "latte"), (71, "mocha"), (71, "mocha")], "a long, b string")
    b = spark.createDataFrame([(71, "mocha"), (72, None), (70, "mocha"), (72, None)], "a long, b string")
    assert relational.union_relaxed(a, b).count() == 7
    assert relational.union_distinct(a, b).count() == 4
    c = spark.createDataFrame([(1,)], "a int")
    assert relational.union_relaxed(c, a.select("a")).schema["a"].dataType.simpleString() == "bigint"


def test_full_join_merges_key(spark):
    a = spark.createDataFrame([("1", "x"), ("2", "y")], "k string, v string")
    b = spark.createDataFrame([(2, "p"), (3, "q")], "k long, w string")
    out = sorted(r["k"] for r in relational.multi_join([a, b], "k", "full", "string").collect())
    assert out == ["1", "2", "3"]


def test_join_suffix_on_clash(spark):
    a = spark.createDataFrame([("1", "x")], "k string, v string")
    b = spark.createDataFrame([("1", "y")], "k string, v string")
    assert relational.multi_join([a, b], "k", "inner").columns == ["k", "v", "v_right"]


def test_union_horizontal_pads(spark):
    a = spark.createDataFrame([(i,) for i in range(5)], "x long")
    b = spark.createDataFrame([(i,) for i in range(2)], "y long")
    out = relational.union_horizontal(a, b, ["x"], ["y"]).orderBy("row_index").collect()
    assert [(r["row_index"], r["x"], r["y"]) for r in out] == [(1, 0, 0), (2, 1, 1), (3, 2, None), (4, 3, None), (5, 4, None)]


def test_sql_over_self(spark):
    df = spark.createDataFrame([(1,), (2,)], "a long")
    assert relational.run_sql_on(df, "SELECT sum(a) AS s FROM self").collect()[0]["s"] == 3
    assert relational.run_sql_on(df, "SELECT 'self' AS t FROM self").collect()[0]["t"] == "self"


def test_union_distinct_keeps_first_order(spark):
    a = spark.createDataFrame([(1, "x", 2), (2, "y", 1)], "a long, b string, o long")
    b = spark.createDataFrame([(3, "z", 0), (1, "x", 5)], "a long, b string, o long")
    out = [tuple(r) for r in relational.union_distinct(a, b, ["o"]).collect()]
    assert out == [(2, "y"), (1, "x"), (3, "z")]
