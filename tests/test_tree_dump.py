import math

from cohortkit.operators.tree_dump import score_with_dump

DUMP_SCHEMA = ("tree_id int, node_id int, split_feature string, split_condition double, yes_id int, no_id int, "
               "missing_id int, leaf_value double, base_score double")


def _route(nodes, row):
    i = 0
    while nodes[i][0] is not None:
        f, cond, yes, no, miss, _ = nodes[i]
        v = row[f]
        i = miss if v is None or (isinstance(v, float) and math.isnan(v)) else (yes if v < cond else no)
    return nodes[i][5]


def test_dump_scoring_matches_traversal(spark):
    trees = {
        0: {0: ("a", 2.5, 1, 2, 2, None), 1: (None, None, None, None, None, 0.4), 2: ("b", 1.0, 3, 4, 3, None),
            3: (None, None, None, None, None, -0.2), 4: (None, None, None, None, None, 0.7)},
        1: {0: ("b", 0.5, 1, 2, 1, None), 1: (None, None, None, None, None, 0.1),
            2: (None, None, None, None, None, -0.3)},
    }
    rows = [(t, n, *v[:5], v[5], 0.3) for t, nodes in trees.items() for n, v in nodes.items()]
    dump = spark.createDataFrame(rows, DUMP_SCHEMA)
    data = [("m1", 1.0, 0.0), ("m2", 3.0, 2.0), ("m3", None, 0.7), ("m4", 3.0, None), ("m5", float("nan"), 5.0)]
    df = spark.createDataFrame(data, "member_id string, a double, b double")
    scores, sql = score_with_dump(df, dump, ["member_id"])
    got = {r["member_id"]: r for r in scores.collect()}
    for mid, a, b in data:
        row = {"a": a, "b": b}
        margin = math.log(0.3 / 0.7) + sum(_route(trees[t], row) for t in trees)
        assert abs(got[mid]["margin"] - margin) < 1e-12
        assert got[mid]["prediction"] == (1 if 1 / (1 + math.exp(-margin)) >= 0.5 else 0)
    assert sql.startswith("SELECT")


def test_damaged_route_gives_null(spark):
    rows = [(0, 0, "a", 1.0, 1, None, 1, None, 0.5), (0, 1, None, None, None, None, None, 0.2, 0.5)]
    dump = spark.createDataFrame(rows, DUMP_SCHEMA)
    df = spark.createDataFrame([("x", 0.0), ("y", 5.0)], "member_id string, a double")
    got = {r["member_id"]: r for r in score_with_dump(df, dump, ["member_id"])[0].collect()}
    assert abs(got["x"]["margin"] - 0.2) < 1e-12
    assert got["y"]["margin"] is None and got["y"]["prediction"] is None
