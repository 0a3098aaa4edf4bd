from cohortkit.sources import tables


def _frame(spark):
    rows = [(f"m{i:03d}", float(i) if i % 7 else float("nan"), None if i % 5 == 0 else "x") for i in range(250)]
    return spark.createDataFrame(rows, "id string, v double, t string").repartition(4)


def test_preview_pages_cover_every_row_once(spark):
    df = _frame(spark)
    seen = []
    for page in (1, 2, 3):
        rows = tables.preview_page(df, ["id"], page, 100).orderBy("row_number").collect()
        assert all(r["n_pages"] == 3 for r in rows)
        seen += [(r["row_number"], r["id"]) for r in rows]
    assert seen == [(i + 1, f"m{i:03d}") for i in range(250)]
    row = tables.preview_page(df, ["id"], 1, 10).orderBy("row_number").collect()[0]
    assert row["v"] is None and row["t"] == ""


def test_schema_table(spark):
    out = tables.schema_table(spark, _frame(spark)).collect()
    assert [(r["position"], r["name"], r["type"]) for r in out] == [(0, "id", "string"), (1, "v", "double"),
                                                                    (2, "t", "string")]
