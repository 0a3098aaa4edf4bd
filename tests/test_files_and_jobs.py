import pytest
from pyspark.sql import functions as F

from cohortkit.plans.jobs import JobStopped, register, run_job, substitute
from cohortkit.sources.stages import StageStore
from cohortkit.sources.tables import export_table, read_csv_export


def test_export_replaces_the_earlier_one(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, " x ")], "k long, t string")
    parquet, text = str(tmp_path / "p"), str(tmp_path / "c")
    export_table(df.where("k = 1"), parquet, text)
    export_table(df, parquet, text)
    assert sorted(tuple(r) for r in spark.read.parquet(parquet).collect()) == [(1, None), (2, " x ")]
    assert sorted(tuple(r) for r in read_csv_export(spark, text, df.schema).collect()) == [(1, None), (2, " x ")]
    broken = df.withColumn("k", F.raise_error(F.lit("a fault made up for this test")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        export_table(broken, parquet)
    assert spark.read.parquet(parquet).count() == 2


def test_substitution_keeps_types():
    g = {"n": 5, "d": "2024-09-30"}
    assert substitute("${global_args.n}", g) == 5
    assert substitute("/x/${global_args.d}/y", g) == "/x/2024-09-30/y"
    assert substitute({"a": ["${global_args.d}"]}, g) == {"a": ["2024-09-30"]}


@register("test_source", needs_spark=True)
def _source(spark, n: int):
    return spark.range(n).withColumn("v", F.col("id") % 3)


@register("test_split", n_outputs=2)
def _split(df, keep: int):
    return df.where(F.col("v") == keep), df.where(F.col("v") != keep)


def test_run_job_outputs_order_and_resume(spark, tmp_path):
    spec = {"global_args": {"n": 30},
            "stages": [{"name": "b", "op": "test_split", "inputs": ["a.0"], "args": {"keep": 1}},
                       {"name": "a", "op": "test_source", "args": {"n": "${global_args.n}"}}]}
    out = run_job(spark, spec)
    assert out["b.0"].count() == 10 and out["b.1"].count() == 20
    store = StageStore(spark, str(tmp_path / "job"))
    with pytest.raises(JobStopped):
        run_job(spark, spec, store, stop_after="a")
    store2 = StageStore(spark, str(tmp_path / "job"))
    out2 = run_job(spark, spec, store2)
    assert store2.reused == ["a_0"] and out2["b.1"].count() == 20
    store3 = StageStore(spark, str(tmp_path / "job"))
    run_job(spark, spec, store3)
    assert store3.computed == []


@register("test_read", needs_spark=True)
def _read(spark, path: str):
    return spark.read.parquet(path)


def test_job_recomputes_only_what_changed(spark, tmp_path):
    table = str(tmp_path / "a table")
    spark.range(6).withColumn("v", F.col("id") % 3).write.parquet(table)

    def run(keep=1, n=5):
        store = StageStore(spark, str(tmp_path / "job"))
        out = run_job(spark, {"stages": [
            {"name": "read", "op": "test_read", "args": {"path": table}},
            {"name": "other", "op": "test_source", "args": {"n": n}},
            {"name": "part", "op": "test_split", "inputs": ["read"], "args": {"keep": keep}}]}, store)
        return sorted(store.computed), out["part.0"].count()

    assert run() == (["other_0", "part_0", "part_1", "read_0"], 2)
    assert run() == ([], 2)
    assert run(keep=7) == (["part_0", "part_1"], 0)
    assert run(n=6) == (["other_0"], 2)  # the output for keep=1 is still there
    spark.range(1, 2).withColumn("v", F.col("id") % 3).write.mode("append").parquet(table)
    assert run(n=6) == (["part_0", "part_1", "read_0"], 3)


def test_cycle_and_unknown_operator(spark):
    with pytest.raises(ValueError):
        run_job(spark, {"stages": [{"name": "a", "op": "test_split", "inputs": ["b.0"], "args": {"keep": 1}},
                                   {"name": "b", "op": "test_split", "inputs": ["a.0"], "args": {"keep": 1}}]})
    with pytest.raises(ValueError):
        run_job(spark, {"stages": [{"name": "a", "op": "nope"}]})
