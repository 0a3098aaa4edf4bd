"""The coupon-exposure training-table job as declared, resumable stages, and
a user-registered operator over the exposure table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans import exposure_training as et
from cohortkit.plans.jobs import JobStopped, register, run_job
from cohortkit.sources.stages import StageStore
from cohortkit.sources.tables import read_table
from cohortkit.storage import work_dir


@register("read_exposures", needs_spark=True)
def read_exposures_op(spark, folder: str, sample_date: str) -> DataFrame:
    return et.read_exposure_labels(spark, folder, sample_date)


@register("map_labels")
def map_labels_op(df: DataFrame) -> DataFrame:
    return et.map_labels(df)


@register("filter_labels")
def filter_labels_op(df: DataFrame, position: str = et.POSITION) -> DataFrame:
    return et.filter_labels(df, position)


@register("sample_labels")
def sample_labels_op(df: DataFrame, n_all_samples: int = et.N_ALL_SAMPLES, seed: int = 42) -> DataFrame:
    return et.sample_labels(df, int(n_all_samples), seed)


@register("read_login", needs_spark=True)
def read_login_op(spark, folder: str, sample_date: str) -> DataFrame:
    return et.login_source(spark, folder, sample_date)


@register("read_usage", needs_spark=True)
def read_usage_op(spark, folder: str) -> DataFrame:
    return et.usage_source(spark, folder)


@register("read_churn", needs_spark=True)
def read_churn_op(spark, folder: str, sample_date: str) -> DataFrame:
    return et.churn_source(spark, folder, sample_date)


@register("left_join")
def left_join_op(left: DataFrame, right: DataFrame, on: str = "member_id") -> DataFrame:
    return left.withColumn(on, F.col(on).cast("string")).join(right, on, "left")


@register("project")
def project_op(df: DataFrame, columns: list) -> DataFrame:
    return df.select(*columns)


def training_job_spec(folder: str, sample_date: str = et.SAMPLE_DATE, n_all: int = et.N_ALL_SAMPLES) -> dict:
    """The training-table job, declared as stages."""
    return {
        "global_args": {"folder": folder, "sample_date": sample_date, "n_all_samples": n_all},
        "stages": [
            {"name": "read", "op": "read_exposures",
             "args": {"folder": "${global_args.folder}", "sample_date": "${global_args.sample_date}"}},
            {"name": "map", "op": "map_labels", "inputs": ["read.0"]},
            {"name": "filter", "op": "filter_labels", "inputs": ["map.0"], "args": {"position": "W101"}},
            {"name": "sample", "op": "sample_labels", "inputs": ["filter.0"],
             "args": {"n_all_samples": "${global_args.n_all_samples}"}},
            {"name": "login", "op": "read_login", "after": ["sample"],
             "args": {"folder": "${global_args.folder}", "sample_date": "${global_args.sample_date}"}},
            {"name": "usage", "op": "read_usage", "after": ["sample"], "args": {"folder": "${global_args.folder}"}},
            {"name": "churn", "op": "read_churn", "after": ["sample"],
             "args": {"folder": "${global_args.folder}", "sample_date": "${global_args.sample_date}"}},
            {"name": "join_login", "op": "left_join", "inputs": ["sample.0", "login.0"]},
            {"name": "join_usage", "op": "left_join", "inputs": ["join_login.0", "usage.0"]},
            {"name": "join_churn", "op": "left_join", "inputs": ["join_usage.0", "churn.0"]},
            {"name": "write", "op": "project", "inputs": ["join_churn.0"], "args": {"columns": et.TRAINING_COLUMNS}},
        ],
    }


def declared_job_run(spark: SparkSession, folder: str) -> DataFrame:
    """The training table produced by running the declared job (final stage output)."""
    return run_job(spark, training_job_spec(folder))["write"]


def resumable_training_table(spark: SparkSession, folder: str, job_root: str,
                             stop_after: str | None = None) -> tuple[DataFrame, StageStore]:
    """Run the declared job with written stage outputs under ``job_root``."""
    store = StageStore(spark, job_root)
    return run_job(spark, training_job_spec(folder), store, stop_after)["write"], store


def job_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the job after its sample stage, then rerun it over the same folder:
    completed stages are reused, the rest computed."""
    root = work_dir(spark, "training-job")
    try:
        resumable_training_table(spark, folder, root, stop_after="sample")
    except JobStopped:
        pass
    final, store = resumable_training_table(spark, folder, root)
    if "sample_0" not in store.reused:
        raise RuntimeError("the sampled rows were not reused on resume")
    again, store = resumable_training_table(spark, folder, root)
    if store.computed:
        raise RuntimeError(f"a complete job recomputed stages {store.computed}")
    return again


@register("exposure_label_mix", n_outputs=2)
def exposure_label_mix(exposures: DataFrame, positions: list, labels: list) -> tuple[DataFrame, DataFrame]:
    """User operator with two outputs: the exposures shown in the given slots
    with the given labels, and their counts per slot and label."""
    rows = exposures.where(F.col("position_id").isin(list(positions)) & F.col("label_value").isin(list(labels)))
    counts = rows.groupBy("position_id", "label_value").agg(F.count(F.lit(1)).alias("n_rows"),
                                                            F.count_distinct("member_id").alias("n_members"))
    return rows, counts


@register("read_table", needs_spark=True)
def read_table_op(spark, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def registered_function_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Run the registered two-output operator as a stage; returns its second output."""
    spec = {"global_args": {"folder": folder},
            "stages": [{"name": "exposures", "op": "read_table",
                        "args": {"folder": "${global_args.folder}", "name": "coupon_exposures"}},
                       {"name": "mix", "op": "exposure_label_mix", "inputs": ["exposures.0"],
                        "args": {"positions": ["W101", "W102", "H201"], "labels": [0, 1, 2]}}]}
    return run_job(spark, spec)["mix.1"]


REGISTERED_FUNCTION_OPERATOR_SQL = """
SELECT position_id, label_value, count(*) AS n_rows, count(DISTINCT member_id) AS n_members
FROM coupon_exposures WHERE position_id IN ('W101', 'W102', 'H201') AND label_value IN (0, 1, 2)
GROUP BY 1, 2
"""
