"""Loading a boosted-tree model from its JSON file.

The file holds parallel arrays per tree, indexed by node. They become the node rows that
``tree_dump`` writes as SQL, so a model file is scored by Spark like a stored dump.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.tree_dump import scoring_sql
from cohortkit.storage import path_exists

ARRAYS = ("left_children", "right_children", "split_indices", "split_conditions", "default_left")


def model_nodes(text: str) -> list[dict]:
    """Node rows of a model document; raises ValueError for any other document."""
    try:
        learner = json.loads(text)["learner"]
        names = learner["feature_names"]
        base = learner["learner_model_param"]["base_score"]
        trees = [[tree[name] for name in ARRAYS] for tree in learner["gradient_booster"]["model"]["trees"]]
    except (KeyError, TypeError, json.JSONDecodeError) as error:
        raise ValueError("not a boosted-tree model in JSON") from error
    rows = []
    for tree_id, arrays in enumerate(trees):
        for node_id, (left, right, index, condition, default_left) in enumerate(zip(*arrays, strict=True)):
            leaf = left == -1
            rows.append({
                "tree_id": tree_id, "node_id": node_id, "base_score": None if base is None else float(base),
                "split_feature": None if leaf or index is None else names[index],
                "split_condition": None if leaf else condition, "leaf_value": condition if leaf else None,
                "yes_id": None if leaf else left, "no_id": None if leaf else right,
                "missing_id": None if leaf or default_left is None else left if default_left else right})
    return rows


def load_model(spark: SparkSession, path: str) -> list[dict]:
    """Node rows of the model file at ``path``. A model has a fixed size, so it is read whole."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return model_nodes(spark.read.text(path, wholetext=True).first()[0])


def score_with_model_file(df: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``df`` with margin, probability and prediction by the model file.

    All three are null for rows whose route needs an entry that the file leaves null."""
    return df.sparkSession.sql(scoring_sql(load_model(df.sparkSession, path), "{t}", keep), t=df)
