import json
import math

import pytest

from cohortkit.operators.boosted_json import load_model, score_with_model_file


def _write(spark, folder, document):
    path = str(folder / "model")
    spark.createDataFrame([(json.dumps(document),)], "value string").coalesce(1).write.text(path)
    return path


def test_model_file_routes_missing_values_and_null_entries(spark, tmp_path):
    tree = {"left_children": [1, -1, 3, -1, None], "right_children": [2, -1, 4, -1, None], "split_indices": [0, 0, 1, 0, None],
            "split_conditions": [10.0, 0.5, 1.0, -0.25, None], "default_left": [1, 0, 0, 0, None]}
    path = _write(spark, tmp_path, {"learner": {"feature_names": ["age", "visits"], "learner_model_param": {"base_score": 0.5},
                                                "gradient_booster": {"model": {"trees": [tree]}}}})
    rows = [("young", 5.0, 0.0), ("no age", None, 0.0), ("nan age", math.nan, 0.0), ("few visits", 10.0, 0.5), ("damaged", 20.0, 3.0),
            ("no visits", 20.0, None)]
    df = spark.createDataFrame(rows, "id string, age double, visits double")
    got = {r["id"]: (r["margin"], r["prediction"]) for r in score_with_model_file(df, path, ["id"]).collect()}
    assert got == {"young": (0.5, 1), "no age": (0.5, 1), "nan age": (0.5, 1), "few visits": (-0.25, 0), "damaged": (None, None),
                   "no visits": (None, None)}


def test_missing_and_unknown_files_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "nothing"))
    with pytest.raises(ValueError):
        load_model(spark, _write(spark, tmp_path, {"learner": {"gradient_booster": {"name": "linear"}}}))
