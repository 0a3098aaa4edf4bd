"""One scoring entry for fitted models: scorecards and boosted trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortkit.operators.evaluate import predict_label
from cohortkit.operators.scorecard import ScoreCard


def predict(model, df: DataFrame, features: Sequence[str] | None = None, keep: Sequence[str] | None = None,
            threshold: float = 0.5) -> DataFrame:
    """Append ``y_score`` (P(class 1)) and ``y_pred`` (y_score > threshold).

    A ``ScoreCard`` also appends its integer ``score``; a boosted-tree model
    from ``trees.train_gbt`` needs its feature list and keeps ``keep``
    columns (default: all input columns)."""
    if not 0 <= threshold <= 1:
        raise ValueError("threshold must lie in [0, 1]")
    if isinstance(model, ScoreCard):
        out = model.score(df, "y_score", "score")
    else:
        from cohortkit.operators.trees import predict_proba

        if features is None:
            raise ValueError("a tree model needs its feature list")
        out = predict_proba(model, df, features, list(keep or df.columns), "y_score")
    return out.withColumn("y_pred", predict_label(out["y_score"], threshold))
