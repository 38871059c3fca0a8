"""Shared training helpers for the classifiers."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.scratch import measure


def fit_classifier(
    training_df: DataFrame, label_col: str, estimator: Estimator, path: str
) -> PipelineModel | None:
    """Fit on ``features`` and a low-cardinality string ``label_col``, and save to ``path``, which must not exist.

    The model adds a ``predicted`` column. Return None if there are no training examples.
    """
    training_df, metrics = measure(
        training_df.select("features", label_col), labels=f"collect_set({label_col})"
    )
    labels = sorted(metrics["labels"])
    if not labels:
        return None
    label_index = f"double(array_position({sql.array(map(sql.literal, labels))}, {label_col}) - 1)"
    classifier = estimator.fit(
        training_df.selectExpr("features", f"{label_index} AS label")
    )
    model = PipelineModel(
        [
            classifier,
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
    )
    model.save(path)
    return model
