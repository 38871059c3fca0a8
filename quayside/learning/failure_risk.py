"""Predict the probability that a task fails, using features available when it starts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.functions.status import COMPLETED, is_error
from quayside.operators.frames import aggregate
from quayside.scratch import measure

# Features are hashed, so null and unseen categories need no special handling.
_FEATURE_EXPRESSIONS = {
    "source_trait": "coalesce(concat('=', import_name), '')",
    "user_trait": "maintainer_user",
    "role_trait": "maintainer_role",
    "weekend_trait": "string(weekday(start_time) >= 5)",
    "shift_trait": "string(hour(start_time) div 6)",
}
_N_FEATURES = 1 << 14
# L2 penalty on the summed loss. Without standardisation, it shrinks the coefficients of rare categories the most.
_REGULARIZATION_STRENGTH = 3.0


def with_outcome(tasks: DataFrame) -> DataFrame:
    """Add a ``failed`` label based on each task's current status, or null if it has no outcome yet."""
    failed = (
        f"CASE WHEN {is_error()} THEN true WHEN status = '{COMPLETED}' THEN false END"
    )
    return tasks.withColumn("failed", F.expr(failed))


def train(tasks: DataFrame, path: str) -> PipelineModel | None:
    """Fit a model on the labelled tasks and save it to ``path``. Return None if no tasks are labelled."""
    labelled_df = _with_feature_columns(tasks.dropna(subset="failed")).selectExpr(
        *_FEATURE_EXPRESSIONS, "double(failed) AS label"
    )
    # Collapse identical rows into one weighted example, so training iterates over distinct feature combinations.
    training_df, metrics = measure(
        aggregate(labelled_df, labelled_df.columns, weight="count(*)"), n="sum(weight)"
    )
    if not metrics["n"]:
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=_N_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_STRENGTH / metrics["n"],
        standardization=False,
        maxIter=30,
        family="binomial",
    )
    PipelineModel([hasher, regression.fit(hasher.transform(training_df))]).save(path)
    # Reload to drop the training summary, which references the SparkSession and cannot be serialised to executors.
    return PipelineModel.load(path)


def predict(model: PipelineModel | None, tasks: DataFrame) -> DataFrame:
    """Add the failure probability as ``risk`` (0.5 without a model), rounded to hide parallel summation noise."""
    if model is None:
        return tasks.withColumn("risk", lit(0.5))
    risk = F.round(vector_to_array(col("probability"))[1], 4)
    return model.transform(_with_feature_columns(tasks)).select(
        *tasks.columns, risk.alias("risk")
    )


def _with_feature_columns(tasks: DataFrame) -> DataFrame:
    return tasks.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items())
    )
