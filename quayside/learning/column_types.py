"""Classifier that predicts a column's data type category from its values, trained on mapped columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions import sql
from quayside.functions.casts import cast_to, parse_type
from quayside.learning.training import fit_classifier
from quayside.operators.cells import ColumnIndex, IndexedColumn
from quayside.operators.frames import aggregate
from quayside.operators.lookups import COLUMN_KEY
from quayside.plans.mapping import Mapping
from quayside.sources.deliveries import DELIVERY_KEY

MIN_VALUES = 5

# Each expression is averaged over a column's values. These means are the model's only features.
_FEATURE_EXPRESSIONS = (
    "value RLIKE '^[+-]?[0-9]++$'",
    "value RLIKE '^[+-]?[0-9]*+[.][0-9]++$'",
    "value RLIKE '^0[0-9]'",
    "value RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'",
    "value RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:'",
    f"{cast_to('value', 'bool')} IS NOT NULL",
    "length(value)",
    "length(trim(LEADING '0' FROM value))",
)


def build_column_examples(staged: DataFrame, mapping: Mapping) -> DataFrame:
    """Return ``features`` and ``declared_kind`` per delivery and column with at least ``MIN_VALUES`` non-null values."""
    column_index = ColumnIndex(mapping)
    column_stats = aggregate(
        column_index.explode(staged).dropna(subset="value"),
        COLUMN_KEY,
        n_values="count(*)",
        means=sql.array(
            f"round(sum(bigint({expr})) / count(*), 2)" for expr in _FEATURE_EXPRESSIONS
        ),
    )
    return (
        column_stats.filter(f"n_values >= {MIN_VALUES}")
        .selectExpr(
            *DELIVERY_KEY,
            *column_index.names(),
            f"{column_index.constant(_declared_kind)} AS declared_kind",
            "means",
        )
        .withColumn("features", array_to_vector(col("means")))
    )


def train(examples: DataFrame, path: str) -> PipelineModel | None:
    """Train a decision tree to predict ``declared_kind`` and save the model to ``path``."""
    # The tree samples its split candidates, so partition and sort by content to make training deterministic.
    n_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_examples = examples.repartition(
        n_partitions, "task_id"
    ).sortWithinPartitions("means", "declared_kind")
    return fit_classifier(
        sorted_examples,
        "declared_kind",
        DecisionTreeClassifier(maxDepth=8, seed=0),
        path,
    )


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add a ``predicted_kind`` column, which is null if ``model`` is None."""
    if model is None:
        return examples.selectExpr("*", f"{sql.NULL_TEXT} AS predicted_kind")
    return model.transform(examples).select(
        *examples.columns, col("predicted").alias("predicted_kind")
    )


def _declared_kind(each: IndexedColumn) -> str:
    declared_type = parse_type(each.column.type_name)
    return declared_type.kind if declared_type else "text"
