"""Jobs that train a model on data before a cutoff, save it, and score data from the cutoff onwards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import sql
from quayside.jobs.defaults import TRAINING_CUTOFF
from quayside.learning import column_types, failure_risk, source_recognition
from quayside.operators.staging import stage_deliveries
from quayside.operators.tasks import get_current_tasks
from quayside.scratch import materialize, new_scratch_path
from quayside.sources.deliveries import DELIVERY_KEY
from quayside.sources.tables import TableReader


def learn_source_of_lines(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the source of each recent file to detect files delivered under the wrong source name."""
    tables = TableReader(spark, folder)
    file_features = materialize(
        source_recognition.extract_file_features(tables["raw_lines"])
    )
    training_df, scoring_df = _split_by_time(file_features, "received_at", cutoff)
    is_known_source = sql.is_in(
        "import_name", tables.mapping("import_source").source_names
    )
    model = source_recognition.train(
        training_df.filter(is_known_source),
        model_path or new_scratch_path(spark, "model"),
    )
    return source_recognition.predict(model, scoring_df)


def learn_column_types(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the data type category of each column in recent deliveries, using only its values."""
    deliveries = TableReader(spark, folder).deliveries("column_router")
    examples = column_types.build_column_examples(
        stage_deliveries(deliveries), deliveries.mapping
    )
    dated_examples = materialize(
        examples.join(
            deliveries.summary.select(*DELIVERY_KEY, "received_at"), DELIVERY_KEY
        )
    )
    training_df, scoring_df = _split_by_time(dated_examples, "received_at", cutoff)
    model = column_types.train(
        training_df, model_path or new_scratch_path(spark, "model")
    )
    predictions = column_types.predict(model, scoring_df)
    return predictions.select(
        "task_id", "target_table", "target_column", "declared_kind", "predicted_kind"
    )


def learn_task_failure_risk(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each recent task's failure risk from its source, user, role and start time."""
    tables = TableReader(spark, folder)
    tasks = get_current_tasks(tables["task_board"], tables["task_updates"]).drop(
        "n_updates"
    )
    training_df, scoring_df = _split_by_time(
        materialize(failure_risk.with_outcome(tasks)), "start_time", cutoff
    )
    model = failure_risk.train(
        training_df, model_path or new_scratch_path(spark, "model")
    )
    return failure_risk.predict(model, scoring_df).select("task_id", "failed", "risk")


def _split_by_time(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return df.filter(f"{time_column} < {sql.timestamp_literal(cutoff)}"), df.filter(
        f"{time_column} >= {sql.timestamp_literal(cutoff)}"
    )
