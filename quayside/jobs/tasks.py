"""Jobs that maintain and report on the task board, status log and publish steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.status import is_error
from quayside.jobs.defaults import RUN_TIME, SCHEDULER_USER
from quayside.operators.steps import build_registry_entries, summarise_step_backlog
from quayside.operators.tasks import get_current_tasks, compute_phase_durations
from quayside.plans import task_specs
from quayside.scratch import materialize
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.tables import TableReader
from quayside.workflows import retention, upkeep


def merge_task_status(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the status log into the task board, and flag the tasks that are still active."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    upkeep.store_books(warehouse, tables.named("task_board"))
    task_board = upkeep.merge_statuses(warehouse, tables["task_updates"])
    return task_board.select(
        "task_id", "import_name", "status", "status_at", "n_updates", "active_task"
    )


def open_retry_tasks(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Create a retry task with the next available ID for each failed import."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    upkeep.store_books(warehouse, tables.named("task_board"))
    return upkeep.open_retries(
        warehouse, tables["task_updates"], tables["import_source"], now, SCHEDULER_USER
    )


def resolve_task_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the ordered columns, regex patterns and lookup tables for each task and target."""
    tables = TableReader(spark, folder)
    targets = task_specs.describe_targets(
        tables["table_router"], tables["column_router"], tables["rgx_lib"]
    )
    return task_specs.build_task_mappings(
        tables["task_board"], tables["import_source"], targets
    )


def attach_task_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task with its source's run settings formatted as a single string."""
    tables = TableReader(spark, folder)
    return task_specs.format_task_settings(
        tables["task_board"], tables["import_source"]
    )


def pending_step_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending publish steps by target and step type, and report when each backlog began."""
    tables = TableReader(spark, folder)
    return summarise_step_backlog(tables["task_steps"], tables["task_board"])


def task_phase_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, the time spent in each status and which statuses precede failures."""
    tables = TableReader(spark, folder)
    return compute_phase_durations(tables["task_board"], tables["task_updates"])


def cleanup_task_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean up working tables for completed tasks, failed ledger imports and the meter feed; list those remaining."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    working_tables = WorkingTables(warehouse)
    working_tables.register_tables(build_registry_entries(tables["task_steps"]))
    tasks = materialize(
        get_current_tasks(tables["task_board"], tables["task_updates"]).select(
            "task_id", "status"
        )
    )
    retention.clean_completed(warehouse, tasks, tables.mapping("import_source"))
    retention.clean_tasks(warehouse, tasks.filter(is_error()), "ledger.%")
    retention.clean(warehouse, source="meter_feed")
    return working_tables.book("task_tables").drop("target_table")
