"""Delete task data from the working tables, along with its registry entries.

Rows are deleted through the catalog, from every working table, whether the registry lists them or not.
Paths are never read from the registry, so a cleanup cannot affect published targets or their backups.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from quayside.concurrency import run_concurrently
from quayside.functions import sql
from quayside.functions.status import COMPLETED
from quayside.operators.checks import STAGED_TABLE_KEY
from quayside.operators.joins import SideTable
from quayside.operators.steps import build_filter_sql
from quayside.plans.mapping import Mapping
from quayside.sinks.task_table import TaskTable
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.deliveries import DELIVERY_KEY


def clean(
    warehouse: Warehouse,
    task_id: int | None = None,
    source: str | None = None,
    target_pattern: str | None = None,
) -> None:
    """Delete the working data of a task or source, optionally only for targets that match a LIKE pattern."""
    if task_id is None and source is None:
        raise ValueError("name the task or the source to clean up after")
    _remove(WorkingTables(warehouse), build_filter_sql(task_id, source), target_pattern)


def clean_tasks(
    warehouse: Warehouse, tasks: DataFrame, target_pattern: str | None = None
) -> None:
    """Delete the working data of every ``task_id`` in ``tasks``. This is the batch version of ``clean``."""
    _remove(WorkingTables(warehouse), "true", target_pattern, tasks)


def clean_completed(warehouse: Warehouse, tasks: DataFrame, mapping: Mapping) -> None:
    """Delete the working data of ``tasks`` with a completed ``status``, except for sources in debug mode."""
    in_debug_mode = sql.is_in("import_name", mapping.sources_in_debug_mode)
    _remove(
        WorkingTables(warehouse),
        f"NOT {in_debug_mode}",
        None,
        tasks.filter(f"status = '{COMPLETED}'"),
    )


def _remove(
    working: WorkingTables,
    condition: str,
    target_pattern: str | None,
    tasks: DataFrame | None = None,
) -> None:
    """Delete matching rows before their registry entries, so that an interrupted cleanup can be retried."""
    condition = f"{condition} AND {build_filter_sql(target_pattern=target_pattern)}"
    selected_tasks = (
        None
        if tasks is None
        else SideTable.of(tasks.selectExpr("task_id", "true AS is_listed").distinct())
    )

    def delete_rows(table: TaskTable) -> None:
        if selected_tasks is None:
            table.delete_where(condition)
        elif table.exists():
            keys = (
                table.read()
                .filter(condition)
                .select(*(DELIVERY_KEY if target_pattern is None else STAGED_TABLE_KEY))
            )
            table.delete(
                selected_tasks.join_evenly(keys.distinct(), ["task_id"], "left_semi")
            )

    tables = [
        table
        for table in working.task_tables
        if target_pattern is None or "target_table" in table.columns
    ]
    run_concurrently(
        working.warehouse.spark, [partial(delete_rows, table) for table in tables]
    )
    registry = working.book("task_tables")
    if selected_tasks is not None:
        registry, condition = (
            selected_tasks.join_evenly(registry, ["task_id"], "left"),
            f"is_listed AND {condition}",
        )
    if not registry.filter(condition).isEmpty():
        working.replace_book(
            "task_tables",
            registry.filter(f"({condition}) IS NOT TRUE").drop("is_listed"),
        )
