"""Write staged rows to typed target tables in append, recreate or merge mode."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from quayside.concurrency import run_concurrently
from quayside.functions import sql
from quayside.operators.frames import create_empty_df, get_latest_records
from quayside.operators.joins import SideTable
from quayside.operators.staging import select_typed_rows
from quayside.plans.mapping import Target
from quayside.sinks.warehouse import Warehouse

# Lineage columns make appends idempotent and identify the rows to delete when a task is withdrawn.
LINEAGE_TASK_COLUMN = "import_task_id"
LINEAGE_COLUMNS = [LINEAGE_TASK_COLUMN, "import_line_no"]
_LINEAGE_EXPRS = ["task_id AS import_task_id", "line_no AS import_line_no"]

RowFilter = Callable[[DataFrame], DataFrame]


def append_targets(
    warehouse: Warehouse,
    staged_df: DataFrame,
    targets: Sequence[Target],
    row_filter: RowFilter,
    task_bounds: tuple[int, int] | None = None,
) -> None:
    """Append the staged rows that pass ``row_filter``, matching columns by name, in one commit per target.

    All target schemas are validated before any rows are written. ``staged_df`` should be stored partitioned by target.
    """

    def append_target(target: Target) -> None:
        target_df = staged_df.filter(f"target_table = {sql.literal(target.name)}")
        warehouse.append_new(
            target.name,
            select_typed_rows(row_filter(target_df), target, _LINEAGE_EXPRS),
            LINEAGE_COLUMNS,
            task_bounds,
            LINEAGE_COLUMNS,
        )

    def validate_schema(target: Target) -> None:
        if warehouse.exists(target.name):
            warehouse.check_append(
                target.name,
                select_typed_rows(staged_df, target, _LINEAGE_EXPRS),
                LINEAGE_COLUMNS,
            )

    for step in validate_schema, append_target:
        run_concurrently(warehouse.spark, [partial(step, target) for target in targets])


def ensure_targets(warehouse: Warehouse, targets: Iterable[Target]) -> None:
    """Create any missing typed target tables, so that targets with no rows are still readable."""
    schema = "task_id bigint, line_no bigint, target_table string, staged_values array<string>"
    for target in targets:
        if not warehouse.exists(target.name):
            warehouse.create(
                target.name,
                select_typed_rows(
                    create_empty_df(warehouse.spark, schema), target, _LINEAGE_EXPRS
                ).schema,
            )


def read_target(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an append-mode target with its lineage columns first, aliased to ``task_id`` and ``line_no``."""
    return warehouse.read(name).selectExpr(
        "import_task_id AS task_id",
        "import_line_no AS line_no",
        f"* EXCEPT ({', '.join(LINEAGE_COLUMNS)})",
    )


def recreate_targets(
    warehouse: Warehouse, staged_df: DataFrame, task_ids: Mapping[Target, int]
) -> None:
    """Overwrite each target with one task's rows, keeping only the mapped columns.

    Either all targets are replaced or none are. The previous contents are kept as backups.
    """
    dfs_by_table = {
        target.name: select_typed_rows(
            staged_df.filter(f"task_id = {task_id}"), target, keep=()
        )
        for target, task_id in task_ids.items()
    }
    warehouse.replace_all(dfs_by_table, keep_backup=True)


def merge_target(
    warehouse: Warehouse, staged_df: DataFrame, target: Target, keys: Sequence[str]
) -> None:
    """Upsert the latest staged row for each key, updating the mapped columns of all matching target rows.

    New keys are inserted, rows with a null key are skipped, and unmapped columns keep their values.
    """
    incoming_df = select_typed_rows(staged_df, target, _LINEAGE_EXPRS).dropna(
        subset=list(keys)
    )
    latest_df = get_latest_records(incoming_df, keys, LINEAGE_COLUMNS)
    if not warehouse.exists(target.name):
        warehouse.replace(target.name, latest_df.drop(*LINEAGE_COLUMNS))
        return
    existing_df = warehouse.read(target.name)
    latest_df = latest_df.drop(
        *(name for name in LINEAGE_COLUMNS if name not in existing_df.columns)
    )
    updates = SideTable.of(latest_df.selectExpr(*keys, "struct(*) AS _new"))
    merge_exprs = [
        (
            f"IF(_new IS NULL, {quoted}, _new.{quoted}) AS {quoted}"
            if name in latest_df.columns
            else quoted
        )
        for name, quoted in zip(
            existing_df.columns, map(sql.identifier, existing_df.columns)
        )
    ]
    updated_df = updates.join_to(existing_df, keys, "left").selectExpr(*merge_exprs)
    inserted_df = updates.frame.join(
        existing_df.select(*keys).distinct(), list(keys), "left_anti"
    ).select("_new.*")
    warehouse.replace(
        target.name, updated_df.unionByName(inserted_df, allowMissingColumns=True)
    )
