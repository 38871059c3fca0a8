"""Roll back appends. Appended rows store their task ID in a lineage column, so no raw or staged data is needed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.operators.frames import aggregate, create_empty_df, union_all
from quayside.operators.joins import SideTable, filter_by_tasks
from quayside.scratch import measure
from quayside.sinks.targets import LINEAGE_TASK_COLUMN
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables


def roll_back_tasks(
    warehouse: Warehouse, tasks: DataFrame, target_names: Iterable[str]
) -> DataFrame:
    """Delete the rows appended by each ``task_id``, either from all targets or from none.

    Only affected targets are rewritten, and they are swapped in together once all writes have finished.
    Returns ``n_rows`` by task and target, which is also recorded in the ``withdrawals`` table. The operation is
    idempotent, and rerunning it completes a rollback that was interrupted between two swaps.
    """
    existing_targets = warehouse.read_existing(target_names)
    targets = {
        name: df
        for name, df in existing_targets.items()
        if LINEAGE_TASK_COLUMN in df.columns
    }
    lineage_dfs = [
        create_empty_df(warehouse.spark, "task_id bigint, target_table string")
    ]
    for name, df in targets.items():
        lineage_dfs.append(
            df.selectExpr(
                f"{LINEAGE_TASK_COLUMN} AS task_id",
                f"{sql.literal(name)} AS target_table",
            )
        )
    deletions = filter_by_tasks(union_all(lineage_dfs), tasks.select("task_id"))
    deletions = aggregate(deletions, ["task_id", "target_table"], n_rows="count(*)")
    rollback_counts, metrics = measure(deletions, holders="collect_set(target_table)")
    if metrics["holders"]:
        task_ids = SideTable.of(
            rollback_counts.selectExpr(f"task_id AS {LINEAGE_TASK_COLUMN}").distinct()
        )
        remaining_rows = {
            name: _exclude_tasks(targets[name], task_ids) for name in metrics["holders"]
        }
        record_rollback = partial(
            WorkingTables(warehouse).append_to_book,
            "withdrawals",
            rollback_counts,
            ["task_id", "target_table"],
        )
        warehouse.replace_all(remaining_rows, before_swap=record_rollback)
    return rollback_counts


def _exclude_tasks(df: DataFrame, task_ids: SideTable) -> DataFrame:
    return task_ids.join_to(df, [LINEAGE_TASK_COLUMN], "left_anti").selectExpr(
        *map(sql.identifier, df.columns)
    )
