"""Deferred publish steps, and the registry of the intermediate tables that they read."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.operators.frames import aggregate
from quayside.operators.staging import explode_targets
from quayside.plans.mapping import WORKING_SCHEMA, Mapping
from quayside.sources.deliveries import DELIVERY_KEY

RECREATE = "recreate_table"
FILL = "fill_table"
SET_FK = "set_fk"
STEP_KEY = ["task_id", "step_name", "target_table"]

RAW = "raw"
STAGED = "staged"
REGEX_REPORT = "regex_report"
LOOKUP_REPORT = "lookup_report"
REPORTS = (REGEX_REPORT, LOOKUP_REPORT)
# Suffix appended to '<target>_<task>' to name each kind of intermediate table.
_SUFFIXES = {STAGED: "", REGEX_REPORT: "_rgx", LOOKUP_REPORT: "_fk"}
RAW_TABLE_NAME_SQL = "concat(import_name, '_', task_id)"
STAGED_TABLE_NAME_SQL = "concat(target_table, '_', task_id)"

# A single task id, a collection of ids, or None for all tasks.
TaskIds = int | Collection[int] | None


def step_names_sql(mapping: Mapping) -> str:
    """Build SQL for an array of the publish step names available for the row's target."""
    steps_by_target = {
        target.name: sql.array(
            map(sql.literal, [RECREATE, FILL] + [SET_FK] * target.has_lookup)
        )
        for target in mapping.staged_targets
    }
    return sql.switch("target_table", steps_by_target, sql.array([]))


def list_publish_steps(deliveries_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Return one row per delivery, target and available publish step."""
    tables_df = explode_targets(
        deliveries_df.select(*DELIVERY_KEY), mapping.staged_targets
    )
    return tables_df.selectExpr("*", f"explode({step_names_sql(mapping)}) AS step_name")


def get_step_states(steps_df: DataFrame) -> DataFrame:
    """Return one row per step. ``completed`` is true if it is true in any row, and null if it is null in all."""
    return aggregate(steps_df, STEP_KEY, completed="bool_or(completed)")


def pending_steps(
    steps_df: DataFrame,
    step_name: str,
    target_pattern: str = "%",
    task_id: TaskIds = None,
) -> DataFrame:
    """Return the pending ``step_name`` steps for the targets that match a LIKE pattern."""
    filter_sql = f"step_name = {sql.literal(step_name)} AND {build_filter_sql(task_id, None, target_pattern)}"
    return (
        get_step_states(steps_df.filter(filter_sql))
        .filter("NOT completed")
        .drop("completed")
    )


def summarise_step_backlog(steps_df: DataFrame, board_df: DataFrame) -> DataFrame:
    """Count steps by state per target and step name, with the newest pending task and earliest pending start time."""
    return aggregate(
        get_step_states(steps_df).join(
            board_df.select("task_id", "start_time"), "task_id", "left"
        ),
        ["target_table", "step_name"],
        n_completed="count_if(completed)",
        n_pending="count_if(NOT completed)",
        n_unknown="count_if(completed IS NULL)",
        newest_pending_task="max(IF(NOT completed, task_id, NULL))",
        waiting_since="min(IF(NOT completed, start_time, NULL))",
    )


def build_registry_entries(
    tables_df: DataFrame, kinds: Collection[str] = (RAW, *_SUFFIXES)
) -> DataFrame:
    """Build registry entries for each delivery's raw table and each non-null target's staged table and reports.

    ``kinds`` selects which kinds of table to include.
    """
    raw_df = (
        tables_df.select(*DELIVERY_KEY)
        .distinct()
        .selectExpr(
            *DELIVERY_KEY,
            f"{sql.NULL_TEXT} AS target_table",
            f"'{RAW}' AS kind",
            f"concat('{WORKING_SCHEMA}.', {RAW_TABLE_NAME_SQL}) AS table_path",
        )
    )
    stack_args = ", ".join(
        f"'{kind}', concat({STAGED_TABLE_NAME_SQL}, '{suffix}')"
        for kind, suffix in _SUFFIXES.items()
    )
    targets_df = tables_df.select(*DELIVERY_KEY, "target_table").dropna().distinct()
    return raw_df.union(
        targets_df.selectExpr("*", f"stack({len(_SUFFIXES)}, {stack_args})")
    ).filter(sql.is_in("kind", kinds))


def build_filter_sql(
    task_id: TaskIds = None,
    source: str | None = None,
    target_pattern: str | None = None,
) -> str:
    """Build a SQL predicate on task ids, source and a target LIKE pattern, skipping arguments that are None."""
    filters = {"import_name =": source, "target_table LIKE": target_pattern}
    predicates = [
        f"{comparison} {sql.literal(value)}"
        for comparison, value in filters.items()
        if value is not None
    ]
    if task_id is not None:
        predicates.append(
            sql.is_in("task_id", [task_id] if isinstance(task_id, int) else task_id)
        )
    return " AND ".join(predicates) or "true"
