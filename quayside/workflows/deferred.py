"""Run the publish steps that an import deferred until its reports have been reviewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions import sql, status
from quayside.operators.checks import STAGED_TABLE_KEY
from quayside.operators.foreign_keys import find_invalid_foreign_keys
from quayside.operators.frames import aggregate
from quayside.operators.joins import SideTable
from quayside.operators.lookups import PublishedTables, check_foreign_keys
from quayside.operators.staging import explode_targets
from quayside.operators.steps import (
    FILL,
    RECREATE,
    SET_FK,
    STAGED,
    STEP_KEY,
    TaskIds,
    pending_steps,
)
from quayside.operators.tasks import get_current_tasks
from quayside.plans.mapping import Mapping
from quayside.scratch import materialize, measure
from quayside.sinks.targets import append_targets
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.deliveries import DELIVERY_KEY, MALFORMED_REASON
from quayside.workflows.publishing import (
    Batch,
    recreate_from_candidates,
    build_passing_row_filter,
)


def run_deferred_steps(
    warehouse: Warehouse,
    mapping: Mapping,
    step_name: str,
    target_pattern: str = "%",
    task_id: TaskIds = None,
) -> DataFrame:
    """Call ``run_steps`` on previously staged rows, using the warehouse's own tables for lookups."""
    working = WorkingTables(warehouse)
    pending = pending_steps(
        working.book("task_steps"), step_name, target_pattern, task_id
    )
    batch = read_stored_batch(working, mapping, pending)
    published = warehouse.read_existing(batch.mapping.lookup_tables)
    return run_steps(warehouse, batch, step_name, target_pattern, task_id, published)


def run_steps(
    warehouse: Warehouse,
    batch: Batch,
    step_name: str,
    target_pattern: str = "%",
    task_id: TaskIds = None,
    published: PublishedTables | None = None,
) -> DataFrame:
    """Run the pending ``step_name`` steps whose target matches a LIKE pattern, optionally filtered by task.

    A task's steps succeed or fail together, and successful steps are marked completed. Returns each step's
    ``outcome`` (completed, failed or no_data) and ``n_rows``. If several tasks recreate the same target, the
    latest takes precedence. ``published`` holds the lookup tables that ``set_fk`` validates against.
    """
    if step_name not in (RECREATE, FILL, SET_FK):
        raise ValueError(f"unknown step {step_name!r}")
    working = WorkingTables(warehouse)
    pending = pending_steps(
        working.book("task_steps"), step_name, target_pattern, task_id
    )
    check_results = (
        _validate_foreign_keys(batch, published or {})
        if step_name == SET_FK
        else batch.cast_verdicts()
    )
    # A task has at most one step with data per mapped target, so each window partition stays small.
    steps_with_data = (
        pending.join(
            explode_targets(batch.deliveries, batch.mapping.targets),
            ["task_id", "target_table"],
        )
        .join(check_results, STAGED_TABLE_KEY, "left")
        .selectExpr(
            *STAGED_TABLE_KEY,
            "step_name",
            "n_staged",
            f"max(IF(well_formed, reason, '{MALFORMED_REASON}')) OVER (PARTITION BY task_id) AS reason",
        )
    )
    steps = SideTable.of(
        steps_with_data, targets="collect_set(IF(reason IS NULL, target_table, NULL))"
    )
    outcomes = materialize(
        pending.join(steps.frame, ["task_id", "target_table"], "left").selectExpr(
            "task_id",
            "target_table",
            """CASE WHEN import_name IS NULL THEN 'no_data'
                    WHEN reason IS NULL THEN 'completed' ELSE 'failed' END AS outcome""",
            "IF(reason IS NULL, coalesce(n_staged, 0), 0) AS n_rows",
        )
    )
    passing_steps = steps.frame.filter("reason IS NULL")
    if step_name == FILL:
        targets = batch.mapping.only_targets(steps.facts["targets"]).staged_targets
        append_targets(warehouse, batch.rows, targets, build_passing_row_filter(steps))
    elif step_name == RECREATE:
        recreate_from_candidates(warehouse, batch, passing_steps)
    working.complete_steps(passing_steps)
    return outcomes


def set_foreign_keys(
    warehouse: Warehouse, batch: Batch, published: PublishedTables
) -> DataFrame:
    """Validate every lookup as a foreign key, and complete ``set_fk`` for targets with no violations."""
    fk_results = materialize(
        check_foreign_keys(batch.deliveries, batch.rows, batch.mapping, published)
    )
    valid_tables = aggregate(
        fk_results, STAGED_TABLE_KEY, accepted="bool_and(accepted)"
    ).filter("accepted")
    WorkingTables(warehouse).complete_steps(
        valid_tables.selectExpr("*", f"'{SET_FK}' AS step_name")
    )
    return fk_results


def set_published_foreign_keys(
    warehouse: Warehouse,
    mapping: Mapping,
    target_pattern: str = "%",
    task_id: TaskIds = None,
) -> DataFrame:
    """Run the pending ``set_fk`` steps against the published tables, after the recreate and fill steps.

    Returns each step's sorted ``refused_columns``. A step is completed only if that array is empty.
    Published rows are not modified.
    """
    working = WorkingTables(warehouse)
    pending = pending_steps(working.book("task_steps"), SET_FK, target_pattern, task_id)
    is_mapped = sql.is_in(
        "target_table", (target.name for target in mapping.staged_targets)
    )
    pending, stats = measure(
        pending.filter(is_mapped), targets="collect_set(target_table)"
    )
    mapping = mapping.only_targets(stats["targets"])
    tables = warehouse.read_existing({*stats["targets"], *mapping.lookup_tables})
    violations = find_invalid_foreign_keys(warehouse.spark, mapping.targets, tables)
    violations = SideTable.of(
        aggregate(
            violations,
            ["target_table"],
            names="sort_array(collect_list(target_column))",
        )
    )
    source_by_target = {
        target.name: sql.literal(target.source) for target in mapping.targets
    }
    source_expr = sql.switch("target_table", source_by_target, sql.NULL_TEXT)
    steps = violations.join_to(pending, ["target_table"], "left").selectExpr(
        *STEP_KEY,
        f"{source_expr} AS import_name",
        f"coalesce(names, {sql.array([])}) AS refused_columns",
    )
    working.complete_steps(steps.filter("size(refused_columns) = 0"))
    return steps.select("task_id", "target_table", "refused_columns")


def read_stored_batch(
    working: WorkingTables,
    mapping: Mapping,
    steps: DataFrame,
    statuses: Sequence[str] = (status.STAGED,),
) -> Batch:
    """Read the staged rows, including corrections, of tasks in ``statuses`` that have every table ``steps`` require.

    A cleanup, or a rejected or interrupted re-import, leaves orphaned steps with no staged rows.
    Those tasks are skipped, because running their steps would publish an empty table.
    """
    join_keys = ["task_id", "target_table"]
    registered_tables = working.book("task_tables").filter(f"kind = '{STAGED}'")
    orphaned_steps = steps.join(registered_tables, join_keys, "left_anti")
    tasks = get_current_tasks(working.book("task_board"), working.book("task_updates"))
    eligible_tasks = tasks.filter(sql.is_in("status", statuses))
    ready_tables = (
        registered_tables.join(steps, join_keys, "left_semi")
        .join(eligible_tasks, "task_id", "left_semi")
        .join(orphaned_steps, "task_id", "left_anti")
    )
    deliveries = SideTable.of(
        ready_tables.select(*DELIVERY_KEY).distinct(),
        sources="collect_set(import_name)",
        oldest="coalesce(min(task_id), 0)",
    )
    mapping = mapping.only(deliveries.facts["sources"])
    recent_rows = working.read_staged(mapping).filter(
        f"task_id >= {deliveries.facts['oldest']}"
    )
    rows = deliveries.join_to(recent_rows, DELIVERY_KEY, "left_semi")
    return Batch(mapping, deliveries.frame.selectExpr("*", "true AS well_formed"), rows)


def _validate_foreign_keys(batch: Batch, published: PublishedTables) -> DataFrame:
    fk_results = check_foreign_keys(
        batch.deliveries, batch.rows, batch.mapping, published
    )
    reason_expr = "min(IF(accepted, NULL, concat('no foreign key on ', target_column)))"
    return aggregate(fk_results, STAGED_TABLE_KEY, n_staged="0L", reason=reason_expr)
