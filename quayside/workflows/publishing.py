"""Publish staged rows to typed target tables, with validation policies ranging from lenient to strict."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from quayside.concurrency import run_concurrently
from quayside.functions import sql, status
from quayside.operators.cascade import cascade_rejections
from quayside.operators.cells import CAST, LOOKUP
from quayside.operators.checks import (
    ALL_CHECKS,
    STAGED_ROW_KEY,
    STAGED_TABLE_KEY,
    find_invalid_rows,
    find_invalid_values,
    stage_for_checks,
    compute_table_totals,
)
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import SideTable, filter_by_tasks
from quayside.operators.line_sets import LineSet
from quayside.operators.lookups import PublishedTables
from quayside.operators.staging import (
    stage_deliveries,
    select_typed_rows,
    explode_targets,
)
from quayside.operators.steps import (
    FILL,
    RECREATE,
    REPORTS,
    STAGED,
    STEP_KEY,
    list_publish_steps,
    build_registry_entries,
)
from quayside.plans.mapping import Mapping, Target, mapping_rows
from quayside.scratch import materialize, spilled
from quayside.sinks.targets import (
    RowFilter,
    append_targets,
    merge_target,
    recreate_targets,
)
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables, with_column_names
from quayside.sources.deliveries import DELIVERY_KEY, MALFORMED_REASON, Deliveries
from quayside.workflows.withdrawal import roll_back_tasks

log = logging.getLogger(__name__)

# Exceptions raised by Spark and the warehouse when a job or write fails.
JOB_ERRORS = (PySparkException, Py4JJavaError, ValueError)


@dataclass(frozen=True)
class Batch:
    """A batch to publish: ``deliveries``, each with a ``well_formed`` flag, and their staged ``rows``."""

    mapping: Mapping
    deliveries: DataFrame
    rows: DataFrame

    @classmethod
    @contextmanager
    def of(cls, deliveries: Deliveries, strict: bool = True) -> Iterator[Batch]:
        """Stage deliveries once, split by target. If ``strict``, one with a malformed line has no rows."""
        staged = stage_deliveries(deliveries.well_formed() if strict else deliveries)
        with spilled(staged, ["target_table"]) as rows:
            yield cls(
                deliveries.mapping,
                deliveries.summary.select(*DELIVERY_KEY, "well_formed"),
                rows,
            )

    @classmethod
    def for_key_check(cls, deliveries: Deliveries) -> Batch:
        """Build an unmaterialized batch of only each record's lookup values and keys, for one foreign key check."""
        rows, mapping = stage_for_checks(deliveries, [LOOKUP])
        return cls(
            mapping, deliveries.summary.select(*DELIVERY_KEY, "well_formed"), rows
        )

    def cast_verdicts(self) -> DataFrame:
        """Return ``n_staged`` per delivery and target, with a ``reason`` if a line is malformed or a cast fails."""
        totals = compute_table_totals(
            self.rows, find_invalid_values(self.rows, self.mapping, [CAST])
        )
        return (
            explode_targets(self.deliveries, self.mapping.staged_targets)
            .join(totals, STAGED_TABLE_KEY, "left")
            .selectExpr(
                *STAGED_TABLE_KEY,
                "coalesce(n_staged, 0) AS n_staged",
                f"IF(well_formed, first_cast_failure, '{MALFORMED_REASON}') AS reason",
            )
        )

    @cached_property
    def usable_deliveries(self) -> DataFrame:
        """The deliveries without a malformed line, and without a cast failure in any target."""
        failures = (
            find_invalid_values(self.rows, self.mapping, [CAST])
            .select(*DELIVERY_KEY)
            .distinct()
        )
        return materialize(
            self.deliveries.filter("well_formed")
            .join(failures, DELIVERY_KEY, "left_anti")
            .select(*DELIVERY_KEY)
        )


def build_passing_row_filter(check_results: SideTable) -> RowFilter:
    """Build a filter that keeps rows from staged tables with no failure ``reason``."""
    return _build_staged_table_filter(
        check_results.narrowed(lambda df: df.filter("reason IS NULL"))
    )


def publish_castable(
    warehouse: Warehouse, batch: Batch, also_refused: DataFrame | None = None
) -> None:
    """Append each delivery to every target for which it has no cast failures, and record the rejections.

    ``also_refused`` gives the ``reason`` for files that were rejected before the batch was built.
    """
    working = WorkingTables(warehouse)
    check_results = materialize(
        union_all(
            [batch.cast_verdicts()] + ([] if also_refused is None else [also_refused])
        )
    )
    steps = _get_pending_fill_steps(working, check_results.filter("reason IS NULL"))
    run_concurrently(
        warehouse.spark,
        [
            partial(_run_fill_steps, warehouse, batch, batch.mapping, steps),
            partial(
                working.record_refusals,
                check_results,
                check_results.dropna(subset="reason"),
            ),
            partial(working.record_unusable_expressions, batch.mapping),
        ],
    )
    working.complete_steps(steps.frame)


def publish_whole_deliveries(warehouse: Warehouse, batch: Batch) -> None:
    """Append the batch's ``usable_deliveries`` to all their targets."""
    working = WorkingTables(warehouse)
    steps = _get_pending_fill_steps(
        working, explode_targets(batch.usable_deliveries, batch.mapping.staged_targets)
    )
    _run_fill_steps(warehouse, batch, batch.mapping, steps)
    working.complete_steps(steps.frame)


def publish_with_quality_gate(
    warehouse: Warehouse,
    batch: Batch,
    published: PublishedTables,
    keep_held: bool = False,
) -> DataFrame:
    """Append the deliveries that pass every check to all their targets, and mark the others as failed.

    Returns each delivery's ``outcome``. If a write to any of a source's targets fails, its new deliveries are rolled
    back from all of them and get the outcome ``write_error``; other sources are unaffected. With ``keep_held``,
    deliveries that fail validation retain their staged rows, reports and steps so that they can be repaired.
    """
    working = WorkingTables(warehouse)
    violations = find_invalid_values(batch.rows, batch.mapping, ALL_CHECKS, published)
    report, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                working.reports.replace,
                batch.deliveries.select(*DELIVERY_KEY),
                violations,
            ),
            partial(working.record_unusable_expressions, batch.mapping),
        ],
    )
    check_results = materialize(
        aggregate(
            union_all([batch.deliveries, compute_table_totals(batch.rows, report)]),
            DELIVERY_KEY,
            reason="""CASE WHEN NOT bool_and(well_formed) THEN 'rejected'
                           WHEN sum(n_regex + n_lookup) > 0 THEN 'blocked'
                           WHEN sum(n_cast) > 0 THEN 'cast_error' END""",
            n_findings="coalesce(sum(n_regex + n_lookup), 0)",
            n_staged="coalesce(sum(n_staged), 0)",
        )
    )
    if keep_held:
        _store_blocked_deliveries(working, batch, check_results)
    steps = _get_pending_fill_steps(
        working,
        explode_targets(
            check_results.filter("reason IS NULL"), batch.mapping.staged_targets
        ),
    )
    fill_jobs = [
        partial(_fill_source_or_roll_back, warehouse, batch, steps, source)
        for source in steps.facts["sources"]
    ]
    has_failed = sql.is_in(
        "import_name", filter(None, run_concurrently(warehouse.spark, fill_jobs))
    )
    write_failures = (
        steps.frame.filter(has_failed)
        .selectExpr(*DELIVERY_KEY, "'write_error' AS failure")
        .distinct()
    )
    outcomes = check_results.join(write_failures, DELIVERY_KEY, "left").selectExpr(
        "import_name",
        "task_id",
        "coalesce(reason, failure, 'published') AS outcome",
        "n_findings",
        "IF(outcome = 'published', n_staged, 0) AS n_published",
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(working.complete_steps, steps.frame.filter(f"NOT {has_failed}")),
            partial(
                working.log_status,
                outcomes,
                status.error_or_status(
                    "nullif(outcome, 'published')", status.COMPLETED
                ),
            ),
        ],
    )
    return outcomes


def publish_valid_rows(
    warehouse: Warehouse, batch: Batch, published: PublishedTables
) -> DataFrame:
    """Append rows that pass all checks and quarantine the rest. Returns the quarantined rows with their ``reasons``."""
    failures = SideTable.of(find_invalid_rows(batch.rows, batch.mapping, published))
    invalid_rows = with_column_names(
        failures.join_evenly(batch.rows, STAGED_ROW_KEY), batch.mapping
    )
    quarantined, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                WorkingTables(warehouse).quarantine.replace,
                batch.deliveries.select(*DELIVERY_KEY),
                invalid_rows,
            ),
            partial(_append_excluding, warehouse, batch, failures.frame),
        ],
    )
    return quarantined


def publish_consistent_rows(
    warehouse: Warehouse, batch: Batch, published: PublishedTables
) -> DataFrame:
    """Append valid rows whose referenced rows are also published. Returns rejected rows with their ``reject_round``."""
    rejected = cascade_rejections(batch.rows, batch.mapping, published)
    _append_excluding(warehouse, batch, rejected)
    return rejected


def recreate_from_latest(warehouse: Warehouse, batch: Batch) -> None:
    """Recreate each target from the latest delivery with no cast failures, backing up the previous contents."""
    valid_tables = batch.cast_verdicts().filter("reason IS NULL")
    steps = materialize(
        aggregate(valid_tables, ["import_name", "target_table"], task_id="max(task_id)")
    )
    recreate_from_candidates(warehouse, batch, steps)
    WorkingTables(warehouse).complete_steps(
        steps.selectExpr("*", f"'{RECREATE}' AS step_name")
    )


def recreate_from_candidates(
    warehouse: Warehouse, batch: Batch, candidates: DataFrame
) -> None:
    """Recreate each target of the batch from its highest ``task_id`` in ``candidates``."""
    targets = {target.name: target for target in batch.mapping.staged_targets}
    latest_tasks = aggregate(
        candidates.filter(sql.is_in("target_table", targets)),
        ["target_table"],
        task_id="max(task_id)",
    )
    recreate_targets(
        warehouse,
        batch.rows,
        {targets[name]: task_id for name, task_id in mapping_rows(latest_tasks)},
    )


def merge_latest(
    warehouse: Warehouse, batch: Batch, keys: dict[str, Sequence[str]]
) -> None:
    """Upsert deliveries with no cast failures into each target in ``keys``, which maps target names to merge keys."""
    valid_rows = build_passing_row_filter(SideTable.of(batch.cast_verdicts()))(
        batch.rows
    )
    for target in batch.mapping.only_targets(keys).staged_targets:
        merge_target(warehouse, valid_rows, target, keys[target.name])


def cast_whole_tasks(
    warehouse: Warehouse, staged: DataFrame, target: Target
) -> DataFrame:
    """Return a target's typed rows. Tasks with any cast failure are excluded and recorded as rejected."""
    failures = compute_table_totals(
        staged.limit(0), find_invalid_values(staged, Mapping.of(target), [CAST])
    )
    rejected = SideTable.of(
        failures.selectExpr(*STAGED_TABLE_KEY, "first_cast_failure AS reason")
    )
    WorkingTables(warehouse).record_refusals(staged, rejected.frame)
    return select_typed_rows(
        rejected.join_to(staged, DELIVERY_KEY, "left_anti"), target
    )


def _build_staged_table_filter(staged_tables: SideTable) -> RowFilter:
    return partial(staged_tables.join_to, keys=STAGED_TABLE_KEY, how="left_semi")


def _get_pending_fill_steps(
    working: WorkingTables, staged_tables: DataFrame
) -> SideTable:
    """Return the fill steps for the staged tables, excluding those completed by an earlier run."""
    steps = staged_tables.selectExpr(*STAGED_TABLE_KEY, f"'{FILL}' AS step_name")
    pending = steps.join(
        working.book("task_steps").filter("completed"), STEP_KEY, "left_anti"
    )
    return SideTable.of(
        pending,
        sources="collect_set(import_name)",
        low="min(task_id)",
        high="max(task_id)",
    )


def _run_fill_steps(
    warehouse: Warehouse, batch: Batch, mapping: Mapping, steps: SideTable
) -> None:
    """Run the fill ``steps`` for the mapping's sources."""
    targets = mapping.only(steps.facts["sources"]).staged_targets
    append_targets(
        warehouse,
        batch.rows,
        targets,
        _build_staged_table_filter(steps),
        (steps.facts["low"], steps.facts["high"]),
    )


def _store_blocked_deliveries(
    working: WorkingTables, batch: Batch, check_results: DataFrame
) -> None:
    """Store staged rows and task metadata for deliveries that failed validation, as a regular import would."""
    blocked_keys = check_results.filter("reason <> 'rejected'").select(*DELIVERY_KEY)
    mapping = batch.mapping
    tables = explode_targets(blocked_keys, mapping.staged_targets)
    run_concurrently(
        blocked_keys.sparkSession,
        [
            partial(working.register_tasks, check_results),
            partial(
                working.register_tables,
                build_registry_entries(tables, [STAGED, *REPORTS]),
            ),
            partial(working.register_steps, list_publish_steps(blocked_keys, mapping)),
            partial(
                working.store_staged,
                blocked_keys,
                filter_by_tasks(batch.rows, blocked_keys),
                mapping,
            ),
        ],
    )
    working.create_staged_views(mapping)


def _append_excluding(warehouse: Warehouse, batch: Batch, excluded: DataFrame) -> None:
    row_filter = LineSet.of(excluded.select(*STAGED_ROW_KEY)).remove
    append_targets(warehouse, batch.rows, batch.mapping.staged_targets, row_filter)


def _fill_source_or_roll_back(
    warehouse: Warehouse, batch: Batch, steps: SideTable, source: str
) -> str | None:
    """Append to all targets of a source. On failure, roll back the partial writes and return the source name."""
    mapping = batch.mapping.only([source])
    try:
        _run_fill_steps(warehouse, batch, mapping, steps)
    except JOB_ERRORS:
        log.exception("could not append the deliveries of %s", source)
        tasks = steps.frame.filter(f"import_name = {sql.literal(source)}")
        roll_back_tasks(
            warehouse, tasks, (target.name for target in mapping.staged_targets)
        )
        return source
    return None
