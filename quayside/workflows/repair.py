"""Error report workflows: store reports, correct staged values, refresh the reports, and publish."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quayside.functions import sql, status
from quayside.operators.cells import ColumnIndex
from quayside.operators.checks import (
    REPORTED_CHECKS,
    STAGED_ROW_KEY,
    STAGED_TABLE_KEY,
    find_invalid_values,
    check_deliveries,
    find_uncastable_rows,
)
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import SideTable, filter_by_tasks
from quayside.operators.lookups import PublishedTables
from quayside.operators.steps import (
    FILL,
    REPORTS,
    STAGED,
    TaskIds,
    pending_steps,
    build_registry_entries,
    build_filter_sql,
)
from quayside.plans.mapping import Mapping, Target
from quayside.scratch import materialize
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.deliveries import DELIVERY_KEY, LINE_KEY, Deliveries
from quayside.workflows.deferred import read_stored_batch
from quayside.workflows.publishing import publish_with_quality_gate

# Statuses of deliveries that the quality gate blocked because of their findings.
BLOCKED_STATUSES = tuple(
    f"{status.ERROR}: {reason}" for reason in ("blocked", "cast_error", "write_error")
)

_FINDING_KEY = [*STAGED_TABLE_KEY, "target_column", "bad_value"]

# Maps the SQL expression for a staged value to the SQL expression for its corrected value.
Correction = Callable[[str], str]


def store_report(
    warehouse: Warehouse,
    deliveries: Deliveries,
    check_kind: str,
    published: PublishedTables | None = None,
) -> DataFrame:
    """Run one kind of check on the deliveries, overwrite its stored findings, and return the new findings."""
    report_keys = deliveries.keys.selectExpr(
        "*", f"{sql.literal(check_kind)} AS check_kind"
    )
    return WorkingTables(warehouse).reports.replace(
        report_keys, check_deliveries(deliveries, [check_kind], published)
    )


def correct_staged(
    warehouse: Warehouse,
    target: Target,
    corrections: dict[str, Correction],
    task_id: int | None = None,
) -> None:
    """Update columns in a target's stored staged rows, for one task or all tasks. Rows are not rerouted."""
    if unknown_columns := [
        name for name in corrections if target.position(name) is None
    ]:
        raise ValueError(f"{target.name} has no column {', '.join(unknown_columns)}")
    corrected_sql = sql.switch(
        "name",
        {name: correct("value") for name, correct in corrections.items()},
        "value",
    )
    column_names_sql = "from_json(column_names, 'array<string>')"
    WorkingTables(warehouse).staged.update(
        f"target_table = {sql.literal(target.name)} AND {build_filter_sql(task_id)}",
        {
            "staged_values": f"zip_with({column_names_sql}, staged_values, (name, value) -> {corrected_sql})"
        },
    )


def replace_values(
    warehouse: Warehouse, mapping: Mapping, corrections: DataFrame
) -> DataFrame:
    """Update stored staged values from ``corrections``, which holds error report rows with a ``new_value`` column.

    Rows are not reloaded, rerouted or refiltered. If a value has several corrections, the maximum is used. Returns
    ``n_corrected``, the number of updated cells, for each affected delivery.
    """
    working = WorkingTables(warehouse)
    column_index = ColumnIndex(mapping)
    changes = aggregate(
        corrections, _FINDING_KEY, new_value="max(string(new_value))"
    ).filter("NOT new_value <=> bad_value")
    changes = SideTable.of(changes)
    table_keys = changes.frame.select(*STAGED_TABLE_KEY)
    staged = filter_by_tasks(working.read_staged(mapping), table_keys)
    position_sql = column_index.constant(
        lambda entry: entry.target.position(entry.column.name), "INT"
    )
    cells = column_index.explode(staged).selectExpr(
        *LINE_KEY, *column_index.names(), "value AS bad_value", f"{position_sql} AS at"
    )
    changed_cells = changes.join_to(cells, _FINDING_KEY)
    row_updates = SideTable.of(
        aggregate(
            changed_cells,
            STAGED_ROW_KEY,
            new="map_from_entries(collect_list(struct(at, new_value)))",
        )
    )
    new_values_sql = "transform(staged_values, (value, at) -> IF(map_contains_key(new, at), new[at], value))"
    corrected_rows = row_updates.join_evenly(staged, STAGED_ROW_KEY, "left").selectExpr(
        *STAGED_ROW_KEY, f"{new_values_sql} AS staged_values"
    )
    working.store_staged(table_keys, corrected_rows, mapping)
    return aggregate(row_updates.frame, DELIVERY_KEY, n_corrected="sum(size(new))")


def delete_uncastable(
    warehouse: Warehouse, mapping: Mapping, task_id: TaskIds = None
) -> DataFrame:
    """Delete the stored staged rows that have a cast failure. Returns ``n_deleted`` by delivery and target."""
    working = WorkingTables(warehouse)
    uncastable_rows = materialize(
        find_uncastable_rows(
            working.read_staged(mapping).filter(build_filter_sql(task_id)), mapping
        )
    )
    working.staged.delete(uncastable_rows)
    return aggregate(uncastable_rows, STAGED_TABLE_KEY, n_deleted="count(*)")


def refresh_reports(
    warehouse: Warehouse,
    mapping: Mapping,
    published: PublishedTables,
    task_id: int | None = None,
    source: str | None = None,
    target_pattern: str = "%",
) -> None:
    """Recompute the reports on the staged rows of a task or source, for targets that match a LIKE pattern."""
    working = WorkingTables(warehouse)
    selected_tables = _get_registered_tables(working, [STAGED]).filter(
        build_filter_sql(task_id, source, target_pattern)
    )
    stale_tables = SideTable.of(selected_tables, sources="collect_set(import_name)")
    mapping = mapping.only(stale_tables.facts["sources"])
    # Also read targets that don't match the pattern, since they may be lookup tables for those that do.
    staged = working.read_staged(mapping).filter(build_filter_sql(task_id, source))
    findings = find_invalid_values(staged, mapping, REPORTED_CHECKS, published)
    report_keys = stale_tables.frame.selectExpr(
        "*", f"explode({sql.array(map(sql.literal, REPORTED_CHECKS))}) AS check_kind"
    )
    working.reports.replace(
        report_keys, stale_tables.join_evenly(findings, STAGED_TABLE_KEY, "left_semi")
    )
    working.register_tables(build_registry_entries(stale_tables.frame, REPORTS))


def publish_repaired(
    warehouse: Warehouse,
    mapping: Mapping,
    published: PublishedTables,
    task_id: TaskIds = None,
) -> DataFrame:
    """Rerun the quality gate on the current staged rows of blocked deliveries and return their outcomes.

    Their reports are refreshed. Deliveries without findings are published and completed; the rest stay blocked.
    """
    working = WorkingTables(warehouse)
    pending_fill_steps = pending_steps(
        working.book("task_steps"), FILL, task_id=task_id
    )
    return publish_with_quality_gate(
        warehouse,
        read_stored_batch(working, mapping, pending_fill_steps, BLOCKED_STATUSES),
        published,
    )


def get_report_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``n_regex`` and ``n_lookup`` for every registered report, based on the stored findings."""
    working = WorkingTables(warehouse)
    count_exprs = {
        f"n_{kind}": f"sum(IF(check_kind = '{kind}', n_rows, 0))"
        for kind in REPORTED_CHECKS
    }
    return aggregate(
        union_all([_get_registered_tables(working, REPORTS), working.reports.read()]),
        STAGED_TABLE_KEY,
        **count_exprs,
    )


def _get_registered_tables(working: WorkingTables, kinds: Sequence[str]) -> DataFrame:
    return (
        working.book("task_tables")
        .filter(sql.is_in("kind", kinds))
        .select(*STAGED_TABLE_KEY)
        .distinct()
    )
