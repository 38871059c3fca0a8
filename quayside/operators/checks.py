"""Validation reports for staged values that fail a regex, lookup or cast check."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.casts import cast_fails, cast_may_fail, accepts_any_text
from quayside.functions.expressions import field_names_in
from quayside.functions.matching import matches
from quayside.functions.regex import usable_pattern
from quayside.operators.cells import (
    CAST,
    LOOKUP,
    REGEX,
    ColumnIndex,
    IndexedColumn,
    CellSelector,
    select_cells,
)
from quayside.operators.frames import aggregate
from quayside.operators.joins import skew_safe_join
from quayside.operators.lookups import (
    VALUE_KEY,
    PublishedTables,
    build_lookup_selectors,
    find_unmatched_values,
)
from quayside.operators.staging import stage
from quayside.plans.mapping import Mapping
from quayside.sources.deliveries import DELIVERY_KEY, LINE_KEY, Deliveries

REPORTED_CHECKS = (REGEX, LOOKUP)
ALL_CHECKS = (REGEX, LOOKUP, CAST)

STAGED_TABLE_KEY = [*DELIVERY_KEY, "target_table"]
STAGED_ROW_KEY = [*LINE_KEY, "target_table"]


def find_invalid_values(
    staged_df: DataFrame,
    mapping: Mapping,
    checks: Sequence[str],
    published: PublishedTables | None = None,
) -> DataFrame:
    """Build the long-format report: one row per delivery, column, ``check_kind`` and distinct ``bad_value``.

    ``rule`` names the pattern, lookup table or type. All checks share one scan of ``staged_df`` and one
    aggregation. Valid values without a lookup are filtered out before the shuffle.
    """
    column_index = ColumnIndex(mapping)
    values_df = find_unmatched_values(
        select_cells(staged_df, _build_selectors(column_index, checks)),
        column_index,
        published or {},
    )
    rule_exprs = {
        REGEX: column_index.constant(lambda col: col.column.check_name),
        LOOKUP: column_index.constant(
            lambda col: col.column.lookup and col.column.lookup.table
        ),
        CAST: column_index.constant(lambda col: col.column.type_name),
    }
    return (
        _drop_castable_values(values_df, column_index) if CAST in checks else values_df
    ).selectExpr(
        *DELIVERY_KEY,
        *column_index.names(),
        "check_kind",
        f"{sql.switch('check_kind', rule_exprs, sql.NULL_TEXT)} AS rule",
        "value AS bad_value",
        "n_rows",
        "first_line_no",
    )


def prune_mapping_for_checks(mapping: Mapping, checks: Sequence[str]) -> Mapping:
    """Prune the sources and columns that ``checks`` never read, so a report can skip staging them."""
    required_columns: dict[str, set[str]] = {}
    for selector in _build_selectors(ColumnIndex(mapping), checks):
        column = selector.owner.column
        names = (
            {column.lookup.column, *field_names_in(column.lookup.condition)}
            if selector.is_key
            else {column.name}
        )
        required_columns.setdefault(selector.target.name, set()).update(names)
    targets = []
    for target in mapping.targets:
        columns = tuple(
            column
            for column in target.columns
            if column.name in required_columns.get(target.name, ())
        )
        if target.name in required_columns and not columns:
            # Keep one column: a lookup table without the key column still has rows, with null keys.
            columns = target.columns[:1]
        targets.append(replace(target, columns=columns))
    return Mapping(mapping.sources, tuple(targets)).only(
        target.source for target in targets if target.columns
    )


def stage_for_checks(
    deliveries: Deliveries, checks: Sequence[str]
) -> tuple[DataFrame, Mapping]:
    """Stage only the values that ``checks`` read, and return the staged rows with the pruned mapping."""
    mapping = prune_mapping_for_checks(deliveries.mapping, checks)
    return (
        stage(deliveries.of_sources(mapping.source_names).records(), mapping),
        mapping,
    )


def check_deliveries(
    deliveries: Deliveries,
    checks: Sequence[str],
    published: PublishedTables | None = None,
) -> DataFrame:
    """Build the long-format report directly from raw lines, without persisting the staged rows."""
    return find_invalid_values(*stage_for_checks(deliveries, checks), checks, published)


def find_invalid_rows(
    staged_df: DataFrame, mapping: Mapping, published: PublishedTables
) -> DataFrame:
    """Return the keys of staged rows that fail any check, with sorted ``reasons`` such as ``regex:postcode``.

    ``staged_df`` is read twice, so it should be persisted.
    """
    column_index = ColumnIndex(mapping)
    unmatched_df = find_unmatched_values(
        select_cells(staged_df, _build_selectors(column_index, [LOOKUP])),
        column_index,
        published,
    )
    candidates_df = select_cells(
        staged_df,
        (
            selector
            for selector in _build_selectors(column_index, ALL_CHECKS)
            if not selector.is_key
        ),
    )
    flagged_df = skew_safe_join(
        candidates_df,
        unmatched_df.selectExpr(*VALUE_KEY, "true AS is_miss"),
        VALUE_KEY,
        "left",
    )
    violations_df = _drop_castable_values(
        flagged_df.filter(f"is_miss OR check_kind <> '{LOOKUP}'"), column_index
    )
    reason_expr = (
        f"concat(check_kind, ':', {column_index.constant(lambda col: col.column.name)})"
    )
    return aggregate(
        violations_df,
        STAGED_ROW_KEY,
        reasons=f"sort_array(collect_list({reason_expr}))",
    )


def find_uncastable_rows(staged_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the keys of staged rows that have a cast failure."""
    column_index = ColumnIndex(mapping)
    return (
        _drop_castable_values(
            select_cells(staged_df, _build_selectors(column_index, [CAST])),
            column_index,
        )
        .select(*STAGED_ROW_KEY)
        .distinct()
    )


def find_regex_violations(staged_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Return one row per regex violation, with its staged row's other columns. Shuffle-free and streaming-safe."""
    column_index = ColumnIndex(mapping)
    passthrough_columns = [
        sql.identifier(name)
        for name in staged_df.columns
        if name not in ("target_table", "staged_values")
    ]
    return select_cells(staged_df, _build_selectors(column_index, [REGEX])).selectExpr(
        *passthrough_columns, *column_index.names(), "value AS bad_value"
    )


def build_wide_report(
    violations_df: DataFrame, tasks_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pivot distinct ``bad_value``s on ``target_column`` into one row per task with a sorted array per column.

    The arrays are never truncated, so use this format for small, human-readable reports. The long format scales
    to any size.
    """
    pivot_exprs = {
        sql.identifier(
            name
        ): f"sort_array(collect_list(IF(target_column = {sql.literal(name)}, bad_value, NULL)))"
        for name in columns
    }
    combined_df = violations_df.unionByName(
        tasks_df.select("task_id").distinct(), allowMissingColumns=True
    )
    return aggregate(combined_df, ["task_id"], **pivot_exprs)


def compute_table_totals(staged_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Compute ``n_staged``, the failure count of each check and ``first_cast_failure`` per delivery and target."""
    row_counts_df = aggregate(staged_df, STAGED_TABLE_KEY, n_staged="count(*)")
    message_expr = (
        "concat('cannot cast ', quote(bad_value), ' to ', rule, ' in ', target_column)"
    )
    return aggregate(
        row_counts_df.unionByName(report_df, allowMissingColumns=True),
        STAGED_TABLE_KEY,
        n_staged="sum(n_staged)",
        **{
            f"n_{kind}": f"sum(IF(check_kind = '{kind}', n_rows, 0))"
            for kind in ALL_CHECKS
        },
        first_cast_failure=f"min(IF(check_kind = '{CAST}', struct(first_line_no, {message_expr} AS text), NULL)).text",
    )


def _build_selectors(
    column_index: ColumnIndex, checks: Sequence[str]
) -> list[CellSelector]:
    """Build selectors for the non-null values that may fail ``checks``. Lookup values cannot be pre-filtered."""
    return [
        selector
        for col in column_index.columns
        for selector in _build_column_selectors(col)
        if selector.check_kind in checks
    ]


def _build_column_selectors(col: IndexedColumn) -> list[CellSelector]:
    selectors = build_lookup_selectors(col)
    if pattern := usable_pattern(col.column.pattern):
        selectors.append(
            CellSelector(col, REGEX, lambda value: f"NOT {matches(value, pattern)}")
        )
    if not accepts_any_text(col.column.type_name):
        selectors.append(
            CellSelector(
                col, CAST, partial(cast_may_fail, type_name=col.column.type_name)
            )
        )
    return selectors


def _drop_castable_values(
    candidates_df: DataFrame, column_index: ColumnIndex
) -> DataFrame:
    """Cast the few values flagged by the pre-filter and drop those that cast successfully."""
    cast_failed = column_index.switch(
        lambda col: cast_fails("value", col.column.type_name), "false"
    )
    return candidates_df.filter(
        f"check_kind <> '{CAST}' OR {sql.without_codegen(cast_failed)}"
    )
