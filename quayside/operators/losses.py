"""Reports on data that a publish would silently drop or duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.casts import parse_type
from quayside.functions.expressions import field_names_in
from quayside.operators.cells import (
    CAST,
    ColumnIndex,
    IndexedColumn,
    CellSelector,
    select_cells,
)
from quayside.operators.checks import STAGED_TABLE_KEY
from quayside.operators.frames import aggregate, union_all
from quayside.operators.lookups import COLUMN_KEY
from quayside.operators.profiling import FIELD_KEY, field_values
from quayside.plans.mapping import Mapping
from quayside.sources.deliveries import Deliveries


def report_truncated_values(staged_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Report how many values a cast would truncate, and by how much, per delivery and ``varchar(n)`` column."""
    column_index = ColumnIndex(mapping)
    selectors = [
        CellSelector(
            column, CAST, lambda value, limit=limit: f"length({value}) > {limit}"
        )
        for column in column_index.columns
        if (limit := _length_limit(column))
    ]
    totals_df = aggregate(
        select_cells(staged_df, selectors),
        COLUMN_KEY,
        n_cut="count(*)",
        n_lost_characters=f"sum(length(value) - {column_index.constant(_length_limit, 'INT')})",
        needed_length="max(length(value))",
        first_line_no="min(line_no)",
    )
    target_type_sql = (
        f"{column_index.constant(lambda each: each.column.type_name)} AS target_type"
    )
    return totals_df.selectExpr(
        "task_id",
        *column_index.names(),
        target_type_sql,
        *totals_df.columns[len(COLUMN_KEY) :],
    )


def report_field_coverage(deliveries: Deliveries) -> DataFrame:
    """Compare the fields each source delivers with the fields its mapping references.

    The ``verdict`` is ``ignored`` for an unreferenced field, ``missing`` for one that is referenced but never
    delivered, ``partly_missing`` if some deliveries lack it, and otherwise ``mapped``. A missing field is
    staged as null, so it does not appear in any error report.
    """
    referenced_fields: dict[str, set[str]] = {}
    for target in deliveries.mapping.targets:
        referenced_fields.setdefault(target.source, set()).update(
            *map(field_names_in, target.expressions)
        )
    field_arrays = {
        source: sql.array(map(sql.literal, sorted(names)))
        for source, names in referenced_fields.items()
    }
    fields_df = (
        deliveries.summary.dropna(subset="field_names")
        .selectExpr(
            "import_name",
            "field_names",
            f"{sql.switch('import_name', field_arrays, sql.array([]))} AS read",
        )
        .selectExpr("*", "explode(array_union(field_names, read)) AS field_name")
        .selectExpr(
            *FIELD_KEY,
            "array_contains(read, field_name) AS is_read",
            "array_contains(field_names, field_name) AS is_there",
        )
    )
    value_counts_df = aggregate(
        field_values(deliveries.records()), FIELD_KEY, n_values="count(value)"
    )
    totals_df = aggregate(
        union_all([fields_df, value_counts_df]),
        FIELD_KEY,
        is_read="bool_or(is_read)",
        n_deliveries="count_if(is_there)",
        n_lacking="count_if(NOT is_there)",
        n_values="coalesce(sum(n_values), 0)",
    )
    verdict_sql = """CASE WHEN NOT is_read THEN 'ignored' WHEN n_deliveries = 0 THEN 'missing'
                      WHEN n_lacking > 0 THEN 'partly_missing' ELSE 'mapped' END"""
    return totals_df.selectExpr(
        *FIELD_KEY, f"{verdict_sql} AS verdict", "n_deliveries", "n_lacking", "n_values"
    )


def report_append_overlap(staged_df: DataFrame) -> DataFrame:
    """Count the new and duplicate rows that an append would write, per delivery and target.

    Among identical rows in a delivery, all but one count as ``n_repeated``. The remaining row counts as ``n_known``
    if a delivery with a lower ``task_id`` also contains it, otherwise as ``n_new``. Only row hashes are shuffled,
    and only through aggregations, so heavily duplicated rows do not cause skew.
    """
    hashes_df = staged_df.selectExpr(
        *STAGED_TABLE_KEY, "unhex(sha2(to_json(staged_values), 256)) AS digest"
    )
    distinct_df = aggregate(
        hashes_df, [*STAGED_TABLE_KEY, "digest"], n_copies="count(*)"
    )
    # Reading n_copies on both sides of the union lets Spark reuse one shuffle, so the rows are staged only once.
    first_seen_df = aggregate(
        distinct_df,
        ["import_name", "target_table", "digest"],
        task_id="min(task_id)",
        n_overall="sum(n_copies)",
    )
    return aggregate(
        union_all([distinct_df, first_seen_df]),
        STAGED_TABLE_KEY,
        n_staged="sum(n_copies)",
        n_new="count(n_overall)",
        n_known="count(n_copies) - count(n_overall)",
        n_repeated="sum(n_copies - 1)",
    )


def _length_limit(each: IndexedColumn) -> int:
    """Return the length at which the column's type truncates values, or 0 if it has no limit."""
    declared_type = parse_type(each.column.type_name)
    return (declared_type and declared_type.max_length) or 0
