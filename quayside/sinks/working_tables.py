"""The working schema: raw and staged rows, reports, quarantine tables and task control tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.concurrency import run_concurrently
from quayside.functions import sql
from quayside.operators.frames import create_empty_df, create_literal_df
from quayside.operators.steps import REPORTS, STEP_KEY
from quayside.plans.expression_checks import (
    USABLE,
    VERDICT_SCHEMA,
    validate_expressions,
    iter_used_expressions,
)
from quayside.plans.mapping import WORKING_SCHEMA, Mapping, Target
from quayside.sinks.task_table import TaskTable
from quayside.sinks.warehouse import Warehouse
from quayside.sources.deliveries import DELIVERY_KEY, LINE_KEY, select_named_fields
from quayside.sources.tables import SCHEMAS

# Placeholder target for records that match no route.
UNROUTED = "(unrouted)"

_DELIVERY_SCHEMA = "task_id bigint, import_name string"
_LINE_SCHEMA = f"{_DELIVERY_SCHEMA}, line_no bigint"
_RECORD_SCHEMA = (
    f"{_LINE_SCHEMA}, field_names array<string>, field_values array<string>"
)
_STAGED_SCHEMA = f"{_LINE_SCHEMA}, target_table string, column_names string, staged_values array<string>"
_FINDING_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, target_table string, target_column string, check_kind string, rule string, "
    "bad_value string, n_rows bigint, first_line_no bigint"
)
_MALFORMED_SCHEMA = (
    f"{_LINE_SCHEMA}, reason string, n_expected int, n_found int, line_text string"
)
_CONTROL_TABLE_SCHEMAS = {
    **SCHEMAS,
    "task_tables": f"{_DELIVERY_SCHEMA}, target_table string, kind string, table_path string",
    "dropped_files": f"{_DELIVERY_SCHEMA}, file_name string",
    "withdrawals": "task_id bigint, target_table string, n_rows bigint",
    "unusable_expressions": VERDICT_SCHEMA,
}


class WorkingTables:
    """The intermediate data and control tables that an import uses from file ingestion through cleanup."""

    def __init__(self, warehouse: Warehouse) -> None:
        def build_table(name: str, schema: str, *partition_by: str) -> TaskTable:
            return TaskTable(
                warehouse, f"{WORKING_SCHEMA}.{name}", schema, partition_by
            )

        self.warehouse = warehouse
        self.decoded_lines = build_table(
            "decoded_lines", f"{_LINE_SCHEMA}, line_text string", "import_name"
        )
        self.raw = build_table("raw_records", _RECORD_SCHEMA, "import_name")
        self.routed = build_table(
            "routed_records",
            f"{_RECORD_SCHEMA}, targets array<string>, target_table string",
            "target_table",
        )
        self.staged = build_table("staged_rows", _STAGED_SCHEMA, "target_table")
        self.reports = build_table("error_reports", _FINDING_SCHEMA, "target_table")
        self.refusals = build_table(
            "refusals", f"{_DELIVERY_SCHEMA}, target_table string, reason string"
        )
        self.malformed = build_table("malformed_lines", _MALFORMED_SCHEMA)
        self.quarantine = build_table(
            "quarantined_rows", f"{_STAGED_SCHEMA}, reasons array<string>"
        )

    @property
    def task_tables(self) -> list[TaskTable]:
        """All tables that store per-task rows."""
        return [table for table in vars(self).values() if isinstance(table, TaskTable)]

    def raw_table(self, source_name: str, task_id: int) -> DataFrame:
        """Return one delivery's raw records, using its field names as column names."""
        records_df = self.raw.read().filter(
            f"import_name = {sql.literal(source_name)} AND task_id = {int(task_id)}"
        )
        sample_row = records_df.select("field_names").first()
        return select_named_fields(
            records_df,
            dict.fromkeys(sample_row.field_names if sample_row else ()),
            keep=["line_no"],
        )

    def store_staged(
        self, keys_df: DataFrame, staged_df: DataFrame, mapping: Mapping
    ) -> DataFrame:
        """Replace the staged rows matching ``keys_df`` and return the new rows, read back from the table."""
        return self.staged.replace(keys_df, with_column_names(staged_df, mapping)).drop(
            "column_names"
        )

    def create_staged_views(self, mapping: Mapping) -> None:
        """Create a ``<target>_staged`` view per target that exposes its staged values as named string columns."""
        run_concurrently(
            self.warehouse.spark,
            [partial(self._create_view, target) for target in mapping.staged_targets],
        )

    def read_staged(self, mapping: Mapping) -> DataFrame:
        """Read staged rows for the mapping's targets. Values with an outdated column list raise when evaluated."""
        error_expr = "raise_error(concat('the mapping of ', target_table, ' changed; restage task ', task_id))"
        values_expr = f"IF(column_names = {_column_names_expr(mapping)}, staged_values, {error_expr})"
        return (
            self.staged.read()
            .filter(
                sql.is_in(
                    "target_table", (target.name for target in mapping.staged_targets)
                )
            )
            .selectExpr(*LINE_KEY, "target_table", f"{values_expr} AS staged_values")
        )

    def record_refusals(self, keys_df: DataFrame, rejections_df: DataFrame) -> None:
        """Record the rejection ``reason`` for deliveries, or their individual targets, that were not loaded."""
        if "target_table" not in rejections_df.columns:
            rejections_df = rejections_df.selectExpr(
                "*", f"{sql.NULL_TEXT} AS target_table"
            )
        self.refusals.replace(keys_df.select(*DELIVERY_KEY), rejections_df)

    def record_unusable_expressions(self, mapping: Mapping) -> None:
        """Refresh ``unusable_expressions`` for the mapping's sources. Imports treat these expressions as null."""
        spark = self.warehouse.spark
        name = "unusable_expressions"
        results = validate_expressions(
            spark, list(iter_used_expressions(mapping)), mapping.sources_without_headers
        )
        unusable_rows = [row for row in results if row[-2] != USABLE]
        if unusable_rows or self.warehouse.exists(f"{WORKING_SCHEMA}.{name}"):
            other_sources_df = self.book(name).filter(
                f"NOT {sql.is_in('import_name', mapping.source_names)}"
            )
            self.replace_book(
                name,
                other_sources_df.union(
                    create_literal_df(spark, unusable_rows, VERDICT_SCHEMA)
                ),
            )

    def book(self, name: str) -> DataFrame:
        """Read a control or mapping table, such as ``task_board``. Return an empty DataFrame if it does not exist."""
        if not self.warehouse.exists(f"{WORKING_SCHEMA}.{name}"):
            return create_empty_df(self.warehouse.spark, _CONTROL_TABLE_SCHEMAS[name])
        return self.warehouse.read(f"{WORKING_SCHEMA}.{name}")

    def replace_book(self, name: str, df: DataFrame) -> None:
        self.warehouse.replace(f"{WORKING_SCHEMA}.{name}", df)

    def append_to_book(
        self, name: str, df: DataFrame, unless_present: Iterable[str] = ()
    ) -> None:
        """Append ``df`` to a control table, skipping rows that match existing rows on the ``unless_present`` keys."""
        if keys := list(unless_present):
            self.warehouse.append_new(f"{WORKING_SCHEMA}.{name}", df, keys)
        else:
            self.warehouse.append(f"{WORKING_SCHEMA}.{name}", df, may_add=df.columns)

    def log_status(self, tasks_df: DataFrame, status_expr: str) -> None:
        """Evaluate the SQL expression ``status_expr`` for each task and append the result to the status log.

        If ``tasks_df`` has a ``status_at`` column, the new entry is timestamped after it regardless of clock skew.
        """
        timestamp_expr = sql.timestamp_literal(datetime.now(UTC))
        if "status_at" in tasks_df.columns:
            timestamp_expr = (
                f"greatest({timestamp_expr}, status_at + INTERVAL 1 MICROSECOND)"
            )
        updates_df = tasks_df.selectExpr(
            "task_id", f"{status_expr} AS status", f"{timestamp_expr} AS updated_at"
        )
        self.append_to_book(
            "task_updates",
            updates_df.selectExpr(
                "shiftrightunsigned(xxhash64(*), 1) AS update_id", "*"
            ),
        )

    def register_tasks(self, tasks_df: DataFrame) -> None:
        """Add missing tasks to ``task_board``, starting now, with the current user as maintainer user and role."""
        board_entries_df = tasks_df.selectExpr(
            "task_id",
            f"{sql.NULL_TEXT} AS status",
            "import_name",
            f"{sql.timestamp_literal(datetime.now(UTC))} AS start_time",
            "current_user() AS maintainer_user",
            "current_user() AS maintainer_role",
        )
        self.append_to_book("task_board", board_entries_df, unless_present=["task_id"])

    def register_steps(self, steps_df: DataFrame) -> None:
        """Register publish steps as pending, skipping those already registered."""
        self.append_to_book(
            "task_steps",
            _build_step_rows(steps_df, completed=False),
            unless_present=STEP_KEY,
        )

    def complete_steps(self, steps_df: DataFrame) -> None:
        """Mark steps as completed by adding a row for each, keeping the step table append-only."""
        self.append_to_book(
            "task_steps",
            _build_step_rows(steps_df, completed=True),
            unless_present=[*STEP_KEY, "completed"],
        )

    def register_tables(self, entries_df: DataFrame) -> None:
        """Register intermediate data for later cleanup."""
        self.append_to_book(
            "task_tables",
            entries_df,
            unless_present=[*DELIVERY_KEY, "kind", "table_path"],
        )

    def forget_reports(self, deliveries_df: DataFrame) -> None:
        """Unregister the deliveries' reports, so that unvalidated rows are not mistaken for valid ones."""
        registry_df = self.book("task_tables")
        is_report = sql.is_in("kind", REPORTS)
        if (
            self.reports.exists()
            and not registry_df.filter(is_report)
            .join(deliveries_df, DELIVERY_KEY, "left_semi")
            .isEmpty()
        ):
            retained_df = registry_df.filter(is_report).join(
                deliveries_df, DELIVERY_KEY, "left_anti"
            )
            self.replace_book(
                "task_tables",
                registry_df.filter(f"NOT {is_report}").unionByName(retained_df),
            )

    def _create_view(self, target: Target) -> None:
        """Create the staged view, resolving values by stored column name so rows from older mappings stay correct."""
        value_map_expr = (
            "map_from_arrays(from_json(column_names, 'array<string>'), staged_values)"
        )
        select_exprs = []
        for name in (column.name for column in target.columns):
            alias = f"{name}_value" if name.lower() in LINE_KEY else name
            select_exprs.append(
                f"by_name[{sql.literal(name)}] AS {sql.identifier(alias)}"
            )
        subquery = f"""SELECT *, {value_map_expr} AS by_name FROM {self.warehouse.catalog_name(self.staged.name)}
            WHERE target_table = {sql.literal(target.name)}"""
        self.warehouse.create_view(
            f"{target.name}_staged",
            f"SELECT {', '.join(select_exprs + LINE_KEY)} FROM ({subquery})",
        )


def with_column_names(staged_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Add ``column_names`` as a JSON array, so that staged values can be interpreted without the mapping."""
    return staged_df.selectExpr("*", f"{_column_names_expr(mapping)} AS column_names")


def _column_names_expr(mapping: Mapping) -> str:
    """Build a SQL expression that returns each target's column names as one JSON string.

    The string takes a single Parquet dictionary entry, regardless of the number of columns.
    """
    json_by_target = {
        target.name: json.dumps([column.name for column in target.columns])
        for target in mapping.staged_targets
    }
    return sql.switch(
        "target_table",
        {
            name: sql.literal(columns_json)
            for name, columns_json in json_by_target.items()
        },
        sql.NULL_TEXT,
    )


def _build_step_rows(steps_df: DataFrame, completed: bool) -> DataFrame:
    return steps_df.selectExpr(
        *DELIVERY_KEY,
        "step_name",
        "target_table",
        f"{sql.literal(completed)} AS completed",
    )
