"""Report tables that are updated incrementally from a stream.

Running totals are kept in Spark's state store. Each micro-batch upserts the changed totals as absolute
values, so replaying a batch after a restart is idempotent and does not double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.status import is_active
from quayside.operators.cells import LOOKUP, ColumnIndex
from quayside.operators.checks import prune_mapping_for_checks, find_regex_violations
from quayside.operators.frames import aggregate
from quayside.operators.lookups import (
    PublishedTables,
    PublishedKeys,
    select_lookup_cells,
    count_cell_values,
)
from quayside.operators.staging import stage
from quayside.operators.tasks import UPDATE_ORDER
from quayside.plans.mapping import WORKING_SCHEMA, Mapping
from quayside.sinks.keyed_table import KeyedTable
from quayside.sinks.warehouse import Warehouse
from quayside.sources.deliveries import DELIVERY_KEY, parse_undelimited_records
from quayside.streaming.queries import StreamRunner

_FINDING_KEY = ["target_table", "target_column", "bad_value"]


def get_regex_report_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse, f"{WORKING_SCHEMA}.live_regex_report", _FINDING_KEY, ["n_rows"]
    )


def get_lookup_report_table(warehouse: Warehouse) -> KeyedTable:
    name = f"{WORKING_SCHEMA}.live_lookup_report"
    return KeyedTable(
        warehouse,
        name,
        [*DELIVERY_KEY, *_FINDING_KEY],
        ["is_found", "n_rows"],
        deleted_when="is_found",
    )


def get_status_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse, f"{WORKING_SCHEMA}.live_status", ["task_id"], UPDATE_ORDER
    )


def stream_regex_violations(
    table: KeyedTable,
    staged: DataFrame,
    mapping: Mapping,
    time_column: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Maintain the row count and first and last seen timestamps for each value that fails a regex check."""
    totals = aggregate(
        find_regex_violations(staged, mapping),
        _FINDING_KEY,
        n_rows="count(*)",
        first_seen=f"min({time_column})",
        last_seen=f"max({time_column})",
    )
    table.create(totals)
    return runner.for_each_batch(totals, table.upsert)


def stream_lookup_misses(
    table: KeyedTable,
    lines: DataFrame,
    mapping: Mapping,
    published: PublishedTables,
    runner: StreamRunner,
) -> StreamingQuery:
    """Maintain a report of lookup misses in incoming lines. A miss is deleted when its lookup row arrives."""
    mapping = prune_mapping_for_checks(mapping, [LOOKUP])
    column_index = ColumnIndex(mapping)
    published_keys = PublishedKeys(column_index, published)
    valid_keys = published_keys.admitted(lines.sparkSession)
    staged = stage(parse_undelimited_records(lines, mapping), mapping)
    totals = count_cell_values(
        select_lookup_cells(staged, column_index.columns)
    ).filter("n_rows > 0")

    def to_report_rows(value_counts: DataFrame, is_found_expr: str) -> DataFrame:
        return value_counts.selectExpr(
            *DELIVERY_KEY,
            *column_index.names(),
            "value AS bad_value",
            "n_rows",
            f"{is_found_expr} AS is_found",
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(
            to_report_rows(
                published_keys.flag_unknown(batch_df, valid_keys), "NOT is_unknown"
            )
        )

    table.create(to_report_rows(totals, "false"))
    return runner.for_each_batch(totals, upsert_batch)


def stream_statuses(
    table: KeyedTable, updates: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Upsert the latest status update for each task. No state is needed beyond the table itself."""
    statuses = updates.selectExpr(
        "task_id", "update_id", "status", "updated_at", f"{is_active()} AS active_task"
    )
    table.create(statuses)
    return runner.for_each_batch(statuses, table.upsert)
