"""Streaming ingestion of files, lines and raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.concurrency import run_concurrently
from quayside.functions import sql
from quayside.operators.checks import STAGED_ROW_KEY, find_invalid_rows
from quayside.operators.frames import aggregate
from quayside.operators.joins import SideTable, filter_by_tasks
from quayside.operators.lookups import PublishedTables
from quayside.operators.staging import stage, select_typed_rows
from quayside.plans.mapping import Mapping, Target
from quayside.scratch import materialize
from quayside.sinks.keyed_table import KeyedTable
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables, with_column_names
from quayside.sources.deliveries import DELIVERY_KEY, parse_undelimited_records
from quayside.sources.folders import BINARY_FILES_SCHEMA
from quayside.streaming.queries import StreamRunner
from quayside.workflows.loading import open_uploads
from quayside.workflows.publishing import Batch, publish_castable

STAGED_SCHEMA = "task_id bigint, import_name string, line_no bigint, staged_values array<string>, target_table string"
DUPLICATE_FILE_REASON = "the task already has a file"

_FILE_KEY = [*DELIVERY_KEY, "file_name"]


def watch_folder(
    spark: SparkSession, path: str, max_files_per_trigger: int = 100_000
) -> DataFrame:
    """A stream of the files dropped into ``<path>/import_name=<source>/task_id=<n>/``, shaped like uploads."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    file_name_expr = "substring_index(path, '/', -1) AS file_name"
    return reader.load(path).selectExpr(
        *DELIVERY_KEY, file_name_expr, "content AS file_bytes"
    )


def publish_files(
    warehouse: Warehouse, uploads: DataFrame, mapping: Mapping, runner: StreamRunner
) -> StreamingQuery:
    """Append each incoming file's typed rows to its target tables exactly once, and record rejections.

    Each task accepts one file: the first to arrive, with ties within a batch broken by name. Additional files
    are rejected, with the file name included in the reason.
    """
    working_tables = WorkingTables(warehouse)

    def publish_batch(batch_df: DataFrame) -> None:
        file_keys = materialize(batch_df.select(*_FILE_KEY))
        first_files = aggregate(
            file_keys, ["task_id"], file="min(struct(import_name, file_name))"
        ).select("task_id", "file.*")
        working_tables.append_to_book(
            "dropped_files", first_files, unless_present=["task_id"]
        )
        accepted_files = filter_by_tasks(
            working_tables.book("dropped_files"), file_keys.select("task_id")
        )
        extra_files = SideTable.of(
            file_keys.join(accepted_files, _FILE_KEY, "left_anti")
        )
        if not extra_files.is_empty:
            batch_df = extra_files.join_evenly(batch_df, _FILE_KEY, "left_anti")
        unknown_source_files = batch_df.filter(
            f"NOT {sql.is_in('import_name', mapping.source_names)}"
        )
        with open_uploads(batch_df, mapping) as files, Batch.of(
            files.deliveries
        ) as batch:
            rejected = files.unreadable.union(
                unknown_source_files.selectExpr(*DELIVERY_KEY, "'unknown source'")
            )
            publish_castable(warehouse, batch, also_refused=rejected)
        if not extra_files.is_empty:
            rejected = extra_files.frame.selectExpr(
                *DELIVERY_KEY,
                f"concat(file_name, ': {DUPLICATE_FILE_REASON}') AS reason",
            )
            working_tables.refusals.replace(
                rejected, rejected.selectExpr("*", f"{sql.NULL_TEXT} AS target_table")
            )

    return runner.for_each_batch(uploads, publish_batch)


def stage_lines(
    lines: DataFrame, mapping: Mapping, output_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Stage each incoming line exactly once, writing Parquet to ``output_path`` partitioned by target table."""
    staged = stage(parse_undelimited_records(lines, mapping), mapping)
    writer = (
        staged.writeStream.format("parquet")
        .partitionBy("target_table")
        .option("path", output_path)
    )
    return runner.start(lines.sparkSession, writer)


def get_current_rows_table(
    warehouse: Warehouse, target: Target, keys: Sequence[str]
) -> KeyedTable:
    """Return the table in which ``upsert_valid_rows`` stores the latest typed row for each key."""
    return KeyedTable(warehouse, target.name, keys, ["task_id", "line_no"])


def upsert_valid_rows(
    table: KeyedTable,
    staged: DataFrame,
    target: Target,
    published: PublishedTables,
    runner: StreamRunner,
) -> StreamingQuery:
    """Upsert a stream of a target's staged rows into ``table``; quarantine rows with a failed check or null key."""
    mapping = Mapping.of(target)
    null_key_reasons = sql.array(
        f"IF(staged_values[{target.position(key)}] IS NULL, {sql.literal('key:' + key)}, NULL)"
        for key in table.keys
    )
    all_reasons = f"array_compact(concat({null_key_reasons}, nvl(reasons, array())))"
    quarantine = WorkingTables(table.warehouse).quarantine

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        check_results = SideTable.of(
            find_invalid_rows(batch_df, mapping, published)
        ).join_evenly(batch_df, STAGED_ROW_KEY, "left")
        with_reasons = check_results.selectExpr(
            "* EXCEPT (reasons)", f"{all_reasons} AS reasons"
        )
        invalid_rows = with_column_names(
            with_reasons.filter("size(reasons) > 0"), mapping
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    quarantine.replace,
                    invalid_rows.select(*STAGED_ROW_KEY),
                    invalid_rows,
                ),
                partial(
                    table.upsert,
                    select_typed_rows(with_reasons.filter("size(reasons) = 0"), target),
                ),
            ],
        )

    table.create(select_typed_rows(staged, target))
    return runner.for_each_batch(staged, upsert_batch)
