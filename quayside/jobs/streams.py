"""Streaming jobs that process all available input, stop, and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import sql
from quayside.operators.cells import REGEX
from quayside.operators.checks import prune_mapping_for_checks
from quayside.operators.frames import aggregate, create_empty_df, union_all
from quayside.operators.staging import stage_table
from quayside.plans.mapping import Lookup, Mapping, Target, TargetColumn
from quayside.scratch import new_scratch_path
from quayside.sinks.targets import read_target
from quayside.sinks.warehouse import Warehouse
from quayside.sources.tables import (
    BUILDINGS_TABLE,
    LEASE_FIELDS,
    LEASE_SOURCE,
    TableReader,
)
from quayside.streaming import ingest, live_reports
from quayside.streaming.queries import StreamRunner

CURRENT_LEASES = Target(
    "lease.current",
    LEASE_SOURCE,
    (
        TargetColumn("lease_no", "lease_no"),
        TargetColumn(
            "building_code",
            "unit_ref",
            1,
            10,
            lookup=Lookup(BUILDINGS_TABLE, "building_code"),
        ),
        TargetColumn("tenant_name", "tenant_name"),
        TargetColumn("start_date", "start_date", type_name="date"),
        TargetColumn(
            "area_sqm", "nullif(trim(area_sqm), 'n/a')", type_name="numeric(8,2)"
        ),
    ),
)


def stream_drop_folder_import(spark: SparkSession, folder: str) -> DataFrame:
    """Append each incoming file's typed rows exactly once, and return row counts per task and target."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    mapping = tables.mapping("column_router")
    ingest.publish_files(
        warehouse, tables.stream("uploads"), mapping, StreamRunner.once(spark)
    ).awaitTermination()
    target_dfs = [create_empty_df(spark, "task_id bigint, target_table string")]
    for name in filter(
        warehouse.exists, (target.name for target in mapping.staged_targets)
    ):
        target_dfs.append(
            read_target(warehouse, name).selectExpr(
                "task_id", f"{sql.literal(name)} AS target_table"
            )
        )
    return aggregate(
        union_all(target_dfs), ["task_id", "target_table"], n_rows="count(*)"
    )


def stream_route_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Route and stage each incoming fixed-width or JSON line exactly once."""
    tables = TableReader(spark, folder)
    output_path = new_scratch_path(spark, "staged")
    mapping = tables.mapping("column_router")
    mapping = mapping.only(
        s.name
        for s in mapping.sources
        if s.csv_delimiter == "\x07" and not s.has_headers
    )
    ingest.stage_lines(
        tables.stream("raw_lines"), mapping, output_path, StreamRunner.once(spark)
    ).awaitTermination()
    staged = spark.read.schema(ingest.STAGED_SCHEMA).parquet(output_path)
    return staged.select("task_id", "line_no", "target_table", "staged_values")


def stream_regex_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the regex report for all lease targets from a stream of raw rows."""
    tables = TableReader(spark, folder)
    report = live_reports.get_regex_report_table(Warehouse.scratch(spark))
    mapping = prune_mapping_for_checks(tables.mapping().only([LEASE_SOURCE]), [REGEX])
    staged = stage_table(
        tables.stream("raw_leases"), mapping, LEASE_SOURCE, LEASE_FIELDS
    )
    live_reports.stream_regex_violations(
        report, staged, mapping, "loaded_at", StreamRunner.once(spark)
    ).awaitTermination()
    return report.read()


def stream_lookup_report(
    spark: SparkSession, folder: str, source: str = "rent_ledger"
) -> DataFrame:
    """Update the lookup report from incoming lines, retracting misses resolved by late-arriving lookup rows."""
    tables = TableReader(spark, folder)
    report = live_reports.get_lookup_report_table(Warehouse.scratch(spark))
    lines = tables.stream("raw_lines")
    mapping = tables.mapping("column_router").only([source])
    query = live_reports.stream_lookup_misses(
        report, lines, mapping, tables.published(), StreamRunner.once(spark)
    )
    query.awaitTermination()
    return report.read().select(
        "task_id", "target_table", "target_column", "bad_value", "n_rows"
    )


def stream_task_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each task's current status from a stream that may contain late and duplicate updates."""
    status_table = live_reports.get_status_table(Warehouse.scratch(spark))
    updates = TableReader(spark, folder).stream("task_updates")
    live_reports.stream_statuses(
        status_table, updates, StreamRunner.once(spark)
    ).awaitTermination()
    return status_table.read()


def stream_upsert_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid version of each lease into a typed table, and quarantine invalid rows."""
    tables = TableReader(spark, folder)
    leases = ingest.get_current_rows_table(
        Warehouse.scratch(spark), CURRENT_LEASES, ["lease_no"]
    )
    raw_stream = tables.stream("raw_leases").withColumnRenamed("row_no", "line_no")
    staged = stage_table(
        raw_stream, Mapping.of(CURRENT_LEASES), LEASE_SOURCE, LEASE_FIELDS
    )
    query = ingest.upsert_valid_rows(
        leases, staged, CURRENT_LEASES, tables.published(), StreamRunner.once(spark)
    )
    query.awaitTermination()
    return leases.read().selectExpr(
        "lease_no",
        "task_id",
        "line_no AS row_no",
        "* EXCEPT (lease_no, task_id, line_no)",
    )
