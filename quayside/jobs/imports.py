"""End-to-end import jobs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import sql
from quayside.functions.text import ascii_upper, zero_padded
from quayside.jobs.defaults import NEXT_RUN_TIME, RUN_TIME
from quayside.operators.checks import REPORTED_CHECKS, STAGED_TABLE_KEY
from quayside.operators.frames import aggregate, union_all
from quayside.scratch import materialize
from quayside.sinks.targets import ensure_targets, read_target
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.deliveries import DELIVERY_KEY, Deliveries
from quayside.sources.tables import TableReader
from quayside.workflows import importing, repair
from quayside.workflows.nightly import (
    publish_due_deliveries,
    run_due_imports,
    store_sources,
)
from quayside.workflows.publishing import Batch, publish_castable
from quayside.workflows.upkeep import store_books

POSTING_CORRECTIONS = {
    "currency": ascii_upper,
    "account_no": partial(zero_padded, width=12),
    "reverses_no": partial(zero_padded, width=12),
}


def import_downloaded_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Import all downloaded deliveries, producing staged rows, error reports and pending publish steps."""
    tables = TableReader(spark, folder)
    return importing.import_lines(
        Warehouse.scratch(spark),
        tables["raw_lines"],
        tables.mapping(),
        tables.published(),
    )


def import_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decompress, decode and import all uploaded files, and return the outcome for each file."""
    tables = TableReader(spark, folder)
    return importing.import_uploads(
        Warehouse.scratch(spark),
        tables["uploads"],
        tables.mapping(),
        tables.published(),
    )


def scheduled_import_run(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly import: publish the valid deliveries of each due source and update its schedule."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    store_sources(warehouse, tables["import_source"])
    return run_due_imports(
        warehouse, tables["raw_lines"], tables.mapping(), tables.published(), now
    )


def repair_blocked_deliveries(
    spark: SparkSession, folder: str, now: datetime = NEXT_RUN_TIME
) -> DataFrame:
    """Run the nightly import, null out invalid values in blocked deliveries, and publish those that now pass."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    mapping = tables.mapping()
    published = tables.published()
    reports = WorkingTables(warehouse).reports
    store_sources(warehouse, tables["import_source"])
    _, nightly_outcomes = publish_due_deliveries(
        warehouse, tables["raw_lines"], mapping, published, now
    )

    corrections = (
        reports.read()
        .filter(sql.is_in("check_kind", REPORTED_CHECKS))
        .selectExpr("*", "NULL AS new_value")
    )
    corrected = repair.replace_values(warehouse, mapping, corrections)
    retried = repair.publish_repaired(warehouse, mapping, published).withColumnRenamed(
        "outcome", "retried"
    )
    return aggregate(
        union_all([nightly_outcomes, corrected, retried, reports.read()]),
        DELIVERY_KEY[::-1],
        outcome="IF(max(retried) IS NULL, max(outcome), IF(max(retried) = 'published', 'repaired', 'blocked'))",
        n_corrected="coalesce(sum(n_corrected), 0)",
        n_remaining="coalesce(sum(n_rows), 0)",
        n_published="sum(n_published)",
    )


def resume_interrupted_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Find interrupted tasks and resume them through the staging step."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    store_books(warehouse, tables.named("task_board", "task_updates"))
    return importing.resume_imports(
        warehouse, tables["raw_lines"], tables.mapping("column_router")
    )


def fix_and_refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Import the rent ledger, correct its postings, refresh the reports, and compare error counts before and after."""
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    mapping = tables.mapping().of_source("rent_ledger")
    published = tables.published()
    importing.import_lines(warehouse, tables["raw_lines"], mapping, published)

    def get_error_counts(suffix: str) -> DataFrame:
        reports = repair.get_report_counts(warehouse).filter(
            "target_table LIKE 'ledger.%'"
        )
        return reports.selectExpr(
            *STAGED_TABLE_KEY,
            f"n_regex AS regex_{suffix}",
            f"n_lookup AS lookup_{suffix}",
        )

    counts_before = materialize(get_error_counts("before"))
    repair.correct_staged(
        warehouse, mapping.target("ledger.postings"), POSTING_CORRECTIONS
    )
    repair.refresh_reports(
        warehouse, mapping, published, source="rent_ledger", target_pattern="ledger.%"
    )
    return counts_before.join(get_error_counts("after"), STAGED_TABLE_KEY).select(
        "task_id",
        "target_table",
        "regex_before",
        "regex_after",
        "lookup_before",
        "lookup_after",
    )


def import_market_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Publish CSV market data with varying headers to one typed table per location class."""
    warehouse = _publish_source(spark, folder, "market_survey")
    table_names = ("market.class_a", "market.class_b", "market.class_c")
    return union_all(
        [
            read_target(warehouse, name).selectExpr(
                f"{sql.literal(name)} AS target_table", "*"
            )
            for name in table_names
        ]
    )


def import_fixed_width_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each record type of the fixed-width rent ledger, and return the postings."""
    return read_target(_publish_source(spark, folder, "rent_ledger"), "ledger.postings")


def import_json_meter_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the meter feed's JSON lines as readings and alarms, and return the readings."""
    return read_target(_publish_source(spark, folder, "meter_feed"), "energy.readings")


def import_ticket_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the service desk export (banner lines, two delimiters and a JSON field), and return the tickets."""
    return read_target(
        _publish_source(spark, folder, "repair_tickets"), "service.tickets"
    )


def _publish_source(spark: SparkSession, folder: str, source: str) -> Warehouse:
    tables = TableReader(spark, folder)
    warehouse = Warehouse.scratch(spark)
    mapping = tables.mapping("column_router").of_source(source)
    with Batch.of(Deliveries.of(tables["raw_lines"], mapping)) as batch:
        publish_castable(warehouse, batch)
    ensure_targets(warehouse, mapping.staged_targets)
    return warehouse
