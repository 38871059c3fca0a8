"""Jobs that report data quality issues in staged values and track them over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.casts import cast_to
from quayside.operators import constraints, lookups, losses, trends
from quayside.operators.cells import CAST, LOOKUP, REGEX
from quayside.operators.checks import (
    REPORTED_CHECKS,
    find_invalid_values,
    check_deliveries,
    prune_mapping_for_checks,
    stage_for_checks,
    build_wide_report,
)
from quayside.operators.control_totals import ControlTotals, reconcile
from quayside.operators.staging import stage_deliveries, stage_table
from quayside.plans.mapping import Lookup, Mapping, Target, TargetColumn
from quayside.sinks.warehouse import Warehouse
from quayside.sources.deliveries import Deliveries
from quayside.sources.tables import (
    BUILDINGS_TABLE,
    LEASE_FIELDS,
    LEASE_ROW_KEY,
    LEASE_SOURCE,
    TableReader,
)
from quayside.workflows.repair import store_report

CHECKED_CONTRACT_COLUMNS = (
    "lease_no",
    "building_code",
    "tenant_name",
    "contact",
    "start_date",
    "monthly_rent",
)

LEASE_LOOKUPS = Target(
    "lease.lookups",
    LEASE_SOURCE,
    (
        TargetColumn(
            "unknown_buildings",
            "unit_ref",
            1,
            10,
            lookup=Lookup(BUILDINGS_TABLE, "building_code"),
        ),
        TargetColumn(
            "inactive_buildings",
            "unit_ref",
            1,
            10,
            lookup=Lookup(BUILDINGS_TABLE, "building_code", "is_active"),
        ),
        TargetColumn(
            "unknown_postcodes", "postcode", lookup=Lookup(BUILDINGS_TABLE, "postcode")
        ),
    ),
)

LEDGER_TOTALS = ControlTotals(
    "rent_ledger",
    "control.trailers",
    "n_postings",
    "total_amount",
    "ledger.postings",
    "amount",
)


def regex_report_long(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the staged values that fail their column's regex check, with counts."""
    report = store_report(
        Warehouse.scratch(spark), TableReader(spark, folder).deliveries(), REGEX
    )
    return _format_report(report, "rgx_check_name")


def lookup_report_long(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the staged values missing from their lookup table, with counts."""
    tables = TableReader(spark, folder)
    report = store_report(
        Warehouse.scratch(spark),
        tables.deliveries("column_router"),
        LOOKUP,
        tables.published(),
    )
    return _format_report(report, "lookup_table")


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the staged values that cannot be cast to their target type and would block publishing."""
    tables = TableReader(spark, folder)
    deliveries = Deliveries.of(
        tables["raw_lines"], tables.mapping("column_router").with_standard_types()
    )
    return _format_report(check_deliveries(deliveries, [CAST]), "target_type")


def reconcile_control_totals(
    spark: SparkSession, folder: str, totals: ControlTotals = LEDGER_TOTALS
) -> DataFrame:
    """Reconcile each ledger file against the record count and total in its trailer."""
    tables = TableReader(spark, folder)
    return reconcile(tables["raw_lines"], tables.mapping("column_router"), totals)


def regex_report_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per lease task with the regex violations in each checked contract column."""
    tables = TableReader(spark, folder)
    leases = tables.lease_records()
    mapping = prune_mapping_for_checks(
        tables.mapping().only_targets(["lease.contracts"]), [REGEX]
    )
    violations = find_invalid_values(
        stage_table(leases, mapping, LEASE_SOURCE, LEASE_FIELDS), mapping, [REGEX]
    )
    return build_wide_report(violations, leases, CHECKED_CONTRACT_COLUMNS)


def lookup_report_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per lease task with its unknown buildings, inactive buildings and unknown postcodes."""
    tables = TableReader(spark, folder)
    leases = tables.lease_records()
    mapping = Mapping.of(LEASE_LOOKUPS)
    staged = stage_table(leases, mapping, LEASE_SOURCE, LEASE_FIELDS)
    violations = find_invalid_values(staged, mapping, [LOOKUP], tables.published())
    return build_wide_report(
        violations, leases, [column.name for column in LEASE_LOOKUPS.columns]
    )


def lookup_report_null_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup report using SQL three-valued logic, and count the misses masked by a null key."""
    tables = TableReader(spark, folder)
    staged, mapping = stage_for_checks(tables.deliveries("column_router"), [LOOKUP])
    return lookups.build_null_aware_report(staged, mapping, tables.published())


def explain_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the reason for each lookup miss and suggest the likely intended key."""
    tables = TableReader(spark, folder)
    staged, mapping = stage_for_checks(tables.deliveries("column_router"), [LOOKUP])
    return lookups.explain_misses(staged, mapping, tables.published())


def validate_table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw leases against their constraints, returning one result per row and violated constraint."""
    tables = TableReader(spark, folder)
    rules = [
        constraints.NotNull("lease_no_not_null", "lease_no"),
        constraints.Unique("lease_no_unique", "lease_no", within=["task_id"]),
        constraints.NotBlank("tenant_not_blank", "tenant_name"),
        constraints.OneOf("currency_allowed", "currency", ["EUR", "CHF"]),
        constraints.Positive("area_positive", cast_to("area_sqm", "numeric(8,2)")),
        constraints.Between(
            "start_in_range",
            cast_to("start_date", "date"),
            date(1990, 1, 1),
            date(2030, 12, 31),
        ),
        constraints.References(
            "building_exists",
            "left(unit_ref, 10)",
            tables["buildings"],
            "building_code",
        ),
    ]
    return constraints.find_violations(
        tables["raw_leases"], rules, LEASE_ROW_KEY, defaults={"currency": "EUR"}
    )


def source_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly volume and error rate per source, covering load, regex, lookup and cast errors."""
    tables = TableReader(spark, folder)
    return trends.summarise_monthly_quality(tables.deliveries(), tables.published())


def error_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify violations as new, recurring or resolved relative to the source's previous delivery."""
    tables = TableReader(spark, folder)
    deliveries = tables.deliveries()
    report = check_deliveries(deliveries, REPORTED_CHECKS, tables.published())
    return trends.diff_consecutive_reports(report, deliveries.keys)


def compare_consecutive_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the leases added, removed or changed between consecutive deliveries."""
    compare_columns = [name for name in LEASE_FIELDS if name != "lease_no"]
    return trends.detect_row_changes(
        TableReader(spark, folder)["raw_leases"], "lease_no", compare_columns, "row_no"
    )


def truncation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report where a declared length would silently truncate values, and the length needed to avoid it."""
    deliveries = TableReader(spark, folder).deliveries("column_router")
    return losses.report_truncated_values(
        stage_deliveries(deliveries), deliveries.mapping
    )


def field_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered fields that are unmapped, and mapped fields that are missing from deliveries."""
    return losses.report_field_coverage(
        TableReader(spark, folder).deliveries("column_router")
    )


def append_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows that an append would duplicate, to help choose between append, merge and recreate."""
    return losses.report_append_overlap(
        stage_deliveries(TableReader(spark, folder).deliveries("column_router"))
    )


def _format_report(report: DataFrame, rule_alias: str) -> DataFrame:
    return report.selectExpr(
        "task_id",
        "target_table",
        "target_column",
        "bad_value",
        f"rule AS {rule_alias}",
        "n_rows",
        "first_line_no",
    )
