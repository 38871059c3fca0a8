"""Jobs that profile raw text, either exactly or approximately within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import sql
from quayside.functions.text import clean
from quayside.operators import profiling, sketches
from quayside.operators.checks import REPORTED_CHECKS, check_deliveries
from quayside.sources.tables import LEASE_FIELDS, TableReader


def profile_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Match every library regex against every raw lease column to help choose checks and types for the mapping."""
    tables = TableReader(spark, folder)
    return profiling.profile_patterns(
        tables["raw_leases"], LEASE_FIELDS, tables["rgx_lib"]
    )


def suggest_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the narrowest data type that fits nearly all values of each raw field."""
    return profiling.suggest_types(
        TableReader(spark, folder).deliveries("import_source").records()
    )


def json_path_inventory(
    spark: SparkSession, folder: str, source: str = "meter_feed"
) -> DataFrame:
    """List the paths and value types in a JSON source to help detect schema drift."""
    return profiling.profile_json_paths(
        TableReader(spark, folder)["raw_lines"].filter(
            f"import_name = {sql.literal(source)}"
        )
    )


def sample_delivery_preview(
    spark: SparkSession, folder: str, size: int = 20
) -> DataFrame:
    """Return a reproducible random sample of records from each delivery for testing a mapping."""
    records = TableReader(spark, folder).deliveries("import_source").records()
    return profiling.sample_records(records, size).select(
        "task_id", "line_no", "field_values"
    )


def approx_distinct_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each raw field to identify keys, routing fields and lookup candidates."""
    return sketches.estimate_distinct_counts(
        TableReader(spark, folder).deliveries("import_source").records()
    )


def approx_frequent_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid values that account for at least 2 percent of their column's regex and lookup violations."""
    tables = TableReader(spark, folder)
    report = check_deliveries(tables.deliveries(), REPORTED_CHECKS, tables.published())
    return sketches.find_frequent_invalid_values(report)


def approx_value_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate length quantiles of raw lease values to help choose target lengths that avoid truncation."""
    return sketches.estimate_length_quantiles(
        TableReader(spark, folder)["raw_leases"], LEASE_FIELDS
    )


def approx_lookup_prescreen(spark: SparkSession, folder: str) -> DataFrame:
    """Check lease building codes against a Bloom filter and report only those that are definitely missing."""
    tables = TableReader(spark, folder)
    codes = tables["raw_leases"].selectExpr(
        f"{clean('unit_ref', 1, 10)} AS building_code"
    )
    return sketches.find_definitely_missing_values(
        codes, tables["buildings"], "building_code"
    )
