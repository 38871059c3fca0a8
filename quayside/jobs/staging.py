"""Jobs that route records and extract their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import sql
from quayside.functions.rich_casts import interval_parts, parse_text_array, utc_instant
from quayside.functions.text import ascii_upper
from quayside.operators.routing import audit_routing, find_unrouted_values
from quayside.operators.staging import extract_columns, stage_table
from quayside.plans.mapping import Mapping, Target, TargetColumn
from quayside.sinks.warehouse import Warehouse
from quayside.sources.tables import (
    LEASE_FIELDS,
    LEASE_ROW_KEY,
    LEASE_SOURCE,
    TableReader,
)
from quayside.workflows.importing import restage, restage_table
from quayside.workflows.loading import store_routed
from quayside.workflows.publishing import cast_whole_tasks

SUBSTRING_COLUMNS = (
    TargetColumn("building_code", "unit_ref", 1, 10),
    TargetColumn("floor_no", "unit_ref", 12, 2),
    TargetColumn("unit_no", "unit_ref", 15),
    TargetColumn("state_name", "lease_state", 3, null_token="UNKNOWN"),
    TargetColumn("tenant_name", "tenant_name"),
    TargetColumn("contact", "contact", null_token="none"),
    TargetColumn("area_sqm", "area_sqm", null_token="n/a"),
    TargetColumn("use_class", "use_class", null_token="-"),
)

DERIVED_COLUMNS = (
    TargetColumn("mail_domain", ascii_upper("split_part(contact, '@', 2)")),
    TargetColumn("rent_text", "replace(replace(monthly_rent, '.', ''), ',', '.')"),
    TargetColumn(
        "end_iso",
        """CASE WHEN end_date <> 'open' THEN
           split_part(end_date, '.', 3) || '-' || split_part(end_date, '.', 2) || '-' || split_part(end_date, '.', 1)
           END""",
    ),
    TargetColumn("unit_label", "lease_no || ' @ ' || unit_ref"),
    TargetColumn(
        "segment",
        "CASE WHEN trim(use_class) IN ('OFFICE', 'RETAIL') THEN 'core' ELSE 'other' END",
    ),
)

MASKED_COLUMNS = (
    TargetColumn("floor_no", "(regexp_match(unit_ref, '/([0-9]+)-'))[1]"),
    TargetColumn("area_text", r"regexp_substr(area_sqm, '-?[0-9]+(\.[0-9]+)?')"),
    TargetColumn("state_name", "(string_to_array(lease_state, '-'))[2]"),
    TargetColumn(
        "rent_text",
        r"""CASE WHEN regexp_like(monthly_rent, '^[0-9]{1,3}(\.[0-9]{3}){0,2},[0-9]{2}$')
            THEN to_char(to_number(translate(monthly_rent, ',.', '.'), '999999999.99'), 'FM999,999,990.00') END""",
    ),
    TargetColumn(
        "start_text",
        """CASE WHEN start_date ~ '^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$'
           THEN to_char(to_date(start_date, 'YYYY-MM-DD'), 'DD Mon YYYY') END""",
    ),
    TargetColumn("label", "format('%s (%s)', tenant_name, postcode)"),
)
HAS_LEASE_NUMBER = "regexp_like(lease_no, '^L-[0-9]{10}$')"

TERM_COLUMNS = (
    TargetColumn("json_ok", "terms IS JSON"),
    TargetColumn("deposit_months", "terms::json->'deposit'->>'months'"),
    TargetColumn("deposit_kind", "terms::json#>>'{deposit,kind}'"),
    TargetColumn("notice", "terms::json->>'notice'"),
    TargetColumn("first_break", "terms::json->'breaks'->>0"),
)

RICH_COLUMNS = (
    TargetColumn("extras_text", "extras"),
    TargetColumn("notice_text", "terms::json->>'notice'"),
    TargetColumn("signed_text", "terms::json->>'signed'"),
)

TYPED_LEASES = Target(
    "lease.typed",
    LEASE_SOURCE,
    (
        TargetColumn("tenant_name", "tenant_name", type_name="varchar(12)"),
        TargetColumn("start_date", "start_date", type_name="date"),
        TargetColumn(
            "area_sqm", "area_sqm", null_token="n/a", type_name="numeric(8,2)"
        ),
        TargetColumn("index_linked", "index_linked", type_name="bool"),
        TargetColumn("floor_no", "unit_ref", 12, 2, type_name="int4"),
    ),
)


def stage_all_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Route, filter and extract string values for all sources and targets, and store them by task."""
    deliveries = TableReader(spark, folder).deliveries("column_router")
    staged = restage(
        Warehouse.scratch(spark),
        deliveries.mapping,
        deliveries.records(),
        deliveries.keys,
    )
    return staged.select("task_id", "line_no", "target_table", "staged_values")


def restage_from_raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the staged lease tables from the raw snapshot using the current mapping."""
    tables = TableReader(spark, folder)
    mapping = tables.mapping("column_router")
    staged = restage_table(
        Warehouse.scratch(spark),
        mapping,
        LEASE_SOURCE,
        tables.lease_records(),
        LEASE_FIELDS,
    )
    return staged.selectExpr(
        "task_id", "line_no AS row_no", "target_table", "staged_values"
    )


def stage_substring_trim_null(spark: SparkSession, folder: str) -> DataFrame:
    """Extract substrings from lease columns, trim them and replace null tokens with null."""
    return extract_columns(
        TableReader(spark, folder)["raw_leases"], SUBSTRING_COLUMNS, LEASE_ROW_KEY
    )


def extract_by_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Derive lease columns using split, replace, concatenation and CASE mapping expressions."""
    return extract_columns(
        TableReader(spark, folder)["raw_leases"], DERIVED_COLUMNS, LEASE_ROW_KEY
    )


def extract_by_pattern_and_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Derive lease columns using regex extraction, array indexing, number and date masks, and a format string."""
    return extract_columns(
        TableReader(spark, folder)["raw_leases"],
        MASKED_COLUMNS,
        LEASE_ROW_KEY,
        HAS_LEASE_NUMBER,
    )


def extract_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lease terms from JSON by key, nested path and array index."""
    terms = extract_columns(
        TableReader(spark, folder)["raw_leases"], TERM_COLUMNS, LEASE_ROW_KEY
    )
    return terms.withColumn("json_ok", terms.json_ok.cast("boolean"))


def cast_strict_per_task(spark: SparkSession, folder: str) -> DataFrame:
    """Cast lease strings to their target types. A failed cast rejects the whole task instead of producing null."""
    staged = stage_table(
        TableReader(spark, folder).lease_records(),
        Mapping.of(TYPED_LEASES),
        LEASE_SOURCE,
        LEASE_FIELDS,
    )
    typed = cast_whole_tasks(Warehouse.scratch(spark), staged, TYPED_LEASES)
    return typed.selectExpr(
        "task_id", "line_no AS row_no", "* EXCEPT (task_id, line_no)"
    )


def cast_rich_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast lease strings to an array, an interval and a UTC timestamp, and list the columns that fail in each row."""
    converted = extract_columns(
        TableReader(spark, folder)["raw_leases"], RICH_COLUMNS, LEASE_ROW_KEY
    ).selectExpr(
        "*",
        f"{parse_text_array('extras_text')} AS extras",
        f"{interval_parts('notice_text')} AS notice",
        f"{utc_instant('signed_text')} AS signed",
    )
    column_names = ("extras", "notice", "signed")
    failure_exprs = (
        f"IF({name}_text IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in column_names
    )
    return converted.selectExpr(
        *LEASE_ROW_KEY,
        "extras",
        "notice.months AS notice_months",
        "notice.days AS notice_days",
        "signed AS signed_utc",
        f"array_compact({sql.array(failure_exprs)}) AS failed",
    )


def route_records_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Route each record to the targets that match its routing key, retaining unmatched records."""
    routed = store_routed(
        Warehouse.scratch(spark), TableReader(spark, folder).deliveries("table_router")
    )
    return routed.select("task_id", "line_no", "targets")


def routing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every delivered line: resent, dropped, malformed, unrouted, filtered or staged."""
    return audit_routing(TableReader(spark, folder).deliveries("column_router"))


def unrouted_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the routing values that match no target, so that missing routes can be added."""
    deliveries = TableReader(spark, folder).deliveries("table_router")
    return find_unrouted_values(deliveries.records(), deliveries.mapping)
