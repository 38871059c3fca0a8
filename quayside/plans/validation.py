"""Validation of the mapping tables, to be run before any import."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.casts import parse_type
from quayside.functions.matching import matches, register_regex_udfs
from quayside.functions.regex import usable_pattern
from quayside.operators.frames import aggregate
from quayside.plans.mapping import mapping_rows


def find_mapping_errors(
    sources_df: DataFrame,
    routers_df: DataFrame,
    columns_df: DataFrame,
    patterns_df: DataFrame,
) -> DataFrame:
    """Return one row per mapping row and violated ``rule_name``; ``target_column`` is null for target-level rules."""
    target_keys = ["target_table", "import_name"]
    type_names = [
        row.target_type for row in mapping_rows(columns_df.select("target_type"))
    ]
    usable_checks = [
        row.rgx_check_name
        for row in mapping_rows(patterns_df)
        if usable_pattern(row.check_expression)
    ]
    lookup_keys_df = columns_df.selectExpr(
        "target_table AS lookup_table", "target_column AS lookup_column"
    )

    target_flags_df = _flag_matches(
        routers_df, sources_df.select("import_name"), "has_source"
    )
    target_flags_df = _flag_matches(
        target_flags_df, columns_df.select(*target_keys), "has_columns"
    )
    target_rules = {
        "unknown_source": "has_source IS NULL",
        "no_columns": "has_columns IS NULL",
        "half_route": "(routing_key IS NULL) <> (routing_key_path IS NULL)",
    }
    column_flags_df = _flag_matches(
        _flag_matches(columns_df, routers_df.select(*target_keys), "has_target"),
        lookup_keys_df,
        "has_lookup_column",
    )
    column_rules = {
        "unknown_target": "has_target IS NULL",
        "unknown_type": f"NOT {sql.is_in('target_type', sorted(filter(parse_type, set(type_names))))}",
        "unusable_regex": f"rgx_check_name IS NOT NULL AND NOT {sql.is_in('rgx_check_name', usable_checks)}",
        "half_lookup": "(lookup_table IS NULL) <> (lookup_column IS NULL)",
        "unknown_lookup": "lookup_table IS NOT NULL AND lookup_column IS NOT NULL AND has_lookup_column IS NULL",
        "padded_token": "null_value <> trim(null_value)",
    }
    target_violations_df = _find_rule_violations(
        target_flags_df.selectExpr("*", f"{sql.NULL_TEXT} AS target_column"),
        target_rules,
    )
    return target_violations_df.union(
        _find_rule_violations(column_flags_df, column_rules)
    )


def validate_pattern_library(
    patterns_df: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Test each pattern against its example, and count the mapped columns that use it."""
    patterns = {
        row.rgx_check_name: usable_pattern(row.check_expression)
        for row in mapping_rows(patterns_df)
    }
    match_exprs = {
        name: matches("valid_example", pattern)
        for name, pattern in patterns.items()
        if pattern
    }
    is_match = register_regex_udfs(
        patterns_df.sparkSession, sql.switch("rgx_check_name", match_exprs, "false")
    )
    usage_counts_df = aggregate(columns_df, ["rgx_check_name"], n_columns="count(*)")
    return patterns_df.join(usage_counts_df, "rgx_check_name", "left").selectExpr(
        "rgx_check_name",
        f"""CASE WHEN check_expression IS NULL THEN 'no_pattern'
                 WHEN NOT {sql.is_in("rgx_check_name", match_exprs)} THEN 'invalid'
                 WHEN valid_example IS NULL THEN 'no_example' WHEN {is_match} THEN 'pass' ELSE 'fail' END AS verdict""",
        "coalesce(n_columns, 0) AS n_columns",
    )


def _flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for rows with a match in ``keys`` and null otherwise."""
    return df.join(
        keys.distinct().selectExpr("*", f"true AS {flag_col}"), keys.columns, "left"
    )


def _find_rule_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    violations_expr = sql.array(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return df.selectExpr(
        "target_table",
        "target_column",
        f"explode(array_compact({violations_expr})) AS rule_name",
    )
