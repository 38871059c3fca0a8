"""Build a draft mapping and infer each column's null token, data type and regex check."""

from __future__ import annotations

from collections import Counter
from dataclasses import astuple, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from quayside.concurrency import run_concurrently
from quayside.drafting.fields import infer_delimited_targets, infer_json_target
from quayside.drafting.fixed_width import fixed_width_targets
from quayside.drafting.formats import infer_sources
from quayside.drafting.record_types import split_by_record_type
from quayside.functions import sql
from quayside.operators.cells import ColumnIndex
from quayside.operators.frames import aggregate, create_literal_df, union_all
from quayside.operators.profiling import (
    NUMERIC_CANDIDATE_SQL,
    count_values,
    match_patterns,
    profile_types,
)
from quayside.operators.routing import route
from quayside.operators.staging import stage
from quayside.plans.mapping import Mapping, Target, TargetColumn, mapping_rows
from quayside.scratch import materialize
from quayside.sources.deliveries import LINE_KEY, Deliveries

# Common placeholders for missing values, in lowercase.
_NULL_TOKENS = (
    "-",
    "--",
    "?",
    "\\n",
    "k.a.",
    "n.a.",
    "n/a",
    "na",
    "nil",
    "none",
    "null",
)
_MIN_MATCH_RATIO = 0.9
_PRECISION_HEADROOM = 2

UNMAPPED = "(unmapped)"
DRAFT_SCHEMA = """
    import_name string, csv_delimiter string, has_headers boolean, pre_import_steps string,
    target_table string, routing_key string, routing_key_path string, routing_key_from int,
    routing_key_length int, target_column string, value_path string, value_from int, value_length int,
    null_value string, target_type string, rgx_check_name string, column_order int"""


def draft_mapping(lines: DataFrame, library: DataFrame) -> Mapping:
    """Infer a mapping for every source in ``lines`` from the raw text alone. It can be run as is or edited first."""
    lines = materialize(lines.select(*LINE_KEY, "line_text").distinct())
    formats, json_sources = infer_sources(lines)
    deliveries = Deliveries.of(lines, formats)
    records = materialize(deliveries.records())
    delimited_sources = [source.name for source in formats.sources if source.delimiter]
    fixed_width_sources = [
        name
        for name in formats.source_names
        if name not in (*delimited_sources, *json_sources)
    ]

    def infer_named_field_targets() -> list[Target]:
        unsplit_targets = infer_delimited_targets(deliveries.summary, delimited_sources)
        unsplit_targets += [
            infer_json_target(records, name) for name in sorted(json_sources)
        ]
        return split_by_record_type(
            records, Mapping(formats.sources, tuple(unsplit_targets))
        )

    named_field_targets, positional_targets = run_concurrently(
        lines.sparkSession,
        [
            infer_named_field_targets,
            partial(fixed_width_targets, records, fixed_width_sources),
        ],
    )
    return _infer_column_types(
        records,
        Mapping(formats.sources, tuple(named_field_targets + positional_targets)),
        library,
    )


def mapping_to_dataframe(spark: SparkSession, mapping: Mapping) -> DataFrame:
    """Return one row per mapped column with its source and target settings, using the mapping tables' column names."""
    rows = []
    for target in mapping.targets:
        source = mapping.source(target.source)
        target_route = target.route
        source_settings = (
            source.name,
            source.csv_delimiter,
            source.has_headers,
            source.pre_import_steps,
        )
        routing = astuple(target_route) if target_route else (None, None, 1, None)
        for position, column in enumerate(target.columns, start=1):
            extraction = (
                column.name,
                column.path,
                column.start,
                column.length,
                column.null_token,
            )
            rows.append(
                (
                    *source_settings,
                    target.name,
                    *routing,
                    *extraction,
                    column.type_name,
                    column.check_name,
                    10 * position,
                )
            )
    return create_literal_df(spark, rows, DRAFT_SCHEMA)


def with_record_counts(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the ``mapping_to_dataframe`` rows with ``n_records`` per target, accounting for every data line.

    Lines not routed to any target, including malformed ones, are counted in one ``(unmapped)`` row per source.
    """
    deliveries = Deliveries.of(lines, mapping)
    join_keys = ["import_name", "target_table"]
    routed = route(
        deliveries.records(),
        mapping.only_targets(target.name for target in mapping.staged_targets),
    )
    assignments = routed.selectExpr(
        "import_name", "explode_outer(targets) AS target_table"
    )
    assignments = assignments.union(
        deliveries.malformed().selectExpr("import_name", "NULL")
    ).fillna(UNMAPPED)
    counts = aggregate(assignments, join_keys, n_records="count(*)")
    return mapping_to_dataframe(lines.sparkSession, mapping).join(
        counts, join_keys, "full"
    )


def _infer_column_types(
    records: DataFrame, mapping: Mapping, library: DataFrame
) -> Mapping:
    """Stage the records with the draft mapping and infer each column's type, null token and check from its values."""
    column_index = ColumnIndex(mapping)
    value_counts = materialize(
        count_values(column_index.explode(stage(records, mapping)), ["column_id"])
    )
    is_null_token = f"coalesce({sql.is_in('lower(value)', _NULL_TOKENS)}, false)"
    data_counts = value_counts.filter(f"NOT {is_null_token}")
    token_counts = value_counts.filter(is_null_token)
    profiles, checks, tokens = run_concurrently(
        records.sparkSession,
        [
            partial(_profile_columns, data_counts),
            partial(_select_regex_checks, data_counts, library),
            partial(_most_common_tokens, token_counts),
        ],
    )
    patterns = {
        row.rgx_check_name: row.check_expression for row in mapping_rows(library)
    }

    columns_by_target: dict[str, list[TargetColumn]] = {}
    for entry in column_index.columns:
        check = checks.get(entry.number)
        token = tokens.get(entry.number, "")
        column = replace(
            entry.column,
            null_token=token,
            check_name=check,
            pattern=patterns.get(check),
        )
        columns_by_target.setdefault(entry.target.name, []).append(
            _apply_inferred_type(column, profiles.get(entry.number))
        )
    targets = (
        replace(target, columns=tuple(columns_by_target[target.name]))
        for target in mapping.staged_targets
    )
    return Mapping(mapping.sources, tuple(targets))


def _profile_columns(counted: DataFrame) -> dict[int, Row]:
    digit_count_template = f"IF({NUMERIC_CANDIDATE_SQL} RLIKE '^[+-]?[0-9]+([.,][0-9]+)?$', length(regexp_extract(value, '{{}}', 1)), NULL)"
    profiles = profile_types(
        counted,
        ["column_id"],
        n_digits=f"max({digit_count_template.format('([0-9]+)')})",
        n_decimals=f"max({digit_count_template.format('[.,]([0-9]+)')})",
        n_comma_numbers=f"sum(IF({NUMERIC_CANDIDATE_SQL} RLIKE '^[+-]?[0-9]+,[0-9]+$', n, 0))",
        n_dotted_dates=f"sum(IF({NUMERIC_CANDIDATE_SQL} RLIKE '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}$', n, 0))",
    )
    return {row.column_id: row for row in mapping_rows(profiles)}


def _select_regex_checks(counted: DataFrame, library: DataFrame) -> dict[int, str]:
    """Select each column's most specific matching pattern: the one that matches the fewest other columns."""
    matches = _find_matching_patterns(counted, library)
    columns_per_check = Counter(row.rgx_check_name for row in matches)
    least_specific_first = sorted(
        matches,
        key=lambda row: (columns_per_check[row.rgx_check_name], row.rgx_check_name),
        reverse=True,
    )
    return {row.column_id: row.rgx_check_name for row in least_specific_first}


def _find_matching_patterns(counted: DataFrame, library: DataFrame) -> list[Row]:
    """Return the ``(column_id, rgx_check_name)`` pairs that reach the minimum match ratio.

    Patterns are first tested on a hash sample of one sixth of the values. A pattern is pruned for a column if its
    failures in the sample already make the ratio unreachable; the remaining patterns are tested on all values.
    """
    group_keys = ["column_id", "rgx_check_name"]
    in_sample = "pmod(hash(value), 6) = 0"
    totals = aggregate(
        counted, ["column_id"], n_total="sum(IF(value IS NULL, 0, n))"
    ).filter("n_total > 0")
    sample_matches = match_patterns(
        counted.filter(in_sample), ["column_id"], library
    ).join(totals, "column_id")
    sample_matches = materialize(sample_matches)
    pruned = sample_matches.filter(
        f"n_total - n_values + n_matching < n_total * {_MIN_MATCH_RATIO}"
    )
    pruned_by_check = mapping_rows(
        aggregate(
            pruned, ["rgx_check_name"], columns="sort_array(collect_list(column_id))"
        )
    )
    candidate_filters = {
        name: f"NOT {sql.is_in('column_id', column_ids)}"
        for name, column_ids in pruned_by_check
    }
    remaining_matches = match_patterns(
        counted.filter(f"NOT {in_sample}"), ["column_id"], library, candidate_filters
    )
    match_counts = aggregate(
        union_all([sample_matches, remaining_matches]),
        group_keys,
        n_values="sum(n_values)",
        n_matching="sum(n_matching)",
    )
    return mapping_rows(
        match_counts.filter(
            f"n_values > 0 AND n_matching >= n_values * {_MIN_MATCH_RATIO}"
        )
    )


def _most_common_tokens(counted: DataFrame) -> dict[int, str]:
    return dict(
        mapping_rows(
            aggregate(counted, ["column_id"], commonest="max(struct(n, value)).value")
        )
    )


def _apply_inferred_type(column: TargetColumn, profile: Row | None) -> TargetColumn:
    """Return the column with its inferred type and, if needed, a path expression that normalizes values for casting."""
    if profile is None or not profile.n_values:
        return column
    precision = (
        (profile.n_digits or 0) + (profile.n_decimals or 0) + _PRECISION_HEADROOM
    )
    decimal_type = (
        f"numeric({precision},{profile.n_decimals})"
        if profile.n_digits and precision <= 38
        else "float8"
    )
    type_name = (
        decimal_type if profile.suggested_type == "float8" else profile.suggested_type
    )

    substring_expr = f"substr({column.path}, {column.start}{f', {column.length}' if column.length else ''})"
    value_expr = f"trim({column.path if (column.start, column.length) == (1, None) else substring_expr})"
    value_expr = (
        f"nullif({value_expr}, '{column.null_token}')"
        if column.null_token
        else value_expr
    )
    if profile.n_comma_numbers >= profile.n_values * _MIN_MATCH_RATIO:
        return TargetColumn(
            column.name, f"replace({value_expr}, ',', '.')", type_name=decimal_type
        )
    if profile.n_dotted_dates >= profile.n_values * _MIN_MATCH_RATIO:
        return TargetColumn(
            column.name, f"to_date({value_expr}, 'DD.MM.YYYY')", type_name="date"
        )
    if column.null_token and profile.n_blank:
        # A column has only one null token and blanks need it, so handle the placeholder in the path expression.
        return replace(
            column,
            path=value_expr,
            start=1,
            length=None,
            null_token="",
            type_name=type_name,
        )
    return replace(column, type_name=type_name)
