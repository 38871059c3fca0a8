"""Raw text profiling to help write a mapping: pattern matching, type inference, JSON paths and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from quayside.functions import sql
from quayside.functions.casts import cast_to
from quayside.functions.json_text import LEAF_COUNTS_SCHEMA, count_leaves
from quayside.functions.matching import matches, register_regex_udfs
from quayside.functions.regex import usable_pattern
from quayside.functions.text import clean
from quayside.operators.frames import (
    aggregate,
    create_literal_df,
    rebalance_small_input,
    union_all,
)
from quayside.plans.mapping import mapping_rows
from quayside.sources.deliveries import LINE_KEY, explode_fields

FIELD_KEY = ["import_name", "field_name"]
# The types to suggest, narrowest first.
_CANDIDATE_TYPES = ("int4", "int8", "float8", "bool", "date", "timestamp")
# Numbers and dates start with whitespace, a sign, a decimal point or a digit. Skip their regexes for other values.
NUMERIC_CANDIDATE_SQL = "IF(value < ':', value, NULL)"


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``column_name`` and trimmed ``value``, with blanks as null. Each column yields at least one row."""
    explode_sql = f"posexplode({sql.array(map(sql.identifier, columns))}) AS (at, text)"
    values_df = (
        rebalance_small_input(df.selectExpr(*map(sql.identifier, columns)))
        .selectExpr(explode_sql)
        .selectExpr(
            f"{sql.literal_at('at', columns)} AS column_name",
            f"{clean('text')} AS value",
        )
    )
    return union_all(
        [
            values_df,
            create_literal_df(df.sparkSession, zip(columns), "column_name string"),
        ]
    )


def field_values(records_df: DataFrame) -> DataFrame:
    """Return the source, ``field_name`` and trimmed ``value`` of every record field, with blanks as null."""
    return (
        explode_fields(records_df)
        .filter("NOT is_shadowed")
        .selectExpr(*FIELD_KEY, f"{clean('field_value')} AS value")
    )


def count_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``value`` per group as ``n``, so that checks run once per distinct value."""
    return aggregate(values_df, [*keys, "value"], n="count(*)")


def match_patterns(
    counts_df: DataFrame,
    keys: Sequence[str],
    patterns_df: DataFrame,
    preconditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n_values`` and ``n_matching`` from value counts, per group and usable library pattern.

    A pattern listed in ``preconditions`` is evaluated only where its SQL condition holds, and matches nothing elsewhere.
    """

    def build_match_sql(pattern: Row) -> str:
        condition = (preconditions or {}).get(pattern.rgx_check_name, "true")
        return f"{condition} AND {matches('value', usable_pattern(pattern.check_expression))}"

    patterns = [
        row for row in mapping_rows(patterns_df) if usable_pattern(row.check_expression)
    ]
    matches_sql = sql.array(map(build_match_sql, patterns), "BOOLEAN")
    explode_sql = f"posexplode({register_regex_udfs(counts_df.sparkSession, matches_sql)}) AS (at, matches)"
    results_df = counts_df.selectExpr(
        *keys, "IF(value IS NULL, 0, n) AS n", explode_sql
    )
    return aggregate(
        results_df,
        [*keys, "at"],
        n_values="sum(n)",
        n_matching="sum(IF(matches, n, 0))",
    ).selectExpr(
        *keys,
        f"{sql.literal_at('at', (row.rgx_check_name for row in patterns))} AS rgx_check_name",
        f"{sql.literal_at('at', (row.common_data_type for row in patterns))} AS common_data_type",
        "n_values",
        "n_matching",
    )


def profile_patterns(
    df: DataFrame, columns: Sequence[str], patterns_df: DataFrame
) -> DataFrame:
    """Rank the usable library patterns for each column by their ``share`` of matching values."""
    counts_df = count_values(unpivot_columns(df, columns), ["column_name"])
    return match_patterns(counts_df, ["column_name"], patterns_df).selectExpr(
        "*",
        "try_divide(n_matching, n_values) AS share",
        "row_number() OVER (PARTITION BY column_name ORDER BY n_matching DESC, rgx_check_name) AS pattern_rank",
    )


def suggest_types(records_df: DataFrame) -> DataFrame:
    """Suggest a type for each field of each source using ``profile_types``."""
    return profile_types(count_values(field_values(records_df), FIELD_KEY), FIELD_KEY)


def profile_types(
    counts_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Infer from value counts the narrowest type that fits at least 90 percent of each group's values.

    A group stays text if over 1 percent of its values have leading zeros, which a numeric cast would drop.
    Any extra ``aggregates`` are included in the result.
    """
    casts = {
        name: cast_to("value" if name == "bool" else NUMERIC_CANDIDATE_SQL, name)
        for name in _CANDIDATE_TYPES
    }
    profile_df = aggregate(
        counts_df,
        keys,
        **aggregates,
        n_blank="sum(IF(value IS NULL, n, 0))",
        n_values="sum(IF(value IS NULL, 0, n))",
        max_length="max(length(value))",
        n_zero_led=f"sum(IF({NUMERIC_CANDIDATE_SQL} RLIKE '^0[0-9]', n, 0))",
        **{
            f"n_{name}": f"sum(IF({cast} IS NULL, 0, n))"
            for name, cast in casts.items()
        },
    )
    fallback = "('varchar' AS name, n_values AS n_fitting)"
    when_clauses = " ".join(
        f"WHEN n_{name} * 10 >= n_values * 9 THEN ('{name}' AS name, n_{name} AS n_fitting)"
        for name in _CANDIDATE_TYPES
    )
    type_sql = f"CASE WHEN n_values = 0 OR n_zero_led * 100 > n_values THEN {fallback} {when_clauses} ELSE {fallback} END"
    return profile_df.selectExpr("*", f"{type_sql} AS choice").selectExpr(
        *keys,
        *aggregates,
        "n_blank",
        "n_values",
        "max_length",
        "choice.name AS suggested_type",
        "n_values - choice.n_fitting AS n_failing",
    )


def profile_json_paths(lines_df: DataFrame) -> DataFrame:
    """Count values, lines and tasks per leaf path and value kind in lines of JSON objects."""
    documents_df = (
        lines_df.select(*LINE_KEY, "line_text")
        .distinct()
        .select("task_id", "line_text")
    )
    return aggregate(
        documents_df.mapInArrow(count_leaves, LEAF_COUNTS_SCHEMA),
        ["json_path", "value_kind"],
        n_values="sum(n_values)",
        n_lines="sum(n_lines)",
        n_tasks="count(DISTINCT task_id)",
    )


def sample_records(records_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of ``size`` records per delivery by taking the lowest hashes.

    Spark keeps only each partition's top ``size`` rows per delivery before the shuffle.
    """
    rank_sql = f"row_number() OVER (PARTITION BY task_id, import_name ORDER BY xxhash64({seed}, task_id, line_no), line_no)"
    return (
        records_df.selectExpr("*", f"{rank_sql} AS _draw")
        .filter(f"_draw <= {size}")
        .drop("_draw")
    )
