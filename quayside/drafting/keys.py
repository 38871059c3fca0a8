"""Score candidate routing keys using measures that do not depend on how rare a record type is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate
from quayside.operators.joins import skew_safe_join
from quayside.plans.mapping import Route

# Maximum number of targets per source in a draft. Records of any additional type are counted as unmapped.
MAX_RECORD_TYPES = 200


def compute_description_costs(
    counts: DataFrame, candidate_columns: Sequence[str]
) -> DataFrame:
    """Compute the description length (``cost``, in nats) of the record shapes for each candidate routing key.

    ``counts`` holds the frequency ``n`` of each ``symbol`` by ``key`` and position (``at``). Each key value adds a
    model complexity penalty, so keys lower the cost only if they actually predict the shape, even that of a
    single record. Records with a null key are encoded individually.
    """
    symbol_counts = aggregate(
        counts, [*candidate_columns, "key", "at", "symbol"], n="sum(n)"
    )
    entropy_expr = "sum(n) * ln(sum(n)) - sum(n * ln(n))"
    penalty_expr = "(count(*) - 1) / 2 * ln(sum(n)) + count(*) * ln(2)"
    cost_expr = f"IF(key IS NULL, sum(n) * ln(2), {entropy_expr} + {penalty_expr})"
    return aggregate(
        aggregate(symbol_counts, [*candidate_columns, "key", "at"], cost=cost_expr),
        candidate_columns,
        cost="round(sum(cost), 2)",
    )


def compute_presence_costs(
    counts: DataFrame, candidate_columns: Sequence[str]
) -> DataFrame:
    """Score field presence patterns as ``compute_description_costs`` does, without shuffling a row per field.

    ``counts`` has one row per ``key``, with its record count in ``n`` and, in ``filled``, the number of records
    that populate each field.
    """
    field_counts = counts.selectExpr(
        *candidate_columns, "key", "n", "explode(filled) AS k"
    )
    optional_cost_expr = (
        "n * ln(n) - k * ln(k) - (n - k) * ln(n - k) + ln(n) / 2 + 2 * ln(2)"
    )
    cost_expr = f"CASE WHEN key IS NULL THEN n * ln(2) WHEN k = 0 OR k = n THEN ln(2) ELSE {optional_cost_expr} END"
    return aggregate(
        field_counts, candidate_columns, cost=f"round(sum({cost_expr}), 2)"
    )


def select_top_record_types(
    counts: DataFrame, records: DataFrame, group_column: str
) -> DataFrame:
    """Filter ``counts`` to the top record types in each group, ranked by delivery count and then record count.

    Keys that differ only in case are merged under the most common variant and flagged with ``has_variants``.
    """
    key_stats = aggregate(
        records.dropna(subset="key"),
        [group_column, "key"],
        spread="struct(count(DISTINCT task_id), count(*))",
    )
    lower_key_expr = "lower(key) AS folded"
    record_types = aggregate(
        key_stats.selectExpr("*", lower_key_expr),
        [group_column, "folded"],
        usual="max(struct(spread, key))",
        n="count(*)",
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY {group_column} ORDER BY usual DESC) AS rank"
    )
    top_types = record_types.selectExpr(
        group_column, "folded", "usual.key", "n > 1 AS has_variants", rank_expr
    )
    top_types = top_types.filter(f"rank <= {MAX_RECORD_TYPES}")
    return skew_safe_join(
        counts.selectExpr("* EXCEPT (key)", lower_key_expr),
        top_types,
        [group_column, "folded"],
    )


def build_route(
    key: str, has_variants: bool, path: str, length: int | None = None, start: int = 1
) -> Route:
    """Build the route for a record type, matching case-insensitively if its key has case variants."""
    if not has_variants:
        return Route(key, path, start, length)
    if key.isupper():
        return Route(key, f"upper({path})", start, length)
    return Route(key.lower(), f"lower({path})", start, length)
