"""Bounded-size summaries for tables where an exact report would be too expensive or too large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate
from quayside.operators.joins import skew_safe_join
from quayside.operators.profiling import FIELD_KEY, unpivot_columns, field_values
from quayside.scratch import materialize

# 2^14 registers give HyperLogLog a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# These settings give the Bloom filter a false positive rate of about 1 in 3,000.
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 8


def estimate_distinct_counts(records_df: DataFrame) -> DataFrame:
    """Return the non-blank value count and approximate distinct count per source and field."""
    return aggregate(
        field_values(records_df),
        FIELD_KEY,
        n_values="count(value)",
        distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg(binary(value), {_HLL_REGISTER_BITS}))",
    )


def estimate_length_quantiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the maximum and approximate p50, p90 and p99 lengths of each column's trimmed values."""
    lengths_df = unpivot_columns(df, columns).selectExpr(
        "column_name", "length(value) AS size"
    )
    return aggregate(
        lengths_df,
        ["column_name"],
        n_values="count(size)",
        max_length="max(size)",
        marks=f"percentile_approx(size, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (marks)", "marks[0] AS p50", "marks[1] AS p90", "marks[2] AS p99"
    )


def find_frequent_invalid_values(
    report_df: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Return the values in a long report that account for at least ``min_share`` of their column's violations.

    The report is already aggregated by value, so an exact sum costs no more than a sketch.
    """
    column_keys = ["target_table", "target_column"]
    violations_df = report_df.select(
        "task_id", "import_name", *column_keys, "bad_value", "n_rows"
    ).distinct()
    counts_df = materialize(
        aggregate(
            violations_df, [*column_keys, "bad_value"], count_estimate="sum(n_rows)"
        )
    )
    return (
        skew_safe_join(
            counts_df,
            aggregate(counts_df, column_keys, n_offences="sum(count_estimate)"),
            column_keys,
        )
        .filter(f"count_estimate >= n_offences * {min_share}")
        .select(*column_keys, "bad_value", "n_offences", "count_estimate")
    )


def find_definitely_missing_values(
    values_df: DataFrame, keys: DataFrame, column: str
) -> DataFrame:
    """Return the values of ``column`` that a Bloom filter over ``keys`` proves absent, with their ``n_rows``.

    The filter is a table of 64-bit words, each key setting bits in one word. It is built by aggregation
    and probed by a join, so neither the keys nor the filter ever need to fit on one machine.
    """
    keys = keys.select(column).dropna()
    n_words = keys.count() // _KEYS_PER_WORD + 1
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(bit_hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        word_index_sql = f"pmod(xxhash64({column}), {n_words})"
        hashed_df = df.selectExpr(
            "*", f"{word_index_sql} AS word", f"xxhash64(1, {column}) AS bit_hash"
        )
        return hashed_df.selectExpr("*", f"{bitmask_sql} AS bits")

    bloom_df = aggregate(add_bloom_columns(keys), ["word"], set_bits="bit_or(bits)")
    probe_df = add_bloom_columns(
        aggregate(values_df.dropna(subset=column), [column], n_rows="count(*)")
    )
    return (
        probe_df.join(bloom_df, "word", "left")
        .filter("(coalesce(set_bits, 0) & bits) <> bits")
        .select(column, "n_rows")
    )
