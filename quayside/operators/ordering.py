"""Row numbering and lag over groups that may be too large for a single Spark task.

A plain window sorts each group in a single task. These operators split groups into buckets, run the window
per bucket, and combine the results with a second window over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from quayside.scratch import materialize

BLOCK_COLUMN = "_block"
_BLOCK_BITS = 11


def get_block_id(position_col: str) -> Column:
    """Return the id of the block of 2048 consecutive positions that contains a line number or serial id."""
    return expr(f"shiftright({position_col}, {_BLOCK_BITS})")


def get_block_offset(position_col: str) -> Column:
    """Return the zero-based offset of a position within its block."""
    return expr(f"smallint({position_col} & {(1 << _BLOCK_BITS) - 1})")


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col``, the one-based row number within each group, ordered by ``position_col``.

    ``position_col`` must be a serial number that is unique within its group. Input that already has
    the block column and is partitioned by it is not shuffled again.
    """
    direction = desc if descending else asc
    block_keys = [*group_cols, BLOCK_COLUMN]
    if BLOCK_COLUMN not in df.columns:
        df = df.withColumn(BLOCK_COLUMN, get_block_id(position_col))
    cumulative_window = Window.partitionBy(*group_cols).orderBy(direction(BLOCK_COLUMN))
    offsets_df = (
        df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(cumulative_window) - col("count")).alias("_offset"),
        )
    )
    return (
        df.withColumn(
            output_col,
            row_number().over(
                Window.partitionBy(*block_keys).orderBy(direction(position_col))
            ),
        )
        .join(offsets_df, block_keys)
        .withColumn(output_col, expr(f"_offset + {output_col}"))
        .drop(BLOCK_COLUMN, "_offset")
    )


def number_all_rows(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a global one-based row number by ``order_col``, which must be unique but may be sparse."""
    bucketed_df = _assign_range_buckets(df, [order_col])
    offset = F.sum("count").over(Window.orderBy("_piece")) - col("count")
    offsets_df = (
        bucketed_df.groupBy("_piece").count().select("_piece", offset.alias("_offset"))
    )
    return (
        bucketed_df.join(
            broadcast(offsets_df), "_piece"
        )  # one row per shuffle partition
        .withColumn(
            output_col,
            col("_offset")
            + row_number().over(Window.partitionBy("_piece").orderBy(order_col)),
        )
        .drop("_piece", "_offset")
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row.

    The combination of ``order_cols`` must be unique within a group.
    """
    bucketed_df = _assign_range_buckets(df, [*group_cols, *order_cols])
    row_struct = struct(*dict.fromkeys([*group_cols, *order_cols, *columns]))
    boundaries_df = (
        bucketed_df.groupBy("_piece")
        .agg(F.max(row_struct).alias("_last"))
        .select("_piece", lag("_last").over(Window.orderBy("_piece")).alias("_border"))
    )
    same_group = " AND ".join(
        [f"_border.{name} <=> {name}" for name in group_cols] + ["_border IS NOT NULL"]
    )
    lag_across_buckets = when(
        expr(same_group), struct(*(col(f"_border.{name}") for name in columns))
    )
    lag_within_bucket = lag(struct(*columns)).over(
        Window.partitionBy("_piece", *group_cols).orderBy(*order_cols)
    )
    return (
        bucketed_df.withColumn("previous", lag_within_bucket)
        .join(broadcast(boundaries_df), "_piece")  # one row per shuffle partition
        .withColumn("previous", coalesce("previous", lag_across_buckets))
        .drop("_piece", "_border")
    )


def _assign_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``_piece``.

    Range boundaries are sampled, so the result is materialized to give all consumers the same buckets.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("_piece", spark_partition_id())
    )
