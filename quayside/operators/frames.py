"""General-purpose DataFrame helpers shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions import sql


def aggregate(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and alias each SQL aggregate with its keyword argument name."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with a DDL schema as a literal in the query plan, so it needs no Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.sql(
        f"SELECT inline(from_json({sql.literal(rows_json)}, {sql.literal(f'array<struct<{schema}>>')}))"
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with a DDL schema, in a form that the optimizer knows to be empty."""
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep planning fast for long lists."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def rebalance_small_input(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition an input that would run as a single wave of uneven tasks, ahead of expensive work.

    Such an input is small, so the shuffle is cheap. Larger inputs have enough partitions to balance the load
    and are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < 2 * parallelism
        else rows
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and would send all copies of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Partial aggregation reduces hot keys before the shuffle."""
    other_columns = [
        sql.identifier(name)
        for name in rows.columns
        if name not in (*keys, *version_columns)
    ]
    latest_df = aggregate(
        rows,
        keys,
        _newest=f"max(struct({', '.join([*version_columns, *other_columns])}))",
    )
    return latest_df.select(*keys, "_newest.*").selectExpr(
        *map(sql.identifier, rows.columns)
    )
