"""Validate foreign keys between published, typed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from quayside.functions import sql
from quayside.operators.frames import aggregate, create_literal_df, union_all
from quayside.operators.lookups import PublishedTables
from quayside.plans.mapping import Target

_COLUMN_KEY = ["target_table", "target_column"]
_CELL_KEY = [*_COLUMN_KEY, "is_key", "value"]


def find_invalid_foreign_keys(
    spark: SparkSession, targets: Iterable[Target], tables: PublishedTables
) -> DataFrame:
    """Return ``target_table`` and ``target_column`` for each lookup that is not a valid foreign key in ``tables``.

    A lookup is invalid if a value has no matching key, a key is duplicated, or a table or column is missing. Nulls
    and the lookup's filter are ignored. Numeric types compare by value; otherwise different types never match.
    Values and keys of all lookups are matched in one aggregation, which combines hot values before the shuffle.
    """
    unresolved_lookups, cell_dfs = [], []
    for target in targets:
        for column in (col for col in target.columns if col.lookup):
            sides = [
                (target.name, column.name),
                (column.lookup.table, column.lookup.column),
            ]
            if not all(
                table in tables and name in tables[table].columns
                for table, name in sides
            ):
                unresolved_lookups.append((target.name, column.name))
                continue
            types = [tables[table].schema[name].dataType for table, name in sides]
            for (table, name), data_type, is_key in zip(sides, types, (False, True)):
                value = sql.identifier(name)
                literals = map(sql.literal, (target.name, column.name, is_key))
                non_null_df = tables[table].filter(f"{value} IS NOT NULL")
                cell_dfs.append(
                    non_null_df.selectExpr(
                        *literals, _normalise_join_key(value, data_type, types)
                    ).toDF(*_CELL_KEY)
                )
    unresolved_df = create_literal_df(
        spark, unresolved_lookups, "target_table string, target_column string"
    )
    if not cell_dfs:
        return unresolved_df
    key_counts_df = aggregate(
        union_all(cell_dfs), [*_COLUMN_KEY, "value"], n_keys="count_if(is_key)"
    )
    return (
        key_counts_df.filter("n_keys <> 1")
        .select(*_COLUMN_KEY)
        .distinct()
        .union(unresolved_df)
    )


def _normalise_join_key(
    value: str, data_type: DataType, compared_types: list[DataType]
) -> str:
    """Build SQL for a canonical string key, comparable across both types. Adding zero normalises -0.0 to 0.0."""
    if not isinstance(data_type, NumericType):
        return f"concat('{data_type.typeName()} ', string({value}))"
    if any(
        isinstance(compared_type, DoubleType | FloatType)
        for compared_type in compared_types
    ):
        return f"string(double({value}) + 0D)"
    return f"regexp_replace(string({value}), '[.]0*$|([.][0-9]*[1-9])0*$', '$1')"
