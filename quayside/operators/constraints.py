"""Validate declared table constraints, since Parquet tables do not enforce them.

A constraint's ``value`` is a column name or any Spark SQL expression. As in SQL, null satisfies every
constraint except ``NotNull``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    trim,
    when,
)

from quayside.operators.joins import skew_safe_join


@dataclass(frozen=True)
class Constraint:
    """A named constraint on a column or SQL expression."""

    name: str
    value: str

    def check(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``df`` with any helper columns, and a condition that is true for violating rows."""
        return df, self.broken_by(expr(self.value))

    def broken_by(self, value: Column) -> Column:
        raise NotImplementedError


class NotNull(Constraint):
    def broken_by(self, value: Column) -> Column:
        return value.isNull()


class NotBlank(Constraint):
    def broken_by(self, value: Column) -> Column:
        return trim(value) == ""


class Positive(Constraint):
    def broken_by(self, value: Column) -> Column:
        return value <= 0


@dataclass(frozen=True)
class Between(Constraint):
    low: Any
    high: Any

    def broken_by(self, value: Column) -> Column:
        return ~value.between(self.low, self.high)


@dataclass(frozen=True)
class OneOf(Constraint):
    allowed: Sequence[Any]

    def broken_by(self, value: Column) -> Column:
        return ~value.isin(*self.allowed)


@dataclass(frozen=True)
class Unique(Constraint):
    """The value must be unique among rows that share the same ``within`` column values."""

    within: Sequence[str] = ()

    def check(self, df: DataFrame) -> tuple[DataFrame, Column]:
        value = expr(self.value)
        key = when(value.isNotNull(), struct(*self.within, value))
        return _flag_violating_rows(
            df, key, df.groupBy(key.alias("key")).count().filter("count > 1")
        )


@dataclass(frozen=True)
class References(Constraint):
    """The value must exist in ``column`` of ``table``."""

    table: DataFrame
    column: str

    def check(self, df: DataFrame) -> tuple[DataFrame, Column]:
        value = expr(self.value)
        referenced_keys_df = self.table.select(col(self.column).alias("key")).distinct()
        return _flag_violating_rows(
            df,
            value,
            df.select(value.alias("key"))
            .distinct()
            .join(referenced_keys_df, "key", "left_anti"),
        )


def find_violations(
    df: DataFrame,
    constraints: Sequence[Constraint],
    output_columns: Sequence[str],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fill nulls from ``defaults``, then return ``output_columns`` and ``rule_name`` per row and violated constraint."""
    checked_df = df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in (defaults or {}).items()}
    )
    rule_name_exprs = []
    for constraint in constraints:
        checked_df, is_violated = constraint.check(checked_df)
        rule_name_exprs.append(when(is_violated, constraint.name))
    return checked_df.select(
        *output_columns, explode(array(*rule_name_exprs)).alias("rule_name")
    ).dropna(subset="rule_name")


def _flag_violating_rows(
    df: DataFrame, key: Column, violating_keys_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Flag rows by joining only the violating keys, which are usually few, to avoid shuffling ``df``."""
    key_name = f"_key_{len(df.columns)}"
    flag_name = f"_offends_{len(df.columns)}"
    flags_df = violating_keys_df.selectExpr(
        f"key AS {key_name}", f"true AS {flag_name}"
    )
    return skew_safe_join(
        df.withColumn(key_name, key), flags_df, [key_name], "left"
    ), col(flag_name)
