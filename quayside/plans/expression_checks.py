"""Validate a mapping's paths and filters before an import, and list the fields they reference.

Validation uses the same binding logic as an import, so any expression reported as usable is evaluated at import time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import sql
from quayside.functions.expressions import UnsupportedExpression, field_names_in
from quayside.plans.binding import (
    POSITIONAL_NAME_PATTERN,
    Expression,
    Scope,
    bind_usable,
)
from quayside.plans.mapping import Mapping, mapping_rows

USABLE = "usable"
ROUTING_PATH = "routing_key_path"
VALUE_PATH = "value_path"
ROW_FILTER = "row_filter"
LOOKUP_FILTER = "lookup_filter"
VERDICT_SCHEMA = """
    import_name string, target_table string, target_column string, setting string, expression string,
    field_names array<string>, verdict string, reason string"""

# Raw fields are always strings, whereas lookup table columns can have any type.
_RAW_FIELDS = Scope("true", lambda _: sql.NULL_TEXT)
_LOOKUP_COLUMNS = Scope("true", lambda _: "NULL")


class MappingExpression(NamedTuple):
    """An expression and its location in the mapping."""

    import_name: str
    target_table: str
    target_column: str | None
    setting: str
    expression: str


def iter_all_expressions(
    routers_df: DataFrame, columns_df: DataFrame
) -> Iterator[MappingExpression]:
    """Yield every expression in the mapping tables, including unused ones."""
    for df, settings in (routers_df, [ROUTING_PATH]), (
        columns_df,
        [VALUE_PATH, ROW_FILTER, LOOKUP_FILTER],
    ):
        for row in mapping_rows(df):
            location = (
                row.import_name,
                row.target_table,
                row.asDict().get("target_column"),
            )
            yield from (
                MappingExpression(*location, name, row[name])
                for name in settings
                if row[name] is not None
            )


def iter_used_expressions(mapping: Mapping) -> Iterator[MappingExpression]:
    """Yield the expressions evaluated by an import that uses ``mapping``."""
    for target in mapping.staged_targets:
        entries = [(None, ROUTING_PATH, target.route and target.route.path)]
        entries += [(None, ROW_FILTER, row_filter) for row_filter in target.row_filters]
        for column in target.columns:
            condition = column.lookup and column.lookup.condition
            entries += [
                (column.name, VALUE_PATH, column.path),
                (column.name, LOOKUP_FILTER, condition),
            ]
        yield from (
            MappingExpression(target.source, target.name, *entry)
            for entry in entries
            if entry[2] is not None
        )


def validate_expressions(
    spark: SparkSession,
    entries: Sequence[MappingExpression],
    headerless_sources: Collection[str],
) -> list[tuple]:
    """Return a ``VERDICT_SCHEMA`` row per entry. ``headerless_sources`` only have fields ``c0``, ``c1`` and so on.

    The verdict is ``invalid``, ``unsupported`` (valid in PostgreSQL, but not implemented), ``unknown_field`` or
    ``usable``. The reason is null only for ``usable``; field names are empty for ``invalid`` and ``unsupported``.
    """
    expressions = [
        Expression(
            _LOOKUP_COLUMNS if entry.setting == LOOKUP_FILTER else _RAW_FIELDS,
            entry.expression,
            is_condition=entry.setting in (ROW_FILTER, LOOKUP_FILTER),
        )
        for entry in entries
    ]
    *_, errors = bind_usable(spark.range(0), expressions)

    def get_verdict(
        entry: MappingExpression, error: Exception | None
    ) -> tuple[list[str], str, str | None]:
        if error is not None:
            return (
                [],
                (
                    "unsupported"
                    if isinstance(error, UnsupportedExpression)
                    else "invalid"
                ),
                str(error),
            )
        field_names = sorted(field_names_in(entry.expression))
        is_positional = (
            entry.import_name in headerless_sources and entry.setting != LOOKUP_FILTER
        )
        if unknown_fields := [
            name
            for name in field_names
            if is_positional and not re.fullmatch(POSITIONAL_NAME_PATTERN, name)
        ]:
            return (
                field_names,
                "unknown_field",
                f"files without a header have no field {unknown_fields[0]!r}",
            )
        return field_names, USABLE, None

    return [
        (*entry, *get_verdict(entry, errors.get(expression)))
        for entry, expression in zip(entries, expressions)
    ]
