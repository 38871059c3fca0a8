"""Unpivot staged rows into cells (one row per value), so that one aggregation covers the columns of all targets.

Each cell carries a column id. All other column metadata is embedded in the query plan as literals indexed
by that id, so cells stay narrow and need no join with the mapping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.matching import register_regex_udfs
from quayside.plans.binding import Expression, Scope, bind
from quayside.plans.mapping import Mapping, Target, TargetColumn

REGEX, LOOKUP, CAST = "regex", "lookup", "cast"

_MAX_FUSED_SELECTORS = 24


@dataclass(frozen=True)
class IndexedColumn:
    """A mapped column. ``parent`` is the target in the same source that its lookup references, if any."""

    number: int
    target: Target
    column: TargetColumn
    parent: Target | None


@dataclass(frozen=True)
class CellSelector:
    """Selects a column's values for one check. ``when`` builds a SQL predicate from a value expression.

    If ``is_key`` is set, selects the lookup keys from the rows of the column's parent instead.
    """

    owner: IndexedColumn
    check_kind: str
    when: Callable[[str], str]
    is_key: bool = False

    @property
    def target(self) -> Target:
        return self.owner.parent if self.is_key else self.owner.target

    @property
    def position(self) -> int:
        """The value's index in a staged row, or -1 (which reads as null) if the parent lacks the key column."""
        column = self.owner.column
        index = self.target.position(
            column.lookup.column if self.is_key else column.name
        )
        return -1 if index is None else index

    @property
    def condition(self) -> str:
        return self.when(f"get(staged_values, {self.position})")


class ColumnIndex:
    """Assigns ids to a mapping's columns and builds SQL expressions keyed by a cell's ``column_id``."""

    def __init__(self, mapping: Mapping) -> None:
        targets_by_key = {
            (target.source, target.name): target for target in mapping.targets
        }
        self.columns: list[IndexedColumn] = []
        for target in mapping.staged_targets:
            for column in target.columns:
                parent = (
                    targets_by_key.get((target.source, column.lookup.table))
                    if column.lookup
                    else None
                )
                self.columns.append(
                    IndexedColumn(len(self.columns), target, column, parent)
                )

    def constant(
        self,
        get_value: Callable[[IndexedColumn], str | int | None],
        element_type: str = "STRING",
    ) -> str:
        """Build SQL that looks up a per-column literal by ``column_id``."""
        return sql.literal_at("column_id", map(get_value, self.columns), element_type)

    def switch(self, build_expr: Callable[[IndexedColumn], str], default: str) -> str:
        """Build SQL that selects a per-column expression by ``column_id``."""
        return sql.switch(
            "column_id", {col.number: build_expr(col) for col in self.columns}, default
        )

    def names(self) -> list[str]:
        """Return select expressions for a cell's ``target_table`` and ``target_column``."""
        return [
            f"{self.constant(lambda col: col.target.name)} AS target_table",
            f"{self.constant(lambda col: col.column.name)} AS target_column",
        ]

    def explode(self, staged: DataFrame) -> DataFrame:
        """Return one row per staged value, including nulls, with ``column_id`` and ``value``."""
        first_ids = {col.target.name: str(col.number) for col in reversed(self.columns)}
        # Fusing the staged values with the explode in codegen would produce a method too large for the JVM to compile.
        first_id_sql = (
            f"{sql.switch('target_table', first_ids, '0')} + {sql.without_codegen('0')}"
        )
        return (
            staged.selectExpr("*", f"{first_id_sql} AS _first")
            .selectExpr("*", "posexplode(staged_values) AS (_at, value)")
            .selectExpr(
                *_passthrough_columns(staged), "_first + _at AS column_id", "value"
            )
        )


def select_cells(staged: DataFrame, selectors: Iterable[CellSelector]) -> DataFrame:
    """Return cells matching ``selectors``: ``column_id``, ``value``, ``check_kind``, ``is_key`` and ``admitted``.

    Predicates are evaluated before a row is exploded, so values that pass their check never become rows.
    ``admitted`` is false for a key whose row does not satisfy the lookup's filter.
    """
    by_target: dict[str, list[CellSelector]] = {}
    for selector in selectors:
        by_target.setdefault(selector.target.name, []).append(selector)
    ordered_selectors = [selector for group in by_target.values() for selector in group]
    offsets = dict(
        zip(by_target, map(str, accumulate(map(len, by_target.values()), initial=0)))
    )
    conditions = {
        name: sql.array(selector.condition for selector in group)
        for name, group in by_target.items()
    }
    mask_sql = register_regex_udfs(
        staged.sparkSession,
        sql.switch("target_table", conditions, sql.array([], "BOOLEAN")),
    )
    if len(ordered_selectors) > _MAX_FUSED_SELECTORS:
        mask_sql = sql.without_whole_stage_codegen(mask_sql, "target_table")

    filters = {
        selector.owner.number: Expression(
            Scope.of_staged(selector.target), condition, is_condition=True
        )
        for selector in ordered_selectors
        if selector.is_key
        and (condition := selector.owner.column.lookup.condition) is not None
    }
    rows, bound_exprs = bind(staged, filters.values())
    meets_filter = sql.switch(
        "column_id",
        {col_id: bound_exprs[expr] for col_id, expr in filters.items()},
        "true",
    )

    def build_selector_literal(
        get_value: Callable[[CellSelector], str | int | bool], element_type: str
    ) -> str:
        return sql.literal_at(
            "_first + _at", map(get_value, ordered_selectors), element_type
        )

    return (
        rows.selectExpr(
            "*",
            f"{sql.switch('target_table', offsets, '0')} AS _first",
            f"{mask_sql} AS _wanted",
        )
        .selectExpr("*", "posexplode_outer(_wanted) AS (_at, _is_wanted)")
        .filter("_is_wanted")
        .selectExpr(
            *_passthrough_columns(staged),
            f"{build_selector_literal(lambda selector: selector.owner.number, 'INT')} AS column_id",
            f"get(staged_values, {build_selector_literal(lambda selector: selector.position, 'INT')}) AS value",
            f"{build_selector_literal(lambda selector: selector.check_kind, 'STRING')} AS check_kind",
            f"{build_selector_literal(lambda selector: selector.is_key, 'BOOLEAN')} AS is_key",
            f"NOT is_key OR {meets_filter} AS admitted",
        )
    )


def _passthrough_columns(staged: DataFrame) -> list[str]:
    return [sql.identifier(name) for name in staged.columns if name != "staged_values"]
