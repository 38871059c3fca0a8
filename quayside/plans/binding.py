"""Bind mapping expressions to the columns of a DataFrame."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions import sql
from quayside.functions.expressions import ExpressionError, to_spark_sql
from quayside.functions.fields import get_field_by_name
from quayside.functions.json_text import Path, extract_json_values
from quayside.functions.matching import register_regex_udfs
from quayside.plans.mapping import Source, Target

log = logging.getLogger(__name__)

POSITIONAL_NAME_PATTERN = "c(0|[1-9][0-9]{0,8})"


@dataclass(frozen=True)
class Scope:
    """A predicate selecting the rows to evaluate, and a resolver from field name to SQL (None if unknown)."""

    condition: str
    field: Callable[[str], str | None]

    @classmethod
    def of_records(cls, source: Source) -> Scope:
        """Build the scope for a source's records. With headers, field order can vary by delivery."""

        def resolve_field(name: str) -> str | None:
            if source.has_headers:
                return get_field_by_name(name)
            match = re.fullmatch(POSITIONAL_NAME_PATTERN, name)
            return match and f"get(field_values, {match[1]})"

        return cls(f"import_name = {sql.literal(source.name)}", resolve_field)

    @classmethod
    def of_staged(cls, target: Target) -> Scope:
        """Build the scope for a target's staged rows."""

        def resolve_field(name: str) -> str | None:
            position = target.position(name)
            return None if position is None else f"get(staged_values, {position})"

        return cls(f"target_table = {sql.literal(target.name)}", resolve_field)

    @classmethod
    def of_columns(cls, names: Iterable[str]) -> Scope:
        """Build the scope for all rows of a table with the given column names."""
        return cls("true", {name: sql.identifier(name) for name in names}.get)


@dataclass(frozen=True)
class Expression:
    """A mapping expression and its scope. Conditions evaluate to a boolean, all others to a string."""

    scope: Scope
    text: str
    is_condition: bool = False


def bind(
    df: DataFrame, expressions: Iterable[Expression], strict: bool = False
) -> tuple[DataFrame, dict[Expression, str]]:
    """Return ``df`` with the required helper columns, and the Spark SQL for each expression.

    An expression that fails on a row evaluates to null (false for a condition) for that row. One that cannot
    be bound evaluates to null or false for every row, or raises ``ExpressionError`` if ``strict`` is set.
    """
    df, bound_sql, errors = bind_usable(df, expressions)
    for expression, error in errors.items():
        if strict:
            raise error
        log.warning("%r is treated as null: %s", expression.text, error)
        bound_sql[expression] = "false" if expression.is_condition else sql.NULL_TEXT
    return df, bound_sql


def bind_usable(
    df: DataFrame, expressions: Iterable[Expression]
) -> tuple[DataFrame, dict[Expression, str], dict[Expression, ExpressionError]]:
    """Bind the valid expressions as ``bind`` does, and also return the error for each one that cannot be bound."""
    json_collector = _JsonPathCollector()
    bound_sql = {}
    errors = {}
    for expression in dict.fromkeys(expressions):
        try:
            bound_sql[expression] = register_regex_udfs(
                df.sparkSession, _translate(expression, json_collector)
            )
        except ExpressionError as error:
            errors[expression] = error
    df = json_collector.add_to(df)
    if _analysis_error(
        df,
        [
            sql_expr
            for sql_expr in bound_sql.values()
            if sql.ERROR_GUARD_FUNCTION in sql_expr or _JSON_PREFIX in sql_expr
        ],
    ):
        for expression, sql_expr in list(bound_sql.items()):
            if error := _analysis_error(df, [sql_expr]):
                errors[expression] = ExpressionError(
                    f"cannot use {expression.text!r}: {error.getCondition()}"
                )
                del bound_sql[expression]
    return df, bound_sql, errors


_JSON_PREFIX = "_json_"


def _translate(expression: Expression, json_collector: _JsonPathCollector) -> str:
    scope, safe_exprs = expression.scope, set()

    def mark_safe(sql_expr: str) -> str:
        safe_exprs.add(sql_expr)
        return sql_expr

    def guard_errors(sql_expr: str) -> str:
        return (
            f"string({sql_expr})"
            if sql_expr in safe_exprs
            else sql.null_on_error(sql_expr)
        )

    translated = to_spark_sql(
        expression.text,
        field=lambda name: mark_safe(scope.field(name) or sql.NULL_TEXT),
        json_value=lambda document, path: mark_safe(
            json_collector.value(
                f"IF({scope.condition}, {guard_errors(document)}, NULL)", path
            )
        ),
    )
    if expression.is_condition:
        return f"({sql.null_on_error(f'IF({translated}, 1, NULL)')} IS NOT NULL)"
    return guard_errors(translated)


def _analysis_error(df: DataFrame, sql_exprs: list[str]) -> AnalysisException | None:
    try:
        df.selectExpr(sql.array(f"string({sql_expr})" for sql_expr in sql_exprs))
    except AnalysisException as error:
        return error
    return None


class _JsonPathCollector:
    """Collects the paths read from each JSON document so that the document is parsed only once."""

    def __init__(self) -> None:
        self._paths: dict[str, list[Path]] = {}

    def value(self, document: str, path: Path | None) -> str:
        paths = self._paths.setdefault(document, [])
        column = f"{_JSON_PREFIX}{list(self._paths).index(document)}"
        if path is None:
            return f"IF({document} IS NULL, NULL, {column} IS NOT NULL)"
        if path not in paths:
            paths.append(path)
        return f"get({column}, {paths.index(path)})"

    def add_to(self, df: DataFrame) -> DataFrame:
        for index, (document, paths) in enumerate(self._paths.items()):
            try:
                df = df.withColumn(
                    f"{_JSON_PREFIX}{index}", extract_json_values(expr(document), paths)
                )
            except AnalysisException:
                log.debug(
                    "no JSON can be read from %s; expressions that need it will be refused",
                    document,
                )
        return df
