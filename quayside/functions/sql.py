"""Helpers for safely building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

NULL_TEXT = "CAST(NULL AS STRING)"
# Spark has no general try(); this function turns an error anywhere in its argument into null.
ERROR_GUARD_FUNCTION = "try_to_binary"


def literal(value: str | int | bool | None) -> str:
    """Build a SQL literal, escaping quotes, backslashes and ``${...}`` variable substitution in strings."""
    if value is None:
        return NULL_TEXT
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return str(value).lower()


def identifier(name: str) -> str:
    """Quote a column name that may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[str], element_type: str = "STRING") -> str:
    """Build an array of expressions, or an empty array of ``element_type`` if there are none."""
    joined = ", ".join(items)
    return f"array({joined})" if joined else f"CAST(array() AS ARRAY<{element_type}>)"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate over literal ``values``; false if there are none."""
    joined = ", ".join(map(literal, values))
    return f"({expression} IN ({joined}))" if joined else "false"


def literal_at(
    index: str, values: Iterable[str | int | bool | None], element_type: str = "STRING"
) -> str:
    """Look up the literal at a zero-based ``index`` without a join."""
    return f"get({array(map(literal, values), element_type)}, {index})"


def switch(
    expression: str, branches: Mapping[str, str] | Mapping[int, str], default: str
) -> str:
    """Build a CASE over literals. Values with the same result share a branch to keep the generated code small."""
    values_by_result: dict[str, list] = {}
    for value, result in branches.items():
        if result != default:
            values_by_result.setdefault(result, []).append(value)
    when_clauses = " ".join(
        f"WHEN {is_in(expression, values)} THEN {result}"
        for result, values in values_by_result.items()
    )
    return f"CASE {when_clauses} ELSE {default} END" if when_clauses else default


def null_on_error(expression: str) -> str:
    """Cast the expression to a string, returning null for rows where evaluation fails.

    Subexpression elimination evaluates common subexpressions up front, outside the error guard, unless they are in
    a conditional branch. The condition is always true, but the optimizer does not constant-fold it.
    """
    return f"IF(elt(1, '') = '', string({ERROR_GUARD_FUNCTION}(string({expression}), 'utf-8')), NULL)"


def without_whole_stage_codegen(expression: str, non_null_column: str) -> str:
    """Exclude the expression from whole-stage codegen. ``non_null_column`` must never be null.

    Whole-stage codegen puts all branches of a CASE into one method. The JVM will not JIT-compile a method over
    8000 bytes, so it runs five times slower. A lambda in an unreachable branch makes Spark generate code for
    the operator separately, split into small methods.
    """
    return f"IF({non_null_column} IS NULL, {without_codegen('NULL')}, {expression})"


def without_codegen(expression: str) -> str:
    """Wrap the expression in a lambda so Spark skips codegen for it. Useful for large expressions over few rows."""
    return let("unused", "0", expression)


def let(name: str, value: str, expression: str) -> str:
    """Bind ``name`` to ``value`` within ``expression``, evaluating ``value`` only once."""
    return f"get(transform(array({value}), {name} -> {expression}), 0)"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal, dropping any time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'"
