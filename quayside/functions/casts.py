"""Strict casts from staged text to a column's declared type.

Spark's built-in casts are too lenient for ingestion (``2024-3`` parses as a date, ``1d`` as a number), so
each type validates the input format first. A failed cast returns null instead of raising; use
``cast_fails`` to distinguish it from a null in the source data.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from quayside.functions import rich_casts
from quayside.functions.sql import NULL_TEXT, let, literal

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_PLAIN_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = _PLAIN_NUMBER_PATTERN + r"(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Dates that are valid in every year.
_SAFE_DATE_PATTERN = r"[1-9][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
# Accepted boolean literals (case-insensitive).
_TRUE_PATTERN = "(?i:t|true|y|yes|on|1)"
_FALSE_PATTERN = "(?i:f|false|n|no|off|0)"
_MAX_PRECISION = 38
_ARRAY_TYPE_PREFIX = "array of "


@dataclass(frozen=True)
class TargetType:
    """A declared type: its category, its cast SQL builder, and a regex for values guaranteed to cast."""

    kind: str
    convert: Callable[[str], str]
    safe_spelling: str | None = None
    max_length: int | None = None


def _matches_format(value: str, pattern: str) -> str:
    anchored_pattern = rf"\A\s*+{pattern}\s*+\z"
    return f"({value} RLIKE {literal(anchored_pattern)})"


def _cast_if_matches(pattern: str, spark_type: str, value: str) -> str:
    return f"CASE WHEN {_matches_format(value, pattern)} THEN try_cast({value} AS {spark_type}) END"


def _cast_boolean(value: str) -> str:
    return f"CASE WHEN {_matches_format(value, _TRUE_PATTERN)} THEN true WHEN {_matches_format(value, _FALSE_PATTERN)} THEN false END"


def _cast_double(value: str) -> str:
    number = f"try_cast({value} AS DOUBLE)"
    return f"CASE WHEN {_matches_format(value, _NUMBER_PATTERN)} AND abs({number}) < double('inf') THEN {number} END"


def _cast_float(value: str) -> str:
    return let(
        "number",
        _cast_double(value),
        "IF(abs(float(number)) < float('inf'), float(number), NULL)",
    )


def _cast_decimal(precision: int, scale: int, value: str) -> str:
    # Range-check scientific notation as a double first: exact arithmetic on 1e-999999999 would stall the task.
    magnitude = f"abs(try_cast({value} AS DOUBLE))"
    return f"""try_cast(CASE WHEN {_matches_format(value, _PLAIN_NUMBER_PATTERN)} THEN {value}
        WHEN NOT {_matches_format(value, _NUMBER_PATTERN)} THEN NULL
        WHEN {magnitude} < 1e-40 THEN '0' WHEN {magnitude} < 1e40 THEN {value} END AS DECIMAL({precision},{scale}))"""


_UNSIZED_TYPES = {
    "varchar": TargetType("text", lambda value: value),
    "text": TargetType("text", lambda value: value),
    "int2": TargetType(
        "integer",
        partial(_cast_if_matches, _INTEGER_PATTERN, "SMALLINT"),
        "[+-]?0*[0-9]{1,4}",
    ),
    "int4": TargetType(
        "integer",
        partial(_cast_if_matches, _INTEGER_PATTERN, "INT"),
        "[+-]?0*[0-9]{1,9}",
    ),
    "int8": TargetType(
        "integer",
        partial(_cast_if_matches, _INTEGER_PATTERN, "BIGINT"),
        "[+-]?[0-9]{1,18}",
    ),
    "float8": TargetType("decimal", _cast_double, r"[+-]?[0-9]{1,300}+(?:\.[0-9]*+)?"),
    "bool": TargetType("bool", _cast_boolean, f"{_TRUE_PATTERN}|{_FALSE_PATTERN}"),
    "date": TargetType(
        "date", partial(_cast_if_matches, _DATE_PATTERN, "DATE"), _SAFE_DATE_PATTERN
    ),
    "timestamp": TargetType(
        "timestamp",
        partial(_cast_if_matches, _DATE_PATTERN + _TIME_PATTERN, "TIMESTAMP_NTZ"),
        _SAFE_DATE_PATTERN + _TIME_PATTERN,
    ),
    # Mappings must use fully qualified names for these types. The first two accept only the most common formats.
    "pg_catalog.interval": TargetType("interval", rich_casts.interval_parts),
    "pg_catalog.timestamptz": TargetType("timestamp", rich_casts.utc_instant),
    "pg_catalog.uuid": TargetType("uuid", rich_casts.uuid_text),
    "pg_catalog.json": TargetType("json", rich_casts.json_text),
    "pg_catalog.float4": TargetType("decimal", _cast_float),
}
# PostgreSQL type aliases, mapped to the closest supported type.
_TYPE_ALIASES = {
    "bigint": "int8",
    "boolean": "bool",
    "char": "pg_catalog.bpchar",
    "char varying": "varchar",
    "character": "pg_catalog.bpchar",
    "character varying": "varchar",
    "dec": "numeric",
    "decimal": "numeric",
    "double precision": "float8",
    "float": "float8",
    "float4": "pg_catalog.float4",
    "int": "int4",
    "integer": "int4",
    "interval": "pg_catalog.interval",
    "json": "pg_catalog.json",
    "jsonb": "pg_catalog.json",
    "name": "text",
    "real": "pg_catalog.float4",
    "smallint": "int2",
    "timestamp with time zone": "pg_catalog.timestamptz",
    "timestamp without time zone": "timestamp",
    "timestamptz": "pg_catalog.timestamptz",
    "uuid": "pg_catalog.uuid",
}


def normalize_type_name(name: str) -> str:
    """Return the canonical type name for ``parse_type``. A bare ``numeric`` defaults to precision 38, scale 18."""
    if array_match := re.fullmatch(r"(?i)([^\[]+?) *(\[ *[0-9]* *\]| array) *", name):
        return f"{_ARRAY_TYPE_PREFIX}{normalize_type_name(array_match[1])}"
    base, paren, size = name.lower().partition("(")
    base = " ".join(base.split())
    base = _TYPE_ALIASES.get(base, base)
    size = size.replace(" ", "")
    if base == "numeric" and "," not in size:
        return f"numeric({size[:-1]},0)" if size else "numeric(38,18)"
    return (
        f"{base}(1)"
        if base == "pg_catalog.bpchar" and not size
        else base + paren + size
    )


def parse_type(name: str) -> TargetType | None:
    """Return the type with exactly this name, or None if it is unknown."""
    if varchar_match := re.fullmatch(r"varchar\(([1-9][0-9]{0,8})\)", name):
        return TargetType(
            "text",
            lambda value: f"substring({value}, 1, {varchar_match[1]})",
            max_length=int(varchar_match[1]),
        )
    if bpchar_match := re.fullmatch(r"pg_catalog\.bpchar\(([1-9][0-9]{0,6})\)", name):
        return TargetType(
            "text",
            lambda value: f"rpad({value}, {bpchar_match[1]})",
            max_length=int(bpchar_match[1]),
        )
    if name.startswith(_ARRAY_TYPE_PREFIX) and (
        element_type := parse_type(name.removeprefix(_ARRAY_TYPE_PREFIX))
    ):
        return TargetType(
            "array", partial(rich_casts.typed_array, element_type.convert)
        )
    if numeric_match := re.fullmatch(r"numeric\(([1-9][0-9]*),([0-9]+)\)", name):
        precision = int(numeric_match[1])
        scale = int(numeric_match[2])
        if scale <= precision <= _MAX_PRECISION:
            # Reserve one digit so that rounding up cannot overflow.
            safe_pattern = (
                rf"[+-]?(?=[0-9])0*+[0-9]{{0,{precision - scale - 1}}}+(?:\.[0-9]*+)?"
                if precision > scale
                else None
            )
            return TargetType(
                "decimal", partial(_cast_decimal, precision, scale), safe_pattern
            )
    return _UNSIZED_TYPES.get(name)


def cast_to(value: str, type_name: str) -> str:
    """Return SQL that casts ``value`` to the named type, yielding null if the cast fails or the type is unknown."""
    target_type = parse_type(type_name)
    return target_type.convert(value) if target_type else NULL_TEXT


def accepts_any_text(type_name: str) -> bool:
    """Return whether casts to the named type always succeed."""
    target_type = parse_type(type_name)
    return target_type is not None and target_type.kind == "text"


def cast_fails(value: str, type_name: str) -> str:
    """Return a SQL predicate that is true when ``value`` is non-null but cannot be cast to the named type."""
    return (
        "false"
        if accepts_any_text(type_name)
        else f"({value} IS NOT NULL AND {cast_to(value, type_name)} IS NULL)"
    )


def cast_may_fail(value: str, type_name: str) -> str:
    """Return a cheap prefilter that is true whenever ``cast_fails`` is; one regex rules out common valid formats."""
    target_type = parse_type(type_name)
    if target_type is None or target_type.safe_spelling is None:
        return cast_fails(value, type_name)
    anchored_pattern = rf"\A(?:{target_type.safe_spelling})\z"
    return f"NOT {value} RLIKE {literal(anchored_pattern)}"
