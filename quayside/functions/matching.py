"""Regex matching, extraction, replacement and splitting for values of any length.

The JVM regex engine recurses once per iteration of a repeated group, so a long value can overflow the stack and
crash the executor. For such patterns, long values fall back to a UDF using the ``regex`` package, which backtracks
on the heap. Patterns with an unbounded lookbehind always use the UDF. All other patterns run entirely in the JVM.

The public functions return SQL. Pass the final SQL through ``register_regex_udfs``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from quayside.functions.regex import Pattern
from quayside.functions.sql import array, null_on_error, let, literal

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONGEST_ON_STACK = 200
# Escapes in a replacement string: a capture group, the whole match, or a literal backslash.
_BACKREFERENCE_PATTERN = re.compile(r"\\([1-9&\\])")


def matches(value: str, pattern: Pattern) -> str:
    """Check whether ``pattern`` matches anywhere in ``value``."""
    return _with_udf_fallback(
        value, pattern, f"({value} RLIKE {literal(pattern.text)})", _heap_matches
    )


def position(value: str, pattern: Pattern) -> str:
    """Return the 1-based code point position of the first match, or 0 if there is no match."""
    prefixes = (
        f"regexp_extract_all({value}, {literal(rf'(?s)\A.*?(?={pattern.text})')}, 0)"
    )
    return _with_udf_fallback(
        value,
        pattern,
        f"aggregate({prefixes}, 0, (none, text) -> length(text) + 1)",
        _heap_position,
    )


def extract_first_groups(value: str, pattern: Pattern) -> str:
    """Extract the first match's capture groups (null for unmatched ones), or the whole match if there are no groups."""
    groups = array(
        _extract_group("text", pattern, index)
        for index in range(min(pattern.n_groups, 1), pattern.n_groups + 1)
    )
    jvm_expr = let(
        "text", value, f"IF(text RLIKE {literal(pattern.text)}, {groups}, NULL)"
    )
    return _with_udf_fallback(value, pattern, jvm_expr, _heap_first_groups)


def extract_all_matches(value: str, pattern: Pattern, group: int = 0) -> str:
    """Extract ``group`` from every match into an array; null if the pattern has no such group."""
    if group > pattern.n_groups:
        return "CAST(NULL AS ARRAY<STRING>)"
    jvm_expr = f"regexp_extract_all({value}, {_code_point_safe_literal(pattern.text)}, {group})"
    return _with_udf_fallback(value, pattern, jvm_expr, _heap_every_match, group)


def split_by_pattern(value: str, pattern: Pattern) -> str:
    """Split ``value`` into an array of the substrings between matches."""
    return _with_udf_fallback(
        value,
        pattern,
        f"split({value}, {_code_point_safe_literal(pattern.text)}, -1)",
        _heap_pieces,
    )


def replace_matches(
    value: str, pattern: Pattern, replacement: str, everywhere: bool = True
) -> str:
    r"""Replace the first match or all matches. ``\1`` to ``\9`` refer to groups, and ``\&`` to the whole match."""
    parts = _parse_replacement(replacement, pattern.n_groups)
    java_pattern = pattern.text
    template = "".join(
        f"${part}" if type(part) is int else re.sub(r"[\\$0-9]", r"\\\g<0>", part)
        for part in parts
    )
    if not everywhere:
        # The first match consumes the rest of the input, and no further match may start where it ended.
        java_pattern = rf"(?:\A|(?!\G))(?:{java_pattern})(?<rest>(?s:.*))"
        template = template + "${rest}"
    jvm_expr = f"regexp_replace({value}, {_code_point_safe_literal(java_pattern)}, {literal(template)})"
    return _with_udf_fallback(
        value, pattern, jvm_expr, _heap_replaced, replacement, everywhere
    )


def register_regex_udfs(spark: SparkSession, text: str) -> str:
    """Register any missing fallback UDFs that the SQL ``text`` calls, and return the SQL unchanged."""
    for operation, return_type in _UDF_RETURN_TYPES.items():
        if (name := _udf_name(operation)) in text and not spark.catalog.functionExists(
            name
        ):
            spark.udf.register(name, _make_arrow_udf(operation, return_type))
    return text


def _with_udf_fallback(
    value: str,
    pattern: Pattern,
    jvm_expr: str,
    operation: Callable,
    *constants: str | int,
) -> str:
    """Use ``jvm_expr`` for values the JVM can match safely, and the ``operation`` UDF for the rest."""

    def call_udf(argument: str) -> str:
        # Spark evaluates the argument in an earlier step, outside any error guard around this expression.
        return f"{_udf_name(operation)}({', '.join([null_on_error(argument), *map(literal, (pattern.text, *constants))])})"

    if pattern.looks_far_behind:
        return call_udf(value)
    if not pattern.recurses:
        return jvm_expr
    is_long = f"octet_length({value}) > {_LONGEST_ON_STACK}"
    return f"IF({is_long}, {call_udf(f'IF({is_long}, {value}, NULL)')}, {jvm_expr})"


def _code_point_safe_literal(java_pattern: str) -> str:
    """Build a pattern literal that stops the JVM from splitting a surrogate pair after an empty match."""
    return literal(rf"(?:{java_pattern})(?![\uDC00-\uDFFF])")


def _extract_group(text: str, pattern: Pattern, group: int) -> str:
    """Extract a group from the first match; null if there is no match or the group did not participate."""
    if not group:
        return f"get(regexp_extract_all({text}, {literal(pattern.text)}, 0), 0)"
    # Spark returns '' for both empty and unmatched groups, but a backreference only matches an empty one.
    backref_pattern = rf"(?s)\A(?>.*?(?:{pattern.text}))\{group}"
    extracted = f"nullif(regexp_extract({text}, {literal(pattern.text)}, {group}), '')"
    return (
        f"coalesce({extracted}, IF({text} RLIKE {literal(backref_pattern)}, '', NULL))"
    )


def _parse_replacement(replacement: str, n_groups: int) -> list[str | int]:
    """Split a replacement into literal strings and group numbers, dropping references to nonexistent groups."""
    parts = [
        int(part.replace("&", "0")) if index % 2 and part != "\\" else part
        for index, part in enumerate(_BACKREFERENCE_PATTERN.split(replacement))
    ]
    return [part for part in parts if type(part) is str or part <= n_groups]


def _udf_name(operation: Callable) -> str:
    return f"quayside{operation.__name__}"


def _make_arrow_udf(operation: Callable, return_type: pa.DataType) -> Callable:
    def process_batch(*columns: pa.Array) -> pa.Array:
        pattern, *constants = (column[0].as_py() for column in columns[1:])
        compiled = regex.compile("(?-f)" + pattern, regex.V1)
        texts = columns[0].to_pylist()
        return pa.array(
            [
                None if text is None else operation(text, compiled, *constants)
                for text in texts
            ],
            return_type,
        )

    return arrow_udf(process_batch, from_arrow_type(return_type))


def _iter_matches(text: str, pattern: regex.Pattern) -> Iterator[regex.Match]:
    """Yield matches, advancing one character after an empty match like PostgreSQL and the JVM (unlike ``finditer``)."""
    offset = 0
    while offset <= len(text) and (match := pattern.search(text, offset)):
        yield match
        offset = max(match.end(), match.start() + 1)


def _heap_matches(text: str, pattern: regex.Pattern) -> bool:
    return bool(pattern.search(text))


def _heap_position(text: str, pattern: regex.Pattern) -> int:
    return match.start() + 1 if (match := pattern.search(text)) else 0


def _heap_first_groups(text: str, pattern: regex.Pattern) -> list[str | None] | None:
    return (match := pattern.search(text)) and list(match.groups() or [match[0]])


def _heap_every_match(text: str, pattern: regex.Pattern, group: int) -> list[str]:
    return [match[group] or "" for match in _iter_matches(text, pattern)]


def _heap_pieces(text: str, pattern: regex.Pattern) -> list[str]:
    offsets = [
        0,
        *(
            offset
            for match in _iter_matches(text, pattern)
            if match.end()
            for offset in match.span()
        ),
        len(text),
    ]
    return [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def _heap_replaced(
    text: str, pattern: regex.Pattern, replacement: str, everywhere: bool
) -> str:
    parts = _parse_replacement(replacement, pattern.groups)
    output = []
    end = 0
    for match in islice(_iter_matches(text, pattern), None if everywhere else 1):
        output += [
            text[end : match.start()],
            *(part if type(part) is str else match[part] or "" for part in parts),
        ]
        end = match.end()
    return "".join(output) + text[end:]


_UDF_RETURN_TYPES = {
    _heap_matches: pa.bool_(),
    _heap_position: pa.int32(),
    _heap_first_groups: pa.list_(pa.string()),
    _heap_every_match: pa.list_(pa.string()),
    _heap_pieces: pa.list_(pa.string()),
    _heap_replaced: pa.string(),
}
