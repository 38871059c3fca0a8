"""Cast strings to arrays, intervals, UTC timestamps, UUIDs and JSON. Each cast returns null for malformed input."""

from __future__ import annotations

from collections.abc import Callable

from quayside.functions.sql import let, literal

_QUOTED_ELEMENT_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNQUOTED_WORD_PATTERN = r'(?:[^"\\{}, ]++|\\.)++'
_ELEMENT_PATTERN = f"(?:{_QUOTED_ELEMENT_PATTERN}|{_UNQUOTED_WORD_PATTERN}(?: ++{_UNQUOTED_WORD_PATTERN})*+)"
_ARRAY_PATTERN = (
    rf"(?s)\A\{{ *+(?:{_ELEMENT_PATTERN} *+(?:, *+{_ELEMENT_PATTERN} *+)*+)?\}}\z"
)
_QUOTE_OR_ESCAPE_PATTERN = r'(?s)\\(.)|"'

_INTERVAL_PART_PATTERN = "[0-9]++ ++(?:year|mon|day)s?"
_INTERVAL_PATTERN = rf"\A{_INTERVAL_PART_PATTERN}(?: ++{_INTERVAL_PART_PATTERN})*+\z"

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMPTZ_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"

_HEX_GROUPS_PATTERN = "[0-9a-f]{4}(?:-?[0-9a-f]{4}){7}"
_UUID_PATTERN = rf"(?i)\A(?:{_HEX_GROUPS_PATTERN}|\{{{_HEX_GROUPS_PATTERN}\}})\z"

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_TOKENS_PATTERN = (
    rf"\A(?:[\[\]{{}},:0-9.eE+ \t\r\n-]++|true|false|null|{_JSON_STRING_PATTERN})++\z"
)


def parse_text_array(value: str) -> str:
    """Parse a one-dimensional array literal such as ``{a, "b, c", NULL}``."""
    return f"""CASE WHEN {value} RLIKE {literal(_ARRAY_PATTERN)} THEN transform(
        regexp_extract_all({value}, {literal("(?s)" + _ELEMENT_PATTERN)}, 0),
        item -> IF(item RLIKE '(?i)^null\\\\z', NULL, regexp_replace(item, {literal(_QUOTE_OR_ESCAPE_PATTERN)}, '$1'))
    ) END"""


def interval_parts(value: str) -> str:
    """Parse an interval such as ``1 year 6 mons 15 days`` into a struct of ``months`` and ``days``.

    The fields are kept separate because a month has no fixed number of days.
    """

    def sum_unit(unit: str) -> str:
        amounts = f"regexp_extract_all({value}, '([0-9]++) ++{unit}', 1)"
        return f"aggregate({amounts}, 0D, (so_far, amount) -> so_far + double(amount))"

    parts = f"""named_struct('months', try_cast(12 * {sum_unit("year")} + {sum_unit("mon")} AS INT),
                             'days', try_cast({sum_unit("day")} AS INT))"""
    valid_parts = f"get(filter(array({parts}), each -> each.months IS NOT NULL AND each.days IS NOT NULL), 0)"
    return (
        f"CASE WHEN {value} RLIKE {literal(_INTERVAL_PATTERN)} THEN {valid_parts} END"
    )


def utc_instant(value: str) -> str:
    """Convert a string such as ``2024-03-09T08:15:00+01:00`` to a UTC timestamp, regardless of session time zone."""
    local_time = f"try_cast(left({value}, 19) AS TIMESTAMP_NTZ)"
    minutes = f"int(substring({value}, 21, 2)) * 60 + int(substring({value}, 24, 2))"
    offset = f"CASE substring({value}, 20, 1) WHEN '+' THEN {minutes} WHEN '-' THEN -({minutes}) ELSE 0 END"
    utc_time = f"{local_time} - make_dt_interval(0, 0, {offset})"
    return (
        f"CASE WHEN {value} RLIKE {literal(_TIMESTAMPTZ_PATTERN)} THEN {utc_time} END"
    )


def typed_array(convert: Callable[[str], str], value: str) -> str:
    """Parse an array literal and apply ``convert`` to each element; null if any conversion fails."""
    all_converted = "size(array_compact(typed)) = size(array_compact(items))"
    converted = let(
        "typed",
        f"transform(items, item -> {convert('item')})",
        f"IF({all_converted}, typed, NULL)",
    )
    return let("items", parse_text_array(value), converted)


def uuid_text(value: str) -> str:
    """Normalize a UUID, with or without braces and hyphens, to its canonical lowercase, hyphenated form."""
    digits = f"lower(translate({value}, '{{-}}', ''))"
    canonical = f"regexp_replace({digits}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})', '$1-$2-$3-$4-$5')"
    return f"CASE WHEN {value} RLIKE {literal(_UUID_PATTERN)} THEN {canonical} END"


def json_text(value: str) -> str:
    """Return the string unchanged if it is a single valid JSON value, otherwise null.

    Spark's parser accepts nonstandard tokens and ignores trailing content. To compensate, a regex validates the
    tokens, and the string is parsed inside both an array and an object, since an unbalanced bracket can close only one.
    """
    is_single_value = f"""json_array_length(concat('[', {value}, ']')) = 1
        AND json_object_keys(concat('{{"":', {value}, '}}')) IS NOT NULL"""
    return f"CASE WHEN {value} RLIKE {literal(_JSON_TOKENS_PATTERN)} AND {is_single_value} THEN {value} END"
