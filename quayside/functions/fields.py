"""SQL expressions for splitting a delimited line into fields.

A double quote opens or closes a quoted section anywhere in a line; inside one, a doubled quote is an escaped quote.
Spark's CSV reader honours quotes only at the start of a field and needs one schema for all files, so
splitting uses string functions instead. Lines without quotes take a fast path, and all regex
repetition is possessive to avoid backtracking and stack overflows on very long fields.
"""

from __future__ import annotations

from quayside.functions.regex import escape
from quayside.functions.sql import literal

_QUOTED_SECTION_PATTERN = '"[^"]*+"?'
_QUOTED_CONTENT_PATTERN = '"((?:[^"]++|"")*+)"?'


def count_occurrences(text: str, substring: str) -> str:
    """Return SQL that counts non-overlapping occurrences of ``substring`` in ``text``."""
    return f"int((octet_length({text}) - octet_length(replace({text}, {substring}))) div octet_length({substring}))"


def has_open_quote(line: str) -> str:
    """Return a SQL predicate that is true when the line has an unclosed quote."""
    quote_count = count_occurrences(line, literal('"'))
    return f"({quote_count} % 2 = 1)"


def collapse_quoted_sections(line: str) -> str:
    """Return SQL that collapses each quoted section to one quote character, leaving only unquoted delimiters."""
    collapsed = f"regexp_replace({line}, {literal(_QUOTED_SECTION_PATTERN)}, '\"')"
    return f"IF(contains({line}, '\"'), {collapsed}, {line})"


def split_fields(line: str, delimiter: str | None) -> str:
    """Return SQL that splits a line into unquoted, untrimmed fields. Empty fields are null unless quoted.

    Without a delimiter, the whole line is one field and quotes are treated as literal text.
    """
    if delimiter is None:
        return f"array(IF({line} = '', NULL, {line}))"
    delimiter_pattern = escape(delimiter)
    plain_text_pattern = f'[^"{escape(delimiter[0])}]++|(?!{delimiter_pattern})[^"]'
    field_pattern = (
        f"{delimiter_pattern}((?:{plain_text_pattern}|{_QUOTED_SECTION_PATTERN})*+)"
    )
    unquoted = f"replace(regexp_replace(part, {literal(_QUOTED_CONTENT_PATTERN)}, '$1'), '\"\"', '\"')"
    return f"""IF(contains({line}, '"'),
        transform(regexp_extract_all(concat({literal(delimiter)}, {line}), {literal(field_pattern)}, 1),
            part -> CASE WHEN contains(part, '"') THEN {unquoted} WHEN part <> '' THEN part END),
        transform(split({line}, {literal(delimiter_pattern)}, -1), part -> IF(part = '', NULL, part)))"""


def get_field_by_name(name: str) -> str:
    """Return SQL for the ``field_values`` entry at the first match of ``name`` in ``field_names``, or null if absent."""
    return f"get(field_values, int(array_position(field_names, {literal(name)})) - 1)"
