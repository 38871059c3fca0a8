"""Translate the PostgreSQL functions allowed in a mapping to equivalent Spark SQL.

Only allowlisted functions can be called, so a mapping cannot access tables or JVM classes. Calls that PostgreSQL
would reject raise ``ValueError``; valid but unsupported calls raise ``NotImplementedError``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from quayside.functions import masks, matching
from quayside.functions.json_text import Path
from quayside.functions.regex import translate_pattern
from quayside.functions.sql import literal

# Functions with the same name and semantics in Spark.
PASSTHROUGH_FUNCTIONS = set(
    "abs ascii bit_length btrim cardinality ceil ceiling char_length character_length coalesce floor greatest least "
    "length lower lpad make_date md5 mod nullif octet_length overlay position repeat replace reverse round rpad "
    "split_part translate trim".split()
)
_QUOTE_LITERAL_TEMPLATE = r"concat(IF(contains({0}, '\\'), 'E\'', '\''), replace(replace({0}, '\\', '\\\\'), '\'', '\'\''), '\'')"
# Spark SQL templates for functions that need rewriting, keyed by name and argument count.
_FUNCTION_TEMPLATES = {
    ("array_length", 2): "IF({1} = 1, nullif(array_size({0}), 0), NULL)",
    ("array_to_string", 2): "array_join({0}, {1})",
    ("array_to_string", 3): "array_join({0}, {1}, {2})",
    ("div", 2): "({0} div {1})",
    (
        "initcap",
        1,
    ): r"array_join(transform(split({0}, '(?<=[^\\p{{L}}0-9])'), word -> initcap(word)), '')",
    ("left", 2): "left({0}, IF({1} < 0, length({0}) + {1}, {1}))",
    ("ltrim", 1): "ltrim({0})",
    ("ltrim", 2): "trim(LEADING {1} FROM {0})",
    (
        "quote_ident",
        1,
    ): r"""IF({0} RLIKE '^[a-z_][a-z0-9_]*\\z', {0}, concat('"', replace({0}, '"', '""'), '"'))""",
    ("quote_literal", 1): _QUOTE_LITERAL_TEMPLATE.format("string({0})"),
    (
        "quote_nullable",
        1,
    ): f"nvl({_QUOTE_LITERAL_TEMPLATE.format('string({0})')}, 'NULL')",
    ("right", 2): "right({0}, IF({1} < 0, length({0}) + {1}, {1}))",
    ("rtrim", 1): "rtrim({0})",
    ("rtrim", 2): "trim(TRAILING {1} FROM {0})",
    ("starts_with", 2): "startswith({0}, {1})",
    ("strpos", 2): "instr({0}, {1})",
    ("substring", 2): "substring({0}, IF({1} < 1, 1, {1}))",
    (
        "substring",
        3,
    ): "substring({0}, IF({1} < 1, 1, {1}), IF({2} < 0, NULL, {2} + least({1} - 1, 0)))",
    ("to_hex", 1): "lower(hex({0}))",
    ("trim", 2): "btrim({0}, {1})",
    # The JVM would uppercase a sharp s to "SS", shifting all subsequent character positions.
    ("upper", 1): "replace(upper(replace({0}, 'ß', 'ẞ')), 'ẞ', 'ß')",
}
# Unsupported PostgreSQL scalar functions, matched by name or family prefix.
_UNSUPPORTED_FUNCTION_PATTERN = re.compile(
    r"(array|date|gen|json|jsonb|justify|make|pg|regexp|sha\d+|string_to|to|uuid|xml)(_\w+)?|a?(cos|sin|tan)[dh2]?"
    r"|age|all|any|cbrt|convert(_from|_to)?|decode|encode|exists|exp|extract|factorial|gcd|[gs]et_(bit|byte)"
    r"|isfinite|lcm|ln|log(10)?|normalize|now|num_(non)?nulls|parse_ident|pi|pow(er)?|random|row|(min_|trim_)?scale"
    r"|sign|some|sqrt|timezone|trunc|unistr|unnest|width_bucket"
)
_FORMAT_TOKEN_PATTERN = re.compile(
    r"%(?:([1-9][0-9]*)\$)?(-?)([0-9]*)(.?)|([^%]+)", re.DOTALL
)


@dataclass(frozen=True)
class Operand:
    """A Spark SQL expression. ``spelling`` is the SQL for its PostgreSQL text format, if that differs from Spark's."""

    sql: str
    constant: str | None = None
    json_source: tuple[str, Path] | None = None
    spelling: str | None = None

    @classmethod
    def of_text(cls, text: str) -> Operand:
        return cls(literal(text), text)

    @classmethod
    def of_list(cls, array_sql: str) -> Operand:
        needs_quotes = literal(r'(?i)\A(null)?\z|[{},"\\\s]')
        quoted = rf"""concat('"', regexp_replace(item, {literal(r'["\\]')}, {literal(r"\\$0")}), '"')"""
        formatted = f"transform(CAST({array_sql} AS ARRAY<STRING>), item -> IF(item RLIKE {needs_quotes}, {quoted}, item))"
        return cls(
            array_sql,
            spelling=f"concat('{{', array_join({formatted}, ',', 'NULL'), '}}')",
        )

    @property
    def text(self) -> str:
        return self.spelling or f"string({self.sql})"

    @property
    def fixed(self) -> str:
        """The value of the operand, which must be a string literal."""
        if self.constant is None:
            raise NotImplementedError(
                "a pattern, path, mask or template that is not a text literal"
            )
        return self.constant

    @property
    def fixed_number(self) -> int:
        if not self.sql.isdigit():
            raise NotImplementedError("a computed number in this place")
        return int(self.sql)


def translate_call(name: str, arguments: list[Operand], arguments_sql: str) -> Operand:
    """Translate a function call. ``arguments_sql`` is the SQL between its parentheses, including keywords."""
    values = [argument.sql for argument in arguments]
    match name, arguments:
        case "cast", [value]:
            return value
        case "chr", [code] if code.sql.isdigit():
            return Operand.of_text(chr(code.fixed_number))
        case "chr", [code]:
            return Operand(f"decode(unhex(lpad(hex({code.sql}), 8, '0')), 'UTF-32')")
        case ("concat" | "concat_ws"), _:
            return Operand(
                f"concat_ws({', '.join(["''"] * (name == 'concat') + [argument.text for argument in arguments])})"
            )
        case "format", [template, *format_args]:
            return Operand(_translate_format(template.fixed, format_args))
        case "string_to_array", [text, separator, *null_token] if len(null_token) < 2:
            return Operand.of_list(
                _translate_split(text.sql, separator.sql, *values[2:])
            )
        case "substring", [text, pattern] if pattern.constant is not None:
            return Operand(
                f"get({matching.extract_first_groups(text.sql, translate_pattern(pattern.fixed))}, 0)"
            )
        case "to_char", [value, mask]:
            formatter = (
                masks.write_number
                if masks.is_number_mask(mask.fixed)
                else masks.write_time
            )
            return Operand(formatter(value.sql, mask.fixed))
        case "to_number", [text, mask]:
            number_text = masks.parse_number(text.sql, mask.fixed)
            scale = len(
                re.findall("[90]", re.split("[.dD]|$", mask.fixed, maxsplit=1)[1])
            )
            return Operand(
                f"CAST({number_text} AS DECIMAL(38,{scale}))", spelling=number_text
            )
        case "to_date", [text, mask]:
            return Operand(f"date({masks.parse_timestamp(text.sql, mask.fixed)})")
        case "to_timestamp", [text, mask]:
            return Operand(masks.parse_timestamp(text.sql, mask.fixed))
        case _, [text, pattern, *options] if name.startswith("regexp_"):
            return _translate_regexp_call(name, text.sql, pattern.fixed, options)
        case _ if (name, len(values)) in _FUNCTION_TEMPLATES:
            return Operand(_FUNCTION_TEMPLATES[name, len(values)].format(*values))
        case _ if name in PASSTHROUGH_FUNCTIONS:
            return Operand(f"{name}({arguments_sql})")
    if _UNSUPPORTED_FUNCTION_PATTERN.fullmatch(name):
        raise NotImplementedError(f"the function {name}")
    raise ValueError(f"no function {name} with {len(arguments)} arguments")


def _translate_regexp_call(
    name: str, text: str, pattern: str, options: list[Operand]
) -> Operand:
    """Translate a ``regexp_*`` call. ``options`` holds any flags, start position, occurrence and group index."""
    flags = "".join(option.constant or "" for option in options)
    numeric_args = [
        option.fixed_number for option in options if option.constant is None
    ]
    start, occurrence, group = [*numeric_args, *(1, 1, 0)[len(numeric_args) :]]
    search_text = f"substring({text}, {start})"
    match name, len(numeric_args):
        case "regexp_like", 0:
            return Operand(matching.matches(text, translate_pattern(pattern, flags)))
        case "regexp_match", 0:
            return Operand.of_list(
                matching.extract_first_groups(text, translate_pattern(pattern, flags))
            )
        case "regexp_substr", _:
            regex = translate_pattern(pattern, flags)
            group = 0 if (group, regex.n_groups) == (1, 0) else group
            return Operand(
                f"get({matching.extract_all_matches(search_text, regex, group)}, {occurrence - 1})"
            )
        case "regexp_count", (0 | 1):
            return Operand(
                f"array_size({matching.extract_all_matches(search_text, translate_pattern(pattern, flags))})"
            )
        case "regexp_instr", 0:
            return Operand(matching.position(text, translate_pattern(pattern)))
        case "regexp_replace", 0 if len(options) in (1, 2):
            replacement = options[0].fixed
            flags = "".join(option.fixed for option in options[1:])
            return Operand(
                matching.replace_matches(
                    text,
                    translate_pattern(pattern, flags.replace("g", "")),
                    replacement,
                    "g" in flags,
                )
            )
        case "regexp_split_to_array", 0:
            return Operand.of_list(
                matching.split_by_pattern(text, translate_pattern(pattern, flags))
                if pattern
                else f"split({text}, '')"
            )
    raise NotImplementedError(f"the function {name} with {2 + len(options)} arguments")


def _translate_split(text: str, separator: str, null_token: str = "NULL") -> str:
    """Translate ``string_to_array``.

    Empty text yields an empty array. An empty separator does not split; a null separator splits into characters.
    """
    pattern = (
        f"regexp_replace({separator}, {literal(r'\p{Punct}')}, {literal(r'\\$0')})"
    )
    split_sql = f"IF({text} = '', array(), split({text}, IF({separator} = '', '(?!)', nvl({pattern}, '')), -1))"
    return f"transform({split_sql}, piece -> IF(piece = {null_token}, NULL, piece))"


def _translate_format(template: str, arguments: list[Operand]) -> str:
    """Translate ``format``, supporting ``%s``, ``%I`` and ``%L`` with an optional argument position and width."""
    fragments, arg_position = ["''"], 0
    for (
        explicit_position,
        left_align,
        width,
        specifier,
        text,
    ) in _FORMAT_TOKEN_PATTERN.findall(template):
        if text or specifier == "%":
            fragments.append(literal(text or specifier))
            continue
        arg_position = int(explicit_position) if explicit_position else arg_position + 1
        if arg_position > len(arguments) or specifier not in ("s", "I", "L"):
            raise ValueError(f"the template {template!r} does not fit its arguments")
        quote_function = {"I": "quote_ident", "L": "quote_nullable"}.get(specifier)
        value = _FUNCTION_TEMPLATES.get((quote_function, 1), "nvl({0}, '')").format(
            arguments[arg_position - 1].text
        )
        pad_function = "rpad" if left_align else "lpad"
        fragments.append(
            f"{pad_function}({value}, greatest(length({value}), {width}))"
            if width
            else value
        )
    return f"concat({', '.join(fragments)})"
