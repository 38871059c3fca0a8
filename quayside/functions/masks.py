"""Spark SQL builders that parse and format numbers, dates and times using PostgreSQL format masks.

Spark's built-in ``to_number`` and ``to_char`` are similar, but they are stricter, do not round and pad differently.
A mask containing an unsupported token raises ``NotImplementedError``.
"""

from __future__ import annotations

import re
from itertools import zip_longest

from quayside.functions.sql import array, let, literal

_MONTHS = "January February March April May June July August September October November December".split()
_DAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

# Numeric date mask tokens: (width, SQL expression for the value in timestamp t).
_NUMERIC_TIME_FIELDS = {
    "YYYY": (4, "year(t)"),
    "YY": (2, "year(t) % 100"),
    "MM": (2, "month(t)"),
    "DDD": (3, "dayofyear(t)"),
    "DD": (2, "day(t)"),
    "D": (1, "dayofweek(t)"),
    "IW": (2, "weekofyear(t)"),
    "Q": (1, "quarter(t)"),
    "HH24": (2, "hour(t)"),
    "HH12": (2, "(hour(t) + 11) % 12 + 1"),
    "HH": (2, "(hour(t) + 11) % 12 + 1"),
    "MI": (2, "minute(t)"),
    "SS": (2, "second(t)"),
}
# Text date mask tokens: (labels, SQL expression for the 1-based label index for timestamp t).
_TEXT_TIME_FIELDS = {
    "MONTH": (_MONTHS, "month(t)"),
    "MON": ([name[:3] for name in _MONTHS], "month(t)"),
    "DAY": (_DAYS, "dayofweek(t)"),
    "DY": ([name[:3] for name in _DAYS], "dayofweek(t)"),
    "AM": (["AM", "PM"], "int(hour(t) div 12) + 1"),
    "PM": (["AM", "PM"], "int(hour(t) div 12) + 1"),
}
_TIME_TOKEN_PATTERN = re.compile(
    f'(?is)(FM)?({"|".join([*_TEXT_TIME_FIELDS, *_NUMERIC_TIME_FIELDS])})|"([^"]*)"|(.)'
)

_NUMBER_MASK_PATTERN = re.compile(
    r"(?P<fill>FM)?(?P<before>[$€£ ]*)(?P<lead>S|MI)?(?P<whole>[90]+(?:,[90]+)*)?(?:\.(?P<fraction>[90]+))?"
    r"(?P<trail>S|MI)?(?P<after>[$€£% ]*)"
)
# The input consumed by each number mask token. A digit position consumes any character.
_DIGIT_POSITION_PATTERN = r"(?: ?+(?:(?<![0-9])[+<-])?+.)?+"
_NON_DIGIT_PATTERN = "[^0-9.,]?+"
_NUMBER_TOKEN_PATTERNS = dict.fromkeys("90.", _DIGIT_POSITION_PATTERN) | dict.fromkeys(
    ["MI", "SG", "PL"], _NON_DIGIT_PATTERN
)
_NUMBER_TOKEN_PATTERNS |= {
    ",": ",?+",
    "L": "[^0-9.,+-]?+",
    "S": "[+-]?+",
    "FM": "",
    "PR": "",
}


def is_number_mask(mask: str) -> bool:
    return bool(re.search("[90]", re.sub('"[^"]*"', "", mask)))


def parse_number(text: str, mask: str) -> str:
    """Parse ``text`` with ``mask`` into a numeric string that keeps the parsed scale; null if no digits are read."""
    tokens = re.findall("(?s)FM|MI|SG|PL|PR|.", _normalize_separators(mask))
    if any(token.isalpha() and token not in _NUMBER_TOKEN_PATTERNS for token in tokens):
        raise NotImplementedError(f"the number mask {mask}")
    pattern = "".join(_NUMBER_TOKEN_PATTERNS.get(token, ").?+(") for token in tokens)
    group_refs = "".join(f"${index + 1}" for index in range(pattern.count(").?+(") + 1))
    extracted = f"regexp_replace({text}, {literal(rf'(?s)\A({pattern}).*')}, {literal(group_refs)})"
    n_decimals = len(re.findall("[90]", "".join(tokens).partition(".")[2]))
    negative_pattern = (
        "-"
        if {"S", "MI", "SG"} & set(tokens)
        else "^[^0-9]*[<-]" if "PR" in tokens else "^[^0-9]*-"
    )
    integer_part = "regexp_extract(taken, '^[^.]*', 0)" if "." in tokens else "taken"
    fractional_part = f"left(regexp_replace(taken, '^[^.]+|[^0-9]', ''), {n_decimals})"
    unsigned = f"""concat(nvl(nullif(trim(LEADING '0' FROM regexp_replace({integer_part}, '[^0-9]', '')), ''), '0'),
        trim(TRAILING '.' FROM concat('.', {fractional_part})))"""
    signed = let(
        "number",
        unsigned,
        f"IF(taken RLIKE '{negative_pattern}' AND number RLIKE '[1-9]', concat('-', number), number)",
    )
    return let("taken", extracted, f"IF(taken RLIKE '[0-9]', {signed}, NULL)")


def write_number(number: str, mask: str) -> str:
    """Round ``number`` and format it with ``mask``. On overflow, every digit position shows ``#``."""
    parts = _NUMBER_MASK_PATTERN.fullmatch(_normalize_separators(mask))
    if parts is None:
        raise NotImplementedError(f"the number mask {mask}")
    integer_mask = parts["whole"] or ""
    fraction_mask = parts["fraction"] or ""
    sign_padding = "" if parts["fill"] else " "
    max_digits = len(integer_mask.replace(",", "") + fraction_mask)
    min_digits = max(len(integer_mask.replace(",", "").lstrip("9") + fraction_mask), 1)
    grouping_pattern = "".join(
        f"(.{{{len(group)}}})" for group in integer_mask.split(",")
    )
    template = ",".join(
        f"${index + 1}" for index in range(integer_mask.count(",") + 1)
    ) + "." * bool(fraction_mask)
    padded = f"""IF(length(digits) > {max_digits}, repeat('#', {max_digits}),
        lpad(lpad(digits, greatest(length(digits), {min_digits}), '0'), {max_digits}))"""
    unsigned = f"replace(regexp_replace({padded}, '^{grouping_pattern}', '{template}'), ' ,', '  ')"
    if parts["fill"]:
        unsigned = f"regexp_replace({unsigned}, '^ +|0{{0,{len(fraction_mask) - len(fraction_mask.rstrip('9'))}}}$', '')"
    sign = f"IF(rounded < 0, '-', '{'+' if 'S' in (parts['lead'], parts['trail']) else sign_padding}')"
    if parts["trail"]:
        signed = f"{unsigned}, {sign}"
    elif parts["lead"] == "MI":
        signed = f"{sign}, {unsigned}"
    else:
        signed = f"regexp_replace({unsigned}, '^ *', concat('$0', {sign}))"
    formatted = (
        f"concat({literal(parts['before'])}, {signed}, {literal(parts['after'])})"
    )
    digits = "trim(LEADING '0' FROM replace(string(abs(rounded)), '.'))"
    return let(
        "rounded",
        f"CAST({number} AS DECIMAL(38,{len(fraction_mask)}))",
        let("digits", digits, formatted),
    )


def write_time(time: str, mask: str) -> str:
    """Format a date or timestamp with ``mask``. Month and day names are in English and follow the mask's case."""
    exprs = ["''"]
    for fill_mode, token, literal_text in _tokenize_time_mask(mask):
        if token.upper() in _NUMERIC_TIME_FIELDS:
            width, value = _NUMERIC_TIME_FIELDS[token.upper()]
            exprs.append(
                f"string({value})"
                if fill_mode
                else f"lpad(string({value}), {width}, '0')"
            )
        elif token:
            labels, index = _TEXT_TIME_FIELDS[token.upper()]
            labels = [
                (
                    label.upper()
                    if token.isupper()
                    else label.lower() if token.islower() else label
                )
                for label in labels
            ]
            width = 0 if fill_mode else max(map(len, labels))
            exprs.append(
                f"element_at({array(literal(label.ljust(width)) for label in labels)}, {index})"
            )
        else:
            exprs.append(literal(literal_text))
    return let(
        "t",
        f"CAST({time} AS TIMESTAMP_NTZ)",
        f"IF(t IS NULL, NULL, concat({', '.join(exprs)}))",
    )


def parse_timestamp(text: str, mask: str) -> str:
    """Parse ``text`` into a timestamp with ``mask``. Separators may differ, and leading zeros are optional."""
    tokens, pattern, field_groups = _tokenize_time_mask(mask), r"(?is)\A *", {}
    for (fill_mode, token, literal_text), next_token in zip_longest(tokens, tokens[1:]):
        if not token:
            pattern += (
                "".join(
                    "[^0-9]?" if char.isalnum() else "[^0-9a-z]?"
                    for char in literal_text
                )
                + " *"
            )
            continue
        token, is_fixed_width = (
            token.upper(),
            next_token and next_token[1] and not fill_mode,
        )
        field_groups[token] = len(re.findall(r"\((?!\?)", pattern)) + 1
        if token in _TEXT_TIME_FIELDS:
            pattern += f"({'|'.join(_TEXT_TIME_FIELDS[token][0])}|$)"
        else:
            pattern += f"([0-9]{{1,{_NUMERIC_TIME_FIELDS[token][0] if is_fixed_width else 9}}}+|$)"
    if field_groups.keys() & {"DDD", "IW"}:
        raise NotImplementedError(f"reading by the mask {mask}")

    def extract_field(token: str) -> str:
        extracted = (
            f"nullif(regexp_extract(t, {literal(pattern)}, {field_groups[token]}), '')"
        )
        if token in _NUMERIC_TIME_FIELDS:
            return f"int({extracted})"
        return f"int(array_position({array(literal(label.lower()) for label in _TEXT_TIME_FIELDS[token][0])}, lower({extracted})))"

    def coalesce_fields(default: int | str, *names: str) -> str:
        return f"coalesce({', '.join([*(extract_field(name) for name in names if name in field_groups), str(default)])})"

    year = coalesce_fields(
        f"({extract_field('YY')} + 30) % 100 + 1970" if "YY" in field_groups else 1,
        "YYYY",
    )
    hour = coalesce_fields(
        f"{coalesce_fields(0, 'HH12', 'HH')} % 12 + 12 * ({coalesce_fields(1, 'AM', 'PM')} - 1)",
        "HH24",
    )
    components = [
        year,
        coalesce_fields(1, "MM", "MON", "MONTH"),
        coalesce_fields(1, "DD"),
        hour,
        coalesce_fields(0, "MI"),
        coalesce_fields(0, "SS"),
    ]
    matches_mask = f"t RLIKE {literal(pattern)} AND trim(t) <> ''"
    return let(
        "t",
        text,
        f"IF({matches_mask}, make_timestamp_ntz({', '.join(components)}), NULL)",
    )


def _normalize_separators(mask: str) -> str:
    return re.sub("(?<!S)G", ",", mask.upper()).replace("D", ".")


def _tokenize_time_mask(mask: str) -> list[tuple[bool, str, str]]:
    """Split a mask into (fill mode, field token, literal text) tuples, each holding either a field or a literal."""
    tokens = _TIME_TOKEN_PATTERN.findall(mask)
    if any(
        char.isascii() and char.isalpha() and char not in "TZ" for *_, char in tokens
    ):
        raise NotImplementedError(f"the date mask {mask}")
    return [
        (bool(fill_mode), token, quoted + char)
        for fill_mode, token, quoted, char in tokens
    ]
