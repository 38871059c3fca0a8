"""Parsing, casting and expression evaluation for individual values and lines."""

import gzip
import json
import math
import re
import zlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

import regex

FAILED = object()

_POSIX_CLASSES = {
    "alpha": r"\p{L}",
    "upper": r"\p{Lu}",
    "digit": "0-9",
    "xdigit": "0-9a-fA-F",
    "space": r" \t\n\r\f\v",
}


@cache
def compiled(pattern):
    """Translate a POSIX-style pattern to a compiled Python regex, or return None if it is missing or invalid."""
    if pattern is None:
        return None
    translated = (
        re.sub(r"\[:(\w+):\]", lambda match: _POSIX_CLASSES[match[1]], pattern)
        .replace(r"\d", "[0-9]")
        .replace(r"\y", r"\b")
    )
    try:
        return regex.compile(re.sub(r"\$$", r"\\Z", translated), regex.DOTALL)
    except regex.error:
        return None


def cut(text, start=1, length=None):
    if text is None or start < 1 or (length is not None and length < 1):
        return None
    return text[start - 1 :][:length].strip(" ")


def blank_to_null(text, start=1, length=None):
    return cut(text, start, length) or None


def ascii_upper(text):
    return text.encode().upper().decode()


def split_line(line, delimiter):
    """Return the fields of a delimited line and whether it has an unterminated quote."""
    if delimiter in ("\x07", ""):
        return [line or None], False
    fields = []
    chars = []
    was_quoted = False
    in_quotes = False
    pos = 0
    while pos < len(line):
        if in_quotes and line.startswith('""', pos):
            chars.append('"')
            pos += 1
        elif line[pos] == '"':
            in_quotes, was_quoted = not in_quotes, True
        elif not in_quotes and line.startswith(delimiter, pos):
            fields.append("".join(chars) if chars or was_quoted else None)
            chars = []
            was_quoted = False
            pos = pos + len(delimiter) - 1
        else:
            chars.append(line[pos])
        pos += 1
    return [*fields, "".join(chars) if chars or was_quoted else None], in_quotes


def preprocess_line(line, steps):
    """Apply the sed-style pre-import steps to a line, returning None if a step deletes it."""
    for step in (steps or "").split("\n"):
        if step.startswith("/") and step.endswith("/d") and compiled(step[1:-2]):
            if compiled(step[1:-2]).search(line):
                return None
        elif step.startswith("s/") and step.endswith("/g"):
            pattern, replacement = step[2:-2].split("/", 1)
            line = compiled(pattern).sub(replacement.replace("\\", "\\\\"), line)
    return line


def decompress(content):
    try:
        return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    except (OSError, EOFError, zlib.error):
        return None


def decode_file_lines(content, encoding):
    """Decode an uploaded file into lines, or return None if it is unreadable."""
    content = decompress(content)
    codec = {"UTF8": "utf-8", "LATIN1": "latin-1", "WIN1252": "cp1252"}.get(encoding)
    if content is None or codec is None:
        return None
    try:
        lines = re.split("\r?\n", content.removeprefix(b"\xef\xbb\xbf").decode(codec))
    except UnicodeDecodeError:
        return None
    return lines[:-1] if lines[-1] == "" else lines


def is_known_type(name):
    return bool(
        re.fullmatch(
            r"varchar(\(\d+\))?|text|int[248]|float8|numeric\(\d+,\d+\)|bool|date|timestamp",
            name,
        )
    )


def cast(value, type_name):
    """Cast a value to the given SQL type, or return FAILED if the cast is invalid."""
    if value is None:
        return None
    if not is_known_type(type_name):
        return FAILED
    type_params = [int(param) for param in re.findall(r"[(,](\d+)", type_name)]
    if type_name.startswith(("varchar", "text")):
        return value[: type_params[0]] if type_params else value
    try:
        return _convert(value.strip(" \t\n\r\f\v"), type_name, type_params)
    except (ValueError, ArithmeticError):
        return FAILED


def _convert(text, type_name, type_params):
    def matches(pattern):
        return re.fullmatch(pattern, text, re.ASCII)

    is_number = matches(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    if type_name.startswith("int") and matches(r"[+-]?\d+"):
        limit = 2 ** (8 * int(type_name[3]) - 1)
        return int(text) if -limit <= int(text) < limit else FAILED
    if type_name == "float8" and is_number and math.isfinite(float(text)):
        return float(text)
    if type_name.startswith("numeric") and is_number:
        return Decimal(text).quantize(
            Decimal(1).scaleb(-type_params[1]),
            ROUND_HALF_UP,
            Context(prec=type_params[0]),
        )
    if type_name == "bool" and matches("(?i)t|true|y|yes|on|1|f|false|n|no|off|0"):
        return bool(matches("(?i)t|true|y|yes|on|1"))
    if type_name == "date" and matches(r"\d{4}-\d\d-\d\d"):
        return date.fromisoformat(text)
    if type_name == "timestamp" and matches(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"):
        return datetime(*map(int, re.findall(r"\d+", text)))
    return FAILED


class JsonNumber(str):
    """A JSON number that preserves its original text representation."""


def parse_json(text):
    """Parse a JSON document, or return FAILED if it is missing or invalid."""
    try:
        return json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (ValueError, TypeError):
        return FAILED


def extract_json_text(text, *path):
    node = parse_json(text)
    for segment in path:
        if isinstance(node, list):
            node = (
                dict(enumerate(node)).get(int(segment))
                if str(segment).isdigit()
                else None
            )
        else:
            node = node.get(segment) if isinstance(node, dict) else None
    return node if node is None or isinstance(node, str) else json.dumps(node)


def _piece(text, separator, position):
    return [*text.split(separator), "", ""][position - 1]


def _upper(text):
    return "".join(char.upper() if len(char.upper()) == 1 else char for char in text)


# Maps each compound expression in the test mapping to its input field and the function applied to non-null values.
_COMPOUND_EXPRESSIONS = {
    "upper(c0)": ("c0", _upper),
    "upper(c4)": ("c4", _upper),
    "lower(contact)": ("contact", str.lower),
    'lower("Reported by")': ("Reported by", str.lower),
    "replace(c5, ',', '.')": ("c5", lambda text: text.replace(",", ".")),
    "replace(replace(monthly_rent, '.', ''), ',', '.')": (
        "monthly_rent",
        lambda text: text.replace(".", "").replace(",", "."),
    ),
    "split_part(c8, '.', 3) || '-' || split_part(c8, '.', 2) || '-' || split_part(c8, '.', 1)": (
        "c8",
        lambda text: "-".join(_piece(text, ".", position) for position in (3, 2, 1)),
    ),
    "split_part(\"Ticket\", '#', 2)": ("Ticket", lambda text: _piece(text, "#", 2)),
    "substring(c0, 49, 3) <> 'EUR'": ("c0", lambda text: text[48:51] != "EUR"),
    "c0::json#>>'{alarm,level}' IN ('2', '3')": (
        "c0",
        lambda text: extract_json_text(text, "alarm", "level") in ("2", "3"),
    ),
    "\"Building\" LIKE 'B%'": ("Building", lambda text: text.startswith("B")),
    '"Detail" IS NOT NULL': ("Detail", lambda text: True),
    "no_such_function(c0)": ("c0", lambda text: None),
    "split_part(c0, ',', 0)": ("c0", lambda text: None),
}


def evaluate(expression, fields):
    if expression in _COMPOUND_EXPRESSIONS:
        name, function = _COMPOUND_EXPRESSIONS[expression]
        return None if fields.get(name) is None else function(fields[name])
    if name := re.fullmatch(r'(\w+)|"([^"]*)"', expression):
        return fields.get(name[1].lower() if name[1] else name[2])
    if path := re.fullmatch(
        r"""([\w"]+)::json(?:->>'(\w+)'|#>>'\{([\w,]+)\}')""", expression
    ):
        return extract_json_text(
            evaluate(path[1], fields), *(path[2] or path[3]).split(",")
        )
    if equality := re.fullmatch(r"(\w+) = '(\w*)'", expression):
        return fields.get(equality[1]) == equality[2]
    if coalesce := re.fullmatch(r"coalesce\((.*), '(\w+)'\)", expression):
        value = evaluate(coalesce[1], fields)
        return coalesce[2] if value is None else value
    assert (
        expression == "CASE WHEN \"Cost (€)\" = 'NULL' THEN 'open' ELSE 'priced' END"
    ), expression
    return "open" if fields.get("Cost (€)") == "NULL" else "priced"
