"""Translate mapping expressions from PostgreSQL to Spark SQL.

Spark parses and plans the result. This module only rewrites constructs whose syntax or semantics differ
between the dialects: identifiers, string literals, ``::`` casts, subscripts, and JSON and regex operators.
Function calls are translated by ``calls``.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace

from quayside.functions.calls import Operand, translate_call
from quayside.functions.casts import cast_to, parse_type, normalize_type_name
from quayside.functions.json_text import Path
from quayside.functions.matching import matches
from quayside.functions.regex import translate_pattern

_TOKEN_PATTERN = re.compile(
    r"""[eE]'(?:[^'\\]|''|\\.)*+' | '(?:[^']|'')*+' | "(?:[^"]|"")*+" | --.* | /\*[\s\S]*?\*/
      | (?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? | [^\W\d][\w$]*
      | :: | [-\#]>>? | \|\| | <> | [!<>]= | !?~~?\*? | \S""",
    re.VERBOSE,
)
_KEYWORDS = set(
    "and between both distinct else escape for from ilike in is leading like not or placing then trailing "
    "when , || = <> != < <= > >= + - * / %".split()
)
_KEYWORD_TRANSLATIONS = {
    "~~": "like",
    "!~~": "not like",
    "~~*": "ilike",
    "!~~*": "not ilike",
    "isnull": "is null",
    "notnull": "is not null",
}
# Valid but unsupported PostgreSQL tokens: those that start an operand, and those that follow one.
_UNSUPPORTED_OPERANDS = set(
    "select current_date current_time current_timestamp current_user localtimestamp".split()
)
_UNSUPPORTED_OPERATORS = set("at collate overlaps similar ^ & | # @ ?".split())
# Backslash escapes in literals such as E'\t'; any other escaped character is taken literally.
_TEXT_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
_TEXT_ESCAPE_PATTERN = re.compile(
    r"\\(?:([0-7]{1,3})|(x[0-9a-fA-F]{1,2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})|.)|''",
    re.DOTALL,
)


class ExpressionError(ValueError):
    """Raised when a mapping expression cannot be parsed."""


class UnsupportedExpression(ExpressionError):
    """Raised when a mapping expression uses an unsupported PostgreSQL feature."""


_SqlFragment = Operand | str

# Returns SQL that extracts the text at a JSON path or, if the path is None, checks that the document is valid JSON.
JsonValueResolver = Callable[[str, Path | None], str]


def to_spark_sql(
    text: str, field: Callable[[str], str], json_value: JsonValueResolver
) -> str:
    """Translate a PostgreSQL expression to Spark SQL. ``field`` resolves a field name to its SQL expression."""
    tokens = deque(
        token for token in _TOKEN_PATTERN.findall(text) if token[:2] not in ("--", "/*")
    )
    try:
        fragments = _ExpressionTranslator(tokens, field, json_value).until(None)
    except NotImplementedError as error:
        raise UnsupportedExpression(
            f"{text!r} uses {error}, which is not offered"
        ) from error
    except (IndexError, TypeError, ValueError, RecursionError) as error:
        reason = "it ends too early" if isinstance(error, IndexError) else error
        raise ExpressionError(f"cannot understand {text!r}: {reason}") from error
    if not fragments or "," in fragments or fragments == ["*"]:
        raise ExpressionError(f"{text!r} is not one expression")
    result = _join_fragments(fragments)
    return result.spelling or result.sql


def field_names_in(text: str | None) -> set[str]:
    """Return the fields an expression references, or an empty set if it is missing or cannot be translated."""
    names = set()

    def collect_field(name: str) -> str:
        names.add(name)
        return "NULL"

    with suppress(ExpressionError):
        to_spark_sql(text or "", collect_field, lambda document, _: document)
        return names
    return set()


def reads_json(text: str) -> bool:
    """Return whether an expression parses a JSON document."""
    documents = []
    with suppress(ExpressionError):
        to_spark_sql(
            text,
            lambda _: "NULL",
            lambda document, _: documents.append(document) or document,
        )
    return bool(documents)


@dataclass
class _ExpressionTranslator:
    tokens: deque[str]
    field: Callable[[str], str]
    json_value: JsonValueResolver

    def until(self, terminator: str | None) -> list[_SqlFragment]:
        """Parse operands and keywords up to ``terminator``. Each bracketed group or CASE block becomes one operand."""
        fragments: list[_SqlFragment] = []
        while terminator or self.tokens:
            token = self.tokens.popleft()
            lowered = token.lower()
            after_operand = bool(fragments) and isinstance(fragments[-1], Operand)
            if lowered == terminator:
                break
            if lowered == "is" and after_operand and self.tokens[0].lower() == "json":
                self.tokens.popleft()
                fragments.append(Operand(self.json_value(fragments.pop().sql, None)))
            elif lowered in _KEYWORDS or lowered in _KEYWORD_TRANSLATIONS:
                fragments.append(_KEYWORD_TRANSLATIONS.get(lowered, lowered))
            elif not after_operand:
                fragments.append(self._operand(token))
            elif lowered == "::":
                fragments.append(self._cast(fragments.pop()))
            elif lowered == "as" and terminator == ")":
                fragments = [self._cast(_join_fragments(fragments))]
            elif lowered in ("->", "->>", "#>", "#>>"):
                fragments.append(self._json_step(fragments.pop(), lowered))
            elif lowered in ("~", "~*", "!~", "!~*"):
                pattern = translate_pattern(
                    self._operand(self.tokens.popleft()).fixed,
                    "i" * lowered.endswith("*"),
                )
                fragments.append(
                    Operand(
                        f"({'NOT ' * (lowered[0] == '!')}{matches(_pop_concat_operand(fragments).sql, pattern)})"
                    )
                )
            elif lowered in _UNSUPPORTED_OPERATORS or (
                lowered == ":" and terminator == "]"
            ):
                raise NotImplementedError(token)
            else:
                raise ValueError(f"unexpected {token}")
        return fragments

    def _takes(self, token: str) -> bool:
        matched = bool(self.tokens) and self.tokens[0] == token
        if matched:
            self.tokens.popleft()
        return matched

    def _operand(self, token: str) -> Operand:
        if token[:2] in ("e'", "E'"):
            return Operand.of_text(
                _TEXT_ESCAPE_PATTERN.sub(_decode_escape, token[2:-1])
            )
        if len(token) > 1 and token[0] in "'\"":
            content = token[1:-1].replace(token[0] * 2, token[0])
            return (
                Operand.of_text(content)
                if token[0] == "'"
                else Operand(self.field(content))
            )
        lowered = token.encode().lower().decode()
        if lowered.removeprefix(".")[:1].isdigit() or lowered in (
            "null",
            "true",
            "false",
        ):
            return Operand(lowered)
        if lowered == "(":
            inner = _join_fragments(self.until(")"))
            if self._takes("["):
                return Operand(
                    f"get({inner.sql}, int({_join_fragments(self.until(']')).sql}) - 1)"
                )
            return (
                inner
                if inner.sql.startswith("(")
                else replace(inner, sql=f"({inner.sql})")
            )
        if lowered == "case":
            return Operand(f"CASE {_text(self.until('end'))} END")
        if lowered == "array" and self._takes("["):
            return Operand.of_list(f"array({_text(self.until(']'))})")
        if (
            lowered in ("date", "timestamp", "interval")
            and self.tokens
            and self.tokens[0][0] == "'"
        ):
            return _cast_operand(self._operand(self.tokens.popleft()), lowered)
        if lowered in _UNSUPPORTED_OPERANDS:
            raise NotImplementedError(token)
        if not lowered[0].isidentifier():
            raise ValueError(f"unexpected {token}")
        return (
            _build_call(lowered, self.until(")"))
            if self._takes("(")
            else Operand(self.field(lowered))
        )

    def _cast(self, operand: Operand) -> Operand:
        type_name = self.tokens.popleft().lower()
        if type_name in ("json", "jsonb"):
            return Operand(
                operand.sql, json_source=operand.json_source or (operand.sql, ())
            )
        while self.tokens and self.tokens[0].lower() in (
            "precision",
            "varying",
            "with",
            "without",
            "time",
            "zone",
        ):
            type_name += " " + self.tokens.popleft()
        if self._takes("("):
            type_name += f"({_text(self.until(')')).replace(' ', '')})"
        if self._takes("[") and self._takes("]"):
            return Operand.of_list(_cast_operand(operand, f"{type_name}[]").sql)
        return _cast_operand(operand, type_name)

    def _json_step(self, operand: Operand, operator: str) -> Operand:
        if operand.json_source is None:
            raise ValueError(f"{operator} needs JSON on its left")
        document, path = operand.json_source
        sign = "-" if self._takes("-") else ""
        selector = self._operand(self.tokens.popleft())
        if operator[0] == "#":
            path += _parse_json_path(selector.fixed)
        elif selector.constant is None:
            path += ((None, int(sign + selector.sql)),)
        else:
            path += ((selector.constant, None),)
        returns_json = not operator.endswith(">>")
        return Operand(
            self.json_value(document, path),
            json_source=(document, path) if returns_json else None,
        )


def _decode_escape(escape: re.Match) -> str:
    octal, hexadecimal = escape.groups()
    if octal or hexadecimal:
        return chr(int(octal, 8) if octal else int(hexadecimal[1:], 16))
    return _TEXT_ESCAPES.get(escape[0][1], escape[0][1])


def _cast_operand(operand: Operand, type_name: str) -> Operand:
    canonical_name = normalize_type_name(type_name)
    if parse_type(canonical_name) is None or type_name == "interval":
        raise NotImplementedError(f"the type {type_name}")
    return Operand(
        cast_to(operand.text, canonical_name),
        operand.constant if canonical_name == "text" else None,
    )


def _parse_json_path(path: str) -> Path:
    """Parse a path such as ``{meter,0}`` into steps. An integer serves as both an object key and an array index."""
    path_match = re.fullmatch(r"\s*\{(.*)\}\s*", path, re.DOTALL)
    if path_match is None:
        raise ValueError(f"{path} is not a JSON path")
    keys = [
        quoted or unquoted.strip()
        for quoted, unquoted in re.findall(r'"([^"]*)"|([^,\s][^,]*)', path_match[1])
    ]
    return tuple(
        (key, int(key) if re.fullmatch("-?[0-9]+", key) else None) for key in keys
    )


def _build_call(name: str, fragments: list[_SqlFragment]) -> Operand:
    name = "substring" if name == "substr" else name
    if name == "substring" and "for" in fragments and "from" not in fragments:
        for_index = fragments.index("for")
        fragments = [
            *fragments[:for_index],
            "from",
            Operand("1"),
            *fragments[for_index:],
        ]
    argument_groups: list[list[_SqlFragment]] = [[]]
    for fragment in fragments:
        if fragment == "," or (name == "substring" and fragment in ("from", "for")):
            argument_groups.append([])
        else:
            argument_groups[-1].append(fragment)
    return translate_call(
        name, [_join_fragments(group) for group in argument_groups], _text(fragments)
    )


def _pop_concat_operand(fragments: list[_SqlFragment]) -> Operand:
    """Pop the last operand from ``fragments``, along with any preceding operands joined to it by ``||``."""
    popped = [fragments.pop()]
    while fragments[-1:] == ["||"]:
        popped += [fragments.pop(), fragments.pop()]
    return _join_fragments(popped[::-1])


def _join_fragments(fragments: list[_SqlFragment]) -> Operand:
    is_single_operand = len(fragments) == 1 and isinstance(fragments[0], Operand)
    return fragments[0] if is_single_operand else Operand(f"({_text(fragments)})")


def _text(fragments: list[_SqlFragment]) -> str:
    """Render fragments as SQL, using PostgreSQL's text format for the operands of a concatenation."""

    def render_operand(index: int, operand: Operand) -> str:
        return (
            operand.spelling
            if operand.spelling and "||" in fragments[max(index - 1, 0) : index + 2]
            else operand.sql
        )

    return " ".join(
        render_operand(index, fragment) if isinstance(fragment, Operand) else fragment
        for index, fragment in enumerate(fragments)
    )
