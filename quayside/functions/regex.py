"""Translate PostgreSQL regular expressions to Java syntax.

Java accepts most of these patterns unchanged but interprets them differently: ``[[:alpha:]]`` is a set of
five characters, ``$`` matches before a trailing newline and ``.`` excludes newlines. Translated patterns behave
the same in Python's ``regex`` package, which ``matching`` falls back to when the JVM regex engine is unsafe.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field
from functools import lru_cache

# Members of each POSIX class. Letters are Unicode; digits and whitespace are ASCII.
_POSIX_CLASSES = {
    "alnum": r"\p{L}0-9",
    "alpha": r"\p{L}",
    "ascii": r"\x00-\x7F",
    "blank": r" \t",
    "cntrl": r"\p{Cc}",
    "digit": r"0-9",
    "graph": r"\p{L}\p{M}\p{N}\p{P}\p{S}",
    "lower": r"\p{Ll}",
    "print": r"\p{L}\p{M}\p{N}\p{P}\p{S}\p{Zs}",
    "punct": r"\p{P}\p{S}",
    "space": r" \t-\r",
    "upper": r"\p{Lu}",
    "word": r"\p{L}0-9_",
    "xdigit": r"0-9A-Fa-f",
}
_WORD_CHAR = f"[{_POSIX_CLASSES['word']}]"
_WORD_START = f"(?<!{_WORD_CHAR})(?={_WORD_CHAR})"
_WORD_END = f"(?<={_WORD_CHAR})(?!{_WORD_CHAR})"

# Escape sequences, keyed by the letter after the backslash: character classes, anchors and single characters.
_CLASS_ESCAPES = {
    letter: f"[{'^' * letter.isupper()}{_POSIX_CLASSES[name]}]"
    for name in ("digit", "space", "word")
    for letter in (name[0], name[0].upper())
}
_ANCHOR_ESCAPES = {
    "A": r"\A",
    "Z": r"\z",
    "m": _WORD_START,
    "M": _WORD_END,
    "y": f"(?:{_WORD_START}|{_WORD_END})",
    "Y": f"(?!{_WORD_START}|{_WORD_END})",
}
_CHARACTER_ESCAPES = dict(zip("abBefnrtv", "\a\b\\\x1b\f\n\r\t\v"))
_MAX_REPEAT = 255

# Translator options set by each flag. Later flags override earlier ones.
_FLAG_OPTIONS = {
    "c": {"ignores_case": False},
    "i": {"ignores_case": True},
    "m": {"stops_at_lines": True, "anchors_at_lines": True},
    "n": {"stops_at_lines": True, "anchors_at_lines": True},
    "p": {"stops_at_lines": True, "anchors_at_lines": False},
    "q": {"is_literal": True},
    "s": {"stops_at_lines": False, "anchors_at_lines": False},
    "t": {"is_expanded": False},
    "w": {"stops_at_lines": False, "anchors_at_lines": True},
    "x": {"is_expanded": True},
}

_ESCAPE_PATTERN = r"\\(?:x[0-9a-fA-F]+|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|c.|0[0-7]{0,2}|[0-3][0-7]{2}|.)"
_CLASS_MEMBER_PATTERN = rf"\[:.*?:\]|\[\..+?\.\]|\[=.+?=\]|{_ESCAPE_PATTERN}"
_BRACKET_PATTERN = rf"\[\^?+\]?+(?:{_CLASS_MEMBER_PATTERN}|[^\]\\])*+\]"
_BRACKET_ITEM_PATTERN = re.compile(
    rf"({_CLASS_MEMBER_PATTERN}|.)(?:-({_CLASS_MEMBER_PATTERN}|.))?", re.DOTALL
)
_FREE_SPACING_PATTERN = re.compile(rf"({_BRACKET_PATTERN}|\\.)|\s|#[^\n]*", re.DOTALL)
_TOKEN_PATTERN = re.compile(
    rf"""(?P<bracket>{_BRACKET_PATTERN})
       | (?P<escape>{_ESCAPE_PATTERN})
       | (?P<repeat>(?:[*+?]|\{{[0-9]+(?:,[0-9]*)?\}})\??)
       | (?P<comment>\(\?\#[^)]*\))
       | (?P<open>\((?:\?(?:[:=!]|<[=!]))?)
       | (?P<close>\))
       | (?P<broken>[\[\\]|\{{[0-9])
       | (?P<other>.)""",
    re.DOTALL | re.VERBOSE,
)


class InvalidPattern(ValueError):
    """Raised when a regular expression is invalid or unsupported."""


@dataclass(frozen=True)
class Pattern:
    """A translated pattern and its JVM compatibility flags.

    ``recurses`` means JVM stack usage grows with the input length. ``looks_far_behind`` means the pattern has an
    unbounded lookbehind, which the JVM does not support.
    """

    text: str
    recurses: bool = False
    looks_far_behind: bool = False
    n_groups: int = 0


def escape(text: str) -> str:
    """Escape ``text`` so it matches literally in a Java pattern or character class."""
    return "".join(
        char if char.isalnum() or not char.isascii() else "\\" + char for char in text
    )


@lru_cache(maxsize=4096)
def usable_pattern(pattern: str | None) -> Pattern | None:
    """Translate ``pattern``, returning None if it is missing or invalid."""
    try:
        return None if pattern is None else translate_pattern(pattern)
    except InvalidPattern:
        return None


def translate_pattern(pattern: str, flags: str = "") -> Pattern:
    """Translate ``pattern`` using ``flags`` and any leading inline flags, such as ``(?ix)``."""
    pattern = re.sub(r"^\*\*\*=", "(?q)", pattern).removeprefix("***:")
    if inline_flags := re.match(r"\(\?([a-z]+)\)", pattern):
        pattern, flags = pattern[inline_flags.end() :], flags + inline_flags[1]
    if unknown_flags := set(flags) - set(_FLAG_OPTIONS):
        raise InvalidPattern(f"unknown option {min(unknown_flags)}")
    options = {
        name: value for flag in flags for name, value in _FLAG_OPTIONS[flag].items()
    }
    return _PatternTranslator(**options).spell(pattern)


@dataclass
class _Group:
    """A group being parsed. ``shape`` has one code per part: c for a single character, | for alternation, else x."""

    opener: str
    parts: list[str] = field(default_factory=list)
    shape: str = ""

    def add(self, text: str, shape_code: str = "x") -> None:
        self.parts.append(text)
        self.shape += shape_code


@dataclass
class _PatternTranslator:
    ignores_case: bool = False
    stops_at_lines: bool = False
    anchors_at_lines: bool = False
    is_literal: bool = False
    is_expanded: bool = False

    def spell(self, pattern: str) -> Pattern:
        prefix = "(?siu)" if self.ignores_case else "(?s)"
        if self.is_literal:
            return Pattern(prefix + escape(pattern))
        pattern = pattern.replace("[[:<:]]", r"\m").replace("[[:>:]]", r"\M")
        stack = [_Group("")]
        closed_group = None
        n_groups = 0
        repeatable = False
        recurses = False
        has_unbounded_lookbehind = False
        for token in _TOKEN_PATTERN.finditer(
            _FREE_SPACING_PATTERN.sub(r"\1", pattern) if self.is_expanded else pattern
        ):
            kind = token.lastgroup
            text = token[0]
            group = stack[-1]
            if kind == "comment":
                continue
            if (
                kind == "broken"
                or (kind == "repeat" and not repeatable)
                or (kind == "close" and not group.opener)
            ):
                raise InvalidPattern(f"misplaced {text!r} in {pattern!r}")
            previous_group = closed_group
            closed_group = None
            repeatable = False
            if kind == "repeat":
                has_unbounded_lookbehind |= _is_unbounded(text) and any(
                    enclosing.opener.startswith("(?<") for enclosing in stack
                )
                recurses |= _apply_quantifier(group, text, previous_group)
            elif kind == "open":
                stack.append(_Group(text))
            elif kind == "close":
                closed_group = stack.pop()
                repeatable = group.opener in ("(", "(?:")
                stack[-1].add(f"{group.opener}{''.join(group.parts)})")
                n_groups += group.opener == "("
            elif re.fullmatch(r"\\[1-9]", text):
                if int(text[1]) > n_groups:
                    raise InvalidPattern(f"{text} refers to no group in {pattern!r}")
                group.add(text)
                repeatable = True
            else:
                group.add(*self._atom(kind, text))
                repeatable = group.shape.endswith("c")
        if len(stack) > 1:
            raise InvalidPattern(f"unclosed group in {pattern!r}")
        return Pattern(
            prefix + "".join(stack[0].parts),
            recurses,
            has_unbounded_lookbehind,
            n_groups,
        )

    def _atom(self, kind: str, text: str) -> tuple[str, str]:
        """Return the translation and shape code for a character, character class, anchor or alternation operator."""
        if text == "|":
            return text, text
        if text == "^":
            return r"(?<![^\n])" if self.anchors_at_lines else "^", "x"
        if text == "$":
            return r"(?![^\n])" if self.anchors_at_lines else r"\z", "x"
        if text == ".":
            return r"[^\n]" if self.stops_at_lines else ".", "c"
        if kind == "bracket":
            return _translate_bracket(text, self.stops_at_lines), "c"
        if text[1:] in _ANCHOR_ESCAPES:
            return _ANCHOR_ESCAPES[text[1:]], "x"
        return _CLASS_ESCAPES.get(text[1:]) or escape(_decode_character(text)), "c"


def _is_unbounded(quantifier: str) -> bool:
    bounds = [int(number) for number in re.findall("[0-9]+", quantifier)]
    if bounds != sorted(bounds) or any(bound > _MAX_REPEAT for bound in bounds):
        raise InvalidPattern(f"invalid repeat count {quantifier}")
    return bool(re.search(r"[*+]|,\}", quantifier))


def _apply_quantifier(group: _Group, quantifier: str, subgroup: _Group | None) -> bool:
    """Quantify the group's last part (``subgroup`` if it is a group) and return whether the JVM will recurse.

    An alternation of single characters is rewritten as a character class, which the JVM matches iteratively.
    The last iteration is still captured.
    """
    if (
        subgroup
        and quantifier in ("*", "+")
        and re.fullmatch(r"c(\|c)*", subgroup.shape)
    ):
        char_class = (
            "." if "." in subgroup.parts else f"[{''.join(subgroup.parts[::2])}]"
        )
        group.parts[-1] = (
            f"(?:{char_class}*{subgroup.opener}{char_class})){'?' * (quantifier == '*')}"
        )
        return False
    group.add(quantifier)
    return subgroup is not None and _is_unbounded(quantifier)


def _translate_bracket(text: str, newline_sensitive: bool) -> str:
    negation = "^" if text.startswith("[^") else ""
    members = [r"\n"] if negation and newline_sensitive else []
    for first, last in _BRACKET_ITEM_PATTERN.findall(text[1 + len(negation) : -1]):
        if last:
            low = _decode_character(first)
            high = _decode_character(last)
            if low > high:
                raise InvalidPattern(f"range runs backwards in {text}")
            members.append(f"{escape(low)}-{escape(high)}")
        elif first.startswith("[:") and first[2:-2] in _POSIX_CLASSES:
            members.append(_POSIX_CLASSES[first[2:-2]])
        else:
            members.append(
                _CLASS_ESCAPES.get(first[1:]) or escape(_decode_character(first))
            )
    return f"[{negation}{''.join(members)}]"


def _decode_character(text: str) -> str:
    """Decode a literal character, escape sequence or collating element to a single character."""
    if len(text) == 1:
        return text
    if len(text) == 5 and text[:2] in ("[.", "[="):
        return text[2]
    if text[0] == "\\":
        letter, rest = text[1], text[2:]
        if letter in "xuU" and rest and int(rest, 16) <= sys.maxunicode:
            return chr(int(rest, 16))
        if letter == "c" and rest:
            return chr(ord(rest) % 32)
        if letter == "0" or (letter in "123" and rest):
            return chr(int(text[1:], 8))
        if letter in _CHARACTER_ESCAPES or not (letter.isascii() and letter.isalnum()):
            return _CHARACTER_ESCAPES.get(letter, letter)
    raise InvalidPattern(f"{text} is not a character")
