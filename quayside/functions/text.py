"""Substring, trim and null token helpers. Positions are 1-based code points; only ASCII spaces are trimmed."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from quayside.functions.sql import NULL_TEXT, literal


def cut(value: str, start: int = 1, length: int | None = None) -> str:
    """Extract a trimmed substring: empty if ``start`` is past the end, null if ``start`` or ``length`` is below 1."""
    if start < 1 or (length is not None and length < 1):
        return NULL_TEXT
    if length is not None:
        return f"trim(substring({value}, {start}, {length}))"
    return f"trim({value})" if start == 1 else f"trim(substring({value}, {start}))"


def clean(
    value: str, start: int = 1, length: int | None = None, null_token: str = ""
) -> str:
    """Clean a value for staging: extract the substring, trim it, then return null if it equals ``null_token``."""
    return f"nullif({cut(value, start, length)}, {literal(null_token)})"


def ascii_upper(value: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({value}, '{ascii_lowercase}', '{ascii_uppercase}')"


def zero_padded(value: str, width: int) -> str:
    """Left-pad with zeros to ``width`` without truncating longer values."""
    return f"lpad({value}, greatest(length({value}), {width}), '0')"
