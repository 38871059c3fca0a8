"""Hashed character n-grams within words, for texts in any script."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import run_offsets

_WORD_BOUNDARY = 1
_HASH_MULTIPLIER = 0x9E3779B1
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` buckets.

    A word is a lowercased run of letters and combining marks. The boundary on either side counts as a character.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def scan(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (bucket indices, per-text offsets) in chunks of bounded size, covering every n-gram exactly once."""
        code_points, text_starts = _extract_letter_code_points(texts)
        code_points = np.concatenate(
            [code_points, np.full(self.longest, _WORD_BOUNDARY, np.uint32)]
        )
        for start in range(0, text_starts[-1], _CHUNK_SIZE):
            size = min(_CHUNK_SIZE, text_starts[-1] - start)
            chunk = code_points[start : start + size + self.longest]
            is_letter = chunk != _WORD_BOUNDARY
            hashes = np.zeros(size, np.uint32)
            within_word = is_letter[:size]
            for offset in range(self.longest):
                hashes = (
                    (hashes ^ (hashes >> 15)) + chunk[offset : offset + size]
                ) * _HASH_MULTIPLIER
                if offset == 1:
                    within_word = within_word | is_letter[1 : size + 1]
                elif offset > 1:
                    within_word = (
                        within_word & is_letter[offset - 1 : offset - 1 + size]
                    )
                if offset + 1 >= self.shortest:
                    ngram_starts = np.flatnonzero(within_word)
                    yield (hashes[ngram_starts] >> (32 - self.bits)).astype(
                        np.intp
                    ), ngram_starts.searchsorted(text_starts - start)


def _extract_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and per-text offsets. Word boundaries pad each text and replace non-letters."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    lowercase_lookup = np.full(len(is_present), _WORD_BOUNDARY, np.uint32)
    for code_point in np.flatnonzero(is_present).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return lowercase_lookup[code_points], run_offsets([len(text) for text in padded])
