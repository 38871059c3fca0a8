"""Split batches of texts into words and shingles, represented as offsets and hashes instead of strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import distinct, hash_slices, run_ids
from quayside.llm.batches import text_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans the words from ``bounds[t]`` to ``bounds[t + 1]``.
    In ``data``, text ``t`` begins at ``text_starts[t]`` and is followed by a line feed. A null text has no words.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
    ) -> Words:
        """Split on the ASCII ``separators``, which must include the line feed; ``fold_case`` lowercases A to Z."""
        data, text_starts = text_bytes(texts, end=b"\n")
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data.lower() if fold_case else data,
            text_starts,
            starts,
            ends,
            starts.searchsorted(text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return run_ids(self.counts)

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def windows(self, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word window starting at each word, and a mask of the complete windows.

        Windows are truncated at the end of their text.
        """
        n_remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(keys))
        hashes = keys.copy()
        for offset in range(1, width):
            hashes *= _ROLLING_HASH_BASE
            hashes[:-offset] += keys[offset:] * (n_remaining[:-offset] > offset)
        return hashes, n_remaining >= width

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text of 1 to ``width - 1`` words is one shingle."""
        hashes, _ = self.windows(self.keys(), width)
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            distinct(hashes[start : start + size])
            for start, size in zip(self.bounds.tolist(), sizes.tolist())
        ]
