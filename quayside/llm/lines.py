"""Per-line counts and shape features for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from quayside.llm.arrays import hash_slices, mix64, run_ids, run_sums, is_run_start
from quayside.llm.words import WHITE_SPACE, Words

REPEAT_WINDOW = 5

# Byte classes. Unlisted bytes, such as those starting a lowercase or non-ASCII character, get a default class.
_BYTE_CLASSES = {
    "uncounted": WHITE_SPACE + bytes(range(0x80, 0xC0)),
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>",
    "emphasis": b"!?",
    "markup": b"+/=@[\\]^_`{}~",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = np.frombuffer(b".!?\"'", np.uint8)


@dataclass(frozen=True)
class Lines:
    """Counts and features for each non-blank line. Text ``t`` spans lines ``bounds[t]`` to ``bounds[t + 1]``."""

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        """Split texts on line feeds and compute features. Words are case-sensitive and split on ASCII whitespace."""
        words = Words.of(texts, fold_case=False)
        data = np.frombuffer(words.data, np.uint8)
        line_breaks = np.concatenate([[-1], np.flatnonzero(data == ord("\n"))])
        first_word_indices = words.starts.searchsorted(line_breaks)
        non_blank_lines = np.flatnonzero(np.diff(first_word_indices))
        starts = line_breaks[non_blank_lines] + 1
        ends = line_breaks[non_blank_lines + 1]
        word_bounds = np.append(first_word_indices[non_blank_lines], len(words.starts))
        line_bounds = starts.searchsorted(words.text_starts)

        class_counts = _count_byte_classes_per_line(words.data, line_breaks)[
            non_blank_lines
        ]
        keys = words.keys()
        n_words = np.diff(word_bounds)
        n_chars = class_counts[:, 1:].sum(axis=1)
        is_duplicate = _scope_keys_to_text(
            hash_slices(words.data, starts, ends), run_ids(np.diff(line_bounds))
        ).duplicated()
        n_repeated = run_sums(_in_repeated_window(words, keys), word_bounds)
        repeats_previous_word = ~is_run_start(keys)
        repeats_previous_word[word_bounds[:-1]] = False
        counts = {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": class_counts[:, list(_BYTE_CLASSES).index("symbol")],
            "n_dup_lines": is_duplicate,
            "n_repeat_words": n_repeated,
        }
        # Smooth the ratios with pseudocounts so that a single uppercase letter cannot dominate a short line.
        features = [
            np.ones(len(non_blank_lines)),
            1 / np.sqrt(n_words),
            class_counts[:, 1:-1] / (n_chars[:, None] + 10) * 4,
            run_sums(repeats_previous_word, word_bounds) / (n_words + 2) * 4,
            n_repeated / (n_words + 2),
            is_duplicate,
            np.isin(data[words.ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS),
        ]
        return cls(line_bounds, counts, np.column_stack(features))


def _count_byte_classes_per_line(data: bytes, line_breaks: np.ndarray) -> np.ndarray:
    """Count the bytes of each class in every line delimited by ``line_breaks``."""
    n_lines = len(line_breaks) - 1
    n_classes = len(_BYTE_CLASSES) + 1
    flat_indices = np.repeat(np.arange(n_lines) * n_classes, np.diff(line_breaks))
    flat_indices += np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    return np.bincount(flat_indices, minlength=n_lines * n_classes).reshape(
        n_lines, n_classes
    )


def _scope_keys_to_text(keys: np.ndarray, text_ids: np.ndarray) -> pd.Index:
    """Combine each key with its text id so that fingerprints match only within the same text."""
    return pd.Index(mix64(keys) + text_ids.astype(np.uint64))


def _in_repeated_window(words: Words, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    windows, is_complete = words.windows(keys, REPEAT_WINDOW)
    is_repeat_start = (
        _scope_keys_to_text(windows, words.texts).duplicated(keep=False) & is_complete
    )
    is_covered = is_repeat_start.copy()
    for offset in range(1, REPEAT_WINDOW):
        is_covered[offset:] |= is_repeat_start[:-offset]
    return is_covered
