"""An FM-index (Ferragina and Manzini) over a sequence of integer symbols, with batched pattern search."""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import is_run_start
from quayside.llm.succinct import RankBitVector


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(symbols.max()) + 1)
    tied, prefix_length = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys, key_order = _sort_with_indices(
            rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        )
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys)
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length = 2 * prefix_length
    return order


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    If key and index fit in 63 bits, they are packed and sorted together, which is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = keys.argsort()
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, least significant bit first, with zeros before ones.

    Leaves are in symbol order, so descending from a position yields the number of smaller symbols in the whole
    sequence plus the rank of the symbol at that position. This is the LF mapping of the FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        symbols = symbols.astype(np.min_scalar_type(symbols.max()))
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions by following ``symbols``, which default to the symbols stored there."""
        for level, bits in enumerate(self.levels):
            is_one = bits[positions] if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(is_one, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """An index over positive symbols: a wavelet tree of their Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes // sample_every * sample_every == suffixes
        self.size, self.greatest = len(text), text.max()
        self.transform = WaveletTree(text[suffixes - 1])
        self.is_sampled = RankBitVector(is_sampled)
        self.samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each ``symbols[start:start + length]``, using backward search."""
        rows = np.stack([np.zeros_like(starts), np.full_like(starts, self.size)])
        n_invalid_before = np.append(
            0, np.cumsum((symbols < 1) | (symbols > self.greatest))
        )
        rows[1, n_invalid_before[starts + lengths] > n_invalid_before[starts]] = 0
        active, n_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > n_matched)
            ]
        ):
            n_matched += 1
            rows[:, active] = self.transform.descend(
                rows[:, active], symbols[starts[active] + lengths[active] - n_matched]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until a sampled suffix is reached."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.is_sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
