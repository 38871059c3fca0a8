"""Succinct bit vectors with vectorised rank and select queries."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import run_offsets

_ONE = np.uint64(1)
_LOW_BIT_MASKS = (_ONE << np.arange(64, dtype=np.uint64)) - _ONE


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into little-endian 64-bit words, padded with at least one trailing zero bit."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate(
        [packed, np.zeros(8 * (len(bits) // 64 + 1) - len(packed), np.uint8)]
    ).view("<u8")


class RankBitVector:
    """A bit vector that stores the cumulative popcount before each word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = pack_bits(bits)
        self.ones_before = run_offsets(np.bitwise_count(self.words))
        self.n_zeros = len(bits) - self.ones_before[-1]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & _ONE).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = at >> 6
        return self.ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & _LOW_BIT_MASKS[at & 63]
        )


@dataclass(frozen=True)
class EliasFano:
    """A sorted integer sequence with random access, stored in about ``2 + log2(max / count)`` bits per value.

    ``lows`` packs the ``n_low`` low bits of each value. Value ``i`` sets bit ``(value >> n_low) + i`` of ``highs``.
    ``samples`` stores the position of every 256th set bit as a 32-bit integer.
    """

    count: int
    n_low: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    SAMPLE_EVERY = 256
    HEADER = "<IIII"

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than a billion unsigned integers."""
        values, count = np.asarray(values).astype(np.uint64), len(values)
        n_low = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low_bits = values[:, None] >> np.arange(n_low, dtype=np.uint64) & _ONE
        set_positions = (values >> np.uint64(n_low)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(set_positions.max(initial=0) + 1, bool)
        high_bits[set_positions] = True
        samples = set_positions[:: cls.SAMPLE_EVERY].astype("<u4")
        return cls(
            count,
            n_low,
            pack_bits(low_bits.reshape(-1).astype(bool)),
            pack_bits(high_bits),
            samples,
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.count:
            raise IndexError(f"the sequence has {self.count} numbers")
        word_index, shift = np.divmod(
            (indices * self.n_low).astype(np.uint64), np.uint64(64)
        )
        next_word = self.lows[np.minimum(word_index + 1, len(self.lows) - 1)]
        low = (
            self.lows[word_index] >> shift | next_word << _ONE << (63 - shift)
        ) & _LOW_BIT_MASKS[self.n_low]
        return (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self.n_low
        ) | low

    def to_bytes(self) -> bytes:
        header = struct.pack(
            self.HEADER, self.count, self.n_low, len(self.lows), len(self.highs)
        )
        return b"".join(
            [
                header,
                self.lows,
                self.highs,
                self.samples,
                bytes(-self.samples.nbytes % 8),
            ]
        )

    @classmethod
    def from_buffer(cls, buffer: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """Return a zero-copy view of the sequence stored at byte offset ``at``, and its end offset."""
        count, n_low, n_lows, n_highs = struct.unpack_from(cls.HEADER, buffer, at)
        at, arrays = at + struct.calcsize(cls.HEADER), []
        for dtype, length in (
            ("<u8", n_lows),
            ("<u8", n_highs),
            ("<u4", -(-count // cls.SAMPLE_EVERY)),
        ):
            arrays.append(np.frombuffer(buffer, dtype, length, at))
            at += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        return cls(count, n_low, *arrays), at

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Locate each index's set bit in ``highs``: scan words from its sample, then binary search within the word."""
        sample_positions = self.samples[indices // self.SAMPLE_EVERY].astype(np.int64)
        word_index = sample_positions >> 6
        to_skip = indices % self.SAMPLE_EVERY
        bits = self.highs[word_index] & ~_LOW_BIT_MASKS[sample_positions & 63]
        active = np.arange(len(indices))
        while len(active := active[np.bitwise_count(bits[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(bits[active])
            word_index[active] += 1
            bits[active] = self.highs[word_index[active]]
        position = word_index << 6
        for half_width in 32, 16, 8, 4, 2, 1:
            lower_popcount = np.bitwise_count(bits & _LOW_BIT_MASKS[half_width])
            in_upper_half = lower_popcount <= to_skip
            to_skip -= lower_popcount * in_upper_half
            position += half_width * in_upper_half
            bits[in_upper_half] >>= np.uint64(half_width)
        return position
