"""Jaccard similarity of word shingle sets: MinHash tokens, approximate prefilters and exact verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from quayside.llm.arrays import run_offsets, mix64, run_ids
from quayside.llm.batches import chunk_slices, make_text_udf
from quayside.llm.words import Words

TOKEN_BYTES = 4

_PARITY_BITS = 1024
_STANDARD_DEVIATIONS = 5
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than ``width`` words is one
    shingle, and a text without words matches nothing. Shingles are identified by 64-bit fingerprints.
    """

    width: int = 5
    percent: int = 75
    n_tokens: int = 128

    def summary(self, text: Column | str, draw: int = 0) -> Column:
        """Return a struct of ``n_shingles``, the set's ``digest``, MinHash ``tokens``, a ``sketch`` and a ``brief``.

        ``sketch`` holds one byte per token, plus a parity bitmap in which each shingle flips the bit it hashes to.
        ``brief`` is a b-bit MinHash signature with two bits from each of those bytes. Each ``draw`` uses a
        different set of hash functions for its tokens.
        """
        multipliers = (
            mix64(
                np.arange(1, self.n_tokens + 1, dtype=np.uint64) + draw * self.n_tokens
            )
            | 1
        )

        def summarise_batch(texts: pa.Array) -> dict:
            sets = Words.of(texts).shingle_sets(self.width)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            fingerprints = np.concatenate(sets)
            shingle_hashes = mix64(fingerprints)
            tokens = np.zeros((len(sets), self.n_tokens), "<u4")
            tokens[sizes > 0] = (
                shingle_hashes[_minhash_indices(fingerprints, sizes, multipliers)]
                * multipliers
            )
            bit_indices = run_ids(sizes) * _PARITY_BITS + (
                shingle_hashes & (_PARITY_BITS - 1)
            ).astype(np.int64)
            parities = np.packbits(
                np.bincount(bit_indices, minlength=len(sets) * _PARITY_BITS) & 1
            ).reshape(len(sets), -1)
            low_bytes = np.pad(
                tokens.astype(np.uint8), [(0, 0), (0, -self.n_tokens % 64)]
            )
            return {
                "n_shingles": sizes,
                "digest": [
                    hashlib.blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in sets
                ],
                "tokens": [row.tobytes() for row in tokens],
                "sketch": [
                    row.tobytes()
                    for row in np.hstack([tokens.astype(np.uint8), parities])
                ],
                "brief": [
                    row.tobytes()
                    for row in np.packbits(
                        np.hstack([low_bytes & 1, low_bytes & 2]), axis=1
                    )
                ],
            }

        schema = "n_shingles bigint, digest binary, tokens binary, sketch binary, brief binary"
        return make_text_udf(summarise_batch, schema, 1 << 18)(text)

    @property
    def least_equal_tokens(self) -> int:
        """Minimum number of matching tokens, reached by all but about one in a million pairs at the threshold."""
        threshold = self.percent / 100
        return int(
            self.n_tokens * threshold
            - _STANDARD_DEVIATIONS
            * math.sqrt(self.n_tokens * threshold * (1 - threshold))
        )

    def may_hold_briefly(
        self,
        sizes: np.ndarray,
        signatures: Sequence[bytes],
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Prefilter pairs using the ``brief`` signatures. Accepts a superset of the pairs that ``may_hold`` accepts."""
        bits = (
            np.frombuffer(b"".join(signatures), np.uint64)
            .reshape(len(signatures), 2, -1)
            .T
        )
        differing_bits = bits[:, :, left, None] ^ bits[:, :, None, right]
        n_mismatches = np.bitwise_count(
            differing_bits[:, 0] | differing_bits[:, 1]
        ).sum(axis=0, dtype=np.int32)
        is_candidate = n_mismatches <= self.n_tokens - self.least_equal_tokens
        left_sizes = sizes[left, None]
        right_sizes = sizes[right]
        return (
            is_candidate
            & (100 * left_sizes >= self.percent * right_sizes)
            & (100 * right_sizes >= self.percent * left_sizes)
        )

    def may_hold(
        self,
        sizes: np.ndarray,
        sketches: Sequence[bytes],
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the pairs that could be similar, given their sizes and sketches.

        The Hamming distance between two parity bitmaps is a lower bound on the size of the sets' symmetric
        difference. That bound has no false negatives and is nearly tight for short texts. Long texts are filtered
        by the MinHash tokens, whose false negative rate is about one in a million for pairs at the threshold.
        """
        sketch_matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(
            len(sketches), -1
        )
        tokens = sketch_matrix[:, : self.n_tokens]
        parities = sketch_matrix[:, self.n_tokens :].copy().view(np.uint64)
        left_sizes = sizes[left, None]
        right_sizes = sizes[right]
        min_difference = np.bitwise_count(parities[left, None] ^ parities[right]).sum(
            axis=2, dtype=np.int64
        )
        min_difference = np.maximum(min_difference, abs(left_sizes - right_sizes))
        is_candidate = (100 + self.percent) * min_difference <= (100 - self.percent) * (
            left_sizes + right_sizes
        )

        rows, columns = is_candidate.nonzero()
        is_candidate[rows, columns] = (
            tokens[left[rows]] == tokens[right[columns]]
        ).sum(axis=1) >= self.least_equal_tokens
        return is_candidate

    def links(
        self, doc_ids: Sequence[int], texts: Sequence[str]
    ) -> Iterator[tuple[int, int]]:
        """Compare a small batch of texts exactly, and yield the edges of a spanning forest of the similarity graph."""
        text_array = pa.array(texts, pa.large_string())
        sets = [
            shingle_set
            for chunk in chunk_slices(text_array)
            for shingle_set in Words.of(text_array[chunk]).shingle_sets(self.width)
        ]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        intersections = _intersection_sizes(sets)
        is_similar = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        unvisited = np.ones(len(sets), bool)
        for start in range(len(sets)):
            stack = [start] if unvisited[start] else []
            unvisited[start] = False
            while stack:
                current = stack.pop()
                neighbours = np.flatnonzero(is_similar[current] & unvisited).tolist()
                unvisited[neighbours] = False
                stack += neighbours
                yield from (
                    (doc_ids[current], doc_ids[neighbour]) for neighbour in neighbours
                )


def _minhash_indices(
    fingerprints: np.ndarray, sizes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the index of the minimum-hash shingle for each non-empty sorted set and each odd multiplier.

    Shingles are ordered by their high 32 bits times the multiplier, which is much faster than 64-bit arithmetic,
    with ties broken by their low 32 bits. The minimum product has too few bits to identify a shingle in a large
    corpus, so the shingle itself is looked up.
    """
    high_bits = (fingerprints >> 32).astype(np.uint32)
    multipliers32 = multipliers.astype(np.uint32)
    non_empty_sets = sizes.nonzero()[0]
    starts = run_offsets(sizes)[non_empty_sets]
    inverses = multipliers32 ** np.uint32(2**31 - 1)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(high_bits * multiplier, starts)
            for multiplier in multipliers32
        ]
    )
    return (run_ids(sizes) << 32 | high_bits).searchsorted(
        non_empty_sets[:, None] << 32 | min_hashes * inverses
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of each pair of different sets, using the incidence matrix of shared shingles."""
    shingles = np.concatenate(sets)
    set_ids = run_ids([len(shingle_set) for shingle_set in sets])
    order = shingles.argsort(kind="stable")
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    set_ids = set_ids[order[is_shared]]
    n_columns = columns.max(initial=-1) + 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, _SHINGLES_PER_BATCH):
        batch = slice(*columns.searchsorted([start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
