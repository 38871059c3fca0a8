"""A blocked Bloom filter, built with an aggregation and probed with a broadcast join.

Each value hashes to one 512-bit block, the size of a cache line, and sets one bit in each of its eight words.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quayside.scratch import materialize

_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]
_BLOCK_COLUMN = "_bloom_block"
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks, stored sparsely: ``blocks`` has one row per non-zero block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, values: DataFrame, n_values: int, bits_per_value: float, max_bytes: int
    ) -> BlockedBloomFilter:
        """Build a filter from a one-column DataFrame, capped at ``max_bytes`` at the cost of more false positives."""
        n_blocks = max(
            1,
            min(
                math.ceil(n_values * bits_per_value / 8 / _BLOCK_BYTES),
                max_bytes // _BLOCK_BYTES,
            ),
        )
        hashes = values.select(xxhash64(*values.columns).alias("hash"))
        word_aggs = (
            bit_or(mask).alias(word_col)
            for word_col, mask in zip(_WORD_COLUMNS, _bit_masks(col("hash")))
        )
        return cls(
            materialize(
                hashes.groupBy(pmod("hash", n_blocks).alias(_BLOCK_COLUMN)).agg(
                    *word_aggs
                )
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false where ``input_col`` is null or definitely not in the filter."""
        hashed_df = df.withColumn(output_col, xxhash64(input_col)).withColumn(
            _BLOCK_COLUMN, pmod(output_col, self.n_blocks)
        )
        bit_checks = (
            col(word_col).bitwiseAND(mask) != 0
            for word_col, mask in zip(_WORD_COLUMNS, _bit_masks(col(output_col)))
        )
        might_contain = coalesce(
            reduce(operator.and_, bit_checks, col(input_col).isNotNull()), lit(False)
        )
        return (
            hashed_df.join(broadcast(self.blocks), _BLOCK_COLUMN, "left")
            .withColumn(output_col, might_contain)
            .drop(_BLOCK_COLUMN, *_WORD_COLUMNS)
        )


def _bit_masks(hash_col: Column) -> list[Column]:
    """Return a single-bit mask for each word, with each position taken from six bits of a second hash."""
    positions = (
        shiftright(xxhash64(hash_col), 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    )
    return [
        call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    ]
