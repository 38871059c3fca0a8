"""Best-fit packing of documents into training sequences, with per-sequence limits on sources and duplicates.

Documents are split only when they exceed the sequence length, as in Ding et al., "Fewer Truncations Improve
Language Modeling". The pieces are hash-partitioned into shards of bounded size, so a skewed source or a large
duplicate cluster is spread across all shards. Only ids and lengths are shuffled, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from quayside.llm.arrays import mix64, concat_ranges, run_sums
from quayside.llm.batches import map_groups, make_text_udf
from quayside.llm.near_duplicates import find_near_duplicate_groups
from quayside.llm.words import Words
from quayside.operators.joins import skew_safe_join
from quayside.scratch import measure

BIN_CAPACITY = 2048
SHARD_PIECES = 4096
# A limit of 1 never repeats a source in a bin, but a source with a third of the documents then leaves bins half empty.
SOURCE_LIMIT = 4

_PLACEMENT_SCHEMA = """
    doc_id bigint, piece bigint, first_token bigint, n_tokens bigint, bin_id bigint, bin_offset bigint,
    source string, cluster string"""
_BIN_SORT_KEY = attrgetter("residual", "number")


def build_packing_items(docs: DataFrame) -> DataFrame:
    """Build the items to pack from ``doc_id``, ``source`` and ``text``.

    ``n_tokens`` counts the words split on ASCII whitespace plus one end-of-document token, so a null or empty text
    has one token. A ``cluster`` groups texts that are identical apart from whitespace and ASCII letter case.
    """
    return docs.select("doc_id", "source", _size_and_digest().alias("sized")).select(
        "doc_id", "source", "sized.*"
    )


def build_near_duplicate_packing_items(docs: DataFrame) -> DataFrame:
    """Build items like ``build_packing_items``, with one ``cluster`` per group from ``find_near_duplicate_groups``.

    Texts are keyed by content hash, so rows with a null or duplicate id are also matched to their duplicates.
    Texts without words are all assigned to cluster 0.
    """
    text_hash = xxhash64(col("text").cast("string"))
    groups = find_near_duplicate_groups(
        docs.select(text_hash.alias("doc_id"), "text")
    ).filter("n_shingles > 0")
    token_count_udf = make_text_udf(
        lambda texts: {"n_tokens": Words.of(texts, fold_case=False).counts + 1},
        "n_tokens bigint",
    )
    token_counts = docs.select(
        "doc_id",
        "source",
        text_hash.alias("version"),
        token_count_udf("text").alias("sized"),
    )
    clustered = skew_safe_join(
        token_counts,
        groups.selectExpr("doc_id AS version", "component_id"),
        ["version"],
        "left",
    )
    return clustered.selectExpr(
        "doc_id", "source", "sized.n_tokens", "coalesce(component_id, 0) AS cluster"
    )


def _size_and_digest() -> Column:
    def compute_size_and_digest(texts: pa.Array) -> dict:
        words = Words.of(texts)
        positions = concat_ranges(np.zeros_like(words.counts), words.counts).astype(
            np.uint64
        )
        digests = run_sums(mix64(words.keys() + positions), words.bounds)
        return {"n_tokens": words.counts + 1, "cluster": digests.view(np.int64)}

    return make_text_udf(compute_size_and_digest, "n_tokens bigint, cluster bigint")(
        "text"
    )


def pack_best_fit(
    items: DataFrame,
    capacity: int = BIN_CAPACITY,
    source_limit: int = SOURCE_LIMIT,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack all tokens of ``items`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of ``capacity``.

    Returns one row per document ``piece``, with its ``first_token`` and ``n_tokens`` in the document, its ``bin_id``
    and its ``bin_offset``. Each shard of about ``shard_pieces`` pieces is packed best-fit decreasing: longest piece
    first, into the bin with the least remaining capacity that has no piece from the same duplicate ``cluster`` and
    fewer than ``source_limit`` from the same ``source``. Ties are broken by smallest ``doc_id`` and oldest bin,
    regardless of input row order.

    A null source or cluster never conflicts. An item with a null or non-positive length yields one row with zero
    tokens and a null bin. Duplicate rows and rows with a null id are packed normally. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if min(capacity, source_limit, shard_pieces) < 1:
        raise ValueError("capacity, source_limit and shard_pieces must be positive")
    length_sql = "greatest(bigint(n_tokens), 0) AS n"
    typed_items = items.selectExpr(
        "bigint(doc_id)", "string(source)", "string(cluster)", length_sql
    )
    pieces = typed_items.selectExpr(
        "*", f"explode(sequence(0L, greatest(n - 1, 0) div {capacity})) AS piece"
    ).selectExpr(
        f"least(n - piece * {capacity}, {capacity}) AS n_tokens",
        "doc_id",
        "piece",
        "source",
        "cluster",
    )

    def pack_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        bins = OpenBins(capacity, source_limit)
        for size, doc_id, piece, source, cluster, shard in sorted(
            rows, key=_longest_first_key
        ):
            bin_number, offset = (
                bins.place(size, source, cluster) if size else (None, None)
            )
            yield doc_id, piece, piece * capacity, size, (
                shard << 32 | bin_number if size else None
            ), offset, source, cluster

    return map_groups(
        _assign_shards(pieces, shard_pieces), "shard", pack_shard, _PLACEMENT_SCHEMA
    )


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Add a hash-based ``shard`` column. Identical rows are counted and spread round-robin over consecutive shards."""
    piece_counts, metrics = measure(
        pieces.groupBy(*pieces.columns).count(), n_pieces="coalesce(sum(count), 0)"
    )
    n_shards = metrics["n_pieces"] // shard_pieces + 1
    first_shard_sql = f"pmod(xxhash64({', '.join(pieces.columns)}), {n_shards})"
    return (
        piece_counts.selectExpr(
            "*", f"explode(sequence(0L, least(count, {n_shards}) - 1)) AS step"
        )
        .selectExpr("*", f"explode(sequence(step, count - 1, {n_shards}L))")
        .selectExpr(
            *pieces.columns, f"({first_shard_sql} + step) % {n_shards} AS shard"
        )
    )


def _longest_first_key(row: tuple) -> tuple:
    return -row[0], [(value is None, value) for value in row[1:]]


@dataclass(slots=True)
class _Bin:
    """State of one bin. ``sources[k]`` is a bitmap of the sources with more than ``k`` pieces in the bin."""

    residual: int
    number: int
    sources: list[int]
    clusters: int = 0


@dataclass
class OpenBins:
    """The bins of one shard that are not yet full, sorted by remaining capacity."""

    capacity: int
    source_limit: int
    n_opened: int = 0
    _bins: list[_Bin] = field(default_factory=list)
    _source_bits: dict[Hashable, int] = field(default_factory=dict)
    _cluster_bits: dict[Hashable, int] = field(default_factory=dict)

    def place(self, size: int, source: Hashable, cluster: Hashable) -> tuple[int, int]:
        """Place a piece in the best-fitting compatible bin, or a new one, and return the bin number and offset."""
        source_bit = _get_or_assign_bit(source, self._source_bits)
        cluster_bit = _get_or_assign_bit(cluster, self._cluster_bits)
        best_bin = self._take_tightest(size, source_bit, cluster_bit)
        offset = self.capacity - best_bin.residual
        best_bin.residual -= size
        best_bin.clusters |= cluster_bit
        best_bin.sources[
            sum(bool(bitmap & source_bit) for bitmap in best_bin.sources)
        ] |= source_bit
        if best_bin.residual:
            insort(self._bins, best_bin, key=_BIN_SORT_KEY)
        return best_bin.number, offset

    def _take_tightest(self, size: int, source_bit: int, cluster_bit: int) -> _Bin:
        """Pop the fullest bin that fits ``size`` without a source or cluster conflict, or open a new bin."""
        for index in range(
            bisect_left(self._bins, (size, 0), key=_BIN_SORT_KEY), len(self._bins)
        ):
            candidate = self._bins[index]
            if not (
                candidate.sources[-1] & source_bit or candidate.clusters & cluster_bit
            ):
                return self._bins.pop(index)
        self.n_opened += 1
        return _Bin(self.capacity, self.n_opened - 1, [0] * self.source_limit)


def _get_or_assign_bit(value: Hashable, bits: dict[Hashable, int]) -> int:
    return 0 if value is None else bits.setdefault(value, 1 << len(bits))
