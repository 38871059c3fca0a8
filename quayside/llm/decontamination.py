"""Detect and remove benchmark contamination in training texts.

Each task processes its documents one shard at a time, building an FM-index and searching it for every benchmark
window. Documents are never shuffled, so skewed sources and duplicate clusters add no extra cost.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.arrays import (
    to_list_array,
    run_offsets,
    distinct,
    run_ids,
    concat_ranges,
    run_sums,
    is_run_start,
)
from quayside.llm.batches import make_text_udf
from quayside.llm.fm_index import FMIndex
from quayside.llm.words import NOT_ALPHANUMERIC, Words
from quayside.scratch import materialize

WINDOW_SIZE = 10
SHARD_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}, remainder string, is_mended boolean"
_TEXT_END = 1


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "passages",
    text: Column | str = "text",
    window: int = WINDOW_SIZE,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column ``output_col`` describing where each full text overlaps the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, and are identified
    by 64-bit fingerprints. A window is an n-gram of ``window`` words from a benchmark item's ``text``,
    or the whole item if it is shorter. A word is contaminated if it lies inside any match of a window.

    - ``n_words``, ``n_hit``: the total and contaminated word counts.
    - ``item_ids``: the distinct ``item_id`` values of the matched items, as sorted strings.
    - ``spans``: the merged contaminated spans, as zero-based word and code point offsets; ``end`` is exclusive.
    - ``remainder``: the text with its spans removed, or null if it has none.
    - ``is_mended``: whether the remainder contains words and removing the spans created no new match.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Items with a null id
    still match but are not listed. Duplicate rows and all columns are preserved, except an existing ``output_col``.
    A benchmark larger than ``block_bytes`` is searched sequentially in blocks of about that size.
    """
    blocks = _blocks(benchmark, block_bytes)
    matches_col = _temp_column_name()
    recheck_col = _temp_column_name()
    docs = _search_blocks(docs, text, blocks, matches_col, window, shard_bytes)
    result = col(matches_col)
    if len(blocks) > 1:
        # The final remainder has only been checked against the last block, so recheck it against the others.
        docs = _search_blocks(
            materialize(docs),
            result["remainder"],
            blocks[:-1],
            recheck_col,
            window,
            shard_bytes,
        )
        result = result.withField(
            "is_mended", result["is_mended"] & (col(recheck_col)["n_hit"] == 0)
        )
    return docs.withColumn(output_col, result).drop(matches_col, recheck_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, length: str | None = None, **options: int
) -> DataFrame:
    """Remove the spans found by ``find_contaminated_spans`` from ``text``, leaving other texts and columns unchanged.

    A document is dropped if no words remain, or if removing the spans creates a new benchmark match.
    If the column named by ``length`` exists, it is updated with the character count of each modified text.
    """
    matches_col = _temp_column_name()
    remainder = col(matches_col)["remainder"]
    filtered_docs = find_contaminated_spans(
        docs, benchmark, matches_col, **options
    ).where(remainder.isNull() | col(matches_col)["is_mended"])
    if length in docs.columns:
        filtered_docs = filtered_docs.withColumn(
            length,
            coalesce(F.length(remainder).cast(docs.schema[length].dataType), length),
        )
    return filtered_docs.withColumn("text", coalesce(remainder, "text")).drop(
        matches_col
    )


def _temp_column_name() -> str:
    return f"found_{uuid.uuid4().hex}"


def _search_blocks(
    docs: DataFrame,
    text: Column | str,
    blocks: list[DataFrame],
    output_col: str,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    """Search for each benchmark block in turn, accumulating the matched spans and item ids."""
    spans = array().cast(_SPANS_TYPE)
    item_ids = array().cast("array<string>")
    for block_index, block in enumerate(blocks):
        search_udf = make_text_udf(
            _BenchmarkWindows.of(block.toArrow(), window).search_and_recheck,
            _RESULT_SCHEMA,
            shard_bytes,
        )
        docs = materialize(docs) if block_index else docs
        docs = docs.withColumn(
            output_col,
            struct(search_udf(text, spans).alias("new"), item_ids.alias("earlier_ids")),
        )
        spans = col(f"{output_col}.new.spans")
        item_ids = sort_array(
            array_union(f"{output_col}.earlier_ids", f"{output_col}.new.item_ids")
        )
    return docs.withColumn(
        output_col, col(f"{output_col}.new").withField("item_ids", item_ids)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks small enough to send to every task."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    [n_bytes] = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = (n_bytes or 0) // block_bytes + 1
    return [
        items.where(pmod(xxhash64("item_id", "text"), n_blocks) == block_index)
        for block_index in range(n_blocks)
    ]


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The word n-gram windows of a benchmark block.

    Window ``w`` covers ``lengths[w]`` words of ``vocabulary[words]``, starting at ``starts[w]``,
    and belongs to item ``item_ids[items[w]]``.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> _BenchmarkWindows:
        words = Words.of(benchmark["text"].combine_chunks(), NOT_ALPHANUMERIC)
        codes, vocabulary = pd.factorize(words.keys())
        n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        item_indices = run_ids(n_windows)
        lengths = np.minimum(words.counts, window)[item_indices]
        return cls(
            vocabulary,
            codes,
            starts,
            lengths,
            item_indices,
            benchmark["item_id"].combine_chunks(),
        )

    def search_and_recheck(self, texts: pa.Array, previous_spans: pa.ListArray) -> dict:
        """Run ``search``, then recheck the few texts that had spans removed for new matches."""
        result = self.search(texts, previous_spans)
        recheck = self.search(
            pa.array(result["remainder"], pa.string()),
            pa.array([[]] * len(texts), previous_spans.type),
        )
        return result | {
            "is_mended": (recheck["n_words"] > 0) & (recheck["n_hit"] == 0)
        }

    def search(self, texts: pa.Array, previous_spans: pa.ListArray) -> dict:
        """Index and search one shard, merging in the spans matched by previous benchmark blocks."""
        words = Words.of(texts, NOT_ALPHANUMERIC)
        codes, vocabulary = pd.factorize(words.keys())
        index = FMIndex(np.insert(codes + _TEXT_END + 1, words.bounds[1:], _TEXT_END))
        shard_codes = pd.Index(vocabulary).get_indexer(self.vocabulary)
        symbols = np.where(shard_codes < 0, 0, shard_codes + _TEXT_END + 1)[self.words]
        first_rows, counts = index.search(symbols, self.starts, self.lengths)

        # Windows with the same index rows and length are the same n-gram, so locate it once for all of its items.
        matched = np.flatnonzero(counts)
        matched = matched[np.lexsort([self.lengths[matched], first_rows[matched]])]
        group_starts = np.flatnonzero(
            is_run_start(first_rows[matched]) | is_run_start(self.lengths[matched])
        )
        ngrams = matched[group_starts]
        group_sizes = np.diff(np.append(group_starts, len(matched)))
        positions = index.locate(concat_ranges(first_rows[ngrams], counts[ngrams]))
        match_ngrams = run_ids(counts[ngrams])
        match_texts = (
            run_offsets(words.counts + 1).searchsorted(positions, side="right") - 1
        )

        text_indices, ngram_indices = np.divmod(
            distinct(match_texts * len(ngrams) + match_ngrams), max(1, len(ngrams))
        )
        item_indices = self.items[
            matched[
                concat_ranges(group_starts[ngram_indices], group_sizes[ngram_indices])
            ]
        ]
        item_ids = self._listed(
            np.repeat(text_indices, group_sizes[ngram_indices]),
            item_indices,
            len(texts),
        )

        flat_spans = previous_spans.flatten()
        text_starts = np.repeat(
            words.bounds[:-1], previous_spans.value_lengths().to_numpy()
        )
        starts = np.append(
            positions - match_texts,
            text_starts + flat_spans.field("first_word").to_numpy(),
        )
        lengths = np.append(
            self.lengths[ngrams][match_ngrams], flat_spans.field("n_words").to_numpy()
        )
        return {
            "n_words": words.counts,
            "item_ids": item_ids,
            **_remove_spans(texts, words, starts, starts + lengths),
        }

    def _listed(
        self, text_indices: np.ndarray, item_indices: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Collect the non-null ids of the matched benchmark items into one list per text."""
        has_id = self.item_ids.is_valid().to_numpy(zero_copy_only=False)
        n_items = max(1, len(self.item_ids))
        text_indices, item_indices = np.divmod(
            distinct((text_indices * n_items + item_indices)[has_id[item_indices]]),
            n_items,
        )
        return to_list_array(
            self.item_ids.take(item_indices),
            text_indices.searchsorted(np.arange(n_texts + 1)),
        )


def _remove_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Merge overlapping or adjacent word ranges within each text and remove them."""
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = words.bounds.searchsorted(starts, side="right") - 1
    is_span_start = is_run_start(text_indices)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    span_offsets = text_indices.searchsorted(np.arange(len(words.bounds)))

    spans = [[] for _ in words.counts]
    remainders = [None] * len(words.counts)
    for text_index in distinct(text_indices).tolist():
        span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
        byte_offsets = (
            np.column_stack(
                [words.starts[starts[span_slice]], words.ends[ends[span_slice] - 1]]
            )
            - words.text_starts[text_index]
        )
        encoded = texts[text_index].as_py().encode()
        segments = [
            encoded[start:end].decode()
            for start, end in pairwise([0, *byte_offsets.flat, len(encoded)])
        ]
        char_offsets = np.cumsum([len(segment) for segment in segments[:-1]]).reshape(
            -1, 2
        )
        span_fields = np.column_stack(
            [
                starts[span_slice] - words.bounds[text_index],
                ends[span_slice] - starts[span_slice],
                char_offsets,
            ]
        )
        spans[text_index] = list(map(tuple, span_fields.tolist()))
        remainders[text_index] = "".join(segments[::2])
    return {
        "n_hit": run_sums(ends - starts, span_offsets),
        "spans": spans,
        "remainder": remainders,
    }
