"""Score texts with a class-based bigram model, following Brown et al., "Class-Based n-gram Models".

P(word | previous word) = P(class of word | class of previous word) * P(word | its class).

Texts are tokenized on ASCII whitespace, with A to Z lower-cased and an end-of-text token appended. Words are
identified by 64-bit fingerprints. Every word in the corpus is counted, and the vocabulary stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from quayside.llm.arrays import to_list_array, run_offsets, hash_slices, run_sums
from quayside.llm.batches import iter_text_chunks, make_text_udf
from quayside.llm.exchange import (
    BOUNDARY,
    CELL_SCHEMA,
    BlockLayout,
    exchange_classes,
    build_neighbour_rows,
)
from quayside.llm.words import Words
from quayside.operators.joins import SideTable
from quayside.scratch import materialize

N_SUFFIXES = 1024

_SUFFIX_BYTES = 3
_TOKENS_PER_COUNT_BATCH = 3 << 20


def word_keys(words: Words) -> np.ndarray:
    """Return a fingerprint for each word, with a hash of the word's suffix in the low bits."""
    suffix_hashes = hash_slices(
        words.data, np.maximum(words.starts, words.ends - _SUFFIX_BYTES), words.ends
    )
    return (words.keys() * N_SUFFIXES + (suffix_hashes & (N_SUFFIXES - 1))).view(
        np.int64
    )


@dataclass(frozen=True)
class ClusteringUnits:
    """The units to cluster: the end-of-text token, suffix buckets for rare and unknown words, and frequent words."""

    frequent: pd.Index

    def __len__(self) -> int:
        return 1 + N_SUFFIXES + len(self.frequent)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Map word keys to unit ids."""
        rank = self.frequent.get_indexer(keys)
        return 1 + np.where(rank < 0, keys & (N_SUFFIXES - 1), N_SUFFIXES + rank)

    def chain(self, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the unit ids of consecutive texts, with a boundary token before the first text and after each one."""
        return np.insert(self.of(keys), offsets, BOUNDARY)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` holds the count ``n`` per word ``key``; ``common`` holds the highest counts."""

    vocabulary: SideTable
    common: pd.Series
    units: ClusteringUnits
    classes: np.ndarray
    bigrams: np.ndarray
    words_per_unit: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 64,
        min_count: int = 10,
        max_sweeps: int = 6,
        max_common: int = 2_000_000,
    ) -> ClassModel:
        """Count words and bigrams over each full ``text``, and learn word classes by exchange clustering.

        Words with at least ``min_count`` occurrences are clustered individually, and their fingerprints and
        classes are sent to tasks. Rarer words have too little data, so they are clustered by suffix bucket.
        Tasks also receive the counts of words with a relative frequency above ``1 / max_common``, of which there
        are fewer than ``max_common``. That setting affects the query plan but never the scores.

        Null texts are treated as empty, duplicate rows are counted, and other columns are ignored. On empty input,
        the model has no vocabulary and is uniform over the end-of-text token and the suffix buckets.
        """
        texts = docs.select(col("text").cast("string"))
        word_counts = (
            texts.mapInArrow(_count_words, "key bigint, n bigint")
            .groupBy("key")
            .agg(F.sum("n").alias("n"))
        )
        vocabulary = SideTable.of(word_counts, n_words="coalesce(sum(n), 0)")
        common = vocabulary.frame.where(
            col("n") > vocabulary.facts["n_words"] // max_common
        ).toArrow()
        frequent = (
            vocabulary.frame.where(col("n") >= min_count)
            .orderBy(desc("n"), "key")
            .select("key")
        )
        units = ClusteringUnits(pd.Index(frequent.toArrow()["key"].to_numpy()))
        block_layout = BlockLayout.of(len(units), vocabulary.facts["n_words"])

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sequences = (
                units.chain(word_keys(words), words.bounds)
                for words in _tokenize_batches(batches)
            )
            for pairs, counts in _count_in_chunks(
                sequence[:-1] * len(units) + sequence[1:] for sequence in sequences
            ):
                yield from build_neighbour_rows(pairs, counts, block_layout)

        neighbours = texts.mapInArrow(count_bigrams, CELL_SCHEMA)
        classes, bigrams = exchange_classes(
            neighbours,
            block_layout,
            _initial_classes(units, n_classes),
            n_classes,
            max_sweeps,
        )
        common_counts = pd.Series(common["n"].to_numpy(), common["key"].to_numpy())
        return cls(
            vocabulary,
            common_counts,
            units,
            classes,
            bigrams,
            _words_per_unit(vocabulary.frame, units),
        )

    @property
    def n_texts(self) -> int:
        return int(self.bigrams[BOUNDARY].sum())

    @property
    def n_tokens(self) -> int:
        return int(self.bigrams.sum())

    @property
    def n_distinct(self) -> int:
        return self.vocabulary.facts["n_rows"] + (self.n_texts > 0)

    def classes_of(self, text: str) -> list[int]:
        """Return the class of each word in ``text``."""
        return self.classes[
            self.units.of(word_keys(Words.of(pa.array([text]))))
        ].tolist()

    def step_weights(self) -> np.ndarray:
        """Return weights such that P(word | previous word) = ``weights[previous class, class] * (word count + 1)``.

        Emissions use add-one smoothing, with one unknown word per suffix bucket. Transitions use
        Witten-Bell interpolation with the class unigram distribution.
        """
        pseudocounts = self.words_per_unit + (np.arange(len(self.units)) <= N_SUFFIXES)
        class_counts = self.bigrams.sum(axis=0) + np.bincount(
            self.classes, pseudocounts, len(self.bigrams)
        )
        smoothed = (
            self.bigrams
            + ((self.bigrams > 0).sum(axis=1, keepdims=True) + 1)
            * class_counts
            / class_counts.sum()
        )
        return (
            smoothed / smoothed.sum(axis=1, keepdims=True) / np.maximum(class_counts, 1)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including those with duplicate or null ids. Null texts are treated as empty.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability of
        the text), ``perplexity``, and ``base_score`` (an add-one unigram baseline). Counts for words
        outside ``common`` are looked up by joining with the vocabulary.
        """
        partial_scores = docs.select(
            "doc_id", self._score_common_words().alias("part")
        ).select("doc_id", "part.*")
        # Materialize the row ids so that a task retry cannot assign different ones.
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_scores = (
            self.vocabulary.join_to(
                partial_scores.select("row", explode("rare").alias("key")), ["key"]
            )
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
            )
        )
        log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
        score = log_counts + col("log_steps")
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * log10(lit(self.n_tokens + self.n_distinct + 1))
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )

    def _score_common_words(self) -> Column:
        """Compute every term of a text's score except the rare word counts, and list those words' keys in ``rare``."""
        units = self.units
        classes = self.classes
        n_texts = self.n_texts
        common_keys = self.common.index
        log_weights = np.log10(np.maximum(self.step_weights(), np.finfo(float).tiny))
        log_counts = np.append(np.log10(self.common.to_numpy() + 1), 0.0)

        def score_chunk(texts: pa.Array) -> dict:
            words = Words.of(texts)
            keys = word_keys(words)
            class_ids = classes[units.chain(keys, words.bounds)]
            common_indices = common_keys.get_indexer(keys)
            n_rare = run_sums(common_indices < 0, words.bounds)
            return {
                "n_tokens": words.counts + 1,
                "n_common": words.counts - n_rare + (n_texts > 0),
                "log_steps": run_sums(
                    log_weights[class_ids[:-1], class_ids[1:]],
                    run_offsets(words.counts + 1),
                ),
                "log_counts": run_sums(log_counts[common_indices], words.bounds)
                + np.log10(n_texts + 1),
                "rare": to_list_array(keys[common_indices < 0], run_offsets(n_rare)),
            }

        schema = "n_tokens bigint, n_common bigint, log_steps double, log_counts double, rare array<bigint>"
        return make_text_udf(score_chunk, schema)("text")


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    return (Words.of(chunk["text"]) for chunk in iter_text_chunks(batches))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in _count_in_chunks(map(word_keys, _tokenize_batches(batches))):
        yield pa.record_batch({"key": keys, "n": counts})


def _count_in_chunks(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct values and their counts every few million values, to pre-aggregate hot keys before a shuffle."""
    buffer: list[np.ndarray] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_BATCH:
            value_counts = np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
            yield value_counts
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _initial_classes(units: ClusteringUnits, n_classes: int) -> np.ndarray:
    """Assign each of the most frequent words its own class, and all other words to class 1."""
    singleton_classes = np.arange(len(units.frequent)) + 2
    return np.concatenate(
        [
            [BOUNDARY],
            np.ones(N_SUFFIXES, int),
            np.where(singleton_classes < n_classes, singleton_classes, 1),
        ]
    )


def _words_per_unit(vocabulary: DataFrame, units: ClusteringUnits) -> np.ndarray:
    suffix_counts = (
        vocabulary.groupBy(col("key").bitwiseAND(N_SUFFIXES - 1).alias("ending"))
        .count()
        .toArrow()
    )
    total_counts = np.bincount(
        suffix_counts["ending"].to_numpy(),
        suffix_counts["count"].to_numpy(),
        N_SUFFIXES,
    )
    frequent_counts = np.bincount(
        units.frequent.to_numpy() & (N_SUFFIXES - 1), minlength=N_SUFFIXES
    )
    return np.concatenate(
        [[0], total_counts - frequent_counts, np.ones(len(units.frequent))]
    )
