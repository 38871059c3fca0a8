"""Quality filtering: a conditional random field (CRF) labels each line as content or boilerplate.

A document is kept if it passes two heuristic rules and enough of its characters are in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayside.llm.arrays import to_list_array, run_sums
from quayside.llm.batches import chunk_slices, make_text_udf
from quayside.llm.crf import LinearChainCRF
from quayside.llm.lines import Lines
from quayside.llm.training import SampleLimit

SAMPLE_LIMIT = SampleLimit(rows=6000, text_bytes=12 << 20)

_N_SEQUENCES = 1500
_SEQUENCE_LINES = 12
_SWITCH_PROBABILITY = 0.15

_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, is_content array<boolean>"""


@dataclass(frozen=True)
class QualityFilter:
    """Document quality filter whose CRF, ``field``, labels each line as content (1) or boilerplate (0)."""

    field: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample: SampleLimit = SAMPLE_LIMIT,
        seed: int = 0,
    ) -> QualityFilter:
        """Train on a bounded ``sample`` of the documents whose ``doc_id`` has ``quality`` 0 or 1 in ``labels``.

        There are no line-level labels, so training sequences are spliced from runs of lines in high- and
        low-quality documents. Null ids, texts and labels are skipped, and other columns are ignored. Unless the
        sample has lines of both classes, the CRF gets zero weights and labels every line as content.
        """
        valid_labels = labels.select(
            "doc_id", col("quality").cast("int").alias("label")
        ).filter("label IN (0, 1)")
        texts, doc_labels = sample.draw(docs, valid_labels)
        line_batches = [Lines.of(texts[chunk]) for chunk in chunk_slices(texts)] or [
            Lines.of(texts)
        ]
        features = np.concatenate([lines.features for lines in line_batches])
        is_positive = np.repeat(
            np.array(doc_labels, bool),
            np.concatenate([np.diff(lines.bounds) for lines in line_batches]),
        )
        if is_positive.all() or not is_positive.any():
            return cls(LinearChainCRF(np.zeros(features.shape[1]), np.zeros((2, 2))))
        sequences = _sample_spliced_sequences(is_positive, np.random.default_rng(seed))
        return cls(
            LinearChainCRF.fit(features[sequences], is_positive[sequences].astype(int))
        )

    def judge(
        self,
        text: Column | str = "text",
        min_words: int = 10,
        max_repeat_percent: int = 20,
        min_share: float = 0.5,
    ) -> Column:
        """Return a struct of quality metrics and flags for the full text, with words split on ASCII whitespace.

        - ``word_chars``: number of code points in words; ``n_symbols``: how many of them are in ``#*$%&|<>``.
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: number of words in 5-grams that occur more than once in the text.
        - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them repeated.
        - ``is_content``: the label of each non-blank line; ties between labellings resolve to content.
        - ``content_share``: the fraction of ``word_chars`` in content lines.
        - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_share``.

        A null or empty text has zero for all metrics and is not kept. Identical texts get identical results.
        """
        crf = self.field

        def score_batch(texts: pa.Array) -> dict:
            lines = Lines.of(texts)
            totals = {
                name: run_sums(counts, lines.bounds)
                for name, counts in lines.counts.items()
            }
            is_content = crf.decode(lines.features, lines.bounds)
            content_chars = run_sums(
                lines.counts["word_chars"] * is_content, lines.bounds
            )
            content_share = content_chars / np.maximum(totals["word_chars"], 1)
            is_repetitive = (
                100 * totals["n_repeat_words"] > max_repeat_percent * totals["n_words"]
            )
            base_failed = (totals["n_words"] < min_words) | is_repetitive
            return totals | {
                "base_failed": base_failed,
                "kept": ~base_failed & (content_share >= min_share),
                "content_share": content_share,
                "is_content": to_list_array(is_content, lines.bounds),
            }

        return make_text_udf(score_batch, _RESULT_SCHEMA)(text)


def _sample_spliced_sequences(
    is_positive: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample sequences of line indices that switch at random between runs of positive and negative lines."""
    switches = rng.random((_N_SEQUENCES, _SEQUENCE_LINES)) < _SWITCH_PROBABILITY
    use_positive = (switches.cumsum(axis=1) + np.arange(_N_SEQUENCES)[:, None]) % 2 == 1
    positive_indices, negative_indices = (
        pool.take(
            rng.integers(len(pool), size=(_N_SEQUENCES, 1))
            + np.arange(_SEQUENCE_LINES),
            mode="wrap",
        )
        for pool in (np.flatnonzero(is_positive), np.flatnonzero(~is_positive))
    )
    return np.where(use_positive, positive_indices, negative_indices)
