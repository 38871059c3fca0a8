"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams". Spark counts the n-grams of all labelled texts
to compute the ratios; the logistic regression weights are then fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.llm.arrays import distinct, run_ids, run_sums
from quayside.llm.batches import chunk_slices, iter_text_chunks, make_text_udf
from quayside.llm.subwords import SubwordHasher
from quayside.llm.training import SampleLimit, minimize, sigmoid
from quayside.operators.joins import SideTable

SAMPLE_LIMIT = SampleLimit(rows=20_000, text_bytes=32 << 20)
NGRAMS = SubwordHasher(shortest=4, longest=7, bits=21)

# Critical value of the G-test of independence between an n-gram and the label, at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# Prior log-odds of toxicity.
_PRIOR_BIAS = -2.0
# Scale of the shared weight relative to a per-n-gram weight; larger values regularise it less.
_WEIGHT_SHARING = 0.2


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model: log-odds are ``bias`` plus the summed n-gram ``weights``, with square-root length scaling."""

    ngrams: SubwordHasher
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SAMPLE_LIMIT,
        hasher: SubwordHasher = NGRAMS,
        max_features: int = 50_000,
    ) -> ToxicityClassifier:
        """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Selects up to ``max_features`` n-grams with the most significant association with the label.
        Null ids, texts and labels are skipped, labels are deduplicated, and other columns are ignored.
        With only one class, all texts get the same score; with no labels, that score is 0.12.
        """
        valid_labels = labels.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).filter("label IN (0, 1)")
        valid_labels = SideTable.of(valid_labels.distinct())
        labelled_docs = valid_labels.join_evenly(
            docs.select("doc_id", col("text").cast("string")), ["doc_id"]
        )
        ratios = _log_count_ratios(
            _count_document_frequencies(labelled_docs.drop("doc_id"), hasher),
            max_features,
        )
        texts, targets = sample_limit.draw(docs, valid_labels.frame)
        weights, bias = _fit_logistic_regression(
            texts, np.array(targets, int), hasher, ratios
        )
        return cls(hasher, (weights * ratios).astype(np.float32), bias)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts score ``sigmoid(bias)``."""
        hasher = self.ngrams
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> dict:
            sums = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for buckets, bounds in hasher.scan(texts):
                sums += run_sums(weights.take(buckets).astype(float), bounds)
                counts += np.diff(bounds)
            return {"score": sigmoid(bias + sums * _length_normalisation(counts))}

        return make_text_udf(score_batch, "score double")(text)["score"]


def _length_normalisation(n_ngrams: np.ndarray) -> np.ndarray:
    """Return a scale factor that offsets chance matches, whose effect grows with the square root of text length.

    The additive constant prevents a single word from dominating the score.
    """
    return (n_ngrams / 1000 + 0.1) ** -0.5


def _count_document_frequencies(
    labelled_docs: DataFrame, hasher: SubwordHasher
) -> np.ndarray:
    """Count the documents containing each hash bucket, per label, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * hasher.n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            keys = [
                run_ids(np.diff(bounds)) << hasher.bits | hashes
                for hashes, bounds in hasher.scan(chunk["text"])
            ]
            text_indices, buckets = np.divmod(
                distinct(np.concatenate(keys)), hasher.n_buckets
            )
            np.add.at(
                counts,
                chunk["label"].to_numpy()[text_indices] * hasher.n_buckets + buckets,
                1,
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells.astype(np.int32), "n": counts[cells]})

    # The driver collects at most two rows per bucket, regardless of corpus size.
    totals = (
        labelled_docs.mapInArrow(count_partition, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(2 * hasher.n_buckets)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(2, -1)


def _log_count_ratios(counts: np.ndarray, max_features: int) -> np.ndarray:
    """Return the smoothed toxic/non-toxic log frequency ratio for buckets selected by G-test, and zero elsewhere."""
    ratios = np.zeros(counts.shape[1])
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return ratios
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    observed = counts[:, nonzero_buckets]
    class_shares = totals / totals.sum()
    g_statistic = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (class_shares * observed.sum(axis=0)))
    ).sum(axis=0)
    selected = np.flatnonzero(g_statistic > _SIGNIFICANCE_THRESHOLD)
    selected = selected[
        np.argsort(-g_statistic[selected], kind="stable")[:max_features]
    ]
    non_toxic_log_freq, toxic_log_freq = np.log(
        (observed[:, selected] + 2 * class_shares) / totals
    )
    ratios[nonzero_buckets[selected]] = toxic_log_freq - non_toxic_log_freq
    return ratios


def _fit_logistic_regression(
    texts: pa.Array, targets: np.ndarray, hasher: SubwordHasher, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression on the ratio-scaled counts and return the bucket weights and bias.

    Weights shrink towards a shared value, at which the model reduces to naive Bayes. An insult therefore keeps its
    weight even if it always co-occurs with another one in the training data.
    """
    features = np.flatnonzero(ratios)
    weights = np.zeros(len(ratios))
    if not len(targets):
        return weights, _PRIOR_BIAS
    rows, columns, values = _build_feature_matrix(texts, hasher, ratios)
    # Upweight the minority class by the square root of the imbalance, trading a little precision for recall.
    class_counts = np.bincount(targets)
    sample_weights = np.sqrt(class_counts.max() / class_counts[targets])
    prior = np.append(np.zeros(len(features) + 1), _PRIOR_BIAS)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, (shared_coef, bias), delta = params[:-2], params[-2:], params - prior
        logits = (
            np.bincount(
                rows,
                values * (coefs + _WEIGHT_SHARING * shared_coef)[columns],
                len(targets),
            )
            + bias
        )
        errors = sample_weights * (sigmoid(logits) - targets)
        coef_gradient = np.bincount(columns, values * errors[rows], len(features))
        gradient = np.append(
            coef_gradient, [_WEIGHT_SHARING * coef_gradient.sum(), errors.sum()]
        )
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + delta @ delta / 2,
            gradient + delta,
        )

    fitted_params = minimize(loss_and_gradient, prior, steps=80)
    weights[features] = fitted_params[:-2] + _WEIGHT_SHARING * fitted_params[-2]
    return weights, float(fitted_params[-1])


def _build_feature_matrix(
    texts: pa.Array, hasher: SubwordHasher, ratios: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the sparse matrix of texts by selected n-grams in COO format: row indices, column indices and values."""
    is_selected = ratios != 0
    features = np.flatnonzero(ratios)
    parts = []
    for rows in chunk_slices(texts):
        keys, lengths = [], 0
        for buckets, bounds in hasher.scan(texts[rows]):
            keys.append(
                (run_ids(np.diff(bounds)) << hasher.bits | buckets)[
                    is_selected[buckets]
                ]
            )
            lengths += np.diff(bounds)
        cells, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_indices, buckets = np.divmod(cells, hasher.n_buckets)
        values = counts * ratios[buckets] * _length_normalisation(lengths)[text_indices]
        parts.append(
            (
                np.int32(text_indices + rows.start),
                np.int32(features.searchsorted(buckets)),
                np.float32(values),
            )
        )
    return tuple(map(np.concatenate, zip(*parts)))
