"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification". Its confidence is
calibrated on held-out texts, so that a text can be rejected based on its misclassification probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayside.llm.arrays import run_offsets, run_ids, run_sums
from quayside.llm.batches import chunk_slices, make_text_udf
from quayside.llm.subwords import SubwordHasher
from quayside.llm.training import SampleLimit, softmax

UNDETERMINED_LANGUAGE = "und"
# The fraction of unambiguous texts in the training languages that may score below the rejection threshold.
FALSE_REJECTION_RATE = 0.001

SAMPLE_LIMIT = SampleLimit(rows=8000, text_bytes=8 << 20)
SUBWORDS = SubwordHasher(shortest=2, longest=4, bits=18)

_BATCH_SIZE = 16
_SUBWORDS_PER_TEXT = 64
_LEARNING_RATE = 0.5
_HOLDOUT_INTERVAL = 5
_EVEN_ODDS = 0.5
_MAX_EXCERPT_LENGTH = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with calibrated confidence scores.

    For n subwords, logits are ``mean(embeddings[subwords]) @ output``, scaled by ``sharpness * n / (n + doubt)``.
    """

    languages: tuple[str, ...]
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0
    threshold: float = _EVEN_ODDS

    @classmethod
    def of_examples(
        cls,
        texts: pa.Array,
        labels: list[str],
        subwords: SubwordHasher,
        dimensions: int,
        steps_per_language: int,
        seed: int,
    ) -> LanguageIdentifier:
        """Train on four fifths of each language's texts, and calibrate on the rest."""
        if not labels:
            return cls(
                (UNDETERMINED_LANGUAGE,),
                subwords,
                np.zeros((subwords.n_buckets, 1), np.float32),
                np.zeros((1, 1)),
            )
        languages, targets = np.unique(labels, return_inverse=True)
        held_out = np.zeros(len(targets), bool)
        for language in range(len(languages)):
            held_out[
                np.flatnonzero(targets == language)[
                    _HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL
                ]
            ] = True
        rng = np.random.default_rng(seed)
        # Initialise embeddings to zero so that subwords unseen in training do not favour any language.
        embeddings = np.zeros((subwords.n_buckets, dimensions), np.float32)
        output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
            np.float32
        )
        model = cls(tuple(languages.tolist()), subwords, embeddings, output)
        model._descend(
            texts.filter(~held_out),
            targets[~held_out],
            steps_per_language * len(languages),
            rng,
        )
        calibration_mask = held_out if held_out.any() else ~held_out
        model = model._for_scoring()._calibrated(
            texts.filter(calibration_mask), targets[calibration_mask], rng
        )
        return model._with_threshold(texts.filter(held_out), targets[held_out], rng)

    def identify(
        self, text: Column | str = "text", min_confidence: float | None = None
    ) -> Column:
        """Return a struct with the most likely ``lang`` of the whole text, its calibrated ``score`` and ``rejected``.

        A text is rejected unless its score exceeds ``min_confidence``, which defaults to the ``threshold`` fitted
        on the held-out texts. Ties are broken alphabetically by language. Null texts and texts without letters
        are labelled ``und`` with score 0 and rejected. A model fitted on no rows labels every text ``und``
        with score 0, but does not reject texts that contain letters.
        """
        threshold = self.threshold if min_confidence is None else min_confidence

        def predict_batch(texts: pa.Array) -> dict:
            probabilities = self._probabilities(*self._logits(texts))
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lang = np.where(
                has_letter,
                np.array(self.languages)[probabilities.argmax(axis=1)],
                UNDETERMINED_LANGUAGE,
            )
            confidence = probabilities.max(axis=1) * has_letter
            return {
                "lang": lang,
                "score": confidence * (lang != UNDETERMINED_LANGUAGE),
                "rejected": confidence <= threshold,
            }

        return make_text_udf(
            predict_batch, "lang string, score double, rejected boolean"
        )(text)

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each text."""
        sums = np.zeros((len(texts), len(self.output)))
        counts = np.zeros((len(texts), 1))
        for rows in chunk_slices(texts):
            for buckets, offsets in self.subwords.scan(texts[rows]):
                sums[rows] += run_sums(
                    self.embeddings.T.take(buckets, axis=1).T, offsets
                )
                counts[rows, 0] += np.diff(offsets)
        return sums / np.maximum(counts, 1) @ self.output, counts

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(logits * self.sharpness * counts / (counts + self.doubt))

    def _descend(
        self, texts: pa.Array, targets: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        """Train in place with SGD on the cross-entropy loss. Each example is a random sample of one text's subwords."""
        buckets, offsets = _group_subwords_by_text(self.subwords, texts)
        counts = np.diff(offsets)
        non_empty = np.flatnonzero(counts)
        dimensions = len(self.output)
        for step in range(steps if len(non_empty) else 0):
            lr = _LEARNING_RATE * (1 - step / steps)
            batch = rng.choice(non_empty, (_BATCH_SIZE, 1))
            features = buckets[
                offsets[batch]
                + rng.integers(counts[batch], size=(_BATCH_SIZE, _SUBWORDS_PER_TEXT))
            ]
            hidden = self.embeddings.take(features, axis=0).mean(axis=1)
            error = softmax(hidden @ self.output) - (
                targets[batch] == np.arange(len(self.languages))
            )
            updates = np.repeat(
                error @ self.output.T * (lr / _SUBWORDS_PER_TEXT),
                _SUBWORDS_PER_TEXT,
                axis=0,
            )
            flat_indices = features.reshape(-1, 1) * dimensions + np.arange(dimensions)
            np.subtract.at(
                self.embeddings.reshape(-1),
                flat_indices.reshape(-1),
                updates.reshape(-1),
            )
            self.output[:] -= lr * hidden.T @ error

    def _for_scoring(self) -> LanguageIdentifier:
        """Return an equivalent model with column-major embeddings.

        If there are fewer languages than dimensions, the output layer is fused into the embeddings.
        """
        dimensions, n_languages = self.output.shape
        if n_languages >= dimensions:
            return replace(self, embeddings=np.asfortranarray(self.embeddings))
        return replace(
            self,
            embeddings=np.asfortranarray(self.embeddings @ self.output),
            output=np.eye(n_languages),
        )

    def _calibrated(
        self, texts: pa.Array, targets: np.ndarray, rng: np.random.Generator
    ) -> LanguageIdentifier:
        """Return a model whose logit scaling minimises cross-entropy on the texts and short excerpts, by grid search.

        Targets are smoothed as in Platt scaling, so that an error-free calibration set does not cause overconfidence.
        """
        excerpts = []
        for words in map(str.split, texts.to_pylist()):
            start = rng.integers(max(1, len(words)))
            excerpts.append(" ".join(words[start : start + 2 ** rng.integers(5)]))
        logits, counts = self._logits(
            pa.concat_arrays([texts, pa.array(excerpts, texts.type)])
        )
        one_hot = np.tile(targets, 2)[:, None] == np.arange(len(self.languages))
        smoothed_targets = (one_hot * len(one_hot) + 1) / (
            len(one_hot) + len(self.languages)
        )
        grid = product(np.geomspace(1 / 8, 16, 29), np.geomspace(1, 256, 9))
        return min(
            (
                replace(self, sharpness=scale, doubt=pseudocount)
                for scale, pseudocount in grid
            ),
            key=lambda model: -(
                smoothed_targets * np.log(model._probabilities(logits, counts) + 1e-300)
            ).sum(),
        )

    def _with_threshold(
        self, texts: pa.Array, targets: np.ndarray, rng: np.random.Generator
    ) -> LanguageIdentifier:
        """Return a model whose threshold rejects ``FALSE_REJECTION_RATE`` of the unambiguous held-out texts.

        A text is unambiguous if its true language has a probability above 0.5; including the rest would lower the
        threshold until nothing is rejected. If there are too few texts to estimate such a small rate, they are
        supplemented with random quarter-length excerpts, which are harder to classify. With a single language or
        no unambiguous texts, the threshold is unchanged.
        """
        if len(self.languages) < 2 or not len(texts):
            return self
        sample_indices = rng.integers(
            len(texts), size=max(0, round(1 / FALSE_REJECTION_RATE) - len(texts))
        )
        words_by_text = [text.split() for text in texts.to_pylist()]
        excerpts = []
        for words in (words_by_text[i] for i in sample_indices):
            size = min(len(words) // 4, _MAX_EXCERPT_LENGTH)
            start = rng.integers(len(words) - size + 1)
            excerpts.append(" ".join(words[start : start + size]))
        probabilities = self._probabilities(
            *self._logits(pa.concat_arrays([texts, pa.array(excerpts, texts.type)]))
        )
        scores = probabilities[
            np.arange(len(probabilities)), np.append(targets, targets[sample_indices])
        ]
        unambiguous = scores[scores > _EVEN_ODDS]
        if not len(unambiguous):
            return self
        return replace(
            self,
            threshold=float(
                np.quantile(unambiguous, FALSE_REJECTION_RATE, method="weibull")
            )
            - 1e-9,
        )


def fit_language_identifier(
    docs: DataFrame,
    sample: SampleLimit = SAMPLE_LIMIT,
    subwords: SubwordHasher = SUBWORDS,
    dimensions: int = 16,
    steps_per_language: int = 750,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns of a bounded ``sample`` of the documents, selected by ``doc_id``.

    Rows with a null in any of these columns or an empty text are skipped. Other columns are ignored.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    texts, sampled_labels = sample.draw(
        docs, labels.filter(col("label") != UNDETERMINED_LANGUAGE)
    )
    return LanguageIdentifier.of_examples(
        texts, sampled_labels, subwords, dimensions, steps_per_language, seed
    )


def _group_subwords_by_text(
    subwords: SubwordHasher, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return all subword buckets grouped by text, and the per-text offsets."""
    chunks, counts = [], []
    for rows in chunk_slices(texts):
        scan_results = list(subwords.scan(texts[rows]))
        text_indices = np.concatenate(
            [run_ids(np.diff(offsets)) for _, offsets in scan_results]
        )
        buckets = np.concatenate(
            [buckets for buckets, _ in scan_results], dtype=np.int32
        )
        chunks.append(buckets[text_indices.argsort(kind="stable")])
        counts.append(np.bincount(text_indices, minlength=rows.stop - rows.start))
    return np.concatenate(chunks), run_offsets(np.concatenate(counts))
