"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from quayside.scratch import materialize

MAX_LABELS = 2000


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the rows and text bytes in a training sample. Both budgets are split evenly across labels."""

    rows: int
    text_bytes: int

    def draw(self, docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, list]:
        """Return a stratified sample of full texts and their labels, joining ``docs`` to ``labels`` on ``doc_id``.

        Sampling uses a hash of the id, so it is independent of partitioning, and only the sampled ids are
        broadcast. Rows missing an id, label or text are excluded, and the sample is deduplicated. A label's last
        text may take it over its byte budget.
        """
        valid_labels = labels.select("doc_id", "label").dropna()
        label_counts = (
            valid_labels.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
        )
        if len(label_counts) > MAX_LABELS:
            raise ValueError(
                f"a classifier takes at most {MAX_LABELS} different labels"
            )
        # Sorting by each row's expected rank within its label interleaves the labels.
        rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
        with_counts = valid_labels.join(
            broadcast(docs.sparkSession.createDataFrame(label_counts)), "label"
        )
        sampled_ids = (
            with_counts.select(rank.alias("turn"), "doc_id", "label")
            .orderBy("turn", "doc_id", "label")
            .limit(self.rows)
        )
        candidates = docs.select("doc_id", col("text").cast("string")).join(
            broadcast(sampled_ids), "doc_id"
        )
        candidates = (
            candidates.where("text <> ''")
            .groupBy("label", "text")
            .agg(F.min("turn").alias("turn"))
        )
        candidates = materialize(
            candidates.withColumn("key", xxhash64("label", "text"))
        )
        sizes = candidates.select(
            "turn", "key", "label", octet_length("text").cast("bigint").alias("bytes")
        )
        sizes = sizes.orderBy("turn", "key").limit(self.rows).toArrow()
        bytes_before = (
            sizes.to_pandas().groupby("label")["bytes"].cumsum().to_numpy()
            - sizes["bytes"].to_numpy()
        )
        selected_keys = sizes.select(["key"]).filter(
            bytes_before * len(label_counts) < self.text_bytes
        )
        sample = candidates.join(
            broadcast(docs.sparkSession.createDataFrame(selected_keys)), "key"
        ).toArrow()
        sample = sample.sort_by([("turn", "ascending"), ("key", "ascending")])
        return sample["text"].combine_chunks(), sample["label"].to_pylist()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 100,
) -> np.ndarray:
    """Find the minimiser of a smooth convex function with L-BFGS. ``objective`` returns its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= 1e-8 * max(1.0, abs(value)):
            break
        while not (trial := objective(x + step))[0] <= value + 1e-4 * (step @ gradient):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
