"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from quayside.llm.training import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission scores ``features @ weights`` for label 1 and transition scores ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> LinearChainCRF:
        """Maximise the conditional likelihood of ``labels[sequence, position]``. Sequences must have equal length."""
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).reshape(-1), minlength=4
        )
        observed = np.append(features[labels == 1].sum(axis=0), transition_counts)

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_z, expected = build_model(params).expectations(features)
            return (
                log_z - observed @ params + l2_penalty * params @ params / 2,
                expected - observed + l2_penalty * params,
            )

        return build_model(minimize(loss_and_gradient, np.zeros(len(observed))))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the summed log partition functions and their gradient with the forward-backward algorithm."""
        emissions = (features @ self.weights)[..., None] * [0, 1]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, emissions.shape[1]):
            forward[:, t] += np.logaddexp.reduce(
                forward[:, t - 1, :, None] + self.transitions, axis=1
            )
            next_scores = emissions[:, -t] + backward[:, -t]
            backward[:, -t - 1] = np.logaddexp.reduce(
                self.transitions + next_scores[:, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_z[:, None, None]
        positive_marginals = np.exp(forward[..., 1] + backward[..., 1])
        transition_marginals = np.exp(
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None, :]
        )
        return log_z.sum(), np.append(
            np.tensordot(positive_marginals, features),
            transition_marginals.sum(axis=(0, 1)),
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence delimited by ``offsets``, breaking ties in favour of label 1."""
        emissions = (features @ self.weights).tolist()
        paths = (
            self._best_path(emissions[start:end])
            for start, end in pairwise(offsets.tolist())
            if start < end
        )
        return np.array([label for path in paths for label in path], bool)

    def _best_path(self, emissions: list[float]) -> list[bool]:
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 >= score_0 + trans_00,
                    score_1 + trans_11 >= score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        path = [score_1 >= score_0]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]
