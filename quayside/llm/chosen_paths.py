"""Trees for the chosen-path join of Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join".

Each node samples one or more MinHash functions and, for each one, partitions its documents into child nodes
by MinHash token. Two documents land in the same child with probability equal to their Jaccard similarity.
A node's id is a hash of its path, so each document's child nodes can be computed without coordination.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from quayside.llm.shingles import TOKEN_BYTES, JaccardSimilarity

# Expected number of child nodes shared by a pair at the similarity threshold. Slightly above one, so that
# the collision probability does not decay to zero with depth.
_BRANCHING_FACTOR = 1.05
_GRID_STEPS = 8192

# Number of levels that documents descend on each new draw of tokens, after the first level.
LEVELS_PER_DRAW = 2


@dataclass(frozen=True)
class Forest:
    """A forest sized so that a pair at the similarity threshold shares a leaf with probability ``recall``.

    The guarantee holds at any leaf depth. Most pairs reach a leaf at the first level, where the false negative
    rate is far lower. A node becomes a leaf once at most ``leaf_size`` of its documents lie outside its
    largest known component. At ``max_depth``, every node is a leaf and is compared block by block.
    """

    similarity: JaccardSimilarity = JaccardSimilarity()
    recall: float = 0.999
    leaf_size: int = 256
    max_depth: int = 48
    seed: int = 0

    @property
    def branching(self) -> float:
        """The mean number of hash functions sampled per node."""
        return _BRANCHING_FACTOR * 100 / self.similarity.percent

    @cached_property
    def n_trees(self) -> int:
        """The number of trees needed for ``recall``. Trees sample the same tokens, so their misses are correlated."""
        miss_probs, weights = self._misses_over_draws()
        if weights[-1] >= 1 - self.recall:
            raise ValueError(
                f"{self.similarity.n_tokens} tokens are too few for a recall of {self.recall}"
            )
        return next(n for n in count(1) if weights @ miss_probs**n <= 1 - self.recall)

    def miss_chance(self, depth: int) -> float:
        """Return one tree's miss probability at ``depth`` for a pair whose token match rate equals the threshold."""
        miss_prob = 0.0
        for _ in range(depth):
            miss_prob = self._miss_above(miss_prob, self.similarity.percent / 100)
        return miss_prob

    def _miss_above(
        self, child_miss_prob: float | np.ndarray, match_rate: float | np.ndarray
    ) -> float | np.ndarray:
        """Return a node's miss probability, given that of each child and the pair's token ``match_rate``."""
        (extra_prob, min_samples), branch_miss_prob = math.modf(
            self.branching
        ), 1 - match_rate * (1 - child_miss_prob)
        return branch_miss_prob**min_samples * (
            1 - extra_prob + extra_prob * branch_miss_prob
        )

    def _misses_over_draws(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one tree's last-level miss probabilities for a pair at the threshold, rounded up, and their weights.

        The number of matching tokens is binomially distributed and independent across draws.
        """
        n_tokens = self.similarity.n_tokens
        threshold = self.similarity.percent / 100
        match_rates = np.linspace(0, 1, n_tokens + 1)[:, None]
        binomial_pmf = reduce(np.convolve, [[1 - threshold, threshold]] * n_tokens)
        miss_probs = np.linspace(0, 1, _GRID_STEPS + 1)
        weights = np.append(1.0, np.zeros(_GRID_STEPS))
        for n_levels in [LEVELS_PER_DRAW] * math.ceil(
            (self.max_depth - 1) / LEVELS_PER_DRAW
        ) + [1]:
            bins = np.ceil(
                reduce(self._miss_above, [match_rates] * n_levels, miss_probs).clip(
                    0, 1
                )
                * _GRID_STEPS
            ).astype(int)
            weights = np.bincount(
                bins.ravel(), np.outer(binomial_pmf, weights).ravel(), len(miss_probs)
            )
        return miss_probs, weights

    def roots(self) -> Column:
        """Return an array of root node ids, one per tree, shared by all documents."""
        return array(
            *(xxhash64(lit(self.seed), lit(tree)) for tree in range(self.n_trees))
        )

    def descend(self, nodes: Column, n_levels: int) -> Column:
        """Return an array of the node ids that a document's ``tokens`` map to, ``n_levels`` below ``nodes``."""

        def get_child(node: Column, sample_index: Column) -> Column:
            hash_index = pmod(
                xxhash64(node, sample_index), self.similarity.n_tokens
            ).cast("int")
            return xxhash64(
                node,
                sample_index,
                substring("tokens", hash_index * TOKEN_BYTES + 1, TOKEN_BYTES),
            )

        def get_children(node: Column) -> Column:
            n_samples = floor(xxhash64(node) / 2.0**64 + (0.5 + self.branching)).cast(
                "int"
            )
            return transform(
                sequence(lit(1), n_samples),
                lambda sample_index: get_child(node, sample_index),
            )

        for _ in range(n_levels):
            nodes = flatten(transform(nodes, get_children))
        return nodes
