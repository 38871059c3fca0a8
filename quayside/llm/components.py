"""Connected components using the large-star/small-star algorithm of Kiveris et al.

The number of iterations is logarithmic in the component size. Each step is an aggregation and a
skew-safe join, so a node's full adjacency list is never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate
from quayside.operators.joins import SideTable
from quayside.scratch import checkpoint_compacted


def connected_components(pairs: DataFrame) -> SideTable:
    """Label each ``doc_id`` in the edge list (``a``, ``b``) with the smallest reachable id as its ``component``."""
    edges = pairs.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = checkpoint_compacted(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (doc_id, other)"
        )
        nodes = aggregate(
            symmetric_edges,
            ["doc_id"],
            component="least(doc_id, min(other))",
            is_settled="count(*) = 1 OR min(other) > doc_id",
        )
        nodes = SideTable.of(nodes, n_unsettled="count_if(NOT is_settled)")
        if not nodes.facts["n_unsettled"]:
            return nodes.narrowed(lambda df: df.select("doc_id", "component"))
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_neighbours = nodes.narrowed(
            lambda df: df.selectExpr("doc_id AS low", "component")
        )
        edges = min_neighbours.join_to(edges, ["low"]).selectExpr(
            "high", "component AS low"
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = SideTable.of(aggregate(edges, ["high"], component="min(low)"))
        edges = min_neighbours.join_to(edges, ["high"]).selectExpr(
            "IF(low = component, high, low) AS high", "component AS low"
        )
