"""Cycle-safe graph reachability over ``origin`` to ``node`` edges, with no depth limit.

Spark's recursive queries cannot deduplicate against rows already found, so they never terminate on a cycle.
These loops checkpoint each iteration and test for convergence with aggregates collected in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate, create_literal_df
from quayside.operators.joins import SideTable
from quayside.scratch import materialize

PAIR_KEY = ["origin", "node"]


def find_reachable_nodes(edges_df: DataFrame, seeds: Iterable[str]) -> DataFrame:
    """Return every ``node`` reachable from a small set of seeds (``origin``), with the minimum ``hops``.

    Each seed reaches itself. The breadth-first search advances one hop per iteration and visits only the
    reachable subgraph.
    """
    next_hops_df = edges_df.selectExpr("origin AS via", "node")
    seed_rows = sorted({(seed, seed, 0) for seed in seeds})
    seeds_df = create_literal_df(
        edges_df.sparkSession, seed_rows, "origin string, node string, hops int"
    )
    visited, depth = SideTable.of(seeds_df, depth="max(hops)"), 0
    while visited.facts["depth"] == depth:
        frontier = visited.narrowed(
            lambda df: df.filter(f"hops = {depth}").selectExpr("origin", "node AS via")
        )
        depth += 1
        neighbours_df = frontier.join_to(next_hops_df, ["via"]).selectExpr(
            *PAIR_KEY, f"{depth} AS hops"
        )
        visited = SideTable.of(
            aggregate(visited.frame.union(neighbours_df), PAIR_KEY, hops="min(hops)"),
            depth="max(hops)",
        )
    return visited.frame


def transitive_closure(edges_df: DataFrame, longest: bool = False) -> DataFrame:
    """Return every pair connected by one or more edges, with the shortest path length as ``hops``.

    With ``longest``, use the longest path instead; the graph must then be acyclic. Path lengths double in each
    iteration. Origins with no incoming edges, usually the majority, are excluded from the loop and joined last.
    """
    hops_agg = "max(hops)" if longest else "min(hops)"
    edges_df = materialize(
        edges_df.select(*PAIR_KEY).distinct().selectExpr("*", "1 AS hops")
    )
    destinations = SideTable.of(edges_df.selectExpr("node AS origin").distinct())
    paths = SideTable.of(
        destinations.join_to(edges_df, ["origin"], "left_semi"), span="max(hops)"
    )
    max_hops = 1
    while paths.facts["span"] == max_hops:
        extended_df = _extend_paths(paths.frame.filter(f"hops = {max_hops}"), paths)
        paths = SideTable.of(
            aggregate(paths.frame.union(extended_df), PAIR_KEY, hops=hops_agg),
            span="max(hops)",
        )
        max_hops *= 2
    return aggregate(
        edges_df.union(_extend_paths(edges_df, paths)), PAIR_KEY, hops=hops_agg
    )


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each chain's terminal node and the ``hops`` to it, given edges with one ``node`` per ``origin``.

    Both are null for a chain that enters a cycle. Pointer jumping doubles the distance covered in each
    iteration. If any unresolved chain has a terminal node, the closest one resolves in the next iteration,
    so an iteration that resolves nothing means only cycles remain.
    """
    metrics = {"n_open": "count_if(NOT arrived)"}
    chains = SideTable.of(
        edges_df.selectExpr(*PAIR_KEY, "1L AS hops", "false AS arrived"), **metrics
    )
    prev_n_open = None
    while chains.facts["n_open"] not in (0, prev_n_open):
        prev_n_open = chains.facts["n_open"]
        successors = chains.narrowed(
            lambda df: df.selectExpr(
                "origin AS node", "struct(node, hops, arrived) AS next"
            )
        )
        extended_df = successors.join_to(
            chains.frame.filter("NOT arrived"), ["node"], "left"
        ).selectExpr(
            "origin",
            "coalesce(next.node, node)",
            "hops + coalesce(next.hops, 0)",
            "coalesce(next.arrived, true)",
        )
        n_partitions = int(
            edges_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chains = SideTable.of(
            chains.frame.filter("arrived").union(extended_df).coalesce(n_partitions),
            **metrics,
        )
    return chains.frame.selectExpr(
        "origin",
        "IF(arrived, node, NULL) AS node",
        "IF(arrived, int(hops), NULL) AS hops",
    )


def _extend_paths(prefixes_df: DataFrame, paths: SideTable) -> DataFrame:
    """Extend each path in ``prefixes_df`` with every path in ``paths`` that starts at its end node."""
    suffixes = paths.narrowed(
        lambda df: df.selectExpr("origin AS via", "node", "hops AS more")
    )
    joined_df = suffixes.join_to(
        prefixes_df.selectExpr("origin", "node AS via", "hops"), ["via"]
    )
    return joined_df.selectExpr(*PAIR_KEY, "hops + more AS hops")
