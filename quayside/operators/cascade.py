"""Cascade rejections to rows whose lookups depend on rejected rows.

A row is rejected one round after the first lookup value it references is invalidated, and a value is invalidated
when the last parent row that provides it is rejected. Rows and values are the nodes of a dependency graph. Each
edge contributes to its node's rejection round the round of its ``input`` plus ``delay``, clamped between ``low`` and
``high``. Infinity means never rejected.

A node with a single unresolved edge is itself a function of this form, so edges to it can bypass it (path
compression). Every pass therefore halves all chains, and nodes known to remain valid are pruned from the table.

Most rows provide no value that another row references. They cannot propagate a rejection, so they are excluded
from the graph, and their round is derived at the end from the invalidated values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.cells import ColumnIndex
from quayside.operators.checks import STAGED_ROW_KEY, find_invalid_rows
from quayside.operators.frames import aggregate
from quayside.operators.joins import SideTable, skew_safe_join
from quayside.operators.line_sets import LineSet
from quayside.operators.lookups import VALUE_KEY, PublishedTables, select_lookup_cells
from quayside.plans.mapping import Mapping
from quayside.scratch import checkpoint_compacted, measure, spilled
from quayside.sources.deliveries import DELIVERY_KEY

_INFINITY_SQL = "double('inf')"
_ROW_NODE, _VALUE_NODE = (
    f"unhex(md5(to_json(struct({', '.join(key)}))))"
    for key in (STAGED_ROW_KEY, VALUE_KEY)
)


def cascade_rejections(
    staged: DataFrame, mapping: Mapping, published: PublishedTables
) -> DataFrame:
    """Return the invalid rows (``reject_round`` 0) and all transitively rejected rows, with their rejection round.

    The number of passes is logarithmic in the length of the longest dependency chain. ``staged`` is read
    repeatedly; the result is checkpointed.
    """
    invalid = checkpoint_compacted(
        find_invalid_rows(staged, mapping, published).select(*STAGED_ROW_KEY)
    )
    affected = skew_safe_join(
        staged, invalid.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_semi"
    )
    lookup_cells = select_lookup_cells(
        affected, [col for col in ColumnIndex(mapping).columns if col.parent]
    ).filter("admitted")
    with spilled(
        lookup_cells.select(*STAGED_ROW_KEY, "column_id", "value", "is_key")
    ) as cells:
        invalidated = _find_invalidated_values(cells, invalid)
        dependent = invalidated.join_to(
            cells.filter("NOT is_key"), VALUE_KEY
        ).selectExpr(*STAGED_ROW_KEY, "lost_in + 1 AS round")
        rounds = dependent.union(invalid.selectExpr(*STAGED_ROW_KEY, "0"))
        return checkpoint_compacted(
            aggregate(rounds, STAGED_ROW_KEY, reject_round="min(round)")
        )


def _find_invalidated_values(cells: DataFrame, invalid: DataFrame) -> SideTable:
    """Find referenced values whose parent rows are all rejected; ``lost_in`` is the round of the last rejection."""
    referenced = aggregate(
        cells, VALUE_KEY, n_keys="count_if(is_key)", n="count(*)"
    ).filter("n > n_keys AND n_keys > 0")
    referenced = SideTable.of(referenced.drop("n"))
    edges = _build_initial_links(cells, referenced, invalid)
    n_updated = None
    while n_updated != 0:
        nodes = SideTable.of(_summarise_nodes(edges))
        edges, metrics = measure(
            _compress_paths(edges, nodes), n_moved="count_if(moved)"
        )
        n_updated = metrics["n_moved"]
    rejected_nodes = nodes.narrowed(
        lambda df: df.filter(f"next.high < {_INFINITY_SQL}")
    )
    values = rejected_nodes.join_evenly(
        referenced.frame.selectExpr(*VALUE_KEY, f"{_VALUE_NODE} AS input"), ["input"]
    )
    return SideTable.of(values.selectExpr(*VALUE_KEY, "int(next.high) AS lost_in"))


def _build_initial_links(
    cells: DataFrame, referenced: SideTable, invalid: DataFrame
) -> DataFrame:
    """Build the edges for the ``referenced`` values and the parent rows that provide them.

    ``waits_for_all`` marks the edges of a value that has multiple parent rows.
    """
    keys = checkpoint_compacted(referenced.join_to(cells.filter("is_key"), VALUE_KEY))
    parent_rows = LineSet.of(keys.select(*STAGED_ROW_KEY))
    foreign_keys = parent_rows.keep(cells.filter("NOT is_key"))
    return checkpoint_compacted(
        keys.selectExpr(_VALUE_NODE, "n_keys > 1", _ROW_NODE, "0D", "0D", _INFINITY_SQL)
        .union(
            foreign_keys.selectExpr(
                _ROW_NODE, "false", _VALUE_NODE, "1D", "0D", _INFINITY_SQL
            )
        )
        .union(
            parent_rows.keep(invalid).selectExpr(
                _ROW_NODE, "false", "NULL", "0D", "0D", "0D"
            )
        )
        .toDF("node", "waits_for_all", "input", "delay", "low", "high")
    )


def _summarise_nodes(edges: DataFrame) -> DataFrame:
    """Return one row per node that may still be rejected, keyed by ``input``.

    ``next`` holds the node's round bounds and, if it has exactly one unresolved edge, that edge.
    """
    low, high = (
        f"IF(waits_for_all, max({bound}), min({bound})) AS {bound}"
        for bound in ("low", "high")
    )
    single_edge = "IF(count(input) = 1, max(input), NULL) AS input, max(IF(input IS NULL, 0, delay)) AS delay"
    nodes = aggregate(
        edges, ["node", "waits_for_all"], next=f"struct({low}, {high}, {single_edge})"
    )
    return nodes.filter(f"next.low < {_INFINITY_SQL}").selectExpr(
        "node AS input", "next"
    )


def _compress_paths(edges: DataFrame, nodes: SideTable) -> DataFrame:
    """Tighten each unresolved edge's bounds using those of its input node, and bypass that node where possible."""
    low, high = (
        f"least(high, greatest(low, nvl(next.{bound}, {_INFINITY_SQL}) + delay))"
        for bound in ("low", "high")
    )
    edges = edges.drop("moved")
    updated_edges = nodes.join_to(
        edges.filter("input IS NOT NULL"), ["input"], "left"
    ).selectExpr(
        "node",
        "waits_for_all",
        f"IF({low} < {high}, nvl(next.input, input), NULL) AS input",
        "delay + IF(next.input IS NULL, 0, next.delay) AS delay",
        f"{low} AS low",
        f"{high} AS high",
        f"{high} < high AS moved",
    )
    resolved_edges = edges.filter("input IS NULL").selectExpr("*", "false")
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        updated_edges.filter(f"waits_for_all OR low < {_INFINITY_SQL}")
        .union(resolved_edges)
        .coalesce(n_partitions)
    )
