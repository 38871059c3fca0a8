"""Near-duplicate grouping using a Chosen Path similarity join, with exact verification of every edge.

Only the connected components are needed, so documents already known to be connected are never compared.
Identical shingle sets are deduplicated first. Each document is then compared with a pivot, the most central
document in its nodes, which connects a large near-duplicate group in linear time. Nodes that still span several
components are split until they are small enough for all-pairs comparison. No task holds more than two blocks
of a node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, log2, struct, xxhash64

from quayside.functions.sql import identifier
from quayside.llm.batches import map_groups
from quayside.llm.bloom import BlockedBloomFilter
from quayside.llm.chosen_paths import LEVELS_PER_DRAW, Forest
from quayside.llm.components import connected_components
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import SideTable, salted_join, skew_safe_join
from quayside.scratch import checkpoint_compacted, spilled

_PASSTHROUGH_COLUMNS = ["doc_id", "n_shingles", "n_copies"]
_TILE_MEMBER_COLUMNS = ["block", "doc_id", "component", "n_shingles"]
# Large nodes that grow by this factor contain near-duplicate groups, so the pivot comparison is run again.
_PIVOT_GROWTH_THRESHOLD = 3
# A document takes one block slot per this many shingles, which bounds the amount of text in a block.
_SHINGLES_PER_SLOT = 2048
_SLOT_COUNT_SQL = f"sum(ceil(n_shingles / {_SHINGLES_PER_SLOT}))"
_FILTER_BITS_PER_ID = 12
_MAX_FILTER_BYTES = 32 << 20


def find_near_duplicate_groups(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in the connected component of similar texts, and that document is marked
    ``kept``. A null or blank text forms a singleton group. The ``n_rows`` rows that share an id count as one
    document; if their texts differ, the one with the most shingles represents it. Rows with a null id cannot be
    referenced and are dropped. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("version", xxhash64("text"))
    row_summaries = texts.select(
        "doc_id", "version", forest.similarity.summary("text").alias("summary")
    )
    best_per_id = aggregate(
        row_summaries,
        ["doc_id"],
        best="max(struct(summary, version))",
        n_rows="count(*)",
    )
    with spilled(
        best_per_id.select("doc_id", "n_rows", "best.version", "best.summary.*")
    ) as summaries:
        documents = checkpoint_compacted(
            summaries.select("doc_id", "n_rows", "n_shingles", "digest")
        )
        non_empty_docs = summaries.filter("n_shingles > 0")
        duplicate_sets = aggregate(
            non_empty_docs, ["digest"], original="min(doc_id)", n_copies="count(*)"
        ).filter("n_copies > 1")
        duplicate_sets = SideTable.of(duplicate_sets)
        canonical_docs = duplicate_sets.join_to(
            non_empty_docs, ["digest"], "left"
        ).filter("original IS NULL OR original = doc_id")
        distinct_sets = canonical_docs.drop("digest", "original", "n_rows").withColumn(
            "nodes", forest.descend(forest.roots(), 1)
        )
        distinct_sets = checkpoint_compacted(distinct_sets.drop("tokens"))
    components = _SimilarityJoin(forest, texts, distinct_sets).components()

    members = duplicate_sets.join_to(documents, ["digest"], "left")
    members = members.withColumn("original", coalesce("original", "doc_id"))
    component_lookup = components.narrowed(
        lambda rows: rows.withColumnRenamed("doc_id", "original")
    )
    return component_lookup.join_to(members, ["original"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, original) AS component_id",
        "coalesce(component, original) = doc_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Rows with a null id are retained. Among rows that share a kept id, the one with the longest text is retained.
    """
    duplicates = (
        find_near_duplicate_groups(docs, forest)
        .filter("NOT kept OR n_rows > 1")
        .select("doc_id", "kept")
    )
    duplicate_lookup = SideTable.of(duplicates, n_repeated="count_if(kept)")
    deduplicated = duplicate_lookup.join_evenly(docs, ["doc_id"], "left_anti")
    if duplicate_lookup.facts["n_repeated"]:
        rows = docs.select("doc_id", "text", struct("*").alias("row"))
        duplicate_id_rows = duplicate_lookup.narrowed(
            lambda df: df.filter("kept")
        ).join_to(rows, ["doc_id"], "left_semi")
        longest_per_id = aggregate(
            duplicate_id_rows,
            ["doc_id"],
            row="max_by(row, struct(length(text), string(row)))",
        )
        deduplicated = deduplicated.union(longest_per_id.select("row.*"))
    return deduplicated.select(*map(identifier, docs.columns))


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over the distinct shingle ``sets``, starting from their initial ``nodes``.

    ``texts`` are read only to verify edges and to compute new MinHash tokens for documents that descend further.
    """

    forest: Forest
    texts: DataFrame
    sets: DataFrame

    def components(self) -> SideTable:
        frontier = None
        node_members = _explode_nodes(self.sets)
        shared_nodes = SideTable.of(
            aggregate(node_members, ["node"], size="count(*)").filter("size > 1")
        )
        node_members = checkpoint_compacted(
            shared_nodes.join_to(node_members, ["node"])
        )
        components = connected_components(self._pivot_links(node_members))
        node_members = node_members.drop("size")
        leaves = []
        depth = 1
        min_large_node_rows = float("inf")
        while True:
            node_members, n_large_node_rows = self._with_node_sizes(
                node_members, components, depth < self.forest.max_depth
            )
            leaves.append(node_members.filter("NOT is_large"))
            if not n_large_node_rows:
                return _merge_components(
                    components,
                    self._confirmed(self._leaf_candidates(union_all(leaves))),
                )
            large_node_rows = node_members.filter("is_large")
            min_large_node_rows = min(min_large_node_rows, n_large_node_rows)
            if n_large_node_rows > _PIVOT_GROWTH_THRESHOLD * min_large_node_rows:
                components = _merge_components(
                    components, self._pivot_links(large_node_rows.filter("is_outsider"))
                )
                min_large_node_rows = n_large_node_rows
            frontier = self._next_frontier(
                frontier,
                aggregate(
                    large_node_rows, _PASSTHROUGH_COLUMNS, nodes="collect_list(node)"
                ),
                depth,
            )
            node_members = _explode_nodes(frontier)
            depth = depth + LEVELS_PER_DRAW

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        """Join ``text`` onto ``rows`` (unique by ``doc_id``). Duplicate (id, text) source rows yield duplicate output.

        If ``rows`` is too large to broadcast, a Bloom filter drops non-matching texts before the shuffle.
        """
        lookup = SideTable.of(
            rows.join(self.sets.select("doc_id", "version"), "doc_id")
        )
        texts = self.texts
        if not lookup.fits_broadcast:
            ids = lookup.frame.select("doc_id")
            bloom_filter = BlockedBloomFilter.of(
                ids, lookup.facts["n_rows"], _FILTER_BITS_PER_ID, _MAX_FILTER_BYTES
            )
            texts = (
                bloom_filter.probe(texts, "doc_id", "is_possible")
                .filter("is_possible")
                .drop("is_possible")
            )
        return lookup.join_evenly(texts, ["doc_id", "version"]).drop("version")

    def _next_frontier(
        self, frontier: DataFrame | None, paths: DataFrame, depth: int
    ) -> DataFrame:
        """Extend ``paths`` using a new draw of MinHash tokens.

        More documents need the first redraw as the corpus grows, but few need a second. The first is therefore
        computed as the texts are read, and only documents that descend further are checkpointed with their ``text``.
        """
        if frontier is None:
            return checkpoint_compacted(
                self._descended(self._with_texts(paths), depth).drop("text").distinct()
            )
        if "text" in frontier.columns:
            rows = SideTable.of(paths).join_evenly(
                frontier.select("doc_id", "text"), ["doc_id"]
            )
        else:
            rows = self._with_texts(paths).dropDuplicates(["doc_id"])
        return checkpoint_compacted(self._descended(rows, depth))

    def _descended(self, frontier: DataFrame, depth: int) -> DataFrame:
        """Descend from ``nodes`` using new tokens, so a pair's chance of being missed is independent of earlier draws."""
        with_tokens = frontier.withColumn(
            "tokens", self.forest.similarity.summary("text", draw=depth)["tokens"]
        )
        return with_tokens.withColumn(
            "nodes", self.forest.descend(col("nodes"), LEVELS_PER_DRAW)
        ).drop("tokens")

    def _with_node_sizes(
        self, node_members: DataFrame, components: SideTable, can_split: bool
    ) -> tuple[DataFrame, int]:
        """Return the rows of nodes that span multiple components, and the number of those rows in large nodes.

        ``is_outsider`` flags documents outside their node's largest component. Only pairs that include such a
        document still need to be compared.
        """
        labelled = components.join_evenly(node_members, ["doc_id"], "left")
        labelled = checkpoint_compacted(
            labelled.withColumn("component", coalesce("component", "doc_id"))
        )
        component_sizes = aggregate(
            labelled, ["node", "component"], n="count(*)", places=_SLOT_COUNT_SQL
        )
        largest_component_sql = "max(struct(n, places, component))"
        node_sizes = aggregate(
            component_sizes,
            ["node"],
            size="sum(n)",
            places="sum(places)",
            main=largest_component_sql,
        )
        nodes = node_sizes.filter("size > main.n").selectExpr(
            "node",
            "size",
            "main.component AS main",
            f"{can_split} AND size - main.n > {self.forest.leaf_size} AS is_large",
            f"ceil((places - main.places) / {self.forest.leaf_size}) AS outer_blocks",
            f"ceil(main.places / {self.forest.leaf_size}) AS inner_blocks",
        )
        nodes = SideTable.of(nodes, n_crowded="sum(IF(is_large, size, 0))")
        rows = nodes.join_to(labelled, ["node"]).withColumn(
            "is_outsider", col("component") != col("main")
        )
        return checkpoint_compacted(rows.drop("main")), nodes.facts["n_crowded"]

    def _pivot_links(self, node_members: DataFrame) -> DataFrame:
        """Compare each document with its pivot: the document that is most often the most central in its nodes.

        Documents that share a pivot are verified in blocks, so the pivot's text is shuffled once per block.
        """
        centrality = F.sum(floor(log2("size") * 16)).over(Window.partitionBy("doc_id"))
        rank = struct(centrality, "n_copies", "doc_id").alias("rank")
        ranked = checkpoint_compacted(
            node_members.select("node", "doc_id", "n_shingles", rank)
        )
        pivots = SideTable.of(aggregate(ranked, ["node"], pivot="max(rank).doc_id"))
        collisions = pivots.join_to(ranked.drop("rank"), ["node"]).filter(
            "pivot <> doc_id"
        )
        # A similar pair collides about once per tree. Pairs with far fewer collisions do not justify reading the texts.
        collision_counts = (
            collisions.groupBy("doc_id", "n_shingles", "pivot")
            .count()
            .filter(col("count") >= self.forest.n_trees / 4)
        )
        pivot_assignments = checkpoint_compacted(
            aggregate(
                collision_counts,
                ["doc_id", "n_shingles"],
                pivot="max(struct(count, pivot)).pivot",
            )
        )
        block_counts = aggregate(
            pivot_assignments,
            ["pivot"],
            n_blocks=f"ceil({_SLOT_COUNT_SQL} / {self.forest.leaf_size})",
        )
        block_assignments = skew_safe_join(
            pivot_assignments, block_counts.filter("n_blocks > 1"), ["pivot"], "left"
        )
        block_assignments = block_assignments.selectExpr(
            "*", "pmod(xxhash64(doc_id), coalesce(n_blocks, 1)) AS block"
        )
        blocks = aggregate(
            block_assignments,
            ["pivot", "block"],
            members="sort_array(array_append(collect_list(doc_id), pivot))",
        )
        return self._confirmed(blocks.select("members"))

    def _leaf_candidates(self, leaves: DataFrame) -> DataFrame:
        """Compare all unresolved pairs, two blocks at a time; ``members`` lists the documents with a candidate match.

        A document falls into many leaves, mostly by chance, and into more as the corpus grows. Only its compact
        ``brief`` is therefore shuffled to all of them. The full ``sketch`` is joined only where the ``brief``
        finds a possible match.
        """
        similarity = self.forest.similarity
        block_index_sql = (
            "pmod(xxhash64(doc_id), IF(is_outsider, outer_blocks, inner_blocks))"
        )
        blocks = leaves.join(self.sets.select("doc_id", "brief"), "doc_id").selectExpr(
            "*",
            f"IF(is_outsider, 0, outer_blocks) + {block_index_sql} AS block",
            "explode(sequence(0, outer_blocks + IF(is_outsider, inner_blocks, 0) - 1)) AS partner",
        )
        tile_sql = (
            "xxhash64(node, least(block, partner), greatest(block, partner)) AS tile"
        )
        candidates = _collect_tile_candidates(
            blocks.selectExpr(tile_sql, *_TILE_MEMBER_COLUMNS, "brief"),
            similarity.may_hold_briefly,
        )
        # Near-duplicates collide in many leaves, so deduplicate tiles with identical members and compare them once.
        tile_members = candidates.selectExpr(
            f"sort_array(arrays_zip({', '.join(_TILE_MEMBER_COLUMNS)})) AS seats"
        ).distinct()
        tile_members = checkpoint_compacted(tile_members).selectExpr(
            "xxhash64(seats) AS tile", "inline(seats)"
        )
        candidate_ids = SideTable.of(tile_members.select("doc_id").distinct())
        sketches = candidate_ids.join_evenly(
            self.sets.select("doc_id", "sketch"), ["doc_id"], "left_semi"
        )
        tiles = tile_members.join(sketches, "doc_id").select(
            "tile", *_TILE_MEMBER_COLUMNS, "sketch"
        )
        return _collect_tile_candidates(tiles, similarity.may_hold).selectExpr(
            "sort_array(array_distinct(doc_id)) AS members"
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) that connect all ``members`` whose full shingle sets are similar."""
        similarity = self.forest.similarity

        def verify_batch(rows: Iterator[tuple]) -> Iterator[tuple]:
            _, doc_ids, texts = zip(*rows)
            return similarity.links(doc_ids, texts)

        batch_members = candidates.distinct().selectExpr(
            "xxhash64(members) AS batch", "explode(members) AS doc_id"
        )
        batch_members = checkpoint_compacted(batch_members)
        texts = self._with_texts(
            batch_members.select("doc_id").distinct()
        ).dropDuplicates(["doc_id"])
        batch_texts = salted_join(batch_members, texts, ["doc_id"]).select(
            "batch", "doc_id", "text"
        )
        return map_groups(batch_texts, "batch", verify_batch, "a bigint, b bigint")


def _collect_tile_candidates(
    tiles: DataFrame, pair_filter: Callable[..., np.ndarray]
) -> DataFrame:
    """Collect the members of each ``tile`` that ``pair_filter`` matches across components, as one array per column.

    The filter receives the last column of ``tiles``. In a tile of two blocks, only cross-block pairs are compared.
    """

    def find_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        _, *member_columns, summaries = zip(*rows)
        blocks, _, components, sizes = members = np.array(member_columns)
        left = (blocks == min(member_columns[0])).nonzero()[0]
        right = (blocks == max(member_columns[0])).nonzero()[0]
        pair_mask = pair_filter(sizes, summaries, left, right) & (
            components[left, None] != components[right]
        )
        if pair_mask.any():
            yield tuple(
                members[
                    :,
                    np.union1d(
                        left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]
                    ),
                ].tolist()
            )

    return map_groups(
        tiles,
        "tile",
        find_candidates,
        ", ".join(f"{name} array<bigint>" for name in _TILE_MEMBER_COLUMNS),
    )


def _explode_nodes(frontier: DataFrame) -> DataFrame:
    return frontier.select(*_PASSTHROUGH_COLUMNS, explode("nodes").alias("node"))


def _merge_components(components: SideTable, edges: DataFrame) -> SideTable:
    return connected_components(edges.union(components.frame))
