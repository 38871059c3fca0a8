"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array, explode, expr

from quayside import scratch
from quayside.llm import near_duplicates
from quayside.llm.batches import map_groups
from quayside.llm.chosen_paths import Forest
from quayside.llm.components import connected_components
from quayside.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quayside.llm.shingles import JaccardSimilarity, _minhash_indices
from quayside.operators.joins import SideTable
from tests.llm.brute_force import find_duplicate_groups
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def numbered(prefix, n_words):
    return " ".join(f"{prefix}_{i}" for i in range(n_words))


def make_near_duplicate_corpus():
    """Build exact duplicates, variants above and below the threshold, a chain, a shared passage and boundary pairs."""
    base = generate_prose("base", 150)
    passage = generate_prose("passage", 90)
    chain_words = numbered("chain", 400).split()
    texts = [base] * 120 + [replace_random_words(base, i, i % 8) for i in range(150)]
    texts += [f"{passage} {generate_prose(i, 20 + i % 40)}" for i in range(120)]
    texts += [
        f"{passage} {generate_prose(i, 20 + i % 40)} and more"
        for i in range(0, 120, 10)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        numbered(f"at{i}", 4 + size) for i in range(20) for size in (100, 75 - i % 2)
    ]
    texts += [
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        *EDGE_CASE_TEXTS[:7],
        *EDGE_CASE_TEXTS[:7],
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-100))


@pytest.mark.parametrize(
    ("session", "forest"),
    [
        ("spark", Forest(leaf_size=40)),
        ("shuffling_spark", Forest(leaf_size=40, max_depth=1)),
    ],
    ids=["branching", "in blocks"],
)
def test_groups_match_brute_force(request, session, forest):
    texts = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        documents(request.getfixturevalue(session), texts), forest
    )
    assert_same_rows(groups_df.drop("n_rows"), find_duplicate_groups(texts))


def test_collision_rate_at_threshold_matches_expected_probability(spark):
    forest = Forest()
    docs = documents(
        spark, [numbered(i // 2, 4 + (100, 75)[i % 2]) for i in range(400)]
    )
    tokens_df = docs.select(
        expr("doc_id div 2 AS pair"),
        forest.similarity.summary("text")["tokens"].alias("tokens"),
    )
    per_tree_df = tokens_df.withColumn("root", explode(forest.roots()))
    nodes_df = per_tree_df.select(
        "pair", "root", explode(forest.descend(array("root"), 4))
    )
    collisions = (
        nodes_df.groupBy(*nodes_df.columns)
        .count()
        .filter("count = 2")
        .select("pair", "root")
        .distinct()
        .collect()
    )
    assert len(collisions) / (200 * forest.n_trees) == pytest.approx(
        1 - forest.miss_chance(4), abs=0.12
    )
    assert len({row.pair for row in collisions}) == 200
    assert forest.miss_chance(forest.max_depth) ** forest.n_trees <= 1 - forest.recall


def test_recall_holds_at_max_depth_with_tokens_shared_across_trees():
    forest = Forest()
    rng = np.random.default_rng(0)
    miss_prob = np.zeros(200_000)
    for levels in [2] * 24 + [1]:
        match_rate = rng.binomial(128, 0.75, len(miss_prob)) / 128
        for _ in range(levels):
            branch_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = (2 - forest.branching) * branch_miss_prob + (
                forest.branching - 1
            ) * branch_miss_prob**2
    assert (miss_prob**forest.n_trees).mean() <= 1 - forest.recall


def test_tokens_are_resampled_at_deeper_levels(spark, monkeypatch):
    draws, summary = [], JaccardSimilarity.summary
    monkeypatch.setattr(
        JaccardSimilarity,
        "summary",
        lambda *args, draw=0: draws.append(draw) or summary(*args, draw),
    )
    texts = {
        i: f"{numbered('shared', 30)} {numbered(i // 2, 30 + i % 2)}" for i in range(60)
    }
    docs = documents(spark, texts)
    groups_df = find_near_duplicate_groups(docs, Forest(leaf_size=4, max_depth=5))
    assert_same_rows(groups_df.drop("n_rows"), find_duplicate_groups(texts))
    assert draws == [0, 1, 3]
    tokens = docs.select(
        *(summary(JaccardSimilarity(), "text", draw)["tokens"] for draw in draws)
    ).first()
    assert len(set(np.frombuffer(b"".join(tokens), "<u4"))) == 3 * 128


@pytest.mark.parametrize(("max_depth", "n_with_texts"), [(3, 0), (7, 2)])
def test_texts_are_materialized_only_after_first_resampling(
    spark, monkeypatch, max_depth, n_with_texts
):
    materialized_columns = []
    materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    texts = {
        i: f"{numbered('shared', 60)} {numbered(i // 2, 20 + i % 2)}" for i in range(40)
    }
    docs = documents(spark, texts)
    groups_df = find_near_duplicate_groups(
        docs.union(docs), Forest(leaf_size=8, max_depth=max_depth)
    )
    assert_same_rows(groups_df.drop("n_rows"), find_duplicate_groups(texts))
    assert (
        materialized_columns.count("text"),
        materialized_columns.count("tokens"),
    ) == (n_with_texts, 0)


def test_shuffles_only_candidates_and_one_pivot_per_block(shuffling_spark, monkeypatch):
    shuffled_counts = []
    join_evenly = SideTable.join_evenly

    def record_row_count(df):
        if "text" in df.columns:
            shuffled_counts.append(df.count())
        return df

    monkeypatch.setattr(
        SideTable,
        "join_evenly",
        lambda side, df, *args: join_evenly(side, record_row_count(df), *args),
    )
    monkeypatch.setattr(
        near_duplicates,
        "map_groups",
        lambda df, *args: map_groups(record_row_count(df), *args),
    )
    texts = {
        i: f"{numbered('same', 200)} end{i}" if i < 50 else numbered(i, 30)
        for i in range(250)
    }
    groups_df = find_near_duplicate_groups(
        documents(shuffling_spark, texts), Forest(leaf_size=20)
    )
    assert_same_rows(groups_df.drop("n_rows"), find_duplicate_groups(texts))
    assert 50 < max(shuffled_counts) < 60


def test_minhash_indices_match_brute_force_with_ties_in_high_bits():
    rng = random.Random(0)
    high_bits = [rng.getrandbits(32) for _ in range(100)]
    shingle_sets = [
        sorted(rng.choice(high_bits) << 32 | rng.getrandbits(32) for _ in range(n))
        for n in (0, 300, 1, 0, 40)
    ]
    multipliers = [rng.getrandbits(64) | 1 for _ in range(20)]
    flat = np.array(sum(shingle_sets, []), np.uint64)
    indices = _minhash_indices(
        flat,
        np.array([len(shingles) for shingles in shingle_sets]),
        np.array(multipliers, np.uint64),
    )
    assert flat[indices].tolist() == [
        [
            min(
                ((shingle >> 32) * multiplier % 2**32, shingle) for shingle in shingles
            )[1]
            for multiplier in multipliers
        ]
        for shingles in filter(None, shingle_sets)
    ]


def test_map_groups_preserves_values(spark):
    schema = (
        "key bigint, number bigint, text string, data binary, numbers array<bigint>"
    )
    populated_row = (1, 2**63 - 1, "ä\x00", b"\x01\x00", [2**62 + 1, None])
    for rows in ([populated_row], [populated_row, (1, None, None, None, None)]):
        assert_same_rows(
            map_groups(spark.createDataFrame(rows, schema), "key", list, schema), rows
        )


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(), JaccardSimilarity(n_tokens=100)]
)
def test_prefilter_keeps_all_sketch_candidates_and_rejects_unrelated_pairs(
    spark, similarity
):
    unrelated_texts = [
        f"{numbered('footer', 12)} {numbered(i, 100)}" for i in range(50)
    ]
    docs = documents(spark, [*unrelated_texts, *make_near_duplicate_corpus().values()])
    summaries_df = docs.select(
        "doc_id", similarity.summary("text").alias("summary")
    ).select("doc_id", "summary.*")
    rows = [row for row in sorted(summaries_df.collect()) if row.n_shingles]
    sizes = np.array([row.n_shingles for row in rows])
    indices = np.arange(len(rows))
    sketch_mask = similarity.may_hold(
        sizes, [row.sketch for row in rows], indices, indices
    )
    prefilter_mask = similarity.may_hold_briefly(
        sizes, [row.brief for row in rows], indices, indices
    )
    assert prefilter_mask[sketch_mask].all()
    assert (prefilter_mask[:50, :50] == np.eye(50)).all()
    assert {len(row.brief) for row in rows} == {32}


def test_links_returns_only_spanning_tree_edges():
    texts = [numbered("same", 100 + i) for i in range(20)] + [
        numbered("other", 5000),
        numbered("other", 5001),
    ]
    assert len(list(JaccardSimilarity().links(range(22), texts))) == 20


def test_connected_components_of_long_chain_and_large_star(spark):
    ids = random.Random(0).sample(range(200), 200)
    edges = [*zip(ids, ids[1:]), *((1500, i) for i in range(1000, 2000)), (7000, 7000)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).frame
    assert_same_rows(
        components_df, [(i, 0) for i in ids] + [(i, 1000) for i in range(1000, 2000)]
    )


def test_drop_near_duplicates_keeps_one_row_per_group_for_edge_cases(spark):
    rows = make_edge_case_rows()
    duplicates = [
        (100, replace_random_words(EDGE_CASE_TEXTS[-1], 0, 50), None, None, None),
        (-5, "shorter text of the same id", "x", "y", 2),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows + duplicates, DOCUMENTS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows([row[:5] for row in deduplicated_df.collect()], set(rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
