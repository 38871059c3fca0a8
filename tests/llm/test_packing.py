"""Test sequence packing against a brute-force best-fit search and check packing invariants."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from quayside.llm import jobs
from quayside.llm.packing import (
    BIN_CAPACITY,
    SOURCE_LIMIT,
    OpenBins,
    pack_best_fit,
    build_packing_items,
)
from tests.llm.brute_force import words_of
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def assert_valid_packing(
    pieces, doc_lengths, capacity=BIN_CAPACITY, source_limit=SOURCE_LIMIT
):
    """Assert that every token is packed exactly once and return the mean bin utilization.

    `doc_lengths` holds (doc_id, token count) pairs. Within a bin, pieces must be contiguous,
    stay within the capacity and source limit, and not share a cluster.
    """
    expected_pieces = [
        (doc_id, start, min(capacity, length - start))
        for doc_id, length in doc_lengths
        for start in range(0, length, capacity)
    ]
    assert_same_rows(
        [(piece.doc_id, piece.first_token, piece.n_tokens) for piece in pieces],
        expected_pieces,
    )
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        *offsets, total = accumulate(
            (piece.n_tokens for piece in bin_pieces), initial=0
        )
        assert [
            piece.bin_offset for piece in bin_pieces
        ] == offsets and total <= capacity
        assert all(
            n <= source_limit
            for n in Counter(
                piece.source for piece in bin_pieces if piece.source
            ).values()
        )
        assert all(
            n == 1
            for n in Counter(
                piece.cluster for piece in bin_pieces if piece.cluster
            ).values()
        )
    return sum(piece.n_tokens for piece in pieces) / capacity / len(bins)


@pytest.mark.parametrize("source_limit", [1, 3])
def test_places_each_piece_in_best_fitting_compatible_bin(source_limit):
    rng, bins, expected_bins = random.Random(0), OpenBins(50, source_limit), []
    for _ in range(600):
        size, source, cluster = (
            rng.randint(1, 30),
            rng.choice([None, *"aaabcd"]),
            rng.choice([None, *range(20)]),
        )
        candidates = [
            (-sum(piece[0] for piece in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate([*expected_bins, []])
            if sum(piece[0] for piece in bin_pieces) + size <= 50
            and (
                source is None
                or sum(piece[1] == source for piece in bin_pieces) < source_limit
            )
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        ]
        negated_offset, bin_id = min(candidates)
        assert bins.place(size, source, cluster) == (bin_id, -negated_offset)
        expected_bins += [[]] * (bin_id == len(expected_bins))
        expected_bins[bin_id].append((size, source, cluster))


def test_packs_corpus_with_high_utilization(spark, medium, texts):
    doc_lengths = [(doc_id, len(words_of(text)) + 1) for doc_id, text in texts.items()]
    assert (
        assert_valid_packing(
            jobs.packed_sequences(spark, medium.folder).collect(), doc_lengths
        )
        > 0.97
    )


def test_skewed_source_and_cluster_are_balanced_across_shards_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        (i, rng.randint(1, 250), str(i % 3 and i % 19), i % 3 != 1 and i or 0)
        for i in range(1500)
    ]
    items_df = spark.createDataFrame(rows, ITEMS_SCHEMA)
    pieces = pack_best_fit(
        items_df, capacity=100, source_limit=1, shard_pieces=300
    ).collect()
    assert_valid_packing(
        pieces, [row[:2] for row in rows], capacity=100, source_limit=1
    )
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 400
    assert_same_rows(
        pack_best_fit(
            items_df.repartition(5), capacity=100, source_limit=1, shard_pieces=300
        ),
        pieces,
    )


def test_duplicate_rows_are_balanced_across_shards(spark):
    pieces = pack_best_fit(
        spark.createDataFrame([(None, 10, "a", 1)] * 1001, ITEMS_SCHEMA),
        shard_pieces=100,
    ).collect()
    assert_valid_packing(pieces, [(None, 10)] * 1001)
    assert set(Counter(piece.bin_id >> 32 for piece in pieces).values()) == {91}


def test_separates_duplicates_differing_in_case_and_whitespace(spark):
    pieces_df = pack_best_fit(
        build_packing_items(documents(spark, ["one two", " ONE\ntwo", "two one"]))
    )
    assert_same_rows(pieces_df.select("doc_id", "bin_id"), [(0, 0), (1, 1), (2, 0)])


def test_job_separates_near_duplicates_with_null_or_duplicate_ids(spark, tmp_path):
    base = generate_prose("base", 200)
    near_duplicates = [
        (doc_id, replace_random_words(base, i, 1))
        for i, doc_id in enumerate([1, 2, 3, None])
    ]
    rows = [*near_duplicates, (3, generate_prose("other", 300)), (4, None), (5, " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "string(NULL) AS source"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert_valid_packing(
        pieces, [(doc_id, len(words_of(text)) + 1) for doc_id, text in rows]
    )
    assert [
        len({piece.bin_id for piece in pieces if piece.n_tokens == size})
        for size in (201, 1)
    ] == [4, 2]
    assert len({piece.bin_id for piece in pieces}) == 4


def test_handles_edge_case_documents_items_without_tokens_and_empty_input(spark):
    pieces = pack_best_fit(
        build_packing_items(make_edge_case_documents(spark))
    ).collect()
    assert_valid_packing(
        pieces, [(row[0], len(words_of(row[1])) + 1) for row in make_edge_case_rows()]
    )
    items_df = spark.createDataFrame(
        [(1, None, None, None), (2, 0, "a", 1), (3, -4, "a", 1)], ITEMS_SCHEMA
    )
    assert_same_rows(
        pack_best_fit(items_df).select("doc_id", "n_tokens", "bin_id"),
        [(doc_id, 0, None) for doc_id in (1, 2, 3)],
    )
    assert pack_best_fit(items_df.limit(0)).isEmpty()
