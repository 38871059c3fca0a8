"""Tests for benchmark decontamination, checked against a brute-force n-gram scan."""

import random

import pytest

from quayside.llm.decontamination import (
    remove_contaminated_spans,
    find_contaminated_spans,
)
from tests.llm.brute_force import build_passage_finder, plain_words_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the nine Planets is nearest to the Sun, and why?"


def assert_matches_brute_force(result, items):
    find_matches = build_passage_finder(items)
    for text, passages in result.select("text", "passages").collect():
        words, hit_positions, item_ids = find_matches(text)
        assert (passages.n_words, passages.n_hit, passages.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [span.first_word for span in passages.spans] == sorted(
            position for position in hit_positions if position - 1 not in hit_positions
        )
        for span in passages.spans:
            assert (
                plain_words_of(text[span.start : span.end])
                == words[span.first_word :][: span.n_words]
            )
        remainder = text if hit_positions else None
        for span in reversed(passages.spans):
            remainder = remainder[: span.start] + remainder[span.end :]
        assert passages.remainder == remainder


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 500, "block_bytes": 300}],
    ids=["at once", "in blocks"],
)
def test_finds_overlapping_ngrams_with_small_vocabulary(spark, sizes):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "ü"]) + rng.choice([" ", ", ", "-\n"])
            for _ in range(n_words)
        )

    items = [
        (i % 12 or None, generate_text(rng.choice([0, 6, 9, 10, 11, 25])))
        for i in range(20)
    ]
    items += [items[-1], (100, items[-1][1]), (101, None)]
    docs = documents(spark, [generate_text(rng.randrange(80)) for _ in range(150)])
    assert_matches_brute_force(
        find_contaminated_spans(
            docs, spark.createDataFrame(items, ITEMS_SCHEMA), **sizes
        ),
        items,
    )


@pytest.mark.parametrize(
    "items",
    [[(1, "ONE"), (2, EDGE_CASE_TEXTS[-1][-200:]), (3, "34 one"), (None, None)], []],
)
def test_preserves_rows_and_columns_of_edge_case_documents(spark, items):
    docs = make_edge_case_documents(spark)
    benchmark = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    result = find_contaminated_spans(docs, benchmark)
    assert result.columns == docs.columns and result.count() == len(
        make_edge_case_rows()
    )
    assert_matches_brute_force(result, items)
    assert remove_contaminated_spans(docs.limit(0), benchmark).isEmpty()


def test_removes_contaminated_spans_and_leaves_clean_texts_unchanged(spark):
    nested_question = QUESTION.replace("Planets", f"Planets {QUESTION}")
    texts = [
        f"Quiz Ä: {QUESTION.upper()} Mercury.",
        "Nine Planets.",
        None,
        QUESTION,
        nested_question,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    decontaminated = remove_contaminated_spans(
        docs, spark.createDataFrame([(1, QUESTION)], ITEMS_SCHEMA), length="n_chars"
    )
    assert decontaminated.schema.simpleString() == docs.schema.simpleString()
    expected = [
        (0, "Quiz Ä: ? Mercury.", 18, "extra"),
        (1, "Nine Planets.", 13, "extra"),
        (2, None, 0, "extra"),
    ]
    assert_same_rows(
        decontaminated.select("doc_id", "text", "n_chars", "passages"), expected
    )


def test_plan_has_single_udf_evaluation_and_no_shuffle(spark):
    result = find_contaminated_spans(
        documents(spark, ["text"]), spark.createDataFrame([(1, QUESTION)], ITEMS_SCHEMA)
    )
    plan = get_executed_plan(result.filter("passages.n_hit > 0").select("passages.*"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
