"""Tests for the language, quality and toxicity classifiers: counts against brute force, predictions on held-out data."""

import pytest

from quayside.llm import jobs
from quayside.llm.language import fit_language_identifier
from quayside.llm.quality import QualityFilter
from quayside.llm.toxicity import ToxicityClassifier
from quayside.llm.training import SampleLimit
from tests.llm.brute_force import assign_fold, compute_quality_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (0, 0, 1),
    (1, 1, 0),
    (7, None, None),
    (8, 1, 0),
    (8, 1, 0),
    (-5, 1, 0),
    (404, 0, 1),
]
# Synthetic words that stand in for insults.
TOXIC_WORDS = ["zorgwump", "blarfix", "gruxbad"]


def evaluate_column(spark, texts, column):
    return [
        row.result
        for row in documents(spark, texts).select(column.alias("result")).collect()
    ]


def generate_menu_text(seed, n_words=30):
    return " | ".join(generate_prose(seed, n_words).split())


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "lpad(id, 10, 'x') AS text", "int(id % 50 = 0) AS label"
    )
    texts, labels = SampleLimit(rows=100, text_bytes=10**6).draw(docs, docs)
    assert len(labels) == 100 and 35 <= sum(labels) <= 60
    assert (
        SampleLimit(100, 10**6).draw(docs.repartition(5), docs.repartition(3))[0]
        == texts
    )
    assert len(SampleLimit(rows=100, text_bytes=200).draw(docs, docs)[1]) == 20


@pytest.fixture(scope="module")
def identifier(spark):
    langs = ["north", "south"] * 40
    return fit_language_identifier(
        documents(
            spark,
            [generate_prose(seed, 80, lang) for seed, lang in enumerate(langs)],
            langs,
        )
    )


def test_predicts_language_of_held_out_documents(spark, medium):
    langs = {row.doc_id: row.lang for row in medium["documents"]}
    rows = jobs.predicted_languages(spark, medium.folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in sorted(langs)
    ]
    held_out = [row for row in rows if row.held_out]
    accuracy = sum(row.lang_pred == langs[row.doc_id] for row in held_out) / len(
        held_out
    )
    assert accuracy >= 0.98
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.04
    )
    assert sum(row.rejected for row in rows) <= 0.005 * len(rows)


def test_language_identifier_uses_full_text_and_rejects_uncertain_predictions(
    spark, identifier
):
    mixed_text = generate_prose(1, 2000, "north") + generate_prose(1, 30_000, "south")
    texts = [
        generate_prose("new", 40, "north"),
        mixed_text,
        generate_prose(2, 200, "east"),
        "12 ?",
        "́",
        "",
        None,
    ]
    predictions = evaluate_column(spark, texts, identifier.identify(min_confidence=0.9))
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
        True,
    ]
    assert [row.lang for row in predictions[:2]] == ["north", "south"]
    assert {row[:2] for row in predictions[3:]} == {("und", 0.0)}


def test_rejects_unseen_language_by_default(spark, identifier):
    texts = [
        generate_prose(f"new {i}", 80, lang)
        for lang in ("east", "north", "south")
        for i in range(100)
    ]
    assert [
        row.rejected for row in evaluate_column(spark, texts, identifier.identify())
    ] == [True] * 100 + [False] * 200


def test_language_identifier_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    predictions = [
        row[0]
        for row in docs.select(fit_language_identifier(docs).identify()).collect()
    ]
    expected = [
        "south" if any(map(str.isalpha, row[1] or "")) else "und"
        for row in make_edge_case_rows()
    ]
    assert [row.lang for row in predictions] == expected
    untrained_col = fit_language_identifier(docs.limit(0)).identify()
    assert evaluate_column(spark, ["word", None], untrained_col) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert evaluate_column(spark, [], untrained_col) == []


def test_quality_counts_are_exact(spark, medium, texts):
    rows = jobs.quality_verdicts(spark, medium.folder).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *compute_quality_counts(text)) for doc_id, text in texts.items()],
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_quality_filter_separates_high_and_low_quality_held_out_documents(
    spark, medium
):
    docs, labels = (
        jobs.read_table(spark, medium.folder, name) for name in ("documents", "labels")
    )
    prediction_col = QualityFilter.fit(docs, labels.filter("doc_id % 2 = 0")).judge()
    rows = (
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", prediction_col.alias("verdict"))
        .collect()
    )
    high_quality_kept, low_quality_kept = (
        [
            pred.kept
            for quality, pred in rows
            if quality == label and not pred.base_failed
        ]
        for label in (1, 0)
    )
    assert (
        all(high_quality_kept)
        and sum(low_quality_kept) <= 0.1 * len(low_quality_kept)
        and len(low_quality_kept) >= 10
    )


def test_quality_filter_labels_lines_and_filters_by_content_ratio(spark):
    texts = [
        (
            generate_prose(doc_id, 200)
            if doc_id % 2
            else "\n".join(generate_menu_text((doc_id, i)) for i in range(5))
        )
        for doc_id in range(40)
    ]
    docs = documents(spark, texts)
    prediction_col = QualityFilter.fit(
        docs,
        spark.createDataFrame(
            [(doc_id, doc_id % 2, 0) for doc_id in range(40)], LABELS_SCHEMA
        ),
    ).judge()
    body = [generate_prose(seed, 40).replace("\n", " ") for seed in "abc"]
    mostly_content = "\n".join(
        [generate_menu_text("top"), "", *body, generate_menu_text("end")]
    )
    mostly_boilerplate = "\n".join([generate_menu_text("top", 99), body[0]])
    predictions = evaluate_column(
        spark, [mostly_content, mostly_boilerplate], prediction_col
    )
    assert [row.is_content for row in predictions] == [
        [False, True, True, True, False],
        [False, True],
    ]
    assert [(row.base_failed, row.kept) for row in predictions] == [
        (False, True),
        (False, False),
    ]


@pytest.mark.parametrize("labels", [EDGE_CASE_LABELS, []])
def test_quality_filter_handles_edge_cases_without_usable_labels(spark, labels):
    docs = make_edge_case_documents(spark)
    prediction_col = QualityFilter.fit(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    ).judge()
    expected = [
        (*counts, not counts[-1])
        for counts in (compute_quality_counts(row[1]) for row in make_edge_case_rows())
    ]
    assert [row[0][:7] for row in docs.select(prediction_col).collect()] == expected
    assert (
        evaluate_column(spark, [], prediction_col) == []
        and evaluate_column(spark, [None], prediction_col)[0].is_content == []
    )


def test_held_out_toxic_documents_rank_above_non_toxic(spark, medium):
    toxicity_labels = {row.doc_id: row.toxic for row in medium["labels"]}
    rows = jobs.toxicity_scores(spark, medium.folder).collect()
    assert len(rows) == len(medium["documents"])
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    clean_scores, toxic_scores = (
        [
            row.score
            for row in rows
            if row.held_out and toxicity_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(
        toxic > clean for toxic in toxic_scores for clean in clean_scores
    ) >= 0.75 * len(toxic_scores) * len(clean_scores)
    assert sum(score >= 0.5 for score in clean_scores) <= 0.03 * len(clean_scores)


def test_detects_toxic_words_at_any_position_and_in_unseen_forms(spark):
    def generate_toxic_text(seed):
        return " ".join(
            [generate_prose(seed), *TOXIC_WORDS[seed % 3 :], generate_prose(-seed)]
        )

    docs = documents(
        spark,
        [
            (
                generate_toxic_text(doc_id)
                if doc_id % 4 == 0
                else generate_prose(doc_id, 120)
            )
            for doc_id in range(200)
        ],
    )
    labels = spark.createDataFrame(
        [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    toxic_texts = [
        generate_toxic_text(999),
        generate_prose(1, 3000) + " zorgwump" * 40,
        generate_prose(2) + " ZORGWUMPS!! blarfixing",
    ]
    scores = evaluate_column(
        spark,
        [*toxic_texts, generate_prose("clean"), *EDGE_CASE_TEXTS],
        ToxicityClassifier.fit(docs, labels).score(),
    )
    assert min(scores[:3]) > 0.5 > max(scores[3:]) and min(scores) >= 0


def test_toxicity_classifier_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    labels = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_LABELS, LABELS_SCHEMA)
    )
    scores = [
        row[0]
        for row in docs.select(ToxicityClassifier.fit(docs, labels).score()).collect()
    ]
    assert (
        len(scores) == len(make_edge_case_rows())
        and len(set(scores)) == 1
        and scores[0] < 0.5
    )
    untrained_col = ToxicityClassifier.fit(docs.limit(0), labels.limit(0)).score()
    assert evaluate_column(spark, ["word"], untrained_col) == [
        pytest.approx(0.12, abs=0.01)
    ]
    assert evaluate_column(spark, [], untrained_col) == []
