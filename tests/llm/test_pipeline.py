"""Test the corpus pipeline on synthetic documents, edge cases and empty input."""

import pytest

import corpus_pipeline
from tests.llm.brute_force import words_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_packing

N_CLEAN = 40
QUESTION = generate_prose("question", 25).replace("\n", " ").rstrip(".")


@pytest.fixture(scope="module")
def planted():
    clean = {
        100 + i: generate_prose(i, 150, ("south", "north")[i % 2])
        for i in range(N_CLEAN)
    }
    low_quality = {
        200 + i: " | ".join(generate_prose(i, 80, ("south", "north")[i % 2]).split(" "))
        for i in range(20)
    }
    duplicates = {300: clean[100], 302: replace_random_words(clean[102], 0, 2)}
    contaminated = {
        400: f"{generate_prose('before')} {QUESTION} {generate_prose('after')}",
        402: QUESTION,
    }
    return (
        clean
        | low_quality
        | duplicates
        | contaminated
        | {500: " ".join(map(str, range(50)))}
    )


@pytest.fixture(scope="module")
def folder(spark, planted, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, planted, {doc_id: ("south", "north")[doc_id % 2] for doc_id in planted}
    )
    labels = [
        (doc_id, int(doc_id < 200), 0)
        for doc_id in planted
        if doc_id < 300 and doc_id % 4 < 2
    ]
    tables = {
        "documents": with_conflicting_columns(docs).union(
            make_edge_case_documents(spark)
        ),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, planted, folder, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, folder: stage_inputs.append(docs) or stage(
            spark, docs, folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, folder).collect()

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    input_ids = [
        {row.doc_id for row in docs.select("doc_id").collect()} for docs in stage_inputs
    ]
    dropped_ids = [before - after for before, after in zip(input_ids, input_ids[1:])]
    assert (
        {0, 1, 2, 3, 500} <= dropped_ids[0]
        and set(range(200, 220)) <= dropped_ids[1]
        and dropped_ids[2:] == [{300, 302}, {402}]
    )
    expected_docs = [(doc_id, text) for doc_id, text in planted.items() if doc_id < 200]
    expected_docs += [
        (400, f"{generate_prose('before')} {generate_prose('after')}"),
        (8, EDGE_CASE_TEXTS[8]),
    ]
    expected_docs += [(-5, generate_prose("twice")), (None, generate_prose("no id"))]
    assert_valid_packing(
        pieces, [(doc_id, len(words_of(text)) + 1) for doc_id, text in expected_docs]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), folder).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    stage_calls = []

    def first_stage(spark, docs, folder):
        stage_calls.append("first")
        return docs.filter("doc_id BETWEEN 100 AND 102").select("doc_id")

    def second_stage(spark, docs, folder):
        stage_calls.append("second")
        return (
            docs
            if stage_calls.count("second") > 1
            else docs.filter("assert_true(doc_id < 0, 'stopped') IS NULL")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    for _ in range(2):
        assert sorted(corpus_pipeline.run(spark, folder, str(tmp_path)).collect()) == [
            (100,),
            (101,),
            (102,),
        ]
    assert stage_calls == ["first", "second", "second"]
