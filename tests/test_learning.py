"""Evaluate ML models and draft mappings against held-out ground truth."""

import json
from datetime import datetime

import pytest
from pyspark.ml import PipelineModel

from quayside.drafting.draft import (
    UNMAPPED,
    draft_mapping,
    mapping_to_dataframe,
    with_record_counts,
)
from quayside.learning import source_recognition
from quayside.operators.cells import CAST
from quayside.operators.checks import find_invalid_values
from quayside.operators.staging import stage_deliveries
from quayside.scratch import materialize
from quayside.sources.deliveries import Deliveries
from quayside.sources.tables import TableReader
from tests.model.values import extract_json_text
from tests.shop import make_lines
from tests.support import JOBS, assert_same_rows


def test_source_model_classifies_holdout_files_regardless_of_import_name(
    spark, medium, tmp_path
):
    path = str(tmp_path / "model")
    rows = JOBS["learn_source_of_lines"](
        spark, medium.folder, model_path=path
    ).collect()
    known_source_rows = [row for row in rows if row.import_name in medium.sources]
    assert (
        sum(row.predicted_source == row.import_name for row in known_source_rows)
        >= 0.9 * len(known_source_rows)
        > 0
    )
    assert all(0 <= row.confidence <= 1 for row in rows)

    mislabeled_df = TableReader(spark, medium.folder)["raw_lines"].selectExpr(
        "* EXCEPT (import_name)", "'x' AS import_name"
    )
    predictions_df = source_recognition.predict(
        PipelineModel.load(path),
        source_recognition.extract_file_features(mislabeled_df),
    )
    assert {row[1:] for row in rows} <= {row[1:] for row in predictions_df.collect()}


def test_column_type_predictions_are_accurate_and_deterministic(spark, medium):
    rows = JOBS["learn_column_types"](spark, medium.folder).collect()
    assert (
        sum(row.predicted_kind == row.declared_kind for row in rows)
        >= 0.8 * len(rows)
        > 0
    )
    assert_same_rows(JOBS["learn_column_types"](spark, medium.folder), rows)


def test_failure_risk_model_meets_holdout_auc_threshold(spark, medium):
    rows = JOBS["learn_task_failure_risk"](spark, medium.folder).collect()
    failed_risks, completed_risks = (
        [row.risk for row in rows if row.failed is label] for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in failed_risks
        for neg in completed_risks
    )
    assert concordant_pairs / (len(failed_risks) * len(completed_risks)) >= 0.65
    assert all(0 <= row.risk <= 1 for row in rows)


@pytest.mark.parametrize(
    ("name", "column", "value"),
    [
        ("learn_source_of_lines", "predicted_source", None),
        ("learn_column_types", "predicted_kind", None),
        ("learn_task_failure_risk", "risk", 0.5),
    ],
)
def test_models_return_default_predictions_without_training_data(
    spark, small, name, column, value
):
    assert {
        row[column]
        for row in JOBS[name](spark, small.folder, datetime(2000, 1, 1)).collect()
    } == {value}


@pytest.fixture(scope="module")
def draft(spark, medium):
    tables = TableReader(spark, medium.folder)
    return draft_mapping(tables["raw_lines"], tables["rgx_lib"])


def test_draft_infers_formats_and_record_types_of_reference_mapping(
    spark, medium, draft
):
    for name in {delivery.name for delivery in medium.deliveries}:
        inferred = draft.source(name)
        expected = medium.sources[name]
        assert (inferred.csv_delimiter, inferred.has_headers) == (
            expected.csv_delimiter,
            expected.has_headers,
        )
    assert {"TN", "AC", "PO", "reading", "alarm"} <= {
        target.route.key for target in draft.targets if target.route
    }
    expected_starts = {
        column.value_from for column in medium.targets["ledger.postings"].columns
    }
    assert {
        column.start for column in draft.target("rent_ledger.PO").columns
    } == expected_starts
    assert mapping_to_dataframe(spark, draft).count() == sum(
        len(target.columns) for target in draft.targets
    )


def test_draft_maps_all_valid_records_with_few_cast_failures(spark, medium, draft):
    staged_df = materialize(
        stage_deliveries(
            Deliveries.of(TableReader(spark, medium.folder)["raw_lines"], draft)
        )
    )
    n_failures = sum(
        row.n_rows for row in find_invalid_values(staged_df, draft, [CAST]).collect()
    )
    counts_df = with_record_counts(
        TableReader(spark, medium.folder)["raw_lines"], draft
    )
    counts_by_target = {
        row.target_table + row.import_name: row
        for row in counts_df.collect()
        if row.import_name in medium.sources
    }
    n_unmapped = sum(
        row.n_records
        for row in counts_by_target.values()
        if row.target_table == UNMAPPED
    )
    n_staged = staged_df.filter(
        staged_df.import_name.isin(list(medium.sources))
    ).count()
    n_lines = sum(
        bool(line.text.strip())
        for delivery in medium.deliveries
        for line in delivery.records + delivery.malformed
    )
    assert (
        n_staged + n_unmapped
        == sum(row.n_records for row in counts_by_target.values())
        == n_lines
    )
    invalid_lines = [
        line for delivery in medium.deliveries for line in delivery.malformed
    ]
    invalid_lines += [
        r
        for delivery in medium.deliveries_of("meter_feed")
        for r in delivery.records
        if not extract_json_text(r.text, "kind")
    ]
    invalid_lines += [
        r
        for delivery in medium.deliveries_of("rent_ledger")
        for r in delivery.records
        if r.text.startswith(" ")
    ]
    assert n_unmapped == sum(bool(line.text.strip()) for line in invalid_lines)
    assert n_failures <= 0.02 * staged_df.count()


def test_draft_detects_rare_and_numeric_record_types_at_any_file_size(spark, small):
    def make_ledger(size, header, posting, trailer):
        postings = [
            f"{posting}{7 * i:012}2024-03-{i % 28 + 1:02}{i % 999:9.2f}EUR"
            for i in range(size)
        ]
        return [f"{header}2024-01-01Example Ltd", *postings, f"{trailer}{size:010}"]

    def make_event(i):
        reading = {
            "kind": "reading_v2",
            "values": [1] * (3 if i == 7 else 1),
            "by_id": {f"m{i}": i},
        }
        return json.dumps(
            {
                "id": i,
                **(
                    reading
                    if i % 100
                    else {"kind": "alarm", "level": 2, "path": [[1, 2]]}
                ),
            }
        )

    files = {
        1: ("short", make_ledger(500, "HD", "PO", "TR")),
        2: ("long", make_ledger(50_000, "HD", "PO", "TR")),
        3: ("numeric", make_ledger(500, "01", "02", "99")),
        4: ("numbered", [f"{i * 7919 % 10**6:06} 2024-01-01" for i in range(500)]),
        5: ("events", [make_event(i) for i in range(1000)]),
    }
    mapping = draft_mapping(
        make_lines(spark, files), TableReader(spark, small.folder)["rgx_lib"]
    )
    names = "short.HD short.PO short.TR long.HD long.PO long.TR numeric.01 numeric.02 numeric.99 numbered.records"
    assert {target.name for target in mapping.targets} == {
        *names.split(),
        "events.reading_v2",
        "events.alarm",
    }
    columns = {
        target.name: [column.name for column in target.columns]
        for target in mapping.targets
    }
    assert columns["events.alarm"] == ["id", "level", "path_0_0", "path_0_1"]
    assert columns["events.reading_v2"] == [
        "by_id",
        "id",
        "values_0",
        "values_1",
        "values_2",
    ]


def test_draft_detects_type_codes_after_id_or_date_prefix(spark, small):
    def make_record(i):
        return (
            "HDExample Ltd"
            if i % 50 == 0
            else f"PO2024-03-{i % 28 + 1:02}{i % 999:9.2f}EUR"
        )

    files = {
        1: ("id", [f"{i * 7919 % 10**6:06}{make_record(i)}" for i in range(300)]),
        2: ("date", [f"2024-01-{i % 27 + 1:02} {make_record(i)}" for i in range(300)]),
        3: (
            "plain",
            [
                f"{i * 7919 % 10**6:06} {('Rome', 'Amsterdam')[i % 7 > 2]}"
                for i in range(300)
            ],
        ),
    }
    lines_df = make_lines(spark, files)
    mapping = draft_mapping(lines_df, TableReader(spark, small.folder)["rgx_lib"])
    counts_df = (
        with_record_counts(lines_df, mapping)
        .select("target_table", "routing_key_from", "n_records")
        .distinct()
    )
    expected_routed = [
        ("id.HD", 7, 6),
        ("id.PO", 7, 294),
        ("date.HD", 12, 6),
        ("date.PO", 12, 294),
    ]
    assert_same_rows(counts_df, [*expected_routed, ("plain.records", 1, 300)])
    assert [
        (column.start, column.length) for column in mapping.target("id.PO").columns
    ][:2] == [(1, 6), (9, 10)]
