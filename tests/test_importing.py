"""Tests for import persistence, reruns, corrections, recovery and cleanup."""

import gzip
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quayside.functions.status import LOADING, PREPARING, STAGED
from quayside.functions.text import ascii_upper
from quayside.plans.mapping import Mapping
from quayside.scratch import get_shared_folder
from quayside.sinks.working_tables import UNROUTED, WorkingTables
from quayside.sources.tables import SCHEMAS
from quayside.workflows import importing, loading, repair, retention
from tests.shop import (
    CLEAN,
    CUSTOMERS,
    FILES,
    FLAWED,
    MAPPING,
    NOTE,
    ORDERS,
    RAGGED,
    make_file_content,
    deliveries_of,
    make_lines,
)
from tests.support import assert_same_rows

STARTED_AT = datetime(2025, 1, 1)


def collect_task_ids(df):
    return sorted(row.task_id for row in df.select("task_id").collect())


def findings(working):
    return working.reports.read().select("task_id", "check_kind", "bad_value")


def board(spark, statuses):
    rows = [
        (task_id, status, "orders", STARTED_AT, "me", "desk")
        for task_id, status in statuses.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["task_board"])


def test_import_populates_working_tables_and_rerun_overwrites_one_task(
    spark, warehouse, working
):
    importing.import_lines(warehouse, make_lines(spark), MAPPING, {}, source="orders")
    assert (
        collect_task_ids(working.raw.read())
        == collect_task_ids(working.staged.read())
        == [1, 1, 2, 2, 2, 3, 3]
    )
    assert_same_rows(
        findings(working), [(FLAWED, "regex", "fr"), (FLAWED, "lookup", "9")]
    )
    assert collect_task_ids(
        working.book("task_updates").filter("status LIKE 'error%'")
    ) == [RAGGED]
    assert collect_task_ids(working.book("task_board")) == [1, 2, 3, RAGGED]
    assert not warehouse.exists("sales.orders")

    importing.import_lines(
        warehouse, make_lines(spark, {FLAWED: FILES[CLEAN]}), MAPPING, {}
    )
    assert (
        collect_task_ids(working.raw.read())
        == collect_task_ids(working.staged.read())
        == [1, 1, 2, 2, 3, 3]
    )
    assert findings(working).isEmpty()
    assert collect_task_ids(
        working.book("task_steps").filter("NOT completed")
    ) == sorted([1, 2, 3] * 5)
    assert collect_task_ids(working.book("task_tables")) == sorted([1, 2, 3] * 7)


def test_correction_refresh_and_cleanup_affect_only_selected_data(
    spark, warehouse, working
):
    importing.import_lines(warehouse, make_lines(spark), MAPPING, {})
    warehouse.append("sales.customers", spark.range(1))
    repair.correct_staged(
        warehouse,
        CUSTOMERS,
        {"country": ascii_upper, "customer_no": lambda _: "'9'"},
        FLAWED,
    )
    repair.refresh_reports(
        warehouse, MAPPING, {}, task_id=FLAWED, target_pattern="%.customers"
    )
    assert_same_rows(findings(working), [(FLAWED, "lookup", "9")])
    repair.refresh_reports(warehouse, MAPPING, {}, source="orders")
    assert_same_rows(findings(working), [(FLAWED, "lookup", "2")])

    retention.clean(warehouse, FLAWED, target_pattern="%.orders")
    assert findings(working).isEmpty()
    assert collect_task_ids(working.staged.read()) == [1, 1, 2, 3, 3, NOTE]
    assert collect_task_ids(working.raw.read()) == [1, 1, 2, 2, 2, 3, 3, NOTE]
    for _ in range(2):
        retention.clean(warehouse, source="orders")
    assert (
        collect_task_ids(working.raw.read())
        == collect_task_ids(working.staged.read())
        == [NOTE]
    )
    assert set(collect_task_ids(working.book("task_tables"))) == {NOTE}
    assert warehouse.read("sales.customers").count() == 1


def test_cleanup_requires_task_or_source(warehouse):
    with pytest.raises(ValueError):
        retention.clean(warehouse, target_pattern="%")


def test_mapping_change_requires_restaging(spark, warehouse, working):
    loading.snapshot_raw(warehouse, deliveries_of(spark, {CLEAN: FILES[CLEAN]}))
    importing.restage(warehouse, MAPPING)
    new_mapping = Mapping(
        MAPPING.sources, (replace(CUSTOMERS, columns=CUSTOMERS.columns[::-1]),)
    )
    with pytest.raises(Exception, match="restage task 1"):
        working.read_staged(new_mapping).collect()

    importing.restage(warehouse, new_mapping)
    repair.correct_staged(
        warehouse, new_mapping.targets[0], {"country": lambda value: f"lower({value})"}
    )
    assert_same_rows(
        working.read_staged(new_mapping).select("staged_values"), [(["de", "1"],)]
    )
    assert_same_rows(
        warehouse.read("sales.customers_staged").select("customer_no", "country"),
        [("1", "de")],
    )


def test_failed_refresh_preserves_existing_reports(spark, warehouse):
    importing.import_lines(
        warehouse, make_lines(spark, {FLAWED: FILES[FLAWED]}), MAPPING, {}
    )
    reordered_mapping = Mapping(
        MAPPING.sources, (replace(CUSTOMERS, columns=CUSTOMERS.columns[::-1]), ORDERS)
    )
    with pytest.raises(Exception, match="restage task"):
        repair.refresh_reports(warehouse, reordered_mapping, {}, FLAWED)
    assert_same_rows(
        repair.get_report_counts(warehouse).select("n_regex", "n_lookup"),
        [(1, 0), (0, 1)],
    )


def test_unvalidated_rows_have_no_report_until_refresh(spark, warehouse, working):
    working.replace_book("task_board", board(spark, {FLAWED: None}))
    importing.resume_imports(warehouse, make_lines(spark), MAPPING)
    assert repair.get_report_counts(warehouse).isEmpty()
    repair.refresh_reports(warehouse, MAPPING, {}, FLAWED)
    assert_same_rows(
        repair.get_report_counts(warehouse).select("n_regex", "n_lookup"),
        [(1, 0), (0, 1)],
    )


def test_invalid_expression_is_recorded_until_fixed(spark, warehouse, working):
    deliveries = deliveries_of(spark, {CLEAN: FILES[CLEAN]})
    for row_filter, expected in ("nope(key)", [("nope(key)", "invalid")]), (
        "regexp_like(key, '1')",
        [],
    ):
        mapping = Mapping(
            MAPPING.sources, (replace(CUSTOMERS, row_filters=(row_filter,)),)
        )
        assert importing.restage(
            warehouse, mapping, deliveries.records()
        ).count() == 1 - len(expected)
        assert_same_rows(
            working.book("unusable_expressions").select("expression", "verdict"),
            expected,
        )


def test_cleanup_removes_tasks_from_all_working_tables(spark, warehouse, working):
    deliveries = deliveries_of(
        spark, {FLAWED: FILES[FLAWED], RAGGED: FILES[RAGGED], 7: FILES[RAGGED]}
    )
    loading.load_leniently(warehouse, deliveries)
    importing.restage(warehouse, MAPPING)
    working.record_refusals(deliveries.keys, deliveries.refusals())
    working.quarantine.replace(
        deliveries.keys,
        working.staged.read().selectExpr("*", "array('why') AS reasons"),
    )
    assert set(collect_task_ids(working.book("task_tables"))) == {FLAWED, RAGGED, 7}

    def get_remaining_task_ids():
        dfs = [
            working.book("task_tables"),
            *(table.read() for table in working.task_tables),
        ]
        return {
            task_id
            for df in [*dfs, warehouse.read("sales.customers_staged")]
            for task_id in collect_task_ids(df)
        }

    retention.clean_tasks(warehouse, deliveries.keys.filter("task_id <> 7"))
    assert get_remaining_task_ids() == {7}
    retention.clean(warehouse, source="orders")
    assert not get_remaining_task_ids()


def test_unreadable_uploads_are_recorded(spark, warehouse, working):
    uploads_df = spark.createDataFrame(
        [(1, "notes", b"\xff")], "task_id bigint, import_name string, file_bytes binary"
    )
    assert loading.unpack_uploads(warehouse, uploads_df, MAPPING).isEmpty()
    assert_same_rows(
        working.refusals.read(), [(1, "notes", None, "bytes do not fit the encoding")]
    )


def test_file_import_creates_tasks_and_keeps_working_files_only_in_debug_mode(
    spark, warehouse, working, tmp_path
):
    (tmp_path / "a.csv").write_bytes(gzip.compress(make_file_content(FLAWED)))
    (tmp_path / "b.csv").write_bytes(b"\xff made up to be unreadable")
    (tmp_path / "c.csv").write_bytes(make_file_content(RAGGED))
    outcomes_df = importing.import_files(
        warehouse, MAPPING, {}, "orders", str(tmp_path), "me", "desk"
    )
    expected = [
        (1, "staged", 3, 3, 1, 1),
        (2, "unreadable", 0, 0, 0, 0),
        (3, "rejected", 0, 0, 0, 0),
    ]
    assert_same_rows(outcomes_df.drop("import_name"), expected)
    status_updates = (
        working.book("task_updates")
        .filter("task_id = 1")
        .orderBy("updated_at")
        .collect()
    )
    assert [update.status for update in status_updates] == [PREPARING, LOADING, STAGED]

    importing.import_files(
        warehouse, MAPPING, {}, "notes", str(tmp_path / "c.csv"), "me", "desk"
    )
    assert collect_task_ids(working.book("task_board")) == [1, 2, 3, 4]
    assert collect_task_ids(working.decoded_lines.read()) == [4, 4, 4]
    assert not list(Path(urlparse(get_shared_folder(spark)).path).glob("spill-*"))


def test_interrupted_import_is_resumed_only_once(
    spark, warehouse, working, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    working.replace_book(
        "task_board", board(spark, {FLAWED: None, 8: "downloading", 9: "completed"})
    )
    lines_df = make_lines(spark, {FLAWED: FILES[FLAWED]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WorkingTables, "register_steps", raise_interrupted)
        importing.import_lines(warehouse, lines_df, MAPPING, {})

    resumed_df = importing.resume_imports(warehouse, lines_df, MAPPING, {})
    assert_same_rows(
        resumed_df,
        [(FLAWED, LOADING, STAGED, 3), (8, "downloading", "error: no raw data", 0)],
    )
    assert (
        working.staged.read().count(),
        findings(working).count(),
        working.book("task_steps").count(),
    ) == (3, 2, 5)
    assert importing.resume_imports(warehouse, lines_df, MAPPING, {}).isEmpty()


def test_every_data_line_is_loaded_or_recorded_as_malformed(spark, warehouse, working):
    deliveries = deliveries_of(
        spark, {RAGGED: ("orders", [*FILES[RAGGED][1], "X,1,2"])}
    )
    loading.load_leniently(warehouse, deliveries)
    for _ in range(2):
        loading.store_routed(warehouse, deliveries)
    assert_same_rows(
        working.raw_table("orders", RAGGED), [(2, "C", "4", "ES"), (4, "X", "1", "2")]
    )
    assert_same_rows(
        working.malformed.read().select("line_no", "reason"), [(3, "too_few")]
    )
    assert_same_rows(
        working.routed.read().select("line_no", "target_table"),
        [(2, "sales.customers"), (4, UNROUTED)],
    )
