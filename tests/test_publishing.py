"""Tests for the rows each publishing policy writes to the target tables, and for idempotency."""

from datetime import date, datetime

import pytest

from quayside.operators.steps import FILL, RECREATE, SET_FK, pending_steps
from quayside.operators.tasks import get_current_tasks
from quayside.workflows import (
    deferred,
    importing,
    nightly,
    publishing,
    repair,
    retention,
)
from quayside.workflows.publishing import Batch
from quayside.workflows.withdrawal import roll_back_tasks
from tests.shop import (
    CLEAN,
    FILES,
    FLAWED,
    MAPPING,
    NOTE,
    ORDERS,
    RAGGED,
    UNCASTABLE,
    deliveries_of,
    make_lines,
)
from tests.support import assert_same_rows


def collect_keys(warehouse, table):
    return sorted(row[0] for row in warehouse.read(table).collect())


def published_keys(warehouse):
    return collect_keys(warehouse, "sales.customers"), collect_keys(
        warehouse, "sales.orders"
    )


def test_cast_failure_rejects_only_affected_target_of_delivery(
    spark, warehouse, working
):
    with Batch.of(deliveries_of(spark)) as batch:
        for _ in range(2):
            publishing.publish_castable(warehouse, batch)
    assert published_keys(warehouse) == ([1, 2, 3], [10, 20, 21])
    expected_rejections = [
        (UNCASTABLE, "sales.orders", "cannot cast 'x' to int4 in order_no"),
        (RAGGED, "sales.orders", "malformed line"),
        (RAGGED, "sales.customers", "malformed line"),
    ]
    assert_same_rows(working.refusals.read().drop("import_name"), expected_rejections)


def test_completed_fill_is_not_rerun_after_target_is_recreated(spark, warehouse):
    with Batch.of(deliveries_of(spark, {NOTE: FILES[NOTE]})) as batch:
        publishing.publish_castable(warehouse, batch)
        publishing.recreate_from_latest(warehouse, batch)
        publishing.publish_castable(warehouse, batch)
    assert collect_keys(warehouse, "notes") == ['a "note']


def test_quality_gate_publishes_only_valid_deliveries(spark, warehouse, working):
    with Batch.of(deliveries_of(spark)) as batch:
        for _ in range(2):
            publishing.publish_with_quality_gate(warehouse, batch, {})
    assert published_keys(warehouse) == ([1], [10])
    assert_same_rows(
        working.reports.read().select("task_id", "bad_value"),
        [(2, "fr"), (2, "9"), (3, "x")],
    )
    statuses = [
        "completed",
        "error: blocked",
        "error: cast_error",
        "error: rejected",
        "completed",
    ]
    assert_same_rows(
        working.book("task_updates").select("task_id", "status").distinct(),
        enumerate(statuses, 1),
    )

    retention.clean(warehouse, FLAWED, target_pattern="%.orders")
    assert_same_rows(
        working.reports.read().select("task_id", "bad_value"), [(2, "fr"), (3, "x")]
    )


def test_every_staged_row_is_published_or_quarantined(spark, warehouse, working):
    with Batch.of(deliveries_of(spark), strict=False) as batch:
        publishing.publish_valid_rows(warehouse, batch, {})
    assert published_keys(warehouse) == ([1, 3, 4], [10, 20])
    expected = [
        (["2", "fr"], "regex:country"),
        (["21", "9"], "lookup:customer_no"),
        (["x", "3"], "cast:order_no"),
    ]
    assert_same_rows(
        working.quarantine.read().selectExpr("staged_values", "explode(reasons)"),
        expected,
    )


def test_cascade_excludes_rows_with_unpublished_lookup_rows(spark, warehouse):
    with Batch.of(deliveries_of(spark), strict=False) as batch:
        publishing.publish_consistent_rows(warehouse, batch, {})
    assert published_keys(warehouse) == ([1, 3, 4], [10])


def test_merge_is_idempotent(spark, warehouse):
    existing = [(1, "XX", "by hand"), (1, "YY", None), (None, "ZZ", None)]
    warehouse.append(
        "sales.customers",
        spark.createDataFrame(existing, "customer_no int, country string, note string"),
    )
    with Batch.of(deliveries_of(spark)) as batch:
        for _ in range(2):
            publishing.merge_latest(
                warehouse, batch, {"sales.customers": ["customer_no"]}
            )
    expected = [
        (1, "DE", "by hand"),
        (1, "DE", None),
        (None, "ZZ", None),
        (2, "fr", None),
        (3, "IT", None),
    ]
    assert_same_rows(warehouse.read("sales.customers"), expected)


def test_deferred_steps_run_once_and_skip_purged_rows(spark, warehouse, working):
    def run(step, pattern="%", task_id=None):
        return deferred.run_deferred_steps(
            warehouse, MAPPING, step, pattern, task_id
        ).select("task_id", "outcome")

    importing.import_lines(warehouse, make_lines(spark), MAPPING, {})
    assert_same_rows(
        run(FILL, "sales.%"),
        [(CLEAN, "completed"), (FLAWED, "completed"), (UNCASTABLE, "failed")] * 2,
    )
    assert_same_rows(
        run(FILL), [(UNCASTABLE, "failed"), (UNCASTABLE, "failed"), (NOTE, "completed")]
    )
    assert published_keys(warehouse) == ([1, 2], [10, 20, 21])

    run(SET_FK)
    assert_same_rows(
        pending_steps(working.book("task_steps"), SET_FK).select("task_id"), [(FLAWED,)]
    )

    retention.clean(warehouse, FLAWED, target_pattern="%.orders")
    assert_same_rows(
        run(RECREATE, "%.orders"),
        [(CLEAN, "completed"), (FLAWED, "no_data"), (UNCASTABLE, "failed")],
    )
    assert_same_rows(warehouse.read("sales.orders"), [(10, 1)])
    assert collect_keys(warehouse, "sales.orders_old") == [10, 20, 21]


def test_deferred_steps_publish_nothing_after_rejected_reimport(spark, warehouse):
    for content in (FILES[CLEAN], FILES[RAGGED]):
        importing.import_lines(
            warehouse, make_lines(spark, {CLEAN: content}), MAPPING, {}
        )
    assert_same_rows(
        deferred.run_deferred_steps(warehouse, MAPPING, RECREATE).select("outcome"),
        [("no_data",)] * 2,
    )
    assert not warehouse.exists("sales.orders")


@pytest.mark.parametrize(
    "column_type", ["ARRAY<INT>", "DECIMAL(1,0)"], ids=["unfit column", "unfit value"]
)
def test_write_error_on_one_target_leaves_whole_delivery_unpublished(
    spark, warehouse, working, column_type
):
    warehouse.append(
        "sales.orders",
        spark.sql(f"SELECT CAST(NULL AS {column_type}) AS order_no, 0 AS customer_no"),
    )
    with Batch.of(
        deliveries_of(spark, {task_id: FILES[task_id] for task_id in (CLEAN, NOTE)})
    ) as batch:
        outcomes = publishing.publish_with_quality_gate(warehouse, batch, {})
    assert_same_rows(
        outcomes.select("task_id", "outcome"),
        [(CLEAN, "write_error"), (NOTE, "published")],
    )
    assert (
        sum(
            row.n_rows
            for row in warehouse.sizes(["sales.customers", "sales.orders"]).collect()
        )
        == 1
    )
    assert_same_rows(working.book("task_steps").select("task_id"), [(NOTE,)])


def test_rollback_removes_only_rows_appended_by_given_tasks(spark, warehouse, working):
    warehouse.append(
        "sales.customers",
        spark.createDataFrame([(1, "DE")], "customer_no int, country string"),
    )
    with Batch.of(deliveries_of(spark, {**FILES, 9: FILES[CLEAN]})) as batch:
        publishing.publish_whole_deliveries(warehouse, batch)
    for _ in range(2):
        roll_back_tasks(
            warehouse,
            spark.range(CLEAN, NOTE).toDF("task_id"),
            (target.name for target in MAPPING.targets),
        )
    assert published_keys(warehouse) == ([1, 1], [10])
    expected = [
        (1, "sales.customers", 1),
        (1, "sales.orders", 1),
        (2, "sales.customers", 1),
        (2, "sales.orders", 2),
    ]
    assert_same_rows(working.book("withdrawals"), expected)


def test_foreign_key_steps_complete_only_without_violations(spark, warehouse, working):
    def get_completed_tasks():
        return (
            working.book("task_steps")
            .filter(f"completed AND step_name = '{SET_FK}'")
            .select("task_id")
        )

    unpublished_batch = Batch.for_key_check(
        deliveries_of(spark, {8: FILES[CLEAN], 9: FILES[FLAWED]})
    )
    deferred.set_foreign_keys(warehouse, unpublished_batch, {})
    assert_same_rows(get_completed_tasks(), [(8,)])
    importing.import_lines(warehouse, make_lines(spark), MAPPING, None, source="orders")
    assert_same_rows(
        repair.delete_uncastable(warehouse, MAPPING),
        [(UNCASTABLE, "orders", "sales.orders", 1)],
    )
    for task_id, rejected_keys in (FLAWED, ["customer_no"]), (UNCASTABLE, []):
        deferred.run_deferred_steps(warehouse, MAPPING, RECREATE, task_id=task_id)
        fk_results = deferred.set_published_foreign_keys(
            warehouse, MAPPING, task_id=task_id
        )
        assert_same_rows(fk_results, [(task_id, "sales.orders", rejected_keys)])
    assert deferred.run_deferred_steps(
        warehouse, MAPPING, RECREATE, task_id=UNCASTABLE
    ).isEmpty()
    assert_same_rows(get_completed_tasks(), [(8,), (UNCASTABLE,)])
    assert (published_keys(warehouse), collect_keys(warehouse, "sales.orders_old")) == (
        ([3], []),
        [20, 21],
    )


def test_strict_cast_records_rejected_task(spark, warehouse, working):
    with Batch.of(deliveries_of(spark)) as batch:
        assert publishing.cast_whole_tasks(warehouse, batch.rows, ORDERS).count() == 3
    assert_same_rows(
        working.refusals.read().select("task_id", "target_table"),
        [(UNCASTABLE, "sales.orders")],
    )


def run_nightly(warehouse, lines, now=datetime(2025, 2, 28)):
    schema = """import_name string, download_link string, automate boolean, last_update date,
                download_interval struct<n_months: int, n_days: int, n_hours: int>"""
    settings = [
        (name, None, True, date(2025, 1, 31), (1, None, 0))
        for name in MAPPING.source_names
    ]
    nightly.store_sources(warehouse, warehouse.spark.createDataFrame(settings, schema))
    return nightly.run_due_imports(warehouse, lines, MAPPING, {}, now)


def test_blocked_delivery_is_published_once_after_repair(spark, warehouse, working):
    run_nightly(warehouse, make_lines(spark))
    violations = working.reports.read().filter(f"task_id = {FLAWED}")
    corrections = violations.selectExpr(
        "*", "IF(bad_value = '9', '2', upper(bad_value)) AS new_value"
    )
    assert_same_rows(
        repair.replace_values(warehouse, MAPPING, corrections), [(FLAWED, "orders", 2)]
    )
    for expected_published in [(FLAWED, "published")], []:
        outcomes = repair.publish_repaired(warehouse, MAPPING, {}).select(
            "task_id", "outcome"
        )
        assert_same_rows(outcomes, [*expected_published, (UNCASTABLE, "cast_error")])
    run_nightly(
        warehouse, make_lines(spark, {FLAWED: FILES[FLAWED]}), datetime(2025, 4, 1)
    )
    assert_same_rows(
        warehouse.read("sales.orders").select("order_no", "customer_no"),
        [(10, 1), (20, 2), (21, 2)],
    )
    assert_same_rows(
        pending_steps(working.book("task_steps"), FILL).select("task_id"),
        [(UNCASTABLE,)] * 2,
    )
    failed = get_current_tasks(
        working.book("task_board"), working.book("task_updates")
    ).filter("status <> 'completed'")
    assert_same_rows(failed.select("task_id"), [(UNCASTABLE,), (RAGGED,)])


def test_staging_failure_does_not_block_other_sources(spark, warehouse):
    failing_expr = "IF(import_name = 'orders', raise_error('broken on purpose'), line_text) AS line_text"
    summary = run_nightly(
        warehouse, make_lines(spark).selectExpr("* EXCEPT (line_text)", failing_expr)
    )
    assert_same_rows(
        summary.select("import_name", "n_completed", "n_failed"),
        [("notes", 1, 0), ("orders", 0, 4)],
    )


def test_nightly_run_tolerates_source_failure_and_persists_schedule(spark, warehouse):
    # Strings cannot be appended to an array column, so the notes import fails.
    warehouse.append("notes", spark.range(1).selectExpr("array(id) AS note"))

    def run():
        return run_nightly(warehouse, make_lines(spark))

    today = date(2025, 2, 28)
    assert_same_rows(
        run(), [("notes", True, 0, 1, 0, today), ("orders", True, 1, 3, 2, today)]
    )
    assert_same_rows(
        run(), [("notes", False, 0, 0, 0, today), ("orders", False, 0, 0, 0, today)]
    )
    assert published_keys(warehouse) == ([1], [10])
