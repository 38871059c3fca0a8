"""Tests for the state of sink tables after repeated, failed or interrupted writes."""

import pytest
from quayside.sinks.keyed_table import KeyedTable
from quayside.sinks.task_table import TaskTable
from quayside.sinks.warehouse import Warehouse
from tests.support import assert_same_rows


def numbers(spark, *values):
    return spark.createDataFrame(list(zip(values)), "id long")


def test_append_matches_columns_by_name_and_keeps_existing_files(spark, warehouse):
    warehouse.append("a.t", spark.createDataFrame([(1, "x")], "n int, note string"))
    original_files = set(warehouse.read("a.t").inputFiles())
    extra_column_df = spark.createDataFrame([(True, 2)], "extra boolean, N int")
    with pytest.raises(ValueError, match="has no column extra"):
        warehouse.append("a.t", extra_column_df)
    warehouse.append("a.t", extra_column_df, may_add=["extra"])
    assert_same_rows(warehouse.read("a.t"), [(1, "x", None), (2, None, True)])
    assert original_files < set(warehouse.read("a.t").inputFiles())


def test_append_new_completes_partial_append(spark, warehouse):
    warehouse.append_new("t", numbers(spark, 1, 2), ["id"])
    warehouse.append_new("t", numbers(spark, 1, 2, 3), ["id"])
    assert_same_rows(warehouse.read("t"), zip([1, 2, 3]))


def test_only_latest_backup_is_kept_and_can_be_restored(spark, warehouse):
    for value in (1, 2, 3):
        warehouse.replace("a.t", numbers(spark, value), keep_backup=True)
    assert (warehouse.read("a.t").first().id, warehouse.read("a.t_old").first().id) == (
        3,
        2,
    )
    warehouse.restore("a.t")
    assert (warehouse.read("a.t").first().id, warehouse.read("a.t_old").first().id) == (
        2,
        3,
    )


@pytest.mark.parametrize("n_renames", [1, 2])
def test_interrupted_restore_preserves_table_and_backup(
    spark, warehouse, monkeypatch, n_renames
):
    with pytest.raises(ValueError, match="no backup"):
        warehouse.restore("t")
    for value in (1, 2):
        warehouse.replace("t", numbers(spark, value), keep_backup=True)
    remaining_renames = [Warehouse._rename] * n_renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Warehouse, "_rename", lambda *args: remaining_renames.pop()(*args)
        )
        warehouse.restore("t")
    ids_before = [warehouse.read(name).first().id for name in ("t", "t_old")]
    warehouse.restore("t")
    assert (
        sorted(ids_before) == [1, 2]
        and [warehouse.read(name).first().id for name in ("t_old", "t")] == ids_before
    )


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", numbers(spark, 1))
    with pytest.raises(Exception, match="broken on purpose"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('broken on purpose')) AS id"
        )
        warehouse.replace_all({"t": numbers(spark, 5), "other": failing_df})
    assert_same_rows(warehouse.read("t"), [(1,)])
    warehouse.replace("t", warehouse.read("t").selectExpr("id + 1 AS id"))
    assert_same_rows(warehouse.read("t"), [(2,)])


def test_replace_interrupted_between_renames_is_rolled_back(
    spark, warehouse, monkeypatch
):
    warehouse.replace("t", numbers(spark, 1))
    original_rename = Warehouse._rename

    def rename_and_interrupt(self, table, new_name):
        original_rename(self, table, new_name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_rename", rename_and_interrupt)
        warehouse.replace("t", numbers(spark, 2))
    assert_same_rows(warehouse.read("t"), [(1,)])
    warehouse.append("t", numbers(spark, 3))
    assert_same_rows(spark.table(warehouse.catalog_name("t")), [(1,), (3,)])


def test_sanitized_catalog_names_do_not_collide(warehouse):
    assert (
        len(
            {
                warehouse.catalog_name(name)
                for name in ("a.b c", "a.b-c", "a.b_c", "a.b.c", "b_c")
            }
        )
        == 5
    )


def test_replace_update_and_delete_affect_only_selected_tasks(spark, warehouse):
    schema = "task_id bigint, kind string, text string"
    table = TaskTable(warehouse, "a.t", schema, ["kind"])

    def make_tasks(*ids):
        return numbers(spark, *ids).toDF("task_id")

    table.replace(
        make_tasks(1, 2),
        spark.createDataFrame(
            [(1, "x", "old"), (1, "y/%", "old"), (2, "x", "kept")], schema
        ),
    )
    assert_same_rows(
        table.replace(make_tasks(1), spark.createDataFrame([(1, "x", "new")], schema)),
        [(1, "x", "new")],
    )
    table.update("task_id = 2", {"text": "upper(text)"})
    assert_same_rows(table.read(), [(1, "x", "new"), (2, "x", "KEPT")])
    table.delete(make_tasks(2, 7))
    assert_same_rows(table.read(), [(1, "x", "new")])


def test_task_table_replace_is_atomic(spark, warehouse, monkeypatch):
    table = TaskTable(warehouse, "t", "task_id bigint, text string")

    def replace_rows(text_expr, *task_ids):
        tasks_df = numbers(spark, *task_ids).toDF("task_id")
        table.replace(
            tasks_df, tasks_df.selectExpr("*", f"string({text_expr}) AS text")
        )

    replace_rows("'old'", 1, 2)
    with pytest.raises(Exception, match="broken on purpose"):
        replace_rows("raise_error('broken on purpose')", 1)
    assert_same_rows(table.read(), [(1, "old"), (2, "old")])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Warehouse, "rewrite_partitions", None)
        replace_rows("'new'", 1)
    assert_same_rows(table.read(), [(1, "new"), (2, "old")])
    replace_rows("'more'", 3)
    assert_same_rows(
        warehouse.read("t").drop("load_id"), [(1, "new"), (2, "old"), (3, "more")]
    )


def test_load_partitions_are_compacted_to_stay_within_max_loads(spark, warehouse):
    table = TaskTable(warehouse, "t", "task_id bigint", max_loads=3)
    for task_id in range(5):
        table.replace(*[numbers(spark, task_id).toDF("task_id")] * 2)
    assert len(warehouse.partition_values("t")) <= 3
    assert_same_rows(table.read(), zip(range(5)))


def test_upsert_writes_only_incoming_rows_and_replay_is_noop(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["id"], ["version"])
    base_df = spark.range(100_000).selectExpr("*", "2 AS version")
    table.create(base_df)
    table.upsert(base_df)
    file_sets = [set(warehouse.read("t").inputFiles())]
    for _ in range(2):
        table.upsert(
            spark.range(0, 100_000, 2500).selectExpr("*", "IF(id = 0, 1, 3) AS version")
        )
        file_sets.append(set(warehouse.read("t").inputFiles()))
    assert (
        file_sets[0] < file_sets[1] == file_sets[2]
        and warehouse.read("t").count() == 100_040
    )
    assert_same_rows(table.read().groupBy("version").count(), [(2, 99_961), (3, 39)])


def test_deltas_are_compacted_and_deleted_key_stays_deleted(spark, warehouse):
    table = KeyedTable(
        warehouse,
        "t",
        ["id"],
        ["version"],
        deleted_when="id = 0 AND version > 0",
        fan_in=2,
    )
    for version, key in enumerate([0, 1, 2, 1, 0, 2]):
        changes = numbers(spark, key).selectExpr("*", f"{version} AS version")
        table.create(changes)
        table.upsert(changes)
    assert len(warehouse.partition_values("t")) == 2
    assert_same_rows(table.read(), [(1, 3), (2, 5)])
