"""Test the physical plan properties that determine how the main queries perform at scale."""

import re
from types import SimpleNamespace

import pytest

from quayside.operators.cells import LOOKUP
from quayside.operators.checks import (
    ALL_CHECKS,
    check_deliveries,
    prune_mapping_for_checks,
)
from quayside.operators.joins import filter_by_tasks
from quayside.operators.staging import stage_deliveries
from quayside.plans.mapping import Mapping, Source
from quayside.scratch import materialize, get_shared_folder, spilled
from quayside.sources.deliveries import LINE_KEY, Deliveries
from quayside.sources.tables import TableReader
from tests import shop
from tests.support import JOBS, get_executed_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def test_json_extraction_prunes_columns_and_does_not_shuffle(spark, small):
    df = JOBS["extract_json_paths"](spark, small.folder)
    assert (
        "ReadSchema: struct<task_id:bigint,row_no:bigint,terms:string>"
        in get_executed_plan(df)
    )
    assert get_executed_plan(df).count("read_json_paths(") == 1
    assert count_shuffles(df) == 0


def test_staging_shuffles_lines_once_by_block_and_uses_python_only_for_json(
    spark, small
):
    staged_df = stage_deliveries(TableReader(spark, small.folder).deliveries())
    assert (
        get_executed_plan(staged_df).count("FileScan") == count_shuffles(staged_df) == 2
    )
    non_json_filters, json_filters = re.findall(
        r"PushedFilters: .*", get_executed_plan(staged_df)
    )
    assert (
        "[meter_feed,repair_tickets]" in json_filters
        and "[building_register,market_survey,rent_ledger]" in non_json_filters
    )
    assert get_executed_plan(staged_df).index("FileScan") < get_executed_plan(
        staged_df
    ).index("ArrowEvalPython")
    assert re.search(
        r"Exchange hashpartitioning\(task_id\S+ import_name\S+ _block",
        get_executed_plan(staged_df),
    )


def test_heavily_duplicated_lines_are_deduplicated_before_shuffle(spark):
    lines_df = (
        spark.range(30_000)
        .selectExpr("1L", "'notes'", "least(id, 2)", "'text'")
        .toDF(*LINE_KEY, "line_text")
    )
    records_df = Deliveries.of(lines_df, shop.MAPPING).records()
    assert (
        "HashAggregate"
        in get_executed_plan(records_df).split("Exchange hashpartitioning")[-1]
    )
    assert sorted(row.line_no for row in records_df.collect()) == [0, 1, 2]


def test_partition_sizing_accounts_for_field_names_in_each_record(spark):
    text_expr = "IF(id = 0, repeat('long name ', 1000) || ';other', '1;2')"
    lines_df = materialize(
        spark.range(100_000)
        .selectExpr("1L", "'wide'", "id", text_expr)
        .toDF(*LINE_KEY, "line_text")
    )
    records_df = Deliveries.of(
        lines_df, Mapping((Source("wide", ";", has_headers=True),))
    ).records()
    [n_partitions] = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(records_df)
    )
    assert 100_000 * 10_000 / int(n_partitions) <= 128 << 20


def test_all_checks_add_one_shuffle(spark, small):
    tables = TableReader(spark, small.folder)
    assert (
        count_shuffles(
            check_deliveries(tables.deliveries(), ALL_CHECKS, tables.published())
        )
        == 3
    )


def test_source_filter_is_pushed_down_and_non_json_source_avoids_python_udfs(
    spark, small
):
    plan = get_executed_plan(
        stage_deliveries(
            TableReader(spark, small.folder).deliveries(source="rent_ledger")
        )
    )
    assert "EqualTo(import_name,rent_ledger)" in plan
    assert "Python" not in plan


def test_large_inputs_avoid_broadcast_single_partition_and_cartesian_plans(
    shuffling_spark, small
):
    tables = TableReader(shuffling_spark, small.folder)
    deliveries = tables.deliveries()
    for df in (
        stage_deliveries(deliveries),
        check_deliveries(deliveries, ALL_CHECKS, tables.published()),
    ):
        assert not re.search(
            "Broadcast|SinglePartition|Cartesian", get_executed_plan(df)
        )


def test_large_join_avoids_materialization_to_allow_column_pruning_and_filter_pushdown(
    shuffling_spark, small
):
    violations_df = JOBS["validate_table_constraints"](shuffling_spark, small.folder)
    read_schemas = re.findall(
        r"raw_leases.*ReadSchema: (.*)", get_executed_plan(violations_df)
    )
    assert read_schemas and not re.search("remark|terms", " ".join(read_schemas))
    lines_df = TableReader(shuffling_spark, small.folder)["raw_lines"].filter(
        "import_name = 'rent_ledger'"
    )
    plan = get_executed_plan(
        filter_by_tasks(lines_df, lines_df.select("task_id").limit(1)).select("line_no")
    )
    assert "EqualTo(import_name,rent_ledger)" in plan and "line_text" not in plan


def test_mapping_is_pruned_to_checked_sources_and_columns():
    pruned_mapping = prune_mapping_for_checks(shop.MAPPING, [LOOKUP])
    assert pruned_mapping.source_names == ["orders"]
    assert [
        [column.name for column in target.columns] for target in pruned_mapping.targets
    ] == [["customer_no"]] * 2


def test_spill_files_are_removed_after_failure(spark):
    with pytest.raises(KeyError), spilled(spark.range(3)) as df:
        files = df.inputFiles()
        raise KeyError
    assert files and files[0].replace("///", "/").startswith(get_shared_folder(spark))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
