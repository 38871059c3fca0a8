"""Test the optimized statistics used to draft mappings against brute-force results."""

import random
import re
from collections import Counter

import pyarrow as pa

from quayside.drafting.draft import _find_matching_patterns
from quayside.drafting.keys import compute_description_costs, compute_presence_costs
from quayside.functions.characters import character_kinds, count_slices
from quayside.operators.cells import ColumnIndex
from quayside.operators.staging import stage_deliveries
from quayside.sources.deliveries import Deliveries
from tests import shop
from tests.support import assert_same_rows, get_executed_plan


def test_each_character_maps_to_one_character_class():
    kinds = character_kinds(pa.array(["Aä€😀 +0-9.", "", None]))
    assert kinds.to_pylist() == ["aaaa 99-9.", "", None]


def test_count_slices_aggregates_across_batches():
    rows = [
        (source, f"ä{i % 7}😀{'x' * (i % 3)}") for source in "ab" for i in range(500)
    ]
    batch = pa.record_batch(list(zip(*rows)), names=["import_name", "line"])
    slices = {"a": [(0, 4), (2, 2), (4, 1)]}
    actual = pa.Table.from_batches(count_slices(iter([batch, batch]), slices))
    expected = Counter(
        (name, start, line[start : start + width])
        for name, line in rows * 2
        for start, width in slices.get(name, ())
    )
    assert_same_rows(
        zip(*actual.to_pydict().values()), [(*key, n) for key, n in expected.items()]
    )


def test_presence_costs_match_description_costs_of_filled_and_empty_fields(spark):
    rng = random.Random(0)
    group_sizes = [
        (position, key, rng.randint(1, 6))
        for position in range(20)
        for key in ("a", "b", None)
    ]
    rows = [
        (position, key, n, [rng.randint(0, n) for _ in range(5)])
        for position, key, n in group_sizes
    ]
    counts_df = spark.createDataFrame(
        rows, "place int, key string, n bigint, filled array<bigint>"
    )
    fields_df = counts_df.selectExpr("*", "posexplode(filled) AS (at, k)")
    symbols_df = fields_df.selectExpr(
        "place", "key", "at", "stack(2, true, k, false, n - k) AS (symbol, n)"
    ).filter("n > 0")
    assert_same_rows(
        compute_presence_costs(counts_df, ["place"]),
        compute_description_costs(symbols_df, ["place"]).collect(),
    )


def test_patterns_are_pruned_only_when_match_threshold_is_unreachable(spark):
    rows = [
        (n_invalid, f"{'x' * (i < n_invalid)}{n_invalid}{i}", 1)
        for n_invalid in range(101)
        for i in range(100)
    ]
    counts_df = spark.createDataFrame(
        [*rows, (0, None, 50), (101, None, 1)], "column_id int, value string, n bigint"
    )
    patterns = [("digits", "^[0-9]+$", None), ("marked", "^x", None)]
    patterns_df = spark.createDataFrame(
        patterns,
        "rgx_check_name string, check_expression string, common_data_type string",
    )
    expected = [(n_invalid, "digits") for n_invalid in range(11)] + [
        (n_invalid, "marked") for n_invalid in range(90, 101)
    ]
    assert_same_rows(
        [row[:2] for row in _find_matching_patterns(counts_df, patterns_df)], expected
    )


def test_staged_values_projection_is_excluded_from_whole_stage_codegen(spark):
    cells_df = ColumnIndex(shop.MAPPING).explode(
        stage_deliveries(Deliveries.of(shop.make_lines(spark), shop.MAPPING))
    )
    assert re.search(r"- Project .* AS staged_values", get_executed_plan(cells_df))
    assert not re.search(
        r"\*\(\d+\) Project .* AS staged_values", get_executed_plan(cells_df)
    )
