"""Test that estimates and samples stay within their documented error bounds."""

from collections import Counter

from quayside.operators.profiling import sample_records
from quayside.operators.sketches import find_definitely_missing_values
from tests.model.delivery_jobs import group_values_by_field
from tests.model.table_jobs import get_lease_values
from tests.model.values import blank_to_null
from tests.model.world import group_by
from tests.support import JOBS, assert_same_rows


def test_distinct_estimates_are_within_five_percent(spark, medium):
    values_by_field = {
        key: [value for value in values if value]
        for key, values in group_values_by_field(medium).items()
    }
    rows = JOBS["approx_distinct_field_values"](spark, medium.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_field)
    for row in rows:
        n_distinct = len(set(values_by_field[row[:2]]))
        assert row.n_values == len(values_by_field[row[:2]])
        assert abs(row.distinct_estimate - n_distinct) <= max(2, 0.05 * n_distinct)


def test_length_quantile_rank_error_is_within_half_a_percent(spark, medium):
    values_by_column = get_lease_values(medium)
    rows = JOBS["approx_value_length_quantiles"](spark, medium.folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(values_by_column)
    for row in rows:
        lengths = [len(value) for value in values_by_column[row.column_name]]
        assert (row.n_values, row.max_length) == (len(lengths), max(lengths))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in lengths
            assert (
                sum(length <= estimate for length in lengths)
                >= (quantile - 0.005) * len(lengths) - 1
            )
            assert (
                sum(length < estimate for length in lengths)
                <= (quantile + 0.005) * len(lengths) + 1
            )


def test_frequent_offenders_returns_values_with_at_least_two_percent_of_violations(
    spark, odd
):
    violations = {
        (f.row.table, f.column.target_column, f.value, d.task_id, f.row.line_no)
        for d in odd.deliveries
        for f in d.found("regex", "lookup")
    }
    totals = Counter(v[:2] for v in violations)
    counts = Counter(v[:3] for v in violations)
    expected = [
        (*key, totals[key[:2]], count)
        for key, count in counts.items()
        if count * 50 >= totals[key[:2]]
    ]
    assert_same_rows(JOBS["approx_frequent_offenders"](spark, odd.folder), expected)


def test_prescreen_reports_only_missing_codes_with_exact_counts(spark, odd):
    known_codes = {row.building_code for row in odd["buildings"]} | {None}
    codes = (blank_to_null(row.unit_ref, 1, 10) for row in odd["raw_leases"])
    missing_counts = Counter(code for code in codes if code not in known_codes)
    reported_counts = dict(JOBS["approx_lookup_prescreen"](spark, odd.folder).collect())
    assert reported_counts.items() <= missing_counts.items()
    assert len(missing_counts) - len(reported_counts) <= 2


def test_prescreen_detects_nearly_all_missing_keys(spark):
    missing_df = find_definitely_missing_values(
        spark.range(40_000), spark.range(20_000), "id"
    )
    min_id, count = missing_df.selectExpr("min(id)", "count(*)").first()
    assert min_id >= 20_000 and count >= 19_950


def test_preview_samples_up_to_twenty_records_per_delivery(spark, odd):
    samples_by_task = group_by(
        JOBS["sample_delivery_preview"](spark, odd.folder).collect(),
        lambda row: row.task_id,
    )
    for delivery in odd.deliveries:
        records = {record.line_no: record.values for record in delivery.records}
        sample = samples_by_task.pop(delivery.task_id, [])
        assert (
            len(sample) == len({row.line_no for row in sample}) == min(20, len(records))
        )
        assert all(records[row.line_no] == row.field_values for row in sample)
    assert not samples_by_task


def test_samples_are_uniform_and_do_not_depend_on_row_order(spark):
    records_df = spark.range(40_000).selectExpr(
        "id div 400 AS task_id", "'a' AS import_name", "id % 400 AS line_no"
    )
    sample = sample_records(records_df, 20).collect()
    assert_same_rows(sample_records(records_df.repartition(5), 20), sample)
    assert all(
        400 < count < 600
        for count in Counter(row.line_no // 100 for row in sample).values()
    )
