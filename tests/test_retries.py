"""Tests that retrying a Spark task that failed after emitting all its rows produces each row exactly once."""

import pytest
from pyspark import TaskContext

from quayside.operators.joins import SideTable, skew_safe_join
from quayside.scratch import spilled
from tests.support import assert_same_rows

N_ROWS = 30_000
NUMBERS = list(zip(range(N_ROWS)))


@pytest.fixture
def flaky(shuffling_spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return shuffling_spark.range(N_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_side_table_metrics_count_only_successful_attempt(flaky):
    side_table = SideTable.of(flaky)
    assert side_table.facts["n_rows"] == side_table.frame.count() == N_ROWS


def test_salted_join_preserves_all_rows_on_retry(shuffling_spark, flaky):
    assert_same_rows(
        skew_safe_join(flaky, shuffling_spark.range(N_ROWS), ["id"]), NUMBERS
    )


def test_spill_and_append_discard_output_of_failed_attempt(warehouse, flaky):
    with spilled(flaky) as spilled_df:
        assert_same_rows(spilled_df, NUMBERS)
    warehouse.append("t", flaky)
    assert_same_rows(warehouse.read("t"), NUMBERS)
