"""Test jobs that have a SQL equivalent against their reference queries in DuckDB."""

import duckdb
import pytest

from quayside.llm import jobs
from quayside.llm.sql import get_query
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.duplicate_groups])
def test_job_matches_reference_query(spark, medium, job):
    with duckdb.connect() as connection:
        for table in "documents", "benchmark":
            connection.read_parquet(f"{medium.folder}/{table}.parquet").create_view(
                table
            )
        assert_same_rows(
            job(spark, medium.folder),
            connection.execute(get_query(job.__name__)).fetchall(),
        )
