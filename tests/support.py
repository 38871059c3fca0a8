"""Helpers for building and comparing rows."""

import math
from collections import Counter
from importlib.resources import files

import duckdb

from quayside.jobs import all_jobs
from quayside.jobs.sql import get_job_sql
from quayside.sources.tables import SCHEMAS
from tests.model import delivery_jobs, table_jobs

JOBS = all_jobs()
SQL_JOBS = sorted(
    name for name in JOBS if (files("quayside.jobs.sql") / f"{name}.sql").is_file()
)
MODELS = {
    name: model
    for name, model in (vars(delivery_jobs) | vars(table_jobs)).items()
    if name in JOBS
}


def evaluate_sql(spark, values, *expressions):
    """Evaluate SQL expressions for each string in ``values``, exposed as the column ``value``."""
    df = spark.createDataFrame(list(enumerate(values)), "at int, value string")
    return [
        tuple(row[1:])
        for row in sorted(
            df.selectExpr("at", *expressions).collect(), key=lambda row: row.at
        )
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def expected_rows(job_name, model):
    """Compute a job's expected rows with its brute-force reference model, falling back to its SQL in DuckDB."""
    if job_name in MODELS:
        return list(MODELS[job_name](model))
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{model.folder}/{table}.parquet").create_view(
                table
            )
        return connection.execute(get_job_sql(job_name)).fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order but counting duplicates. ``actual`` may be a DataFrame."""
    actual_counts = Counter(
        map(_to_hashable, actual.collect() if hasattr(actual, "collect") else actual)
    )
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        # Round in binary, because averages of integers can fall exactly on decimal rounding ties.
        mantissa, exponent = math.frexp(value)
        return math.ldexp(round(mantissa * 2**36), exponent - 36)
    return value
