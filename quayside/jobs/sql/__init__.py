"""DuckDB reference queries for a subset of the jobs. Tests compare each job's output with its query result."""

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return a job's reference SQL, which expects views named after the input tables."""
    return (files(__name__) / f"{job_name}.sql").read_text(encoding="utf-8")
