"""DuckDB reference queries for the exact columns of some corpus jobs. Tests compare each job with its query."""

from importlib.resources import files


def get_query(name: str) -> str:
    """Return the named SQL query, which expects views named after the input tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
