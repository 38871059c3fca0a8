"""Jobs that resolve role grants and apply row-level access control."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.defaults import READER, ENABLED_ROLES
from quayside.operators import roles
from quayside.sources.tables import TableReader


def role_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transitive closure of role grants for each user and role."""
    return roles.resolve_effective_roles(TableReader(spark, folder)["role_members"])


def visible_tasks(spark: SparkSession, folder: str, reader: str = READER) -> DataFrame:
    """Return the tasks visible to a reader through their effective roles."""
    tables = TableReader(spark, folder)
    visible = roles.filter_visible_rows(
        tables["task_board"], tables["role_members"], reader
    )
    return visible.select(
        "task_id", "import_name", "status", "maintainer_role", "grant_depth"
    )


def list_my_tasks(
    spark: SparkSession,
    folder: str,
    reader: str = READER,
    enabled_roles: Iterable[str] = ENABLED_ROLES,
) -> DataFrame:
    """List a maintainer's tasks per source, newest first, for roles that are both granted and enabled."""
    tables = TableReader(spark, folder)
    return roles.list_tasks(
        tables["task_board"],
        tables["import_source"],
        tables["role_members"],
        reader,
        enabled_roles,
    )


def visible_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the sources visible to each reader, with row counts from their child tables."""
    tables = TableReader(spark, folder)
    child_tables = {
        "n_targets": tables["table_router"],
        "n_columns": tables["column_router"],
        "n_step_rows": tables["task_steps"],
    }
    return roles.summarise_visibility_by_reader(
        tables["import_source"], tables["role_members"], child_tables
    )


def task_role_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find tasks whose user lacks the task's execution role or the source's owner role."""
    tables = TableReader(spark, folder)
    return roles.audit_task_roles(
        tables["task_board"], tables["import_source"], tables["role_members"]
    )
