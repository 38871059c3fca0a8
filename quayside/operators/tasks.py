"""The task board and its log of status changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.status import STAGED, is_active, is_error
from quayside.operators.frames import aggregate
from quayside.operators.joins import skew_safe_join
from quayside.operators.ordering import number_all_rows, with_previous_row

UPDATE_ORDER = ["updated_at", "update_id"]


def get_current_tasks(board_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the board with each task's latest status, plus ``status_at``, ``n_updates`` and ``active_task``."""
    latest_df = aggregate(
        updates_df,
        ["task_id"],
        latest="max(struct(updated_at, update_id, status))",
        n="count(DISTINCT update_id)",
    )
    board_df = board_df.drop("status_at", "n_updates", "active_task")
    status_sql = "IF(latest IS NULL, status, latest.status)"
    return board_df.join(latest_df, "task_id", "left").selectExpr(
        *(
            f"{status_sql} AS status" if name == "status" else sql.identifier(name)
            for name in board_df.columns
        ),
        "coalesce(latest.updated_at, start_time) AS status_at",
        "coalesce(n, 0) AS n_updates",
        f"{is_active(status_sql)} AS active_task",
    )


def find_interrupted_tasks(board_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the tasks that are still active but have not finished staging."""
    return get_current_tasks(board_df, updates_df).filter(
        f"active_task AND NOT status <=> '{STAGED}'"
    )


def get_max_task_id(board_df: DataFrame) -> int:
    return board_df.selectExpr("coalesce(max(task_id), 0)").first()[0]


def create_retry_tasks(
    board_df: DataFrame,
    updates_df: DataFrame,
    sources_df: DataFrame,
    now: datetime,
    user: str,
) -> DataFrame:
    """Create a task with the next available id for each failed task that has a known source and no retry yet."""
    if "retry_of" not in board_df.columns:
        board_df = board_df.selectExpr("*", "CAST(NULL AS BIGINT) AS retry_of")
    # Orphaned log entries whose id was later assigned to a retry must not mark that retry as failed.
    failed_df = get_current_tasks(board_df, updates_df).filter(
        f"{is_error()} AND (retry_of IS NULL OR status_at >= start_time)"
    )
    unretried_df = failed_df.selectExpr(
        "task_id AS retry_of", "import_name", "maintainer_role"
    ).join(board_df.select("retry_of").dropna(), "retry_of", "left_anti")
    retryable_df = skew_safe_join(
        unretried_df, sources_df.select("import_name"), ["import_name"], "left_semi"
    )
    return number_all_rows(retryable_df, "retry_of", "place").selectExpr(
        f"{get_max_task_id(board_df)} + place AS task_id",
        "retry_of",
        "import_name",
        f"{sql.timestamp_literal(now)} AS start_time",
        f"{sql.literal(user)} AS maintainer_user",
        "maintainer_role",
    )


def compute_phase_durations(board_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute, per source, how long tasks stay in each status and how often it transitions to an error."""
    phases_df = (
        with_previous_row(
            updates_df.distinct(), ["task_id"], UPDATE_ORDER, ["updated_at", "status"]
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "task_id",
            "previous.status AS phase",
            f"{is_error()} AS failed",
            "CAST(updated_at - previous.updated_at AS DECIMAL(18,6)) AS seconds",
        )
    )
    per_task_df = aggregate(
        phases_df,
        ["task_id", "phase"],
        n="count(*)",
        failed="count_if(failed)",
        total="sum(seconds)",
        most="max(seconds)",
    )
    return aggregate(
        per_task_df.join(
            board_df.select("task_id", "import_name"), "task_id"
        ).withColumnRenamed("phase", "status"),
        ["import_name", "status"],
        n_phases="sum(n)",
        n_failed="sum(failed)",
        mean_seconds="double(sum(total)) / sum(n)",
        max_seconds="double(max(most))",
    )
