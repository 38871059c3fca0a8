"""Changes between a source's deliveries: schema drift, row changes, validation findings and error rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.text import clean
from quayside.operators.checks import ALL_CHECKS, find_invalid_rows
from quayside.operators.frames import aggregate, get_latest_records, union_all
from quayside.operators.joins import skew_safe_join
from quayside.operators.lookups import PublishedTables
from quayside.operators.ordering import with_previous_row
from quayside.operators.staging import stage_deliveries
from quayside.scratch import materialize
from quayside.sources.deliveries import DELIVERY_KEY, Deliveries


def detect_schema_drift(deliveries: Deliveries) -> DataFrame:
    """Return each delivery's field names and how they differ from the source's previous delivery."""
    schemas_df = deliveries.summary.select(
        "import_name", "task_id", "field_names"
    ).dropna()
    previous_fields = "coalesce(previous.field_names, field_names)"
    return with_previous_row(
        schemas_df, ["import_name"], ["task_id"], ["task_id", "field_names"]
    ).selectExpr(
        *schemas_df.columns,
        "previous.task_id AS previous_task_id",
        f"sort_array(array_except(field_names, {previous_fields})) AS added",
        f"sort_array(array_except({previous_fields}, field_names)) AS removed",
        f"field_names <> {previous_fields} AS changed",
    )


def diff_consecutive_reports(
    report_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Compare each delivery's findings with the previous delivery's and label them new, recurring or resolved."""
    finding_keys = ["target_table", "target_column", "check_kind", "bad_value"]
    df = _replicate_to_next_task(
        report_df.select(*DELIVERY_KEY, *finding_keys, "n_rows"),
        deliveries_df,
        ["import_name"],
    )
    counts_df = aggregate(
        df,
        ["task_id", *finding_keys],
        n_rows="sum(IF(is_earlier, 0, n_rows))",
        n_rows_before="sum(IF(is_earlier, n_rows, 0))",
    )
    trend_expr = "CASE WHEN n_rows_before = 0 THEN 'new' WHEN n_rows = 0 THEN 'resolved' ELSE 'recurring' END"
    return counts_df.selectExpr(
        "task_id", *finding_keys, f"{trend_expr} AS trend", "n_rows", "n_rows_before"
    )


def detect_row_changes(
    raw_df: DataFrame, key: str, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return the keys added, removed or changed by each task of a raw table, relative to the previous task.

    Values are trimmed and blanks treated as null before comparison. For duplicate keys within a task, the row
    with the highest ``order_col`` is used.
    """
    columns = sorted(columns)
    values_expr = sql.array(clean(sql.identifier(name)) for name in columns)
    cleaned_df = raw_df.selectExpr(
        "task_id", order_col, f"{clean(key)} AS {key}", f"{values_expr} AS content"
    ).dropna(subset=key)
    versions_df = aggregate(
        _replicate_to_next_task(
            get_latest_records(cleaned_df, [key, "task_id"], [order_col]), raw_df, []
        ),
        [key, "task_id"],
        now="any_value(IF(is_earlier, NULL, content), true)",
        before="any_value(IF(is_earlier, content, NULL), true)",
    )
    names_expr = sql.array(map(sql.literal, columns))
    return versions_df.filter("NOT now <=> before").selectExpr(
        "task_id",
        key,
        "CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        f"filter({names_expr}, (name, at) -> now IS NOT NULL AND before IS NOT NULL AND NOT now[at] <=> before[at])"
        " AS changed_columns",
    )


def summarise_monthly_quality(
    deliveries: Deliveries, published: PublishedTables
) -> DataFrame:
    """Aggregate volume and error rate by source and month, dating each delivery by its earliest line."""
    staged_df = materialize(stage_deliveries(deliveries))
    failure_counts = {
        f"n_{kind}_rows": f"count_if(exists(reasons, reason -> startswith(reason, '{kind}:')))"
        for kind in ALL_CHECKS
    }
    metric_dfs = [
        deliveries.summary.selectExpr(
            *DELIVERY_KEY, "trunc(date(received_at), 'month') AS month_start"
        ),
        aggregate(deliveries.malformed(), DELIVERY_KEY, n_malformed="count(*)"),
        aggregate(staged_df, DELIVERY_KEY, n_staged="count(*)"),
        aggregate(
            find_invalid_rows(staged_df, deliveries.mapping, published),
            DELIVERY_KEY,
            **failure_counts,
            n_bad="count(*)",
        ),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_malformed", "n_staged", *failure_counts, "n_bad")
    }
    per_delivery_df = aggregate(
        union_all(metric_dfs), DELIVERY_KEY, month_start="max(month_start)", **sum_exprs
    )
    return aggregate(
        per_delivery_df,
        ["import_name", "month_start"],
        n_deliveries="count(*)",
        **sum_exprs,
    ).selectExpr("* EXCEPT (n_bad)", "try_divide(n_bad, n_staged) AS bad_share")


def _replicate_to_next_task(
    df: DataFrame, tasks_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Emit each row for its own task, plus a copy flagged ``is_earlier`` for the next task in its group."""
    join_keys = [*group_cols, "task_id"]
    next_tasks_df = with_previous_row(
        tasks_df.select(*join_keys).distinct(), group_cols, ["task_id"], ["task_id"]
    ).selectExpr(*group_cols, "task_id AS next_task", "previous.task_id")
    return (
        skew_safe_join(df, next_tasks_df, join_keys, "left")
        .selectExpr(
            "* EXCEPT (task_id, next_task)",
            "stack(2, false, task_id, true, next_task) AS (is_earlier, task)",
        )
        .withColumnRenamed("task", "task_id")
        .dropna(subset="task_id")
    )
