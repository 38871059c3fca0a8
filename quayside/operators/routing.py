"""Routing of records to targets, and reports on unrouted records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate
from quayside.operators.staging import (
    BoundTargets,
    source_targets_sql,
    matching_targets_sql,
)
from quayside.plans.mapping import Mapping
from quayside.sources.deliveries import DELIVERY_KEY, Deliveries


def route(records_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Add ``targets``, the sorted names of all targets whose route matches the record, before row filters."""
    bound = BoundTargets(records_df, mapping, values=False)
    targets_sql = f"sort_array(array_compact({matching_targets_sql(mapping.targets, bound.is_routed)}))"
    return bound.records.selectExpr(*records_df.columns, f"{targets_sql} AS targets")


def audit_routing(deliveries: Deliveries) -> DataFrame:
    """Count each delivery's lines by parsing, routing and staging outcome."""
    mapping = deliveries.mapping
    bound = BoundTargets(deliveries.lines(), mapping, values=False)

    def build_count_sql(targets_sql: str) -> str:
        return f"IF(line_kind = 'record', size(array_compact({targets_sql})), NULL)"

    outcomes_df = bound.records.selectExpr(
        *DELIVERY_KEY,
        "line_kind",
        f"{build_count_sql(matching_targets_sql(mapping.targets, bound.is_routed))} AS routes",
        f"{build_count_sql(matching_targets_sql(mapping.staged_targets, bound.is_routed))} AS offered",
        f"{build_count_sql(matching_targets_sql(mapping.staged_targets, bound.is_staged))} AS staged",
    )
    counts_df = aggregate(
        outcomes_df,
        DELIVERY_KEY,
        n_lines="count(*)",
        n_dropped="count_if(line_kind = 'dropped')",
        n_malformed="count_if(line_kind = 'malformed')",
        n_records="count(routes)",
        n_unrouted="count_if(routes = 0)",
        n_multi="count_if(routes > 1)",
        n_staged="coalesce(sum(staged), 0)",
        n_filtered="coalesce(sum(offered - staged), 0)",
    )
    return counts_df.join(deliveries.summary, DELIVERY_KEY).selectExpr(
        "import_name",
        "task_id",
        "n_lines",
        "n_stored - n_lines AS n_resent",
        *counts_df.columns[3:],
    )


def find_unrouted_values(records_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the routing values of records that match no target, with counts and the first occurrence of each."""
    bound = BoundTargets(records_df, mapping, values=False)
    values_sql = source_targets_sql(
        (target for target in mapping.targets if target.route), bound.routing_value
    )
    is_unrouted = f"size(array_compact({matching_targets_sql(mapping.targets, bound.is_routed)})) = 0"
    unrouted_df = bound.records.selectExpr(
        *DELIVERY_KEY,
        "line_no",
        f"explode(IF({is_unrouted}, array_distinct({values_sql}), NULL)) AS routing_value",
    )
    per_task_df = aggregate(
        unrouted_df,
        [*DELIVERY_KEY, "routing_value"],
        n_records="count(*)",
        line_no="min(line_no)",
    )
    return aggregate(
        per_task_df,
        ["import_name", "routing_value"],
        n_records="sum(n_records)",
        n_tasks="count(*)",
        first_task_id="min(task_id)",
        first_line_no="min_by(line_no, task_id)",
    )
