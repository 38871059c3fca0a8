"""Reconcile deliveries against their control totals: the declared record count and total amount."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.casts import cast_to
from quayside.operators.frames import aggregate, union_all
from quayside.operators.staging import stage
from quayside.plans.mapping import Mapping
from quayside.sources.deliveries import Deliveries


@dataclass(frozen=True)
class ControlTotals:
    """Settings for a ``source`` whose ``control`` target declares each delivery's ``detail`` row count and total."""

    source: str
    control: str
    count_column: str
    total_column: str
    detail: str
    amount_column: str
    decimals: int = 2


def reconcile(
    lines_df: DataFrame, mapping: Mapping, config: ControlTotals
) -> DataFrame:
    """Return the declared and actual count and amount of each delivery, with a ``verdict``.

    Multiple control rows are summed. Sums are exact and ignore nulls and values that fail to cast. The verdict is
    the first that applies of ``no_totals``, ``count_differs``, ``amount_differs`` and ``balanced``.
    """
    deliveries = Deliveries.of(lines_df, mapping.only([config.source]))
    required_columns = {config.count_column, config.total_column, config.amount_column}
    targets = {
        target.name: replace(
            target,
            columns=tuple(c for c in target.columns if c.name in required_columns)
            or target.columns[:1],
        )
        for target in deliveries.mapping.only_targets(
            [config.control, config.detail]
        ).staged_targets
    }

    def build_sum_expr(table: str, column: str, decimals: int) -> str:
        position = targets[table].position(column) if table in targets else None
        value = (
            "NULL"
            if position is None
            else cast_to(
                f"get(staged_values, {position})",
                targets[table].columns[position].type_name,
            )
        )
        return f"sum(IF(target_table = {sql.literal(table)}, try_cast({value} AS DECIMAL(38,{decimals})), NULL))"

    staged_df = stage(
        deliveries.records(),
        Mapping(deliveries.mapping.sources, tuple(targets.values())),
    )
    return aggregate(
        union_all([deliveries.keys, staged_df]),
        ["task_id"],
        stated_count=f"bigint({build_sum_expr(config.control, config.count_column, 0)})",
        found_count=f"count_if(target_table = {sql.literal(config.detail)})",
        stated_amount=build_sum_expr(
            config.control, config.total_column, config.decimals
        ),
        found_amount=f"coalesce({build_sum_expr(config.detail, config.amount_column, config.decimals)}, 0)",
    ).selectExpr(
        "*",
        """CASE WHEN stated_count IS NULL OR stated_amount IS NULL THEN 'no_totals'
                WHEN stated_count <> found_count THEN 'count_differs'
                WHEN stated_amount <> found_amount THEN 'amount_differs' ELSE 'balanced' END AS verdict""",
    )
