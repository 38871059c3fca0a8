"""Propagate key changes to the rows that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate
from quayside.operators.graphs import find_terminal_nodes
from quayside.operators.joins import SideTable, skew_safe_join
from quayside.scratch import materialize


def remap_keys(
    df: DataFrame, changes: SideTable, key_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` by mapping ``key_column`` from ``old`` to ``new`` in ``changes``.

    Unmatched keys keep their value. All changes apply at once and never chain, so two keys can be swapped.
    """
    key_mapping = changes.narrowed(
        lambda changes_df: changes_df.selectExpr(f"old AS {key_column}", "new AS _new")
    )
    return key_mapping.join_to(df, [key_column], "left").selectExpr(
        *df.columns, f"coalesce(_new, {key_column}) AS {output_column}"
    )


def get_current_successors(
    history_df: DataFrame,
    code_column: str,
    successor_column: str,
    valid_from_column: str,
) -> DataFrame:
    """Map each code (``old``) to its latest row's successor (``new``). Ties go to the lowest successor, nulls last."""
    sort_key = f"{valid_from_column} IS NULL, -unix_date({valid_from_column}), {successor_column} IS NULL, {successor_column} AS new"
    codes_df = history_df.withColumnRenamed(code_column, "old").dropna(subset="old")
    return aggregate(codes_df, ["old"], new=f"min(struct({sort_key})).new")


def resolve_successors(successors_df: DataFrame) -> DataFrame:
    """Resolve each ``old`` code to its ``final_code``, with an ``outcome`` of resolved, dangling or cycle."""
    successors_df = materialize(successors_df)
    final_codes_df = successors_df.filter("new IS NULL").selectExpr(
        "old", "'resolved' AS outcome", "old AS final_code"
    )
    terminals_df = find_terminal_nodes(
        successors_df.dropna().selectExpr("old AS origin", "new AS node")
    )
    resolved_df = final_codes_df.selectExpr("old AS node", "outcome").join(
        terminals_df.select("node").distinct(), "node", "left_semi"
    )
    superseded_df = skew_safe_join(
        terminals_df, resolved_df, ["node"], "left"
    ).selectExpr(
        "origin",
        "coalesce(outcome, IF(node IS NULL, 'cycle', 'dangling'))",
        "node",
        "hops",
    )
    return final_codes_df.selectExpr("*", "0 AS n_hops").union(superseded_df)
