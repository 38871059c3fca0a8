"""Prerequisites for publishing a target: its database schema and its lookup dependencies."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate, union_all
from quayside.operators.graphs import transitive_closure
from quayside.plans.mapping import DEFAULT_SCHEMA, WORKING_SCHEMA
from quayside.scratch import materialize


def get_required_schemas(sources_df: DataFrame, routers_df: DataFrame) -> DataFrame:
    """Return the schemas required in each target database, including the working schema, with their target tables."""
    database_cols = ["target_host", "target_port", "target_database"]
    schema_expr = f"translate(substring_index(target_table, '.', 1), '{ascii_uppercase}', '{ascii_lowercase}')"
    target_schemas_df = routers_df.join(sources_df, "import_name").selectExpr(
        *database_cols,
        f"IF(instr(target_table, '.') > 1, {schema_expr}, '{DEFAULT_SCHEMA}') AS schema_name",
        "target_table",
    )
    working_schemas_df = sources_df.selectExpr(
        *database_cols, f"'{WORKING_SCHEMA}' AS schema_name"
    )
    return aggregate(
        union_all([target_schemas_df, working_schemas_df]),
        [*database_cols, "schema_name"],
        target_tables="sort_array(collect_set(target_table))",
    )


def compute_load_order(routers_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Assign each target a ``load_level`` higher than those of its transitive dependencies, listed in ``needs``.

    The level is null if the target is part of a cycle or depends on one.
    """
    targets_df = routers_df.selectExpr("target_table AS origin")
    edges_df = materialize(
        columns_df.filter("lookup_column IS NOT NULL AND lookup_table <> target_table")
        .join(routers_df, ["target_table", "import_name"], "left_semi")
        .selectExpr("target_table AS origin", "lookup_table AS node")
        .join(targets_df.selectExpr("origin AS node"), "node", "left_semi")
    )
    dependencies_df = materialize(transitive_closure(edges_df))
    cycle_nodes_df = dependencies_df.filter("origin = node").select("node")
    blocked_df = dependencies_df.join(cycle_nodes_df, "node", "left_semi").selectExpr(
        "origin", "true AS is_stuck"
    )
    levels_df = transitive_closure(
        edges_df.join(blocked_df, "origin", "left_anti"), longest=True
    ).select("origin", "hops")
    return aggregate(
        union_all([targets_df, dependencies_df.drop("hops"), blocked_df, levels_df]),
        ["origin"],
        load_level="IF(bool_or(is_stuck), NULL, coalesce(max(hops), 0))",
        needs="sort_array(collect_list(nullif(node, origin)))",
    ).withColumnRenamed("origin", "target_table")
