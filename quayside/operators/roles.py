"""Role-based access control. A principal's effective roles are itself and all directly or transitively granted roles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.operators.frames import aggregate, union_all
from quayside.operators.graphs import transitive_closure, find_reachable_nodes
from quayside.operators.joins import SideTable, skew_safe_join
from quayside.operators.ordering import number_rows
from quayside.plans.mapping import mapping_rows
from quayside.scratch import materialize

ROLE_KEY = ["maintainer_role"]


def resolve_effective_roles(grants_df: DataFrame) -> DataFrame:
    """Return the sorted effective ``roles`` and their count for every user and role (``holder``)."""
    inherited_df = (
        transitive_closure(_grant_edges(grants_df))
        .filter("origin <> node")
        .selectExpr("origin AS holder", "node AS role")
    )
    memberships_df = inherited_df.union(
        _principal_names(grants_df).select("name", "name")
    )
    return aggregate(
        memberships_df,
        ["holder"],
        roles="sort_array(collect_list(role))",
        n_roles="int(count(*))",
    )


def get_reader_roles(grants_df: DataFrame, reader: str) -> DataFrame:
    """Return each ``maintainer_role`` the reader holds, with the length of the shortest grant chain to it."""
    return find_reachable_nodes(_grant_edges(grants_df), [reader]).selectExpr(
        "node AS maintainer_role", "hops AS grant_depth"
    )


def filter_visible_rows(df: DataFrame, grants_df: DataFrame, reader: str) -> DataFrame:
    """Keep the rows whose ``maintainer_role`` the reader holds, and add ``grant_depth``."""
    return skew_safe_join(df, get_reader_roles(grants_df, reader), ROLE_KEY)


def filter_visible_child_rows(
    df: DataFrame, sources_df: DataFrame, grants_df: DataFrame, reader: str
) -> DataFrame:
    """Keep the rows whose source, identified by ``import_name``, is visible to the reader."""
    visible_sources_df = filter_visible_rows(sources_df, grants_df, reader).select(
        "import_name"
    )
    return skew_safe_join(df, visible_sources_df, ["import_name"], "left_semi")


def list_tasks(
    board_df: DataFrame,
    sources_df: DataFrame,
    grants_df: DataFrame,
    reader: str,
    enabled_roles: Iterable[str],
) -> DataFrame:
    """List the tasks visible under the enabled roles that the reader holds, numbered newest first per source."""
    roles = SideTable.of(
        get_reader_roles(grants_df, reader).filter(
            sql.is_in("maintainer_role", enabled_roles)
        )
    )
    visible_sources_df = roles.join_to(sources_df, ROLE_KEY, "left_semi").select(
        "import_name"
    )
    tasks_df = skew_safe_join(
        roles.join_to(board_df, ROLE_KEY, "left_semi"),
        visible_sources_df,
        ["import_name"],
        "left_semi",
    )
    return number_rows(
        tasks_df, ["import_name"], "task_id", "list_position", descending=True
    ).selectExpr(
        "task_id",
        "import_name",
        "list_position",
        "maintainer_role",
        "replace(left(string(start_time), 16), '-', '/') AS started",
        "status",
    )


def summarise_visibility_by_reader(
    sources_df: DataFrame, grants_df: DataFrame, child_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each principal's visible ``sources``, plus a count of visible rows for each key of ``child_dfs``.

    The grant graph is traversed in reverse from the few roles that own a source, avoiding a full transitive closure.
    """
    count_dfs = [
        aggregate(df, ["import_name"], **{name: "count(*)"})
        for name, df in child_dfs.items()
    ]
    sums = {name: f"coalesce(sum({name}), 0)" for name in child_dfs}
    combined_df = union_all([sources_df.select("import_name", *ROLE_KEY), *count_dfs])
    per_source_df = aggregate(
        combined_df, ["import_name"], origin="max(maintainer_role)", **sums
    )
    per_role_df = aggregate(
        per_source_df.dropna(subset="origin"),
        ["origin"],
        sources="collect_list(import_name)",
        **sums,
    )
    owner_roles = [
        row.maintainer_role for row in mapping_rows(sources_df.select(*ROLE_KEY))
    ]
    visible_df = skew_safe_join(
        _find_role_holders(grants_df, owner_roles), per_role_df, ["origin"]
    )
    readers_df = (
        _principal_names(grants_df)
        .join(visible_df, "name", "left")
        .withColumnRenamed("name", "reader")
    )
    return aggregate(
        readers_df,
        ["reader"],
        sources="sort_array(flatten(collect_list(sources)))",
        **sums,
    )


def audit_task_roles(
    board_df: DataFrame, sources_df: DataFrame, grants_df: DataFrame
) -> DataFrame:
    """Return the tasks whose user lacks the role the task ran under or the role that owns its source."""
    owners_df = sources_df.selectExpr("import_name", "maintainer_role AS source_role")
    access_keys = ["maintainer_user", "maintainer_role", "source"]
    tasks_df = board_df.selectExpr(
        "task_id", "maintainer_user", "maintainer_role", "array(import_name) AS source"
    )
    # Deduplicate so that each (user, role, source) is checked once, however many tasks share it.
    access_df = (
        tasks_df.select(*access_keys)
        .distinct()
        .selectExpr("*", "source[0] AS import_name")
    )
    access_df = SideTable.of(
        skew_safe_join(access_df, owners_df, ["import_name"], "left")
    ).frame

    edges_df = _grant_edges(grants_df)
    principals_df = (
        access_df.selectExpr("maintainer_user AS origin")
        .union(edges_df.select("node"))
        .distinct()
    )
    granted_roles_df = transitive_closure(
        skew_safe_join(edges_df, principals_df, ["origin"], "left_semi")
    )
    required_roles_df = access_df.selectExpr(
        *access_keys,
        "maintainer_user AS origin",
        "posexplode(array(maintainer_role, source_role)) AS (which, node)",
    )
    has_role_template = "IF(which = {}, origin = node OR hops IS NOT NULL, NULL)"
    violations_df = aggregate(
        required_roles_df.join(granted_roles_df, ["origin", "node"], "left"),
        access_keys,
        holds_task_role=f"max({has_role_template.format(0)})",
        holds_source_role=f"max({has_role_template.format(1)})",
    ).filter("NOT holds_task_role OR NOT holds_source_role")
    return skew_safe_join(tasks_df, violations_df, access_keys).select(
        "task_id", "maintainer_user", "holds_task_role", "holds_source_role"
    )


def _find_role_holders(grants_df: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Return each principal (``name``) that holds one of a small set of roles, with that role as ``origin``.

    Users far outnumber roles and are leaf nodes, so they are excluded from the traversal and joined afterwards.
    """
    member_edges_df = _grant_edges(grants_df).selectExpr(
        "node AS origin", "origin AS node"
    )
    granted_roles_df = member_edges_df.selectExpr("origin AS node").distinct()
    role_edges_df = materialize(
        skew_safe_join(member_edges_df, granted_roles_df, ["node"], "left_semi")
    )
    reachable_df = find_reachable_nodes(role_edges_df, roles).selectExpr(
        "origin", "node AS via"
    )
    members_df = skew_safe_join(
        member_edges_df.selectExpr("origin AS via", "node AS name"),
        reachable_df,
        ["via"],
    )
    return members_df.select("origin", "name").union(reachable_df).distinct()


def _grant_edges(grants_df: DataFrame) -> DataFrame:
    return grants_df.filter("member_name <> role_name").selectExpr(
        "member_name AS origin", "role_name AS node"
    )


def _principal_names(grants_df: DataFrame) -> DataFrame:
    return grants_df.selectExpr(
        "explode(array(member_name, role_name)) AS name"
    ).distinct()
