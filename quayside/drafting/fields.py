"""Infer initial targets for sources with named fields: delimited files and JSON Lines."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.json_text import scalar_paths
from quayside.operators.frames import aggregate
from quayside.operators.joins import skew_safe_join
from quayside.plans.mapping import Route, Target, TargetColumn, mapping_rows
from quayside.scratch import materialize

# Arrays and objects over these size limits, or at the maximum depth, are treated as values and not flattened.
_MAX_ELEMENTS = 32
_MAX_KEYS = 500
_MAX_DEPTH = 32


def infer_delimited_targets(summary: DataFrame, sources: list[str]) -> list[Target]:
    """Build one target per source with every field name in its deliveries, ordered by average position."""
    layouts = summary.filter(sql.is_in("import_name", sources))
    fields = layouts.selectExpr("import_name", "posexplode(field_names) AS (at, name)")
    field_positions = aggregate(fields, ["import_name", "name"], at="avg(at)").select(
        "import_name", "at", "name"
    )
    return [
        build_draft_target(
            source,
            (
                TargetColumn(row.name, '"' + row.name.replace('"', '""') + '"')
                for row in rows
            ),
        )
        for source, rows in groupby(
            sorted(mapping_rows(field_positions)), key=lambda row: row.import_name
        )
    ]


def infer_json_target(records: DataFrame, source: str) -> Target:
    """Build a target with one column per scalar JSON path found in any record.

    An array or object that is too large or too deeply nested to flatten becomes a single column.
    """
    documents = records.filter(f"import_name = {sql.literal(source)}").selectExpr(
        "field_values[0]"
    )
    extracted_paths = documents.mapInArrow(
        partial(scalar_paths, max_depth=_MAX_DEPTH), "steps array<string>"
    )
    paths = materialize(extracted_paths.distinct())
    path_steps = paths.selectExpr("*", "posexplode(steps) AS (depth, step)").selectExpr(
        "*", "slice(steps, 1, depth) AS parent"
    )
    is_wide = (
        f"count(*) > {_MAX_KEYS} OR count(try_cast(step AS INT)) > {_MAX_ELEMENTS}"
    )
    wide_parents = aggregate(
        path_steps.select("parent", "step").distinct(), ["parent"], is_wide=is_wide
    ).filter("is_wide")
    flagged_steps = skew_safe_join(path_steps, wide_parents, ["parent"], "left")
    truncated_paths = (
        aggregate(
            flagged_steps, ["steps"], path="nvl(min(IF(is_wide, parent, NULL)), steps)"
        )
        .select("path")
        .distinct()
    )
    columns = []
    for [steps] in sorted(mapping_rows(truncated_paths)):
        path = (
            "->>".join(["->".join(["c0::json", *steps[:-1]]), *steps[-1:]])
            if steps
            else "c0"
        )
        columns.append(TargetColumn(" ".join(steps), path))
    return build_draft_target(source, columns)


def build_draft_target(
    source: str, columns: Iterable[TargetColumn], route: Route | None = None
) -> Target:
    """Build a target named after its source and route, with normalized, unique column names."""
    columns_by_name: dict[str, TargetColumn] = {}
    for column in columns:
        name = re.sub(r"[\W_]+", "_", column.name.lower()).strip("_") or "field"
        while name in columns_by_name:
            name += "_2"
        columns_by_name[name] = replace(column, name=name)
    return Target(
        f"{source}.{route.key if route else 'records'}",
        source,
        tuple(columns_by_name.values()),
        route,
    )
