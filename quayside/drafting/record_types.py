"""Detect a source's routing field: the discriminator whose value determines which other fields are populated."""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import DataFrame, Row

from quayside.drafting.fields import build_draft_target
from quayside.drafting.keys import (
    compute_presence_costs,
    select_top_record_types,
    build_route,
)
from quayside.functions import sql
from quayside.operators.frames import aggregate
from quayside.operators.staging import stage
from quayside.plans.mapping import Mapping, Target, mapping_rows
from quayside.scratch import spilled

_FIELD_COLUMNS = ["target_table", "place"]
_KEY_COLUMNS = [*_FIELD_COLUMNS, "key", "has_variants"]


def split_by_record_type(records_df: DataFrame, mapping: Mapping) -> list[Target]:
    """Split each target that has a routing field into one target per routing key; return the others unchanged."""
    if not mapping.staged_targets:
        return list(mapping.targets)
    staged_df = stage(
        records_df, mapping, keep=["task_id", "import_name", "field_names"]
    )
    staged_df = staged_df.selectExpr(
        "target_table", "task_id", "xxhash64(field_names) AS header", "staged_values"
    )
    with spilled(staged_df) as spilled_df:
        non_empty_df = spilled_df.filter("array_max(staged_values) IS NOT NULL")
        # Profile each header separately, since a field missing from a file says nothing about its records.
        costs_df = compute_presence_costs(
            _count_populated_fields(
                _explode_candidate_keys(
                    non_empty_df, _find_routing_candidates(non_empty_df)
                ),
                mapping,
                "header",
            ),
            _FIELD_COLUMNS,
        )
        best_field_df = aggregate(
            costs_df, ["target_table"], places="array(min(struct(cost, place)).place)"
        )
        keyed_df = _explode_candidate_keys(
            non_empty_df, dict(mapping_rows(best_field_df))
        ).filter("place > 0")
        top_types_df = select_top_record_types(
            _count_populated_fields(keyed_df, mapping), keyed_df, "target_table"
        )
        exploded_df = top_types_df.selectExpr(
            *_KEY_COLUMNS, "n", "posexplode(filled) AS (at, n_filled)"
        )
        field_counts_df = aggregate(
            exploded_df, [*_KEY_COLUMNS, "at"], n="sum(n)", filled="sum(n_filled)"
        )
        profiles_df = aggregate(
            field_counts_df,
            [*_KEY_COLUMNS, "n"],
            filled="sort_array(collect_list(struct(at, filled))).filled",
        )
        keys_by_target = {
            name: list(rows)
            for name, rows in groupby(
                sorted(mapping_rows(profiles_df)), key=lambda row: row[0]
            )
        }
    return [
        subtarget
        for target in mapping.targets
        for subtarget in _split_target(target, keys_by_target.get(target.name, []))
    ]


def _find_routing_candidates(staged_df: DataFrame) -> dict[str, list[int]]:
    """Return the positions of each target's candidate routing fields.

    High-cardinality fields are excluded because they identify records rather than record types.
    A constant prepended at position 0 represents having no routing field.
    """
    exploded_df = staged_df.selectExpr(
        "target_table", "posexplode(array_prepend(staged_values, '')) AS (place, key)"
    )
    key_counts_df = aggregate(exploded_df, [*_FIELD_COLUMNS, "key"], n="count(*)")
    candidates_df = aggregate(
        key_counts_df, _FIELD_COLUMNS, records_per_key="avg(n)"
    ).filter("records_per_key > 2 OR place = 0")
    return dict(
        mapping_rows(
            aggregate(
                candidates_df,
                ["target_table"],
                places="sort_array(collect_list(place))",
            )
        )
    )


def _explode_candidate_keys(
    staged_df: DataFrame, positions_by_target: dict[str, list[int]]
) -> DataFrame:
    """Explode each row into one row per candidate position (``place``), with the value at that position as ``key``."""
    position_arrays = {
        name: sql.array(map(str, positions), "INT")
        for name, positions in positions_by_target.items()
    }
    exploded_df = staged_df.selectExpr(
        "*",
        f"explode({sql.switch('target_table', position_arrays, sql.array([], 'INT'))}) AS place",
    )
    return exploded_df.selectExpr(
        "*", "IF(place = 0, '', get(staged_values, place - 1)) AS key"
    )


def _count_populated_fields(
    keyed_df: DataFrame, mapping: Mapping, *group_columns: str
) -> DataFrame:
    """Count records (``n``) and non-null values per field (``filled``), grouped by key and ``group_columns``."""
    column_counts = {
        target.name: len(target.columns) for target in mapping.staged_targets
    }
    non_null_counts_sql = sql.array(
        f"count(get(staged_values, {index}))"
        for index in range(max(column_counts.values()))
    )
    column_count_sql = sql.switch(
        "target_table", {name: str(count) for name, count in column_counts.items()}, "0"
    )
    return aggregate(
        keyed_df,
        [*_FIELD_COLUMNS, "key", *group_columns],
        n="count(*)",
        filled=f"slice({non_null_counts_sql}, 1, {column_count_sql})",
    )


def _split_target(target: Target, keys: list[Row]) -> list[Target]:
    if not any(
        _key_predicts_presence(keys, field_index)
        for field_index in range(len(target.columns))
    ):
        return [target]
    routing_column = target.columns[keys[0].place - 1]
    subtargets = []
    for profile in keys:
        columns = [
            column
            for column, count in zip(target.columns, profile.filled)
            if count and column is not routing_column
        ]
        route = build_route(profile.key, profile.has_variants, routing_column.path)
        subtargets.append(
            build_draft_target(target.source, columns or [routing_column], route)
        )
    return subtargets


def _key_predicts_presence(keys: list[Row], field_index: int) -> bool:
    """Return whether conditioning on the key more than halves the entropy of a field's presence."""

    def total_entropy(n_populated: int, n_records: int) -> float:
        return sum(
            count * math.log(n_records / count)
            for count in (n_populated, n_records - n_populated)
            if count
        )

    baseline_entropy = total_entropy(
        sum(key.filled[field_index] for key in keys), sum(key.n for key in keys)
    )
    return (
        sum(total_entropy(key.filled[field_index], key.n) for key in keys)
        < baseline_entropy / 2
    )
