"""Infer the record types and field boundaries of fixed-width sources.

Each record type is reduced to a layout with one symbol per position: ``0`` for mostly zeros, ``9`` for digits,
``A`` for uppercase letters, ``a`` for other text and a space for padding. Periods and dashes represent themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quayside.drafting.fields import build_draft_target
from quayside.drafting.keys import (
    MAX_RECORD_TYPES,
    compute_description_costs,
    select_top_record_types,
    build_route,
)
from quayside.functions import sql
from quayside.functions.characters import character_kinds, count_slices
from quayside.operators.frames import aggregate, rebalance_small_input
from quayside.operators.joins import SideTable
from quayside.plans.mapping import Target, TargetColumn, mapping_rows
from quayside.scratch import materialize

_RECORD_TYPE_COLUMNS = ["import_name", "key", "has_variants"]
_MAX_KEY_WIDTH = 4
_DOMINANCE_THRESHOLD = 0.9
_SLICE_COLUMNS = ["import_name", "first", "width"]
_KEY_CARDINALITY_FACTOR = 4
_SHAPE_SQL = "IF(endswith(kinds, 'a'), kinds, kinds || '$')"
_SEGMENT_WIDTH = 8
_CODE_PATTERN = r"'^[\\p{L}0-9]+ *$'"
_MOSTLY_ALPHABETIC_SQL = r"avg(int(key RLIKE '^\\p{L}+$')) > 0.5"

_DATE_PATTERN = r"([09]{4}-[09]{2}-[09]{2}|[09]{2}\.[09]{2}\.[09]{4})"
_FIELD_PATTERN = r" *[09]+\.[09]+| *A?0*9(?:9|0(?!0))*| *A?0+|A?a[a ]*|A+(?!a) *|[^ ] *"

# Map a character to its class, using the layout symbols. The end of a line also counts as a character.
_CHAR_CLASS_SQL = """CASE WHEN char IS NULL THEN 'end' WHEN char IN (' ', '0', '.', '-') THEN char
    WHEN char BETWEEN '1' AND '9' OR char = '+' THEN '9' WHEN char <> lower(char) THEN 'A' ELSE 'a' END"""
_NON_BLANK_COUNT_SQL = "sum(IF(kind = ' ', 0, n))"
_LAYOUT_SYMBOL_SQL = f"""CASE
    WHEN {_NON_BLANK_COUNT_SQL} = 0 THEN ' '
    WHEN sum(IF(kind = '0', n, 0)) >= {_DOMINANCE_THRESHOLD} * {_NON_BLANK_COUNT_SQL} THEN '0'
    WHEN sum(IF(kind = '.', n, 0)) >= {_DOMINANCE_THRESHOLD} * sum(n) THEN '.'
    WHEN sum(IF(kind = '-', n, 0)) >= {_DOMINANCE_THRESHOLD} * sum(n) THEN '-'
    WHEN sum(IF(kind IN ('0', '9', '-'), n, 0)) >= {_DOMINANCE_THRESHOLD} * {_NON_BLANK_COUNT_SQL} THEN '9'
    WHEN sum(IF(kind = 'A', n, 0)) >= {_DOMINANCE_THRESHOLD} * {_NON_BLANK_COUNT_SQL} THEN 'A'
    ELSE 'a' END"""


def fixed_width_targets(records: DataFrame, sources: list[str]) -> list[Target]:
    """Infer the targets of fixed-width sources.

    If a record type code at any offset determines the layout, each record type gets a target, however rare it is.
    Otherwise the source gets a single target.
    """
    lines = records.filter(sql.is_in("import_name", sources))
    lines = lines.selectExpr(
        "import_name", "task_id", "field_values[0] AS line"
    ).dropna()
    offset_expr = sql.switch("import_name", _infer_key_offsets(lines), "0")
    lines = lines.selectExpr(
        "*", f"substr(line, {offset_expr} + 1, {_MAX_KEY_WIDTH}) AS start"
    )
    characters = lines.selectExpr(
        "import_name",
        "start",
        "posexplode(array_append(split(line, ''), string(NULL))) AS (at, char)",
    )
    char_counts = aggregate(
        characters, ["import_name", "start", "at", "char"], n="count(*)"
    )
    char_counts = materialize(
        char_counts.selectExpr("* EXCEPT (char)", f"{_CHAR_CLASS_SQL} AS kind")
    )

    width_expr = sql.switch(
        "import_name", _infer_key_widths(char_counts, offset_expr), "0"
    )
    keyed_lines = lines.selectExpr("*", f"rtrim(left(start, {width_expr})) AS key")
    keyed_lines = keyed_lines.filter(
        rf"{width_expr} = 0 OR key RLIKE '^[\\p{{L}}0-9]+$'"
    )
    counts_by_type = select_top_record_types(
        char_counts.selectExpr("*", f"rtrim(left(start, {width_expr})) AS key"),
        keyed_lines,
        "import_name",
    )
    layouts = _infer_layouts(counts_by_type).selectExpr(
        "*", f"{offset_expr} AS first", f"{width_expr} AS width"
    )
    targets = []
    for source, key, has_variants, layout, key_offset, key_width in sorted(
        mapping_rows(layouts)
    ):
        route = (
            build_route(key, has_variants, "c0", key_width, key_offset + 1)
            if key_width
            else None
        )
        targets.append(
            build_draft_target(
                source,
                _infer_columns(layout, key_offset if key_width else 0, key_width),
                route,
            )
        )
    return targets


def _infer_key_offsets(lines: DataFrame) -> dict[str, str]:
    """Infer each source's routing key offset from the slice that most reduces the description length of line shapes.

    A shape is a line's sequence of character classes. A slice gets no credit for predicting its own positions,
    or for the end of a trailing word, which that word would trivially predict. Among slices with near-best gain
    and not much higher key cardinality, prefer one at the start of the line, then the one that maps the most
    lines, then the longest alphabetic one.
    """
    line_shapes = rebalance_small_input(
        lines.filter("line <> ''").select("import_name", "line")
    )
    line_shapes = line_shapes.withColumn(
        "kinds", arrow_udf(character_kinds, "string")("line")
    )
    line_shapes = materialize(
        line_shapes.selectExpr("import_name", "line", f"{_SHAPE_SQL} AS shape")
    )
    shape_counts = materialize(
        aggregate(line_shapes, ["import_name", "shape"], n="count(*)")
    )
    candidates = SideTable.of(_find_candidate_key_slices(line_shapes, shape_counts))
    baseline_counts = _count_symbols(shape_counts, ["import_name"]).selectExpr(
        "*", "0 AS first", "0 AS width", "'' AS key"
    )
    symbol_counts = _count_symbols_by_key(line_shapes, candidates).unionByName(
        baseline_counts
    )
    costs = materialize(
        compute_description_costs(
            symbol_counts.selectExpr("*", "at AS place"), [*_SLICE_COLUMNS, "place"]
        )
    )
    baseline_costs = costs.filter("width = 0").selectExpr(
        "import_name", "place", "cost AS unkeyed"
    )
    savings_expr = "round(sum(IF(place >= first AND place < first + width, least(unkeyed - cost, 0), unkeyed - cost)), 2)"
    savings = aggregate(
        costs.join(baseline_costs, ["import_name", "place"]),
        _SLICE_COLUMNS,
        saved=savings_expr,
    )
    gains = (
        candidates.join_to(savings, _SLICE_COLUMNS)
        .selectExpr("*", "saved - loss AS gain")
        .filter("gain > 0")
    )
    ranked = gains.selectExpr(
        "*", "max(struct(gain, n_keys)) OVER (PARTITION BY import_name) AS top"
    )
    top_candidates = ranked.filter(
        f"gain >= {_DOMINANCE_THRESHOLD} * top.gain AND n_keys <= {_KEY_CARDINALITY_FACTOR} * top.n_keys"
    )
    best_offset_expr = "string(min(struct(first > 0, loss, IF(of_letters, -width, 0), -gain, first)).first)"
    return dict(
        mapping_rows(aggregate(top_candidates, ["import_name"], first=best_offset_expr))
    )


def _count_slice_values(
    lines: DataFrame, slices: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count occurrences (``n``) of each ``text`` value per slice. A source's slices must have distinct ``first`` offsets."""
    slices_by_source = dict(
        mapping_rows(
            aggregate(
                slices, ["import_name"], slices="collect_list(array(first, width))"
            )
        )
    )
    group_keys = ["import_name", *extra_keys]
    schema = ", ".join(
        [*(f"{name} string" for name in group_keys), "first int, text string, n bigint"]
    )
    partial_counts = lines.select(*group_keys, "line").mapInArrow(
        partial(count_slices, slices=slices_by_source), schema
    )
    return aggregate(partial_counts, [*group_keys, "first", "text"], n="sum(n)")


def _count_symbols(shape_counts: DataFrame, group_keys: list[str]) -> DataFrame:
    """Count occurrences (``n``) of each non-blank ``symbol`` by group and position (``at``).

    Distinct shapes share most of their short segments, so the counts are pre-aggregated by segment.
    """
    segment_starts = shape_counts.selectExpr(
        "*", f"explode(sequence(0, length(shape) - 1, {_SEGMENT_WIDTH})) AS start"
    )
    segments = segment_starts.selectExpr(
        *group_keys,
        "n",
        "start",
        f"substr(shape, start + 1, {_SEGMENT_WIDTH}) AS piece",
    )
    segments = aggregate(segments, [*group_keys, "start", "piece"], n="sum(n)")
    symbols = segments.selectExpr(
        "*", "posexplode(split(piece, '')) AS (step, symbol)"
    ).filter("symbol <> ' '")
    return aggregate(
        symbols.selectExpr("*", "start + step AS at"),
        [*group_keys, "at", "symbol"],
        n="sum(n)",
    )


def _count_symbols_by_key(lines: DataFrame, candidates: SideTable) -> DataFrame:
    """Apply ``_count_symbols`` per candidate slice and ``key``. Lines with no valid code in a slice get a null key.

    Only the widest slice at each offset is counted, since the keys of narrower slices are prefixes of its value.
    """
    join_keys = ["import_name", "first"]
    widest_slices = aggregate(candidates.frame, join_keys, width="max(width)")
    symbol_counts = _count_symbols(
        _count_slice_values(lines, widest_slices, "shape"), [*join_keys, "text"]
    )
    key_expr = (
        f"IF(left(text, width) RLIKE {_CODE_PATTERN}, left(text, width), NULL) AS key"
    )
    return candidates.join_to(symbol_counts, join_keys).selectExpr(
        *_SLICE_COLUMNS, key_expr, "at", "symbol", "n"
    )


def _find_candidate_key_slices(lines: DataFrame, shape_counts: DataFrame) -> DataFrame:
    """Return the slices that start a line or whose targets would cover nearly all lines of their source.

    ``loss`` is the cost in nats of encoding which lines a slice leaves unmapped. A code starts with a letter
    or digit, so ``shape_counts`` is used to prune most offsets before any line is sliced.
    """
    line_counts = aggregate(shape_counts, ["import_name"], n_lines="sum(n)")
    is_candidate = f"first = 0 OR n >= {_DOMINANCE_THRESHOLD} * n_lines"
    symbol_counts = (
        _count_symbols(shape_counts, ["import_name"])
        .filter("symbol IN ('9', 'a')")
        .withColumnRenamed("at", "first")
    )
    offsets = (
        aggregate(symbol_counts, ["import_name", "first"], n="sum(n)")
        .join(line_counts, "import_name")
        .filter(is_candidate)
    )
    slices = (
        _count_slice_values(
            lines, offsets.selectExpr("*", f"{_MAX_KEY_WIDTH} AS width")
        )
        .selectExpr("*", f"explode(sequence(1, {_MAX_KEY_WIDTH})) AS width")
        .selectExpr(*_SLICE_COLUMNS, "left(text, width) AS key", "n")
    )
    key_counts = aggregate(slices, [*_SLICE_COLUMNS, "key"], n="sum(n)").filter(
        f"key RLIKE {_CODE_PATTERN}"
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_SLICE_COLUMNS)} ORDER BY n DESC, key) AS rank"
    top_keys = key_counts.selectExpr("*", rank_expr).filter(
        f"rank <= {MAX_RECORD_TYPES}"
    )
    coverage = aggregate(
        top_keys,
        _SLICE_COLUMNS,
        n="sum(n)",
        n_keys="count(*)",
        of_letters=_MOSTLY_ALPHABETIC_SQL,
    ).join(line_counts, "import_name")
    candidates = coverage.filter(is_candidate)
    return candidates.selectExpr(
        *_SLICE_COLUMNS, "n_keys", "of_letters", "(n_lines - n) * ln(n_lines) AS loss"
    )


def _infer_key_widths(char_counts: DataFrame, offset_expr: str) -> dict[str, str]:
    """Infer, per source, the key width at ``offset_expr`` that best predicts digit, letter and line-end positions.

    Ties go to the longest alphabetic key, or to the shortest key if none is alphabetic.
    """
    keyed_counts = char_counts.selectExpr(
        "*", f"explode(sequence(0, {_MAX_KEY_WIDTH})) AS width"
    ).selectExpr(
        "*", "left(start, width) AS key", "lower(replace(kind, '0', '9')) AS symbol"
    )
    candidate_columns = ["import_name", "width"]
    is_outside_key = f"at - {offset_expr} NOT BETWEEN 0 AND {_MAX_KEY_WIDTH - 1}"
    costs = compute_description_costs(
        keyed_counts.filter(f"{is_outside_key} AND kind <> ' '"), candidate_columns
    )
    keys = keyed_counts.select(*candidate_columns, "key").distinct()
    alphabetic_flags = aggregate(
        keys, candidate_columns, of_letters=_MOSTLY_ALPHABETIC_SQL
    )
    best_width_expr = (
        "string(min(struct(cost, IF(of_letters, -width, width), width)).width)"
    )
    return dict(
        mapping_rows(
            aggregate(
                alphabetic_flags.join(costs, candidate_columns, "left"),
                ["import_name"],
                width=best_width_expr,
            )
        )
    )


def _infer_layouts(char_counts: DataFrame) -> DataFrame:
    """Infer the ``layout`` of each record type, up to the length of its longest line.

    Free text at a position that most lines do not reach is treated as the last field, extending to the end of the line.
    """
    positions = aggregate(
        char_counts.filter("kind <> 'end'"),
        [*_RECORD_TYPE_COLUMNS, "at"],
        reach="sum(n)",
        symbol=_LAYOUT_SYMBOL_SQL,
    )
    type_window = "OVER (PARTITION BY import_name, key)"
    flagged_positions = positions.selectExpr(
        "*",
        f"IF(symbol = 'a' AND 2 * reach < max(reach) {type_window}, at, NULL) AS ragged_at",
    )
    layout_positions = flagged_positions.selectExpr(
        "*", f"min(ragged_at) {type_window} AS last"
    ).filter("last IS NULL OR at <= last")
    return aggregate(
        layout_positions,
        _RECORD_TYPE_COLUMNS,
        layout="listagg(symbol, '') WITHIN GROUP (ORDER BY at)",
    )


def _infer_columns(
    layout: str, key_offset: int, key_width: int
) -> Iterator[TargetColumn]:
    """Split the layout around the key into columns at character class changes. The last extends to the end of the line."""
    spans_before_key = pairwise(
        [*_find_field_starts(layout[:key_offset], 0), key_offset]
    )
    starts = list(_find_field_starts(layout, key_offset + key_width)) or [
        key_offset + key_width
    ]
    for start, end in [*spans_before_key, *zip_longest(starts, starts[1:])]:
        yield TargetColumn(
            f"at {start + 1}", "c0", start + 1, None if end is None else end - start
        )


def _find_field_starts(layout: str, offset: int) -> Iterator[int]:
    """Yield each field's start offset. Dates are matched first, since they may have adjacent digits on both sides."""
    for index, part in enumerate(re.split(_DATE_PATTERN, layout[offset:])):
        is_date = index % 2 == 1
        starts = (
            [0]
            if is_date
            else [field.start() for field in re.finditer(_FIELD_PATTERN, part)]
        )
        yield from (offset + start for start in starts)
        offset += len(part)
