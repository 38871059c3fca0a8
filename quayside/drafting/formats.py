"""Detect each source's file format: lines to skip, delimiter, header row and JSON content."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.fields import count_occurrences, collapse_quoted_sections
from quayside.functions.regex import escape, translate_pattern
from quayside.operators.frames import aggregate
from quayside.operators.joins import SideTable
from quayside.plans.mapping import Mapping, Source, mapping_rows
from quayside.sources.deliveries import (
    DELIVERY_KEY,
    LINE_KEY,
    Deliveries,
    apply_line_steps,
)

# Non-data lines: blank lines, comments and page markers.
_NOISE_LINE_PATTERNS = {"blank": "^ *$", "comment": "^#", "page_mark": "^-- "}
# A delimiter is a common separator character or a symmetric three-character sequence such as |~|.
_DELIMITER_PATTERN = r'([|~^])[^\w\s"]\1|[\t,;|¦^~]'
_MIN_CONSISTENCY_RATIO = 0.6


def infer_sources(lines: DataFrame) -> tuple[Mapping, set[str]]:
    """Return the inferred settings of every source in ``lines`` and the names of the JSON Lines sources."""
    votes: dict[str, dict[str, int]] = {}
    for row in mapping_rows(_count_format_votes(lines)):
        votes.setdefault(row.import_name, {})[row.vote] = row.n_lines
    sources, json_sources = [], set()
    for name, counts in sorted(votes.items()):
        steps = [
            f"/{pattern}/d"
            for kind, pattern in _NOISE_LINE_PATTERNS.items()
            if counts.pop(kind, 0)
        ]
        primary_format, *other_formats = sorted(
            counts, key=lambda vote: (-counts[vote], vote)
        ) or ["whole"]
        if primary_format in ("whole", "json"):
            json_sources |= {name} if primary_format == "json" else set()
            sources.append(Source(name, pre_import_steps="\n".join(steps) or None))
        else:
            steps += [
                f"s/ ?{escape(fmt)} ?/{primary_format}/g"
                for fmt in other_formats
                if fmt not in ("whole", "json", ",")
            ]
            sources.append(
                Source(
                    name,
                    primary_format,
                    has_headers=True,
                    pre_import_steps="\n".join(steps) or None,
                )
            )
    with_headers = _detect_sources_with_headers(
        lines, Mapping(tuple(source for source in sources if source.has_headers))
    )
    return (
        Mapping(
            tuple(
                replace(source, has_headers=source.name in with_headers)
                for source in sources
            )
        ),
        json_sources,
    )


def _count_format_votes(lines: DataFrame) -> DataFrame:
    """Count lines per source and detected format (``vote``).

    All data lines in a file count toward one format: JSON, its most consistent delimiter, or undelimited (``whole``).
    """
    noise_cases = " ".join(
        f"WHEN line_text RLIKE {sql.literal(translate_pattern(pattern).text)} THEN '{kind}'"
        for kind, pattern in _NOISE_LINE_PATTERNS.items()
    )
    classified_lines = lines.selectExpr(
        *DELIVERY_KEY,
        f"CASE {noise_cases} WHEN startswith(ltrim(line_text), '{{') THEN 'json' ELSE 'whole' END AS kind",
        f"{collapse_quoted_sections('line_text')} AS text",
    )
    delimiters_expr = f"array_distinct(regexp_extract_all(IF(kind = 'whole', text, ''), {sql.literal(_DELIMITER_PATTERN)}, 0))"
    format_candidates = classified_lines.selectExpr(
        "*", f"explode(array_append({delimiters_expr}, kind)) AS mark"
    ).selectExpr(
        *DELIVERY_KEY,
        "mark",
        f"IF(mark = kind, 0, {count_occurrences('text', 'mark')}) AS per_line",
    )
    file_stats = aggregate(
        aggregate(format_candidates, [*DELIVERY_KEY, "mark", "per_line"], n="count(*)"),
        DELIVERY_KEY,
        best="max(IF(per_line > 0, struct(n, length(mark), per_line, mark), NULL))",
        **{
            kind: f"sum(IF(mark = '{kind}', n, 0))"
            for kind in ("json", "whole", *_NOISE_LINE_PATTERNS)
        },
    )
    format_expr = f"""CASE WHEN json > whole THEN 'json'
                      WHEN best.n >= whole * {_MIN_CONSISTENCY_RATIO} THEN best.mark ELSE 'whole' END"""
    stack_args = ", ".join(
        [
            format_expr,
            "json + whole",
            *(f"'{kind}', {kind}" for kind in _NOISE_LINE_PATTERNS),
        ]
    )
    votes = file_stats.selectExpr(
        "import_name",
        f"stack({len(_NOISE_LINE_PATTERNS) + 1}, {stack_args}) AS (vote, n)",
    )
    return aggregate(votes.filter("n > 0"), ["import_name", "vote"], n_lines="sum(n)")


def _detect_sources_with_headers(lines: DataFrame, mapping: Mapping) -> set[str]:
    """Return the sources in which most files start with a header row.

    A first line is a header if every field contains a letter and none contains five consecutive digits.
    """
    is_header = r"forall(field_names, name -> name RLIKE '\\p{L}' AND NOT name RLIKE '[0-9]{5}')"
    lines = lines.filter(sql.is_in("import_name", mapping.source_names))
    first_line_keys = aggregate(
        apply_line_steps(lines, mapping).filter("NOT dropped"),
        DELIVERY_KEY,
        line_no="min(line_no)",
    )
    first_lines = SideTable.of(first_line_keys).join_evenly(
        lines, LINE_KEY, "left_semi"
    )
    header_ratios = aggregate(
        Deliveries.of(first_lines, mapping).summary,
        ["import_name"],
        share=f"avg(int({is_header}))",
    )
    return {
        row.import_name for row in mapping_rows(header_ratios.filter("share > 0.5"))
    }
