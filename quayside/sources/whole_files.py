"""From the decoded lines of whole files to deliveries. In whole files a quoted field may span lines."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.functions.fields import has_open_quote
from quayside.operators.frames import aggregate
from quayside.operators.joins import SideTable
from quayside.operators.ordering import BLOCK_COLUMN, get_block_id
from quayside.plans.mapping import Mapping
from quayside.scratch import spilled
from quayside.sources.deliveries import (
    DELIVERY_KEY,
    LINE_KEY,
    Deliveries,
    apply_line_steps,
    is_delimited_expr,
)

_FILE_PARTITION_CLAUSE = "PARTITION BY task_id, import_name"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class DecodedFiles:
    """Decoded ``lines``, the ``deliveries`` that they form, and the ``unreadable`` files with a ``reason``."""

    lines: DataFrame
    deliveries: Deliveries
    unreadable: DataFrame

    @property
    def keys(self) -> DataFrame:
        """Task and source of each file that has lines or is unreadable."""
        return (
            self.lines.select(*DELIVERY_KEY)
            .union(self.unreadable.select(*DELIVERY_KEY))
            .distinct()
        )

    def refusals(self) -> DataFrame:
        """The files that are unreadable or have a malformed line, with the ``reason``."""
        return self.unreadable.union(self.deliveries.refusals())


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of the readable files, and the unreadable files with their ``reason``."""
    unreadable = decoded.filter("problem IS NOT NULL").selectExpr(
        *DELIVERY_KEY, "problem AS reason"
    )
    return decoded.filter("problem IS NULL").drop("problem"), unreadable


@contextmanager
def open_files(decoded: DataFrame, mapping: Mapping) -> Iterator[DecodedFiles]:
    """Prepare decoded files for the length of a ``with`` block. They are read repeatedly and should be stored.

    The lines are shuffled and copied only if a quoted field somewhere spans lines.
    """
    lines, unreadable = split_decoded(decoded)
    toggle = f"IF({is_delimited_expr(mapping)} AND {has_open_quote('line_text')}, line_no, NULL) AS toggle"
    kept = apply_line_steps(lines, mapping).filter("NOT dropped")
    prepared = kept.selectExpr(*LINE_KEY, "line_text", toggle).withColumn(
        BLOCK_COLUMN, get_block_id("line_no")
    )
    blocks = SideTable.of(_compute_block_quote_state(prepared))
    with ExitStack() as working_files:
        if not blocks.is_empty:
            prepared = working_files.enter_context(
                spilled(_merge_quoted_lines(prepared, blocks))
            )
        yield DecodedFiles(
            lines, Deliveries.of(prepared, mapping, prepared=True), unreadable
        )


def _merge_quoted_lines(lines: DataFrame, blocks: SideTable) -> DataFrame:
    """Join each line that ends inside quotes with those after it, under the first one's ``line_no``.

    A line with an odd number of quotes toggles the quoting. A line is a continuation exactly if an odd
    number of toggles precede it, and its record then starts at the last of them. Both are running
    aggregates, so they are taken per block and carried across blocks; no task reads a whole file.
    """
    in_block = f"OVER ({_FILE_PARTITION_CLAUSE}, {BLOCK_COLUMN} ORDER BY line_no {_PRECEDING_ROWS_FRAME})"
    counted = lines.selectExpr(
        "*",
        f"count(toggle) {in_block} AS n_toggles",
        f"max(toggle) {in_block} AS last_toggle",
    )
    placed = blocks.join_evenly(
        counted, [*DELIVERY_KEY, BLOCK_COLUMN], "left"
    ).selectExpr(
        "*",
        """IF((n_toggles % 2 = 1) <> (open_since IS NOT NULL),
              coalesce(last_toggle, open_since), toggle) AS record_start""",
    )
    # A quote that never closes spoils its file; its first line shows that without gathering the rest.
    parts = placed.filter(
        "record_start IS NOT NULL AND NOT coalesce(line_no > never_closed, false)"
    )
    joined = aggregate(
        parts,
        [*DELIVERY_KEY, "record_start"],
        line_text="array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\\n')",
    )
    return (
        placed.filter("record_start IS NULL")
        .select(*LINE_KEY, "line_text")
        .union(joined)
    )


def _compute_block_quote_state(lines: DataFrame) -> DataFrame:
    """For each block that an open quote touches: where the one open on entry began, and one never closed."""
    blocks = aggregate(
        lines, [*DELIVERY_KEY, BLOCK_COLUMN], n="count(toggle)", last="max(toggle)"
    )
    earlier = f"OVER ({_FILE_PARTITION_CLAUSE} ORDER BY {BLOCK_COLUMN} {_PRECEDING_ROWS_FRAME})"
    whole_file = f"OVER ({_FILE_PARTITION_CLAUSE})"
    states = blocks.selectExpr(
        "*",
        f"IF(sum(n) {earlier} % 2 = 1, max(last) {earlier}, NULL) AS open_since",
        f"IF(sum(n) {whole_file} % 2 = 1, max(last) {whole_file}, NULL) AS never_closed",
    )
    return states.filter("n > 0 OR open_since IS NOT NULL").drop("n", "last")
