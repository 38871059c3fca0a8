"""Exchange clustering: assign units, such as words, to classes that maximise class bigram likelihood.

Spark stores the bigram counts and, on each sweep, aggregates every unit's neighbours by their current class. Tasks
then process units block by block, greedily moving each to the class with the highest gain under a local copy of
the class matrix. As in Uszkoreit and Brants, "Distributed Word Clustering", the classes of neighbours and of units
in other blocks stay fixed until the counts are recomputed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import is_run_start
from quayside.llm.batches import map_groups
from quayside.operators.frames import aggregate
from quayside.scratch import spilled

# Unit 0 marks text boundaries and is always the only member of class 0.
BOUNDARY = 0

# Each row holds ``size`` sorted cells from one block: the first cell index, packed index deltas and packed counts.
CELL_SCHEMA = "block bigint, size bigint, first bigint, steps binary, counts binary"

_MIN_GAIN_PER_TOKEN = 0.002
_UNITS_PER_BLOCK = 4096
_TOKENS_PER_BLOCK = 1 << 19
_CELLS_PER_ROW = 4096


@dataclass(frozen=True)
class BlockLayout:
    """Round-robin assignment of units to task-sized blocks. It depends on the corpus, not on its partitioning.

    Counts are cells of a matrix with one line (matrix row) per unit, where each block's lines are contiguous.
    """

    n_units: int
    n_blocks: int

    @classmethod
    def of(cls, n_units: int, n_tokens: int) -> BlockLayout:
        return cls(
            n_units,
            min(
                n_units,
                math.ceil(
                    max(n_units / _UNITS_PER_BLOCK, n_tokens / _TOKENS_PER_BLOCK)
                ),
            ),
        )

    @property
    def n_lines(self) -> int:
        """The number of matrix lines per block."""
        return math.ceil(self.n_units / self.n_blocks)

    def line_of(self, units: np.ndarray) -> np.ndarray:
        offset, block = np.divmod(units, self.n_blocks)
        return block * self.n_lines + offset

    def unit_of(self, lines: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(lines, self.n_lines)
        return offset * self.n_blocks + block

    def packed(
        self, cells: np.ndarray, counts: np.ndarray, width: int
    ) -> Iterator[tuple]:
        """Pack sorted cell indices (``line * width + column``) and their counts into ``CELL_SCHEMA`` rows."""
        block_ids = cells // (self.n_lines * width)
        is_row_start = is_run_start(block_ids)
        is_row_start[::_CELLS_PER_ROW] = True
        deltas = np.diff(cells, prepend=0) * ~is_row_start
        for start, end in pairwise(
            [*np.flatnonzero(is_row_start).tolist(), len(cells)]
        ):
            yield int(block_ids[start]), end - start, int(
                cells[start]
            ), _downcast_to_bytes(deltas[start:end]), _downcast_to_bytes(
                counts[start:end]
            )


def build_neighbour_rows(
    pairs: np.ndarray, counts: np.ndarray, layout: BlockLayout
) -> Iterator[pa.RecordBatch]:
    """Convert distinct bigram keys (``first * n_units + second``) and their counts to ``CELL_SCHEMA`` rows.

    A successor's column is its unit id; a predecessor's column is its unit id plus ``n_units``.
    """
    (first, second), width = np.divmod(pairs, layout.n_units), 2 * layout.n_units
    successor_cells = layout.line_of(first) * width + second
    cells = np.concatenate(
        [successor_cells, layout.line_of(second) * width + first + layout.n_units]
    )
    order = cells.argsort()
    return _to_record_batches(
        layout.packed(cells[order], np.tile(counts, 2)[order], width)
    )


def exchange_classes(
    neighbours: DataFrame,
    layout: BlockLayout,
    initial_classes: np.ndarray,
    n_classes: int,
    max_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ``initial_classes`` and return the best class assignment found and its class bigram counts.

    ``neighbours`` may contain multiple counts per cell. They are merged once up front, so the cost of a sweep is
    bounded by the number of distinct bigrams, regardless of corpus size. Only the class assignments and the class
    matrix are collected to the driver.
    """
    history = []
    classes = initial_classes.astype(np.min_scalar_type(2 * n_classes))
    with spilled(_merge_neighbour_counts(neighbours, layout)) as merged:
        for sweep in range(max_sweeps + 1):
            with spilled(
                _count_contexts(merged, layout, classes, n_classes)
            ) as contexts:
                matrix = _build_class_matrix(contexts, layout, classes, n_classes)
                bigrams = matrix[:, :n_classes]
                history.append((mutual_information(bigrams), classes, bigrams))
                if sweep == max_sweeps or (
                    sweep and history[-1][0] - history[-2][0] < _MIN_GAIN_PER_TOKEN
                ):
                    break
                classes = _reassign_classes(contexts, layout, classes, matrix)
    return max(history, key=lambda result: result[0])[1:]


def mutual_information(bigrams: np.ndarray) -> float:
    """Return the log-likelihood gain of the class bigram model over the unigram model, in nats per token."""
    total = bigrams.sum()
    marginal_terms = (
        _x_log_x(bigrams.sum(axis=0)).sum() + _x_log_x(bigrams.sum(axis=1)).sum()
    )
    return float(_x_log_x(bigrams).sum() - marginal_terms + _x_log_x(total)) / max(
        total, 1
    )


def _merge_neighbour_counts(neighbours: DataFrame, layout: BlockLayout) -> DataFrame:
    return map_groups(
        neighbours,
        "block",
        lambda rows: layout.packed(*_sum_packed_rows(rows), 2 * layout.n_units),
        CELL_SCHEMA,
    )


def _count_contexts(
    merged: DataFrame, layout: BlockLayout, classes: np.ndarray, n_classes: int
) -> DataFrame:
    """Count each unit's neighbours by class, with successor columns first and predecessor columns second."""
    width = 2 * n_classes

    def sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_columns = np.concatenate([classes, classes + n_classes])
        for batch in batches:
            rows = []
            for cells, counts in map(_unpack_row, _iter_rows(batch)):
                lines, neighbour_columns = np.divmod(cells, len(class_columns))
                rows += layout.packed(
                    *_sum_by_cell(
                        lines * width + class_columns[neighbour_columns], counts
                    ),
                    width,
                )
            yield from _to_record_batches(rows)

    return merged.mapInArrow(sum_by_class, CELL_SCHEMA)


def _build_class_matrix(
    contexts: DataFrame, layout: BlockLayout, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Sum the context counts of the units in each class into a dense matrix."""
    width = 2 * n_classes

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_classes * width, np.int64)
        for cells, counts in map(
            _unpack_row, chain.from_iterable(map(_iter_rows, batches))
        ):
            lines, columns = np.divmod(cells, width)
            np.add.at(
                sums,
                classes[layout.unit_of(lines)].astype(np.int64) * width + columns,
                counts,
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums > 0]})

    totals = aggregate(
        contexts.mapInArrow(sum_partition, "cell bigint, n bigint"),
        ["cell"],
        n="sum(n)",
    ).toArrow()
    matrix = np.zeros((n_classes, width))
    matrix.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return matrix


def _reassign_classes(
    contexts: DataFrame, layout: BlockLayout, classes: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Run one sweep over every block and return the updated class of each unit."""
    width = matrix.shape[1]

    def reassign_block(rows: Iterator[tuple]) -> Iterator[tuple]:
        cells, counts = _sum_packed_rows(rows)
        block = int(cells[0]) // (layout.n_lines * width)
        block_classes = classes[block :: layout.n_blocks]
        block_contexts = np.bincount(
            cells % (layout.n_lines * width), counts, len(block_classes) * width
        ).reshape(-1, width)
        yield block, _sweep_block(block_contexts, block_classes, matrix).tobytes()

    results = map_groups(
        contexts, "block", reassign_block, "block bigint, classes binary"
    ).collect()
    new_classes = classes.copy()
    for block, packed_classes in results:
        new_classes[block :: layout.n_blocks] = np.frombuffer(
            packed_classes, classes.dtype
        )
    return new_classes


def _sweep_block(
    contexts: np.ndarray, classes: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Reassign each unit in a block to the class that maximises the likelihood, most frequent units first."""
    # The appended column holds the row total, whose term is subtracted from the objective.
    unit_counts, class_counts = (
        np.column_stack([counts, counts.sum(axis=1)]) for counts in (contexts, matrix)
    )
    signs = np.append(np.ones(matrix.shape[1]), -1)
    classes = classes.copy()
    terms = _x_log_x(class_counts)
    for unit in np.argsort(-unit_counts[:, -1], kind="stable").tolist():
        nonzero_columns = unit_counts[unit].nonzero()[0]
        if classes[unit] == BOUNDARY or not len(nonzero_columns):
            continue
        nonzero_counts = unit_counts[unit, nonzero_columns]
        current_class = classes[unit]
        candidate_counts = class_counts[:, nonzero_columns] + nonzero_counts
        candidate_counts[current_class] -= 2 * nonzero_counts
        gains = (_x_log_x(candidate_counts) - terms[:, nonzero_columns]) @ signs[
            nonzero_columns
        ]
        gains[current_class], gains[BOUNDARY] = -gains[current_class], -np.inf
        best_class = gains.argmax()
        if gains[best_class] > gains[current_class] + 1e-9:
            classes[unit] = best_class
            for class_id, sign in (current_class, -1), (best_class, 1):
                class_counts[class_id] += sign * unit_counts[unit]
                terms[class_id] = _x_log_x(class_counts[class_id])
    return classes


def _downcast_to_bytes(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpack_row(row: tuple) -> tuple[np.ndarray, np.ndarray]:
    _, size, first, *packed = row
    deltas, counts = (
        np.frombuffer(buffer, f"u{len(buffer) // size}").astype(np.int64)
        for buffer in packed
    )
    return first + deltas.cumsum(), counts


def _sum_packed_rows(rows: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Sum packed rows by cell, aggregating incrementally so that duplicates of a hot unit do not fill memory."""
    buffered, n_unmerged = [], 0
    for cells, counts in map(_unpack_row, rows):
        buffered.append((cells, counts))
        n_unmerged += len(cells)
        if n_unmerged > max(2 * _TOKENS_PER_BLOCK, len(buffered[0][0])):
            buffered = [_sum_by_cell(*map(np.concatenate, zip(*buffered)))]
            n_unmerged = 0
    return _sum_by_cell(*map(np.concatenate, zip(*buffered)))


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells in ascending order and the total count of each."""
    order = cells.argsort()
    starts = np.flatnonzero(is_run_start(cells[order]))
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return (tuple(value.as_py() for value in row) for row in zip(*batch.columns))


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    if columns := list(zip(*rows)):
        yield pa.record_batch(
            list(map(pa.array, columns)), ["block", "size", "first", "steps", "counts"]
        )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
