"""Filter rows by line number, avoiding a shuffle where possible."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, collect_set

from quayside.operators.joins import SideTable
from quayside.operators.ordering import BLOCK_COLUMN, get_block_id, get_block_offset

_OFFSETS_COLUMN = "_places"


@dataclass(frozen=True)
class LineSet:
    """A set of line numbers, stored as one compact array of offsets per block.

    Each line takes two bytes, so millions of lines can still be broadcast. Larger sets use a shuffle join by block.
    """

    _blocks: SideTable

    @classmethod
    def of(cls, lines: DataFrame) -> LineSet:
        """Build a set from all ``line_no`` values. The other columns of ``lines`` define the numbering scope."""
        group_columns = [name for name in lines.columns if name != "line_no"]
        blocks = lines.withColumn(BLOCK_COLUMN, get_block_id("line_no")).groupBy(
            *group_columns, BLOCK_COLUMN
        )
        return cls(
            SideTable.of(
                blocks.agg(
                    collect_set(get_block_offset("line_no")).alias(_OFFSETS_COLUMN)
                )
            )
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose line number is in the set."""
        return self._chosen(df, listed=True)

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose line number is not in the set."""
        return self._chosen(df, listed=False)

    def _chosen(self, df: DataFrame, listed: bool) -> DataFrame:
        join_keys = [
            name for name in self._blocks.frame.columns if name != _OFFSETS_COLUMN
        ]
        joined_df = self._blocks.join_evenly(
            df.withColumn(BLOCK_COLUMN, get_block_id("line_no")), join_keys, "left"
        )
        is_in_set = array_contains(
            _OFFSETS_COLUMN, get_block_offset("line_no")
        ).eqNullSafe(True)
        return joined_df.filter(is_in_set if listed else ~is_in_set).select(*df.columns)
