"""Merge-on-read tables that track the latest version of each key through batch upserts."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from quayside.functions import sql
from quayside.operators.frames import get_latest_records
from quayside.scratch import measure
from quayside.sinks.warehouse import Warehouse

_DELTA = "delta"


@dataclass(frozen=True)
class KeyedTable:
    """A table exposing the row with the highest ``version`` per key, unless that row matches ``deleted_when``.

    Each upsert appends its rows as one delta partition, and reads select the latest version across all deltas, so
    late-arriving batches are safe. Once a level has ``fan_in`` deltas, they are compacted into one at the next level.
    Both the number of deltas and the write amplification therefore grow logarithmically with the number of batches.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    version: Sequence[str]
    deleted_when: str = "false"
    fan_in: int = 8

    def create(self, template_df: DataFrame) -> None:
        """Create the table if it does not exist, using the schema of a batch or streaming DataFrame."""
        self.warehouse.create(
            self.name, template_df.withColumn(_DELTA, lit("")).schema, [_DELTA]
        )

    def read(self) -> DataFrame:
        return self._newest(self.warehouse.read(self.name)).filter(
            f"NOT ({self.deleted_when})"
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``. Deltas are named by content hash, so a replayed batch reuses its existing delta."""
        checksums = (
            f"bit_xor(xxhash64({seed}, to_json(struct(*)), *))" for seed in (0, 1)
        )
        changes_df, metrics = measure(
            self._newest(changes_df),
            n="count(*)",
            content=f"array({', '.join(checksums)})",
        )
        if not metrics["n"]:
            return
        deltas = self.warehouse.partition_values(self.name)
        if (delta_name := _build_delta_name(0, metrics["content"])) not in deltas:
            self._write(delta_name, changes_df)
        self._compact(deltas | {delta_name})

    def _compact(self, deltas: set[str]) -> None:
        """Compact each full level into a single delta at the next level.

        The merged delta is written before its inputs are dropped; reads deduplicate the overlap in the meantime.
        """
        for level in count():
            level_deltas = sorted(
                name for name in deltas if name.startswith(f"{level}_")
            )
            if len(level_deltas) < self.fan_in:
                return
            merged_df = self._newest(
                self.warehouse.read(self.name).filter(sql.is_in(_DELTA, level_deltas))
            )
            if len(level_deltas) == len(deltas):
                merged_df = merged_df.filter(f"NOT ({self.deleted_when})")
            self._write(_build_delta_name(level + 1, level_deltas), merged_df)
            self.warehouse.drop_partitions(
                self.name, [Row(**{_DELTA: name}) for name in level_deltas]
            )
            deltas = self.warehouse.partition_values(self.name)

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df.drop(_DELTA), self.keys, self.version)

    def _write(self, delta_name: str, df: DataFrame) -> None:
        self.warehouse.overwrite_partitions(
            self.name, df.withColumn(_DELTA, lit(delta_name))
        )


def _build_delta_name(level: int, content: Sequence) -> str:
    return f"{level}_{hashlib.sha256(repr(list(content)).encode()).hexdigest()[:24]}"
