"""Tables whose rows belong to import tasks and are replaced or deleted per task."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.functions import sql
from quayside.operators.frames import create_empty_df
from quayside.operators.joins import SideTable
from quayside.sinks.warehouse import Warehouse, build_partition_predicate

LOAD_ID_COLUMN = "load_id"
_SUCCESSOR = "successor"


@dataclass(frozen=True)
class TaskTable:
    """A table with a ``task_id`` column, partitioned by ``partition_by`` and load ID.

    Partitioning by task would create millions of small files. Partitioning by load makes new tasks a plain append,
    and deleting individual tasks rewrites only the loads that contain them. Once ``max_loads`` is reached, the
    smaller half of the loads is compacted into one.

    Rows are replaced in three steps: journal the old rows' keys and the new load ID, write the new load, then
    delete the old rows. Reads exclude the old rows if and only if the new load exists, so after a failure or
    interruption at any point, readers see either the old rows or the new ones.
    """

    warehouse: Warehouse
    name: str
    schema: str
    partition_by: Sequence[str] = ()
    max_loads: int = 200

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.warehouse.spark, self.schema)
        existing_df = self.warehouse.read(self.name)
        if journal := self._journal_in_force():
            existing_df = _exclude_tasks(existing_df, *journal)
        return existing_df.select(*self.columns)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        """Replace the rows matching ``keys_df`` with ``df`` and return the new rows, read back from the table."""
        if self._settle():
            self._merge_small_loads()
        load_id = self._supersede(keys_df, df)
        return (
            self.warehouse.read(self.name)
            .filter(f"{LOAD_ID_COLUMN} = '{load_id}'")
            .select(*self.columns)
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df``, using all of its columns as the join key."""
        if self._settle():
            delete_keys = _build_owner_side_table(keys_df)
            self._remove(delete_keys, self._holders(delete_keys))

    def delete_where(self, condition: str) -> None:
        """Delete the rows matching ``condition``."""
        if self._settle():
            existing_df = self.warehouse.read(self.name)
            partitions = self._partitions_of(existing_df.filter(condition))
            retained_df = existing_df.filter(
                build_partition_predicate(partitions)
            ).filter(f"({condition}) IS NOT TRUE")
            self.warehouse.rewrite_partitions(self.name, partitions, retained_df)

    def update(self, condition: str, assignments: Mapping[str, str]) -> None:
        """Set columns to the SQL expressions in ``assignments`` for the rows matching ``condition``."""
        if not self._settle():
            return
        existing_df = self.warehouse.read(self.name)
        if partitions := self._partitions_of(existing_df.filter(condition)):
            update_exprs = {
                name: F.expr(f"IF({condition}, {expr}, {sql.identifier(name)})")
                for name, expr in assignments.items()
            }
            self.warehouse.overwrite_partitions(
                self.name,
                existing_df.filter(build_partition_predicate(partitions)).withColumns(
                    update_exprs
                ),
            )

    @property
    def _journal(self) -> str:
        return f"{self.name}__superseded"

    def _supersede(self, keys_df: DataFrame, df: DataFrame) -> str:
        load_id = uuid.uuid4().hex[:16]
        delete_keys = _build_owner_side_table(keys_df) if self.exists() else None
        if partitions := delete_keys and self._holders(delete_keys):
            self.warehouse.replace(
                self._journal, delete_keys.frame.withColumn(_SUCCESSOR, lit(load_id))
            )
        self.warehouse.append(
            self.name,
            df.select(*self.columns, lit(load_id).alias(LOAD_ID_COLUMN)),
            self._layout,
        )
        if partitions:
            self._remove(delete_keys, partitions)
            self.warehouse.drop(self._journal)
        return load_id

    def _journal_in_force(self) -> tuple[SideTable, str] | None:
        """Return the delete keys and new load ID of a replacement interrupted after writing its load, if any."""
        if not self.warehouse.exists(self._journal):
            return None
        journal_df = self.warehouse.read(self._journal)
        load_id = journal_df.first()[_SUCCESSOR]
        is_committed = load_id in self.warehouse.partition_values(self.name)
        return (
            (_build_owner_side_table(journal_df.drop(_SUCCESSOR)), load_id)
            if is_committed
            else None
        )

    def _settle(self) -> bool:
        """Complete or discard any interrupted replacement before a write. Return whether the table exists."""
        if not self.exists():
            return False
        if journal := self._journal_in_force():
            delete_keys, load_id = journal
            self._remove(
                delete_keys,
                [
                    partition
                    for partition in self._holders(delete_keys)
                    if partition[LOAD_ID_COLUMN] != load_id
                ],
            )
        self.warehouse.drop(self._journal)
        return True

    def _merge_small_loads(self) -> None:
        if len(self.warehouse.partition_values(self.name)) < self.max_loads:
            return
        existing_df = self.warehouse.read(self.name)
        smallest_loads = (
            existing_df.groupBy(LOAD_ID_COLUMN)
            .count()
            .orderBy("count", LOAD_ID_COLUMN)
            .take(self.max_loads // 2 + 1)
        )
        compacted_df = existing_df.filter(
            sql.is_in(LOAD_ID_COLUMN, (row[LOAD_ID_COLUMN] for row in smallest_loads))
        )
        self._supersede(compacted_df.select(LOAD_ID_COLUMN), compacted_df)

    @property
    def _layout(self) -> list[str]:
        return [*self.partition_by, LOAD_ID_COLUMN]

    def _holders(self, delete_keys: SideTable) -> list[Row]:
        """Return the partitions that contain rows matching ``delete_keys``."""
        if delete_keys.is_empty:
            return []
        existing_df = self.warehouse.read(self.name)
        join_keys = delete_keys.frame.columns
        if "low" in delete_keys.facts:
            existing_df = existing_df.filter(
                col("task_id").between(
                    delete_keys.facts["low"], delete_keys.facts["high"]
                )
            )
        key_partitions_df = existing_df.select(
            *dict.fromkeys(join_keys + self._layout)
        ).distinct()
        return self._partitions_of(
            delete_keys.join_evenly(key_partitions_df, join_keys, "left_semi")
        )

    def _remove(self, delete_keys: SideTable, partitions: list[Row]) -> None:
        if partitions:
            retained_df = _exclude_tasks(
                self.warehouse.read(self.name).filter(
                    build_partition_predicate(partitions)
                ),
                delete_keys,
            )
            self.warehouse.rewrite_partitions(self.name, partitions, retained_df)

    def _partitions_of(self, df: DataFrame) -> list[Row]:
        """Collect the distinct partition values in ``df``: at most ``max_loads`` per source or target."""
        return df.select(*self._layout).distinct().collect()


def _build_owner_side_table(keys_df: DataFrame) -> SideTable:
    bounds = (
        {"low": "min(task_id)", "high": "max(task_id)"}
        if "task_id" in keys_df.columns
        else {}
    )
    return SideTable.of(keys_df.distinct(), **bounds)


def _exclude_tasks(
    df: DataFrame, delete_keys: SideTable, retained_load_id: str | None = None
) -> DataFrame:
    if retained_load_id is None:
        return delete_keys.join_to(df, delete_keys.frame.columns, "left_anti")
    is_retained = col(LOAD_ID_COLUMN) == retained_load_id
    return df.filter(is_retained).unionByName(
        _exclude_tasks(df.filter(~is_retained), delete_keys)
    )
