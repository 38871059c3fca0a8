"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from quayside.scratch import measure

BROADCAST_LIMIT_SETTING = "spark.quayside.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16
_SMALL_TABLE_ROWS = 100
# Salts are hash-partitioned, so many small salt buckets are needed to load the partitions evenly.
_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class SideTable:
    """The smaller side of a join, materialized once with size metrics collected in the same pass.

    It is broadcast if its measured size is within ``spark.quayside.broadcastBytes``. Otherwise both
    sides are shuffled by ``salted_join``.
    """

    frame: DataFrame
    facts: dict[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, **aggregates: str) -> SideTable:
        """Materialize ``rows``, collecting size metrics and any extra SQL ``aggregates`` into ``facts``."""
        row_bytes = (
            f"octet_length(string(struct(*))) + {_BYTES_PER_FIELD * len(rows.columns)}"
        )
        return cls(
            *measure(
                rows,
                n_rows="count(*)",
                n_bytes=f"coalesce(sum({row_bytes}), 0)",
                **aggregates,
            )
        )

    @property
    def is_empty(self) -> bool:
        return self.facts["n_rows"] == 0

    @property
    def fits_broadcast(self) -> bool:
        limit = self.frame.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.facts["n_bytes"] <= int(limit)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> SideTable:
        """Return a filtered or projected copy of this table. The metrics in ``facts`` are kept as upper bounds."""
        return replace(self, frame=transform(self.frame))

    def join_evenly(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like ``join_to`` but without salting, for keys that are not skewed."""
        return rows.join(
            broadcast(self.frame) if self.fits_broadcast else self.frame,
            list(keys),
            how,
        )

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` (the left side) to this table with an inner, left, semi or anti join."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.frame), list(keys), how)
        return salted_join(rows, self.frame, keys, how)


def salted_join(
    rows: DataFrame, side_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting each hot key of ``rows`` across several tasks.

    One scan of the key columns finds the hot keys. Only their rows in ``side_df`` are replicated, and ``rows``
    is never persisted. A row's salt is derived from its partition ID, so it is stable across task retries.
    """
    keys = list(keys)
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    salt_counts = _compute_salt_counts(rows.select(key_hash.alias("key")))
    if not salt_counts:
        return rows.join(side_df, keys, how)
    salts_by_hash = map_from_arrays(
        lit(list(salt_counts)).cast("array<bigint>"), lit(list(salt_counts.values()))
    )
    n_salts = coalesce(try_element_at(salts_by_hash, key_hash), lit(1))
    salted_df = rows.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_df = side_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_counts(hashes_df: DataFrame) -> dict[int, int]:
    """Return the number of salts for each ``key`` that would fill over half an average shuffle partition."""
    n_partitions = int(hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_key_counts = dict(
        hashes_df.rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(2 * n_partitions + 1)
    )
    rows_per_partition = top_key_counts.pop(None, 0) / n_partitions
    hot_key_counts = {
        key: count
        for key, count in top_key_counts.items()
        if count > max(rows_per_partition / 2, _SMALL_TABLE_ROWS)
    }
    return {
        key: math.ceil(_SALTS_PER_PARTITION * count / rows_per_partition)
        for key, count in hot_key_counts.items()
    }


def skew_safe_join(
    rows: DataFrame, side_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``side_df`` that has few rows per key."""
    return SideTable.of(side_df).join_to(rows, keys, how)


def filter_by_tasks(rows: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``tasks_df``, pushing the ``task_id`` range down to the scan."""
    task_keys = SideTable.of(
        tasks_df.distinct(), low="min(task_id)", high="max(task_id)"
    )
    in_range_df = rows.filter(
        col("task_id").between(task_keys.facts["low"], task_keys.facts["high"])
    )
    return task_keys.join_to(in_range_df, tasks_df.columns, "left_semi")
