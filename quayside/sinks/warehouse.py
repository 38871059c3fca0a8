"""Managed Parquet tables in the Spark catalog, addressed by the mapping's ``schema.table`` names."""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField

from quayside.concurrency import run_concurrently
from quayside.functions import sql
from quayside.operators.frames import create_empty_df, union_all
from quayside.plans.mapping import DEFAULT_SCHEMA
from quayside.scratch import new_scratch_path

BACKUP_SUFFIX = "_old"
_INCOMING_SUFFIX = "__incoming"
_OUTGOING_SUFFIX = "__outgoing"
_SWAPPING_SUFFIX = "__swapping"

_schema_lock = threading.Lock()


def split_table_name(table: str) -> tuple[str, str]:
    """Split a name into schema and table, using the default schema for unqualified names."""
    schema, separator, name = table.partition(".")
    return (schema or DEFAULT_SCHEMA, name) if separator else (DEFAULT_SCHEMA, table)


@dataclass(frozen=True)
class Warehouse:
    """A set of schemas that supports a single writer at a time.

    ``root`` is the storage location for new schemas (default: the catalog's warehouse directory). ``prefix``
    is prepended to every schema name, so that multiple warehouses can share a catalog.
    """

    spark: SparkSession
    root: str | None = None
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:10]}_",
        )

    def catalog_name(self, table: str) -> str:
        schema, name = split_table_name(table)
        return f"`{self._catalog_schema(schema)}`.`{_sanitize_catalog_name(name)}`"

    def ensure_schema(self, schema: str) -> None:
        name = self._catalog_schema(schema)
        location_clause = (
            f"LOCATION {sql.literal(f'{self.root}/{name}')}" if self.root else ""
        )
        with _schema_lock:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` {location_clause}")

    def exists(self, table: str) -> bool:
        return self._listed_as(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read the table, even if an interrupted ``replace`` left it under a temporary name."""
        name = self.catalog_name(self._listed_as(table) or table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def read_existing(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, skipping tables that do not exist."""
        return {table: self.read(table) for table in tables if self.exists(table)}

    def sizes(
        self, tables: Iterable[str], count_column: str = "n_rows", suffix: str = ""
    ) -> DataFrame:
        """Count the rows of each existing ``<table><suffix>``, with the unsuffixed name as ``target_table``."""
        count_dfs = [
            create_empty_df(self.spark, f"target_table string, {count_column} bigint")
        ]
        for table in (name for name in tables if self.exists(name + suffix)):
            name_expr = f"{sql.literal(table)} AS target_table"
            count_dfs.append(
                self.read(table + suffix).selectExpr(
                    name_expr, f"count(*) AS {count_column}"
                )
            )
        return union_all(count_dfs)

    def partition_values(self, table: str) -> set[str]:
        """Return the values of the table's last partition column from the catalog."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.catalog_name(table)}"
        ).collect()
        return {row.partition.rpartition("=")[2] for row in partitions}

    def create_view(self, view: str, query: str) -> None:
        self.ensure_schema(split_table_name(view)[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {query}")

    def create(
        self,
        table: str,
        fields: Iterable[StructField],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create the table and its schema if they do not exist."""
        if self._recover(table):
            return
        self.ensure_schema(split_table_name(table)[0])
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name(table)} ({_build_column_ddl(fields)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause}"
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        may_add: Sequence[str] = (),
    ) -> None:
        """Append by column name in one commit, filling columns missing from ``df`` with null.

        Columns missing from the table are added if listed in ``may_add`` and raise ``ValueError`` otherwise.
        """
        self.create(table, df.schema, partition_by)
        if new_columns := self._new_columns(table, df, may_add):
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(table)} ADD COLUMNS ({_build_column_ddl(new_columns)})"
            )
        self._insert(table, df, overwrite=False)

    def check_append(
        self, table: str, df: DataFrame, may_add: Sequence[str] = ()
    ) -> None:
        """Validate column names and types without changing any data, raising the same errors as ``append``."""
        if self._recover(table):
            self._new_columns(table, df, may_add)
            self._insert(table, df.limit(0), overwrite=False)

    def append_new(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        task_bounds: tuple[int, int] | None = None,
        may_add: Sequence[str] = (),
    ) -> None:
        """Append the rows whose ``keys`` are not in the table, so retrying a full or partial run is idempotent.

        The first key must be a task ID. Its range, ``task_bounds``, is computed from ``df`` if omitted and is
        pushed down to the scan to skip older files.
        """
        existing_df = self.read(table) if self.exists(table) else None
        if existing_df is not None and set(keys) <= set(existing_df.columns):
            min_task_id, max_task_id = (
                task_bounds
                or df.selectExpr(f"min({keys[0]})", f"max({keys[0]})").first()
            )
            if min_task_id is None:
                return
            existing_keys_df = existing_df.filter(
                f"{keys[0]} BETWEEN {min_task_id} AND {max_task_id}"
            ).select(*keys)
            if not existing_keys_df.isEmpty():
                df = df.join(existing_keys_df, list(keys), "left_anti")
        self.append(table, df, may_add=may_add)

    def replace(self, table: str, df: DataFrame, keep_backup: bool = False) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.replace_all({table: df}, keep_backup)

    def replace_all(
        self,
        dfs_by_table: Mapping[str, DataFrame],
        keep_backup: bool = False,
        before_swap: Callable[[], None] | None = None,
    ) -> None:
        """Overwrite multiple tables as a unit.

        All data is written to temporary tables and swapped in last, so a failure leaves every table unchanged.
        With ``keep_backup``, the previous contents are kept as ``<table>_old``, replacing any older backup.
        """
        run_concurrently(
            self.spark,
            [
                partial(self._write_aside, table, df)
                for table, df in dfs_by_table.items()
            ],
        )
        if before_swap:
            before_swap()
        with ExitStack() as rollback:
            existing_tables = list(filter(self._recover, dfs_by_table))
            renames = [(table, table + _OUTGOING_SUFFIX) for table in existing_tables]
            for old_name, new_name in renames + [
                (table + _INCOMING_SUFFIX, table) for table in dfs_by_table
            ]:
                self._rename(old_name, new_name)
                rollback.callback(self._rename, new_name, old_name)
            rollback.pop_all()
        for table in existing_tables:
            if keep_backup:
                self._recover(table + BACKUP_SUFFIX)
                self.drop(table + BACKUP_SUFFIX)
                self._rename(table + _OUTGOING_SUFFIX, table + BACKUP_SUFFIX)
            self.drop(table + _OUTGOING_SUFFIX)

    def restore(self, table: str) -> None:
        """Swap a table with its backup using only renames. Both remain readable if the swap is interrupted."""
        backup_table = table + BACKUP_SUFFIX
        temp_table = table + _SWAPPING_SUFFIX
        if not (self._recover(table) and self._recover(backup_table)):
            raise ValueError(f"{table} has no backup")
        for old_name, new_name in (
            (table, temp_table),
            (backup_table, table),
            (temp_table, backup_table),
        ):
            self._rename(old_name, new_name)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(table)}")

    def rewrite_partitions(
        self, table: str, partitions: Sequence[Row], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping those that have no rows in it."""
        if not partitions:
            return
        non_empty_partitions = set(
            df.select(*partitions[0].asDict()).distinct().collect()
        )
        if non_empty_partitions:
            self.overwrite_partitions(table, df)
        self.drop_partitions(
            table,
            [
                partition
                for partition in partitions
                if partition not in non_empty_partitions
            ],
        )

    def drop_partitions(self, table: str, partitions: Sequence[Row]) -> None:
        if partitions:
            specs = ", ".join(
                f"PARTITION ({', '.join(_build_equality_predicates(partition))})"
                for partition in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(table)} DROP IF EXISTS {specs}"
            )

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert(table, df, overwrite=True)

    def _write_aside(self, table: str, df: DataFrame) -> None:
        self.drop(table + _INCOMING_SUFFIX)
        self.append(table + _INCOMING_SUFFIX, df)
        if self._recover(table):
            self.drop(table + _OUTGOING_SUFFIX)

    def _new_columns(
        self, table: str, df: DataFrame, may_add: Sequence[str]
    ) -> list[StructField]:
        existing_columns = {
            column.lower()
            for column in self.spark.table(self.catalog_name(table)).columns
        }
        new_columns = [
            field for field in df.schema if field.name.lower() not in existing_columns
        ]
        if unexpected_columns := [
            field.name for field in new_columns if field.name not in may_add
        ]:
            raise ValueError(f"{table} has no column {', '.join(unexpected_columns)}")
        return new_columns

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        name = self.catalog_name(table)
        input_columns = {column.lower() for column in df.columns}
        table_columns = self.spark.table(name).columns
        aligned_df = df.selectExpr(
            *(
                sql.identifier(c) if c.lower() in input_columns else "NULL"
                for c in table_columns
            )
        )
        aligned_df.write.insertInto(name, overwrite=overwrite)

    def _catalog_schema(self, schema: str) -> str:
        return _sanitize_catalog_name(self.prefix + schema)

    def _listed_as(self, table: str) -> str | None:
        candidates = (
            table,
            table + _OUTGOING_SUFFIX,
            table.removesuffix(BACKUP_SUFFIX) + _SWAPPING_SUFFIX,
        )
        return next(
            (
                name
                for name in candidates
                if self.spark.catalog.tableExists(self.catalog_name(name))
            ),
            None,
        )

    def _recover(self, table: str) -> bool:
        """Before a write, recover a table left under a temporary name. Return whether the table exists."""
        current_name = self._listed_as(table)
        if current_name not in (table, None):
            self._rename(current_name, table)
        return current_name is not None

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name(table)} RENAME TO {self.catalog_name(new_name)}"
        )


def build_partition_predicate(partitions: Iterable[Row]) -> str:
    """Build a SQL predicate matching the partitions, with one IN list on the last column per partition prefix."""
    values_by_prefix: dict[tuple[str, ...], list[str]] = {}
    for partition in partitions:
        values_by_prefix.setdefault(
            (*_build_equality_predicates(partition)[:-1], partition.__fields__[-1]), []
        ).append(partition[-1])
    predicates = (
        " AND ".join([*prefix, sql.is_in(last_column, values)])
        for (*prefix, last_column), values in values_by_prefix.items()
    )
    return " OR ".join(predicates) or "false"


def _build_equality_predicates(partition: Row) -> list[str]:
    return [
        f"{name} = {sql.literal(value)}" for name, value in partition.asDict().items()
    ]


def _build_column_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{sql.identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def _sanitize_catalog_name(name: str) -> str:
    """Lowercase the name. If it has invalid characters, replace them and append a hash to avoid collisions."""
    lowered = name.lower()
    sanitized = re.sub("[^a-z0-9_]", "_", lowered)
    return (
        sanitized
        if sanitized and sanitized == lowered
        else f"{sanitized}_{hashlib.sha256(lowered.encode()).hexdigest()[:8]}"
    )
