"""Jobs that map superseded building codes to their successors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.text import clean
from quayside.operators.joins import SideTable
from quayside.operators.keys import (
    get_current_successors,
    remap_keys,
    resolve_successors,
)
from quayside.sources.tables import LEASE_ROW_KEY, TableReader


def remap_building_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Remap each lease's building code to its successor, if one exists."""
    tables = TableReader(spark, folder)
    leases = tables["raw_leases"].selectExpr(
        *LEASE_ROW_KEY, f"{clean('unit_ref', 1, 10)} AS old_code"
    )
    remapped = remap_keys(
        leases,
        SideTable.of(_get_building_successors(tables).dropna()),
        "old_code",
        "new_code",
    )
    return remapped.selectExpr("*", "NOT new_code <=> old_code AS remapped")


def resolve_successor_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each building code to its final successor, so that a bulk remap needs only one pass."""
    return resolve_successors(
        _get_building_successors(TableReader(spark, folder))
    ).withColumnRenamed("old", "building_code")


def _get_building_successors(tables: TableReader) -> DataFrame:
    return get_current_successors(
        tables["buildings"], "building_code", "successor_code", "valid_from"
    )
