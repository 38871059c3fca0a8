"""Load raw text into the working tables without staging or validating it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from quayside.concurrency import run_concurrently
from quayside.functions.unpacking import CODECS
from quayside.operators.frames import aggregate
from quayside.operators.ordering import number_rows
from quayside.operators.routing import route
from quayside.operators.steps import RAW_TABLE_NAME_SQL
from quayside.plans.mapping import WHOLE_LINE_DELIMITERS, Mapping, Source, mapping_rows
from quayside.scratch import materialize, spilled
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import UNROUTED, WorkingTables
from quayside.sources.deliveries import (
    DELIVERY_KEY,
    Deliveries,
    select_named_fields,
    to_single_field_records,
)
from quayside.sources.folders import decode_folder, list_folder_sources
from quayside.sources.uploads import decode_uploads
from quayside.sources.whole_files import DecodedFiles, open_files, split_decoded


def snapshot_raw(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Overwrite each delivery's raw records, all or nothing, and return a load summary per delivery."""
    stored, first_bad_lines = run_concurrently(
        warehouse.spark,
        [
            lambda: WorkingTables(warehouse).raw.replace(
                deliveries.keys, deliveries.well_formed().records()
            ),
            lambda: materialize(
                aggregate(
                    deliveries.malformed(), DELIVERY_KEY, first_bad_line="min(line_no)"
                )
            ),
        ],
    )
    return (
        deliveries.summary.join(
            aggregate(stored, DELIVERY_KEY, n_rows="count(*)"), DELIVERY_KEY, "left"
        )
        .join(first_bad_lines, DELIVERY_KEY, "left")
        .selectExpr(
            "import_name",
            "task_id",
            f"{RAW_TABLE_NAME_SQL} AS raw_table",
            "coalesce(array_size(field_names), 0) AS n_fields",
            "well_formed AS loaded",
            "first_bad_line",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )


def load_leniently(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Store all records, and set the malformed lines aside for repair; return those."""
    working = WorkingTables(warehouse)
    _, malformed = run_concurrently(
        warehouse.spark,
        [
            partial(working.raw.replace, deliveries.keys, deliveries.records()),
            partial(working.malformed.replace, deliveries.keys, deliveries.malformed()),
        ],
    )
    return malformed


def store_routed(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Write each record to the partition of every target it is routed to, or to ``UNROUTED`` if there is none.

    Returns each stored record once, with all its ``targets``.
    """
    partitions_expr = f"IF(size(targets) = 0, array('{UNROUTED}'), targets)"
    exploded = route(deliveries.records(), deliveries.mapping).selectExpr(
        "*", f"explode({partitions_expr}) AS target_table"
    )
    stored = WorkingTables(warehouse).routed.replace(deliveries.keys, exploded)
    return stored.filter(f"target_table = {partitions_expr}[0]").drop("target_table")


def unpack_uploads(
    warehouse: Warehouse, uploads: DataFrame, mapping: Mapping
) -> DataFrame:
    """Return the numbered lines of all readable uploads, and record unreadable uploads as rejected."""
    lines, unreadable = split_decoded(materialize(decode_uploads(uploads, mapping)))
    WorkingTables(warehouse).record_refusals(uploads, unreadable)
    return lines


@contextmanager
def open_uploads(uploads: DataFrame, mapping: Mapping) -> Iterator[DecodedFiles]:
    """Unpack, decode and prepare uploads for use within a ``with`` block."""
    with spilled(decode_uploads(uploads, mapping)) as decoded, open_files(
        decoded, mapping
    ) as files:
        yield files


def load_uploads(
    warehouse: Warehouse, uploads: DataFrame, mapping: Mapping
) -> DataFrame:
    """Store the records of each upload, all or nothing, and return them with their ``record_no``."""
    with open_uploads(uploads, mapping) as files:
        return _store_whole_files(warehouse, files, uploads.select(*DELIVERY_KEY))


def load_delimited_folder(
    warehouse: Warehouse,
    path: str,
    delimiter: str,
    encoding: str = "UTF8",
    has_headers: bool = True,
) -> DataFrame:
    """Store the records of each file in a folder, all or nothing, and return them with named string columns."""
    if delimiter in WHOLE_LINE_DELIMITERS:
        raise ValueError("files without a delimiter are loaded by load_line_folder")
    mapping = _build_folder_mapping(
        Source("", delimiter, has_headers, encoding), warehouse, path
    )
    with decode_folder(warehouse.spark, path, mapping) as decoded, open_files(
        decoded, mapping
    ) as files:
        records = _store_whole_files(warehouse, files, files.keys)
    fields = files.deliveries.well_formed().summary.selectExpr(
        "posexplode(field_names) AS (at, name)"
    )
    sorted_fields = sorted(
        mapping_rows(aggregate(fields, ["name"], at="min(at)").select("at", "name"))
    )
    return select_named_fields(
        records,
        [field.name for field in sorted_fields],
        keep=[*DELIVERY_KEY, "record_no"],
    )


def load_line_folder(
    warehouse: Warehouse, path: str, encoding: str = "UTF8"
) -> DataFrame:
    """Store each line of the files in a folder as a record, and return the lines in column ``c0``."""
    working = WorkingTables(warehouse)
    mapping = _build_folder_mapping(Source("", encoding=encoding), warehouse, path)
    with decode_folder(warehouse.spark, path, mapping) as decoded:
        lines, unreadable = split_decoded(decoded)
        working.record_refusals(decoded, unreadable)
        return select_named_fields(
            working.raw.replace(
                decoded.select(*DELIVERY_KEY), to_single_field_records(lines)
            ),
            ["c0"],
        )


def _build_folder_mapping(settings: Source, warehouse: Warehouse, path: str) -> Mapping:
    """Build a mapping that applies the same settings to every source in a folder."""
    if settings.encoding not in CODECS:
        raise ValueError(f"encoding must be one of {', '.join(CODECS)}")
    return Mapping(
        tuple(
            replace(settings, name=name)
            for name in list_folder_sources(warehouse.spark, path)
        )
    )


def _store_whole_files(
    warehouse: Warehouse, files: DecodedFiles, delivery_keys: DataFrame
) -> DataFrame:
    working = WorkingTables(warehouse)
    stored, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                working.raw.replace,
                delivery_keys,
                files.deliveries.well_formed().records(),
            ),
            partial(working.record_refusals, delivery_keys, files.refusals()),
        ],
    )
    return number_rows(stored, DELIVERY_KEY, "line_no", "record_no")
