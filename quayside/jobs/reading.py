"""Jobs that ingest raw text: decompression, pre-import steps, field parsing and raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.trends import detect_schema_drift
from quayside.sinks.warehouse import Warehouse
from quayside.sources.deliveries import Deliveries, explode_fields, renumber_lines
from quayside.sources.tables import TableReader
from quayside.sources.uploads import find_duplicate_uploads
from quayside.workflows import loading


def decode_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode gzip or plain uploads into numbered lines using the source's encoding; quarantine unreadable files."""
    tables = TableReader(spark, folder)
    lines = loading.unpack_uploads(
        Warehouse.scratch(spark), tables["uploads"], tables.mapping("import_source")
    )
    return lines.select("task_id", "line_no", "line_text")


def read_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read uploads into records whose fields may span lines. A file with a malformed line is refused whole."""
    tables = TableReader(spark, folder)
    records = loading.load_uploads(
        Warehouse.scratch(spark), tables["uploads"], tables.mapping("import_source")
    )
    return records.select("task_id", "record_no", "field_values")


def find_repeated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploads that duplicate earlier content from the same source, regardless of file name or compression."""
    return find_duplicate_uploads(TableReader(spark, folder)["uploads"])


def apply_pre_import_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Filter and rewrite lines using each source's rules, then renumber the remaining lines."""
    tables = TableReader(spark, folder)
    lines = renumber_lines(tables["raw_lines"], tables.mapping("import_source"))
    return lines.select("task_id", "line_no", "prepared_no", "line_text", "changed")


def infer_raw_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivery's field names and any schema drift from the previous delivery."""
    return detect_schema_drift(TableReader(spark, folder).deliveries("import_source"))


def read_delimited_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read sources with headers into one row per field, taking field names from each file's own header."""
    tables = TableReader(spark, folder)
    mapping = tables.mapping("import_source")
    mapping_with_headers = mapping.only(
        source.name for source in mapping.sources if source.has_headers
    )
    fields = explode_fields(
        Deliveries.of(tables["raw_lines"], mapping_with_headers).records()
    )
    return fields.select("task_id", "line_no", "field_no", "field_name", "field_value")


def read_headerless_delimited(
    spark: SparkSession, folder: str, source: str = "building_register", width: int = 10
) -> DataFrame:
    """Read a source without headers into the positional columns c0, c1 and so on."""
    records = TableReader(spark, folder).deliveries("import_source", source).records()
    return records.selectExpr(
        "task_id", "line_no", *(f"get(field_values, {i}) AS c{i}" for i in range(width))
    )


def snapshot_raw_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot each delivery's raw records in full or not at all, retaining the source's other tasks."""
    return loading.snapshot_raw(
        Warehouse.scratch(spark), TableReader(spark, folder).deliveries("import_source")
    )


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store each delivery's records and return lines with a wrong field count or invalid quoting for repair."""
    malformed = loading.load_leniently(
        Warehouse.scratch(spark), TableReader(spark, folder).deliveries("import_source")
    )
    return malformed.select(
        "task_id",
        "line_no",
        "import_name",
        "reason",
        "n_expected",
        "n_found",
        "line_text",
    )
