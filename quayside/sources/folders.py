"""Folders of large text files, laid out as ``import_name=<source>/task_id=<n>/<file>``.

Plain files are read in parallel splits, and each gzip file by one task. Several files in one task's folder are
parts of one delivery, in the order of their names. A damaged file spoils its own delivery and no other.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quayside.functions import sql
from quayside.functions.unpacking import (
    CODECS,
    DAMAGED_GZIP,
    INVALID_BYTES,
    UNKNOWN_ENCODING,
)
from quayside.operators.frames import aggregate, create_empty_df, union_all
from quayside.operators.joins import SideTable
from quayside.plans.mapping import Mapping, mapping_rows
from quayside.scratch import spilled
from quayside.sources.deliveries import DELIVERY_KEY, LINE_KEY, apply_line_steps
from quayside.sources.uploads import decode_uploads, is_gzip

# Gzip files up to this size are decompressed in memory; larger ones are decompressed as they are read.
WHOLE_GZIP_SETTING = "spark.quayside.wholeGzipBytes"
DEFAULT_WHOLE_GZIP_BYTES = 128 << 20
HEADER_MISMATCH_REASON = "parts have different headers"

_PARTITION_SCHEMA = "import_name string, task_id bigint"
_FILE_KEY = [*DELIVERY_KEY, "file_name"]
_SPLIT_KEY = [*_FILE_KEY, "split_start"]
BINARY_FILES_SCHEMA = f"path string, modificationTime timestamp, length bigint, content binary, {_PARTITION_SCHEMA}"
_CORRUPT_GZIP_PATTERN = re.compile(
    r"(?s)FAILED_READ_FILE.*? file (\S+\.gz)\. .*?(EOFException|ZipException|[gG]zip|CRC)"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_listing_lock = threading.Lock()


def list_folder_sources(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the sources that have files under ``path``."""
    [files] = _scan_files(spark, path, "binaryFile")
    return sorted(
        row.import_name
        for row in mapping_rows(_list_files(files).select("import_name").distinct())
    )


@contextmanager
def decode_folder(
    spark: SparkSession, path: str, mapping: Mapping
) -> Iterator[DataFrame]:
    """Decode the files of the mapping's sources into numbered lines, with the same schema as decoded uploads.

    The files are read once, and the result is valid inside the ``with`` block. A multi-part delivery keeps
    only its first header, and is marked unreadable if the headers differ.
    """
    source_filter = sql.is_in("import_name", mapping.source_names)
    max_gzip_bytes = int(
        spark.conf.get(WHOLE_GZIP_SETTING, str(DEFAULT_WHOLE_GZIP_BYTES))
    )
    is_small_gzip = f"endswith(_metadata.file_name, '.gz') AND _metadata.file_size <= {max_gzip_bytes}"
    files, text_scan = (
        df.filter(source_filter)
        for df in _scan_files(spark, path, "binaryFile", "text")
    )
    raw_lines = text_scan.filter(f"NOT ({is_small_gzip})")
    with ExitStack() as stack:
        # Materialize the lines first so that all consumers see the same positions within each split.
        lines = _read_skipping_corrupt_files(stack, raw_lines, files, mapping)
        if not files.filter(is_small_gzip).isEmpty():
            lines = union_all(
                [
                    lines,
                    stack.enter_context(
                        spilled(
                            _decode_whole_files(files.filter(is_small_gzip), mapping)
                        )
                    ),
                ]
            )
        # Spark infers compression from the extension, so re-read gzip files that lack it. Collecting their paths
        # is safe: they are a subset of the file listing that the driver just held to plan the scan.
        if misnamed_paths := [
            row.gzip_path for row in lines.select("gzip_path").dropna().collect()
        ]:
            gzip_lines = _decode_whole_files(
                files.filter(sql.is_in("_metadata.file_path", misnamed_paths)), mapping
            )
            misnamed_files = SideTable.of(
                lines.filter("gzip_path IS NOT NULL").select(*_FILE_KEY)
            )
            lines = union_all(
                [
                    misnamed_files.join_to(lines, _FILE_KEY, "left_anti"),
                    stack.enter_context(spilled(gzip_lines)),
                ]
            )
        yield _assign_line_numbers(lines, mapping)


def _scan_files(spark: SparkSession, path: str, *formats: str) -> list[DataFrame]:
    """Return one DataFrame per format: whole files or raw lines. Only LF ends a line; a lone CR is kept as text."""
    schemas = {
        fmt: (
            BINARY_FILES_SCHEMA
            if fmt == "binaryFile"
            else f"value string, {_PARTITION_SCHEMA}"
        )
        for fmt in formats
    }
    with _limit_listing_parallelism(spark):
        if {"import_name", "task_id"} <= set(
            (listing := spark.read.format("binaryFile").load(path)).columns
        ):
            return [
                spark.read.format(fmt).schema(schemas[fmt]).load(path, lineSep="\n")
                for fmt in formats
            ]
    if not listing.select("path").isEmpty():
        raise ValueError(
            f"files in {path} must lie in import_name=<source>/task_id=<n>/"
        )
    metadata_type = "struct<file_path: string, file_name: string, file_size: bigint, file_block_start: bigint>"
    return [
        create_empty_df(spark, f"{schemas[fmt]}, _metadata {metadata_type}")
        for fmt in formats
    ]


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap file listing tasks at the core count unless already configured. Spark defaults to one task per folder."""
    with _listing_lock, ExitStack() as stack:
        if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
            spark.conf.set(
                _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
            )
            stack.callback(spark.conf.unset, _LISTING_PARALLELISM_SETTING)
        yield


def _list_files(files: DataFrame) -> DataFrame:
    """Return each file's task, source and name. No files are opened, so one wave of Spark tasks is enough."""
    file_keys = files.selectExpr(*DELIVERY_KEY, "_metadata.file_name")
    return file_keys.coalesce(files.sparkSession.sparkContext.defaultParallelism)


def _read_skipping_corrupt_files(
    stack: ExitStack, raw_lines: DataFrame, files: DataFrame, mapping: Mapping
) -> DataFrame:
    """Materialize the decoded lines. If a large gzip file is corrupt, report it and retry the scan without it."""
    corrupt_paths: list[str] = []
    while True:
        is_corrupt = sql.is_in(
            "regexp_replace(_metadata.file_path, ':/+', ':/')", corrupt_paths
        )
        try:
            lines = stack.enter_context(
                spilled(
                    _decode_scanned_lines(
                        raw_lines.filter(f"NOT {is_corrupt}"), mapping
                    )
                )
            )
        except (PySparkException, Py4JJavaError) as error:
            match = _CORRUPT_GZIP_PATTERN.search(str(error))
            if not match or (path := re.sub(":/+", ":/", match[1])) in corrupt_paths:
                raise
            corrupt_paths.append(path)
            continue
        corrupt_files = _list_files(files.filter(is_corrupt)).selectExpr(
            "*", f"'{DAMAGED_GZIP}' AS problem"
        )
        return union_all([lines, corrupt_files])


def _decode_scanned_lines(raw_lines: DataFrame, mapping: Mapping) -> DataFrame:
    decode_exprs = {
        source.name: _decode_expr("value", source.encoding)
        for source in mapping.sources
        if source.encoding in CODECS
    }
    problem_expr = f"IF({sql.is_in('import_name', decode_exprs)}, '{INVALID_BYTES}', '{UNKNOWN_ENCODING}')"
    return raw_lines.selectExpr(
        *DELIVERY_KEY,
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        f"{sql.switch('import_name', decode_exprs, sql.NULL_TEXT)} AS line_text",
        f"IF(line_text IS NULL, {problem_expr}, NULL) AS problem",
        f"IF(split_start = 0 AND {is_gzip('binary(value)')}, _metadata.file_path, NULL) AS gzip_path",
    ).selectExpr(
        "* EXCEPT (line_text)",
        "IF(endswith(line_text, '\\r'), left(line_text, length(line_text) - 1), line_text) AS line_text",
    )


def _decode_whole_files(files: DataFrame, mapping: Mapping) -> DataFrame:
    uploads = files.selectExpr(
        *DELIVERY_KEY, "_metadata.file_name", "content AS file_bytes"
    )
    lines = decode_uploads(uploads, mapping, keep=_FILE_KEY)
    return lines.selectExpr(
        *_FILE_KEY, "0L AS split_start", "line_no AS position", "line_text", "problem"
    )


def _assign_line_numbers(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the numbered lines of readable deliveries, plus one ``problem`` row per unreadable delivery."""
    has_headers = sql.is_in(
        "import_name", (source.name for source in mapping.sources if source.has_headers)
    )
    splits = aggregate(
        lines,
        _SPLIT_KEY,
        n_lines="count(*)",
        first_position="min(position)",
        problem="max(problem)",
    )
    partition_clause = "PARTITION BY task_id, import_name"
    splits = splits.selectExpr(
        *_SPLIT_KEY,
        f"sum(n_lines) OVER ({partition_clause} ORDER BY file_name, split_start) - n_lines - first_position + 1 AS shift",
        f"max(problem) OVER ({partition_clause}) AS problem",
        f"{has_headers} AND min(file_name) OVER ({partition_clause}) <> max(file_name) OVER ({partition_clause}) AS repeats_header",
        "bigint(NULL) AS header_position",
    )
    splits = SideTable.of(splits, repeats_header="bool_or(repeats_header)")
    if splits.facts["repeats_header"]:
        splits = SideTable.of(_mark_repeated_headers(splits, lines, mapping))
    readable = splits.narrowed(lambda df: df.filter("problem IS NULL")).join_evenly(
        lines.drop("problem"), _SPLIT_KEY
    )
    numbered = readable.filter("NOT position <=> header_position").selectExpr(
        "*", "position + shift AS line_no"
    )
    unreadable = splits.frame.select(*DELIVERY_KEY, "problem").dropna().distinct()
    return union_all([numbered.select(*LINE_KEY, "line_text"), unreadable])


def _mark_repeated_headers(
    splits: SideTable, lines: DataFrame, mapping: Mapping
) -> DataFrame:
    """Set ``header_position`` on splits that contain a later part's header, or ``problem`` if the headers differ."""
    multipart_lines = splits.narrowed(
        lambda df: df.filter("repeats_header")
    ).join_evenly(lines, _SPLIT_KEY, "left_semi")
    prepared = apply_line_steps(multipart_lines, mapping).filter("NOT dropped")
    headers = aggregate(
        prepared,
        _FILE_KEY,
        head="min(struct(file_name, split_start, position, line_text))",
    )
    delivery_window = "OVER (PARTITION BY task_id, import_name)"
    headers_differ = f"min(head.line_text) {delivery_window} <> max(head.line_text) {delivery_window}"
    is_repeated_header = (
        f"head > min(head) {delivery_window} AND head.split_start = split_start"
    )
    return splits.frame.join(headers, _FILE_KEY, "left").selectExpr(
        *_SPLIT_KEY,
        "shift",
        f"coalesce(problem, IF({headers_differ}, '{HEADER_MISMATCH_REASON}', NULL)) AS problem",
        f"IF({is_repeated_header}, head.position, NULL) AS header_position",
    )


def _decode_expr(raw_expr: str, encoding: str) -> str:
    """Return a SQL expression that decodes raw bytes to text, or to null if they are invalid in ``encoding``."""
    if encoding == "UTF8":
        return f"IF(is_valid_utf8({raw_expr}), {raw_expr}, NULL)"
    latin1_expr = f"decode(binary({raw_expr}), 'ISO-8859-1')"
    charmap = {
        chr(byte): bytes([byte]).decode(CODECS[encoding], "ignore")
        for byte in range(256)
    }
    translations = {
        latin1: decoded
        for latin1, decoded in charmap.items()
        if decoded not in (latin1, "")
    }
    undefined_chars = "".join(
        latin1 for latin1, decoded in charmap.items() if not decoded
    )
    if not (special_chars := "".join(translations) + undefined_chars):
        return latin1_expr
    translate_expr = f"translate({latin1_expr}, {sql.literal(''.join(translations))}, {sql.literal(''.join(translations.values()))})"
    is_valid = (
        f"NOT {latin1_expr} RLIKE {sql.literal(f'[{undefined_chars}]')}"
        if undefined_chars
        else "true"
    )
    strict_expr = (
        f"IF({is_valid}, {translate_expr if translations else latin1_expr}, NULL)"
    )
    # translate() is slow, and most lines contain none of the few bytes that need it.
    return f"IF({latin1_expr} RLIKE {sql.literal(f'[{min(special_chars)}-{max(special_chars)}]')}, {strict_expr}, {latin1_expr})"
