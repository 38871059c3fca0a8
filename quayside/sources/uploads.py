"""Decode uploaded files stored as bytes. Gzip compression is detected from the content, not the file name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from quayside.functions import sql
from quayside.functions.unpacking import (
    GZIP_MAGIC,
    LINES_SCHEMA,
    decode_files,
    fingerprint_contents,
)
from quayside.operators.frames import aggregate, rebalance_small_input
from quayside.operators.joins import skew_safe_join
from quayside.plans.mapping import Mapping
from quayside.scratch import materialize
from quayside.sources.deliveries import DELIVERY_KEY


def is_gzip(content_expr: str) -> str:
    """Return a SQL predicate for whether the content starts with the gzip magic bytes."""
    return f"startswith({content_expr}, X'{GZIP_MAGIC.hex()}')"


def decode_uploads(
    uploads: DataFrame, mapping: Mapping, keep: Sequence[str] = DELIVERY_KEY
) -> DataFrame:
    """Decode uploads from known sources into ``line_no`` and ``line_text``, passing through the ``keep`` columns.

    An unreadable file produces no lines, only a single row with the error in ``problem``.
    """
    encodings = {source.name: source.encoding for source in mapping.sources}
    files = uploads.filter(sql.is_in("import_name", encodings)).select(
        *keep, "file_bytes"
    )
    schema = StructType([*files.schema[:-1], *StructType.fromDDL(LINES_SCHEMA)])
    return (
        rebalance_small_input(files, "task_id")
        .mapInArrow(partial(decode_files, encodings=encodings), schema)
        .selectExpr("*", "posexplode_outer(lines) AS (at, line_text)")
        .selectExpr(*keep, "lines_before + at + 1 AS line_no", "line_text", "problem")
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Match each upload to the first task with the same source and decompressed content. Only digests are shuffled."""
    fingerprint_udf = arrow_udf(
        fingerprint_contents, "struct<n_bytes: bigint, digest: string>"
    )
    fingerprints = materialize(
        uploads.withColumn("content", fingerprint_udf("file_bytes")).selectExpr(
            *DELIVERY_KEY, f"{is_gzip('file_bytes')} AS is_gzip", "content.*"
        )
    )
    content_key = ["import_name", "n_bytes", "digest"]
    duplicates = aggregate(
        fingerprints, content_key, first_copy="min(task_id)", n_copies="count(*)"
    ).filter("n_copies > 1")
    return skew_safe_join(fingerprints, duplicates, content_key, "left").selectExpr(
        "task_id",
        "is_gzip",
        "n_bytes",
        "coalesce(first_copy, task_id) AS first_task_id",
        "coalesce(first_copy <> task_id, false) AS is_repeat",
    )
