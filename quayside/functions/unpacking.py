"""Decompress and decode file contents inside Spark tasks, since Spark SQL has no built-in functions for this.

Contents are streamed, so memory holds the compressed bytes and one batch of lines, never the full decompressed file.
"""

from __future__ import annotations

import codecs
import gzip
import hashlib
import io
import sys
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_MAGIC = b"\x1f\x8b"
# Supported source encodings, mapped to their Python codecs.
CODECS = {"UTF8": "utf-8", "LATIN1": "latin-1", "WIN1252": "cp1252"}

DAMAGED_GZIP = "damaged gzip"
INVALID_BYTES = "bytes do not fit the encoding"
UNKNOWN_ENCODING = "unknown encoding"

LINES_SCHEMA = "lines_before bigint, lines array<string>, problem string"
_LINES_ARROW_SCHEMA = pa.schema(
    {"lines_before": pa.int64(), "lines": pa.list_(pa.string()), "problem": pa.string()}
)
_GZIP_ERRORS = (OSError, EOFError, zlib.error)
_CHUNK_SIZE = 1 << 20


def decode_files(
    batches: Iterator[pa.RecordBatch], encodings: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Decode each file into chunks of lines. An unreadable file produces a single row with ``problem`` set.

    The ``LINES_SCHEMA`` columns replace ``file_bytes``, which must be the last input column.
    """
    for batch in batches:
        rows = []
        buffered_size = 0
        metadata = batch.drop_columns("file_bytes")
        schema = pa.schema([*metadata.schema, *_LINES_ARROW_SCHEMA])
        for file_metadata, content in zip(metadata.to_pylist(), batch["file_bytes"]):
            for chunk in _iter_line_chunks(
                content.as_py(), encodings[file_metadata["import_name"]]
            ):
                rows.append(file_metadata | chunk)
                buffered_size += sum(map(len, chunk["lines"])) + len(chunk["lines"]) + 1
                if buffered_size >= _CHUNK_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def fingerprint_contents(contents: pa.Array) -> pa.Array:
    """Compute the size and SHA-256 digest of each decompressed file; both are null for corrupt gzip data."""
    fingerprints = []
    for content in contents:
        stream = _open_decompressed(content.as_py())
        digest = hashlib.sha256()
        try:
            while chunk := stream.read(_CHUNK_SIZE):
                digest.update(chunk)
            fingerprints.append(
                {"n_bytes": stream.tell(), "digest": digest.hexdigest()}
            )
        except _GZIP_ERRORS:
            fingerprints.append({"n_bytes": None, "digest": None})
    return pa.array(
        fingerprints, pa.struct({"n_bytes": pa.int64(), "digest": pa.string()})
    )


def _iter_line_chunks(content: bytes, encoding: str) -> Iterator[dict]:
    if encoding not in CODECS:
        yield {"lines": [], "problem": UNKNOWN_ENCODING}
        return
    # Validate the entire file first so that an unreadable file never emits partial output.
    try:
        reader = _text(content, encoding)
        lines, n_remaining_chunks = reader.readlines(_CHUNK_SIZE), sum(
            1 for _ in iter(lambda: reader.read(_CHUNK_SIZE), "")
        )
    except (*_GZIP_ERRORS, UnicodeDecodeError) as error:
        yield {
            "lines": [],
            "problem": (
                INVALID_BYTES if isinstance(error, UnicodeDecodeError) else DAMAGED_GZIP
            ),
        }
        return
    line_offset = 0
    chunks = (
        iter(partial(_text(content, encoding).readlines, _CHUNK_SIZE), [])
        if n_remaining_chunks
        else filter(None, [lines])
    )
    for lines in chunks:
        stripped_lines = (
            "".join(lines).replace("\r\n", "\n").removesuffix("\n").split("\n")
        )
        yield {"lines_before": line_offset, "lines": stripped_lines}
        line_offset += len(lines)


def _open_decompressed(content: bytes) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )


def _text(content: bytes, encoding: str) -> TextIO:
    stream = _open_decompressed(content)
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return io.TextIOWrapper(stream, encoding=CODECS[encoding], newline="\n")
