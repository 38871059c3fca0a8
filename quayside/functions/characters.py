"""Character-level profiling of lines within a task, where SQL would need a row or a replacement per position."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHAR_CLASS_TABLE = bytes(
    ord("9") if byte in b"0123456789+" else byte if byte in b" .-" else ord("a")
    for byte in range(256)
)
# Dropping these bytes leaves one byte per UTF-8 character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHUNK_BYTES = 32 << 20


def character_kinds(texts: pa.Array) -> pa.Array:
    """Replace digits and plus signs with ``9``, and all other characters except space, period and hyphen with ``a``."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [
            text and text.translate(_CHAR_CLASS_TABLE, _UTF8_CONTINUATION_BYTES)
            for text in encoded
        ],
        pa.string(),
    )


def count_slices(
    batches: Iterator[pa.RecordBatch], slices: Mapping[str, Sequence[Sequence[int]]]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the substrings of ``line`` at each source's ``slices`` (start offset, width).

    For use with ``mapInArrow``. ``line`` must be the last column and is replaced by ``first``, ``text`` and ``n``.
    """
    for chunk in _iter_chunks(batches):
        group_columns = chunk.column_names[:-1]
        for source in chunk["import_name"].unique().to_pylist():
            source_rows = chunk.filter(pc.equal(chunk["import_name"], source))
            for start, width in slices.get(source, ()):
                sliced = source_rows.append_column(
                    "text",
                    pc.utf8_slice_codeunits(source_rows["line"], start, start + width),
                )
                counts = sliced.group_by(
                    [*group_columns, "text"], use_threads=False
                ).aggregate([([], "count_all")])
                start_offsets = pa.repeat(pa.scalar(start, pa.int32()), len(counts))
                columns = [
                    *counts.select(group_columns).columns,
                    start_offsets,
                    counts["text"],
                    counts["count_all"],
                ]
                yield from pa.table(
                    columns, [*group_columns, "first", "text", "n"]
                ).to_batches()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
