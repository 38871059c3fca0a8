"""Run NumPy code inside Spark tasks, over text chunks sized for the CPU cache or over small groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.llm.arrays import run_offsets, is_run_start

CHUNK_BYTES = 1 << 19
_MAX_TEXTS_PER_CHUNK = 4096
_ROWS_PER_BATCH = 256


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts totalling about ``chunk_bytes`` each, exceeding it by at most one text."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1,
        chunk_bytes // _MAX_TEXTS_PER_CHUNK,
    )
    offsets = [
        *np.flatnonzero(is_run_start(run_offsets(sizes)[:-1] // chunk_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, offsets, offsets[1:])


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], chunk_bytes)
    )


def text_bytes(texts: pa.Array, end: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each terminated by ``end``, and their offsets. Nulls count as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    return end.join([*encoded.to_pylist(), b""]), run_offsets(
        pc.binary_length(encoded).to_numpy() + len(end)
    )


def make_text_udf(
    func: Callable[..., Mapping[str, Any]], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, plus any extra columns, to a struct with the DDL ``schema``.

    ``func`` receives the Arrow arrays of one chunk and returns a mapping from field name to array.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def to_struct_array(values: Mapping[str, Any]) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name], field.type) for field in arrow_fields],
            fields=arrow_fields,
        )

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in chunk_slices(columns[0], chunk_bytes)
        )
        results = pa.chunked_array(
            [to_struct_array(func(*chunk)) for chunk in chunks], pa.struct(arrow_fields)
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return results.combine_chunks()

    # Marked nondeterministic only to stop the optimizer duplicating this expensive UDF in each filter on its result.
    udf = arrow_udf(process_batch, return_type).asNondeterministic()
    return lambda text, *extra_cols: udf(
        (col(text) if isinstance(text, str) else text).cast("string"), *extra_cols
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func``, which maps an iterator of row tuples to tuples matching ``schema``.

    Unlike ``applyInArrow``, this packs many groups into one Arrow batch, so a tiny group costs microseconds.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(output_schema))
    get_key = itemgetter(df.columns.index(key))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        input_rows = (
            row for chunk in chunks for row in zip(*map(_to_pylist, chunk.columns))
        )
        output_rows = (
            row for _, group in groupby(input_rows, get_key) for row in func(group)
        )
        for batch_rows in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, output_schema)
    )


def _to_pylist(column: pa.Array) -> list:
    """Convert to a Python list, via NumPy where that is lossless, as it is several times faster than ``to_pylist``."""
    is_simple_type = pa.types.is_integer(column.type) or column.type in (
        pa.binary(),
        pa.string(),
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_simple_type and not column.null_count
        else column.to_pylist()
    )
