"""Token ids in flat binary files, with Elias-Fano coded document boundaries instead of 64-bit offset tables.

A corpus is a directory with one file per ``shard=<task>-<number>-<ids>`` partition. Partition names sort in document
order and include each file's token count, so global offsets can be computed from a directory listing alone. The
file layout is little-endian and eight-byte aligned:

    header       magic, bytes per token id, count of null document ids, token count, first document id
    ids          the concatenated token ids of all documents
    boundaries   Elias-Fano: 0, followed by each document's end offset
    documents    Elias-Fano: each document id minus the first
    line feed

A trainer can memory-map a file and read any document through ``TokenShard``.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    regexp_extract,
    spark_partition_id,
    substring_index,
)

from quayside.llm.arrays import run_offsets, is_run_start
from quayside.llm.batches import iter_text_chunks
from quayside.llm.encoding import Encoder
from quayside.llm.succinct import EliasFano
from quayside.operators.joins import SideTable

SHARD_TOKENS = 8 << 20

_MAGIC = b"QTOKENS1"
_HEADER_FORMAT = "<8sIIQq"
_ENCODE_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TokenShard:
    """The contents of one token file. The first ``n_unnamed`` documents have a null document id."""

    ids: np.ndarray
    boundaries: EliasFano
    n_unnamed: int
    first_doc_id: int
    doc_id_steps: EliasFano

    @classmethod
    def of(cls, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> TokenShard:
        """Build a shard from ascending ``doc_ids`` (nulls first), their token counts and concatenated token ids."""
        non_null = doc_ids.drop_null().to_numpy()
        first = int(non_null[0]) if len(non_null) else 0
        return cls(
            ids,
            EliasFano.of(run_offsets(lengths)),
            doc_ids.null_count,
            first,
            EliasFano.of(non_null - first),
        )

    @classmethod
    def from_buffer(cls, buffer: bytes) -> TokenShard:
        """Return a view of a token file's bytes without copying or decoding them."""
        magic, id_bytes, n_null_doc_ids, n_ids, first_doc_id = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        ids = np.frombuffer(
            buffer, f"<u{id_bytes}", n_ids, struct.calcsize(_HEADER_FORMAT)
        )
        boundaries, offset = EliasFano.from_buffer(
            buffer, struct.calcsize(_HEADER_FORMAT) + ids.nbytes + -ids.nbytes % 8
        )
        return cls(
            ids,
            boundaries,
            n_null_doc_ids,
            first_doc_id,
            EliasFano.from_buffer(buffer, offset)[0],
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            self.ids.itemsize,
            self.n_unnamed,
            len(self.ids),
            self.first_doc_id,
        )
        padding = bytes(-self.ids.nbytes % 8)
        return b"".join(
            [
                header,
                self.ids,
                padding,
                self.boundaries.to_bytes(),
                self.doc_id_steps.to_bytes(),
            ]
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number`` in this shard."""
        start, end = self.boundaries[[number, number + 1]]
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        non_null = (
            self.doc_id_steps[np.arange(self.doc_id_steps.count)].view(np.int64)
            + self.first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(self.n_unnamed, pa.int64()), pa.array(non_null)]
        )


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must not exist; Spark's commit protocol commits each file exactly once, even when tasks are retried.
    Only the driver needs ``tokenizer_file``. A shard is closed after the document that brings it to at least
    ``shard_tokens``. A null or empty text produces only ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all kept, ordered by the CRC-32 of their text. Other columns are ignored, and empty input
    produces no token files.
    """
    # Workers cache broadcast values across tasks, so storing the encoder here reuses it and its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        encoded = _encode_documents(batches, broadcast.value["encoder"], end_id)
        for number, shard in enumerate(_build_shards(encoded, shard_tokens)):
            yield pa.record_batch(
                {
                    "number": [number],
                    "n_ids": [len(shard.ids)],
                    "content": [shard.to_bytes()],
                }
            )

    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
        .withColumn("checksum", crc32("text"))
        .repartitionByRange("doc_id", "checksum")
        .sortWithinPartitions("doc_id", "checksum", "text")
    )
    shard_name = format_string("%07d-%06d-%d", spark_partition_id(), "number", "n_ids")
    files = sorted_docs.mapInArrow(
        encode_partition, "number bigint, n_ids bigint, content binary"
    )
    # Spark's text writer writes the bytes unchanged, adding only a trailing line feed.
    files = files.select(shard_name.alias("shard"), col("content").cast("string"))
    files.write.partitionBy("shard").text(folder, compression="none", lineSep="\n")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of token ids encoded as little-endian unsigned 32-bit integers.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_name, content in zip(
                batch["shard"].to_pylist(), batch["content"]
            ):
                yield from _shard_to_batches(
                    shard_name, TokenShard.from_buffer(content.as_buffer())
                )

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    files = files.select(
        regexp_extract("path", r"shard=([\d-]+)/[^/]*$", 1).alias("shard"), "content"
    )
    # The unpartitioned window is cheap: it has one row per file and reads no file contents.
    n_ids = substring_index("shard", "-", -1).cast("bigint")
    offsets = SideTable.of(
        files.select(
            "shard",
            (F.sum(n_ids).over(Window.orderBy("shard")) - n_ids).alias("before"),
        )
    )
    docs = files.mapInArrow(
        decode_partition,
        "shard string, doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
    return offsets.join_evenly(docs, ["shard"]).selectExpr(
        "doc_id", "before + start AS start", "n_tokens", "ids"
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document's id and token ids, using 16-bit token ids when the vocabulary fits."""
    dtype = "<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4"
    for chunk in iter_text_chunks(batches, _ENCODE_BYTES):
        ids, bounds = encoder.encode(chunk["text"])
        terminated, offsets = (
            np.insert(ids.astype(dtype), bounds[1:], end_id),
            run_offsets(np.diff(bounds) + 1).tolist(),
        )
        yield from zip(
            chunk["doc_id"].to_pylist(),
            (terminated[start:end] for start, end in zip(offsets, offsets[1:])),
        )


def _build_shards(
    documents: Iterator[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[TokenShard]:
    for first_doc in documents:
        shard_docs, n_ids = [first_doc], len(first_doc[1])
        while n_ids < shard_tokens and (next_doc := next(documents, None)):
            shard_docs.append(next_doc)
            n_ids += len(next_doc[1])
        doc_ids, tokens = zip(*shard_docs)
        yield TokenShard.of(
            pa.array(doc_ids, pa.int64()),
            np.array([len(ids) for ids in tokens]),
            np.concatenate(tokens),
        )


def _shard_to_batches(shard_name: str, shard: TokenShard) -> Iterator[pa.RecordBatch]:
    bounds = shard.boundaries[np.arange(len(shard) + 1)].astype(np.int64)
    doc_ids = shard.doc_ids()
    split_points = [
        *np.flatnonzero(is_run_start(bounds[:-1] // _IDS_PER_BATCH)).tolist(),
        len(shard),
    ]
    for start, end in zip(split_points, split_points[1:]):
        offsets = bounds[start : end + 1]
        buffers = (4 * (offsets - offsets[0])).astype(np.int32), shard.ids[
            offsets[0] : offsets[-1]
        ].astype("<u4")
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard_name, end - start),
                "doc_id": doc_ids[start:end],
                "start": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.binary(), end - start, [None, *map(pa.py_buffer, buffers)]
                ),
            }
        )
