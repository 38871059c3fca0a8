"""Test that token files round-trip the tokenizer's output exactly."""

import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import encoding, jobs
from quayside.llm.token_files import (
    TokenShard,
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(jobs.TOKENIZER)


def stored(path, rows, end_id):
    """Return the expected (doc_id, token offset, token count, token bytes) for (doc_id, text) rows in file order."""
    tokenizer = Tokenizer.from_file(str(path))
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_IDS", 3000)
    rng = random.Random(0)
    encoder = encoding.Encoder(tokenizer_path(name).read_text(encoding="utf-8"))
    whitespace = [
        *" " * 8,
        "\n",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        " ",
        "　",
    ]
    fragments = [
        *whitespace,
        *"the Word 's 'll ' s . , ! ?! - 12 7 ä ß € 漢 😀 \x00".split(" "),
        "<|endoftext|>",
    ]
    latin_fragments = [
        fragment
        for fragment in fragments
        if max(fragment) < "\u0250" and fragment.isprintable()
    ] * 20
    latin_fragments += [
        *"\n\t\r" * 20,
        *map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x250)]),
    ]
    for alphabet in [fragments, latin_fragments] * 20:
        texts = [
            None,
            *(
                "".join(rng.choices(alphabet, k=rng.randrange(30)))
                for _ in range(rng.randrange(60))
            ),
        ]
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_corpus_is_read_back_in_order(spark, medium, texts, path):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in stored(path, sorted(texts.items()), jobs.END_ID)
    ]
    assert_same_rows(jobs.token_file_index(spark, medium.folder), expected)


def test_edge_case_documents_round_trip_across_multiple_shards(
    shuffling_spark, path, tmp_path
):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    boundary_id_texts = {-(2**63): "first", 2**63 - 1: "last"}
    docs = make_edge_case_documents(session).unionByName(
        documents(session, boundary_id_texts), allowMissingColumns=True
    )
    write_token_files(
        docs, str(tmp_path / "tokens"), path, end_id=70_000, shard_tokens=100
    )

    rows = [row[:2] for row in make_edge_case_rows()] + list(boundary_id_texts.items())
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        )
    )
    expected = stored(path, rows, 70_000)
    assert_same_rows(read_token_files(session, str(tmp_path / "tokens")), expected)
    shards = [
        TokenShard.from_buffer(np.memmap(file, mode="r"))
        for file in sorted(tmp_path.glob("tokens/*/part-*"))
    ]
    assert len(shards) > 3
    assert [shard[i].tobytes() for shard in shards for i in range(len(shard))] == [
        row[3] for row in expected
    ]


def test_shard_stores_two_byte_token_ids_and_full_range_of_doc_ids():
    doc_ids = pa.array([None, -(2**63), 0, 0, 2**63 - 1])
    serialized = TokenShard.of(
        doc_ids, np.full(5, 1000), np.arange(5000, dtype="<u2")
    ).to_bytes()
    assert (
        len(serialized) < 10_200
        and TokenShard.from_buffer(serialized).doc_ids() == doc_ids
    )
    with pytest.raises(ValueError, match="not a token file"):
        TokenShard.from_buffer(bytes(100))


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, path, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), path, end_id=2)
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, ["text"]), str(tmp_path / "tokens"), path, end_id=2
        )
