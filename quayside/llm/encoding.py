"""Text encoding with a ``tokenizers`` tokenizer, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.arrays import run_offsets, hash_slices, concat_ranges
from quayside.llm.batches import text_bytes
from quayside.llm.words import WHITE_SPACE

# 1 for ASCII whitespace; 0 for bytes that can start any other whitespace character; 2 for the rest.
_BYTE_KINDS = bytes(
    1 if code in WHITE_SPACE else 0 if code < 0x20 or code in b"\xc2\xe1\xe2\xe3" else 2
    for code in range(256)
)
_PIECES_PER_BATCH = 48
_MAX_REMEMBERED_IDS = 12 << 20

# The byte-level BPE split pattern, restricted to Latin text, where all Unicode versions agree.
_NON_LATIN_PATTERN = re.compile("[^\t\n\r -~\xa1-\u024f]")
_L, _N = (
    "".join(
        char for char in map(chr, range(0x250)) if unicodedata.category(char)[0] == kind
    )
    for kind in "LN"
)
_LATIN_SPLIT_PATTERN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^\s{_L}{_N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if not chr(code).isprintable() or code == ord(" ")
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(code) if code in _NON_PRINTABLE_BYTES else code
    for code in range(256)
]
# This byte never occurs in valid UTF-8, so no BPE merge spans it.
_SEPARATOR = "\xff"


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. Byte-level BPE always starts a new token at the last whitespace before
    a word, so texts are split into pieces there and the token ids of each piece are stored in a bounded cache
    keyed by 64-bit hash. For other tokenizer types, or texts containing a special token, the whole text is one piece.
    Uncached Latin-script pieces are pre-tokenized here and passed directly to the model, which is a third faster.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._splits_at_words = _is_plain_byte_level_bpe(config)
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        has_separator_merges = any(
            _SEPARATOR in token and token != _SEPARATOR for token in vocabulary
        )
        self._barrier_id = None if has_separator_merges else vocabulary.get(_SEPARATOR)
        self._model_alone = Tokenizer(self.tokenizer.model)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        data, text_starts = text_bytes(texts)
        offsets, is_word = self._pieces(data, text_starts)
        codes, keys = pd.factorize(hash_slices(data, offsets[:-1], offsets[1:]))
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            self._forget()
        key_order = keys.argsort()
        keys, slots = keys[key_order], self._keys.searchsorted(keys[key_order])
        misses = np.flatnonzero(self._keys[slots] != keys)
        piece_by_code = np.empty(len(keys), np.int64)
        piece_by_code[codes] = np.arange(len(codes))
        new_pieces = piece_by_code[key_order[misses]]
        self._keys = np.insert(self._keys, slots[misses], keys[misses])
        new_entries = self._ask(
            data, offsets[new_pieces], offsets[new_pieces + 1], is_word[new_pieces]
        )
        self._entries = np.insert(self._entries, slots[misses], new_entries)

        entries = np.empty(len(keys), np.int64)
        entries[key_order] = self._entries[
            slots + misses.searchsorted(np.arange(len(keys)))
        ]
        entries = entries[codes]
        counts = entries & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(entries >> 32, counts)],
            run_offsets(counts)[offsets.searchsorted(text_starts)],
        )

    def _forget(self) -> None:
        """Reset the cache.

        ``_keys`` is sorted and ends with a sentinel. Each entry packs the offset and length of a slice of ``_ids``.
        """
        self._keys, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int64
        )
        self._ids = np.zeros(0, np.min_scalar_type(self.n_ids))

    def _pieces(
        self, data: bytes, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece offsets and a mask of pieces that start at a word boundary and are safe to concatenate."""
        is_word = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
            is_word[:-2] = (kinds[:-1] == 1) & (kinds[1:] == 2)
            is_word[text_starts - 1] = False
            for token in filter(data.__contains__, self._special):
                for start, end in zip(text_starts.tolist(), text_starts[1:].tolist()):
                    is_word[start:end] &= data.find(token, start, end) < 0
        is_boundary = is_word.copy()
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        return offsets, is_word[offsets]

    def _ask(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, is_word: np.ndarray
    ) -> np.ndarray:
        """Encode uncached pieces, cache their ids and return their cache entries. Words are tokenized in batches."""
        sizes = (ends - starts)[is_word]
        joined = np.frombuffer(data, np.uint8)[
            concat_ranges(starts[is_word], sizes)
        ].tobytes()
        byte_offsets = run_offsets(sizes)
        batch_offsets = [*byte_offsets[:-1:_PIECES_PER_BATCH].tolist(), len(joined)]
        batches = (
            self._word_ids(joined[start:end].decode())
            for start, end in pairwise(batch_offsets)
        )
        word_ids = np.fromiter(chain.from_iterable(batches), self._ids.dtype)
        word_ids = (
            word_ids
            if self._barrier_id is None
            else word_ids[word_ids != self._barrier_id]
        )
        other_spans = zip(starts[~is_word].tolist(), ends[~is_word].tolist())
        other_ids = [
            _encode_text(self.tokenizer, data[start:end].decode())
            for start, end in other_spans
        ]
        tokens_per_word = np.diff(
            run_offsets(self._token_bytes[word_ids]).searchsorted(byte_offsets)
        )
        counts = np.append(
            tokens_per_word, np.array([len(ids) for ids in other_ids], np.int64)
        )
        entries = np.empty(len(starts), np.int64)
        entries[np.argsort(~is_word, kind="stable")] = (
            len(self._ids) + run_offsets(counts)[:-1]
        ) << 32 | counts
        self._ids = np.concatenate(
            [
                self._ids,
                word_ids,
                np.fromiter(chain.from_iterable(other_ids), self._ids.dtype),
            ]
        )
        return entries

    def _word_ids(self, words: str) -> list[int]:
        """Return the token ids of concatenated pieces. The result may include separator tokens."""
        if self._barrier_id is None or _NON_LATIN_PATTERN.search(words):
            return _encode_text(self.tokenizer, words)
        delimited = (
            "\0".join(_LATIN_SPLIT_PATTERN.findall(words))
            .encode()
            .decode("latin-1")
            .replace("\0", _SEPARATOR)
        )
        return _encode_text(self._model_alone, delimited.translate(_BYTE_TO_CODE_POINT))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a BPE tokenizer that covers all 256 bytes, uses the default split pattern and leaves text unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )
