"""Test the NumPy primitives against naive reference implementations."""

import re
import subprocess
import sys
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from quayside.llm.arrays import hash_slices, concat_ranges
from quayside.llm.batches import chunk_slices
from quayside.llm.crf import LinearChainCRF
from quayside.llm.fm_index import FMIndex, build_suffix_array
from quayside.llm.subwords import SubwordHasher
from quayside.llm.succinct import EliasFano
from quayside.llm.training import minimize
from quayside.llm.words import NOT_ALPHANUMERIC, Words
from tests.llm.brute_force import plain_words_of, get_ngrams, words_of

TEXTS = st.lists(st.none() | st.text("aAbÄ1.😀\x00\xa0  \n\t", max_size=40), max_size=6)
fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_words_and_shingles_match_reference(texts):
    column = pa.array(texts, pa.string())
    for words, reference_fn in (Words.of(column), words_of), (
        Words.of(column, NOT_ALPHANUMERIC),
        plain_words_of,
    ):
        actual = [
            words.data[start:end].decode()
            for start, end in zip(words.starts, words.ends)
        ]
        assert [actual[start:end] for start, end in pairwise(words.bounds)] == [
            reference_fn(text) for text in texts
        ]
    shingle_sets = Words.of(column).shingle_sets(2)
    expected = [set(get_ngrams(words_of(text), 2)) for text in texts]
    for i, j in product(range(len(texts)), repeat=2):
        assert len(np.intersect1d(shingle_sets[i], shingle_sets[j])) == len(
            expected[i] & expected[j]
        )


def test_hash_slices_depends_on_every_byte_and_its_position():
    parts = [
        bytes(values) for size in range(11) for values in product([0, 1], repeat=size)
    ]
    parts += [
        b"a" * 8 + b"b" * 8 + b"c" * 8,
        b"a" * 8 + b"c" * 8 + b"b" * 8,
        b"x" * 9999 + b"y",
        b"x" * 10_000,
    ]
    bounds = np.cumsum([0] + [len(part) for part in parts * 2])
    hashes = hash_slices(b"".join(parts * 2), bounds[:-1], bounds[1:]).reshape(2, -1)
    assert len(set(hashes[0])) == len(parts) and (hashes[0] == hashes[1]).all()


def test_chunk_slices_cover_each_text_exactly_once():
    texts = pa.array([None, "x" * 50, "", "ab", "cd", "e" * 9])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 10)] == [
        (0, 2),
        (2, 6),
    ]
    assert not list(chunk_slices(texts[:0]))


def test_subwords_match_character_ngrams_with_word_boundary_markers():
    texts = ["Ab ab, ÄB1c", None, "", "abcde " * 30_000 + "z"]
    bucket_counts = [Counter() for _ in texts]
    for buckets, bounds in SubwordHasher(2, 4, 30).scan(pa.array(texts)):
        for counts, (start, end) in zip(bucket_counts, pairwise(bounds)):
            counts.update(buckets[start:end].tolist())
    for text, counts in zip(texts, bucket_counts):
        words = [f"<{word}>" for word in re.findall(r"[^\W\d]+", (text or "").lower())]
        ngram_counts = Counter(
            word[i : i + n]
            for word in words
            for n in (2, 3, 4)
            for i in range(len(word) - n + 1)
        )
        assert sorted(counts.values()) == sorted(ngram_counts.values())


@fast_settings
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 4), min_size=4, max_size=12),
)
def test_fm_index_locates_every_occurrence(text, patterns):
    terminated_text = [*text, 0]
    assert build_suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda i: terminated_text[i:]
    )
    index = FMIndex(np.array(text, int), sample_every=5)
    starts = np.arange(len(patterns) - 3)
    lengths = starts % 4 + 1
    for start, length, row, count in zip(
        starts, lengths, *index.search(np.array(patterns), starts, lengths)
    ):
        expected = [
            i
            for i in range(len(text))
            if text[i : i + length] == patterns[start : start + length]
        ]
        assert (
            sorted(index.locate(concat_ranges(np.array([row]), np.array([count]))))
            == expected
        )


def test_suffix_array_handles_keys_too_large_to_pack_with_index():
    symbols = [2**30, 5, 2**30, 5, 7, 2**30, 5, 2**30, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(9), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [7] * 600,
        [0, 2**64 - 1],
        [*range(500), 10**12],
        np.random.default_rng(0).integers(10**7, size=5000),
    ],
)
def test_elias_fano_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    serialized = EliasFano.of(values).to_bytes()
    sequence, end = EliasFano.from_buffer(serialized)
    assert (
        end == len(serialized)
        and (sequence[np.arange(len(values))[::-1]] == values[::-1]).all()
    )
    with pytest.raises(IndexError):
        sequence[[len(values)]]


def test_elias_fano_size_is_near_theoretical_minimum():
    offsets = np.random.default_rng(0).integers(1, 2000, size=20_000).cumsum()
    assert 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < 2.2 + np.log2(
        1000
    )


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(20, 6, 3))
    labellings = np.array(list(product([0, 1], repeat=6)))
    scores = features @ crf.weights @ labellings.T + crf.transitions[
        labellings[:, :-1], labellings[:, 1:]
    ].sum(1)
    bounds = np.array([0, *range(0, 121, 6)])
    assert (
        crf.decode(features.reshape(-1, 3), bounds).reshape(20, 6)
        == labellings[scores.argmax(axis=1)]
    ).all()

    log_partition, gradient = crf.expectations(features)
    assert log_partition == pytest.approx(np.logaddexp.reduce(scores, axis=1).sum())
    for delta, derivative in zip(np.eye(7) * 1e-6, gradient):
        perturbed_crf = LinearChainCRF(
            crf.weights + delta[:3], crf.transitions + delta[3:].reshape(2, 2)
        )
        assert (
            perturbed_crf.expectations(features)[0] - log_partition
        ) / 1e-6 == pytest.approx(derivative, abs=1e-3)


def test_minimize_converges_on_quadratic():
    scales = np.geomspace(1, 1000, 6)
    solution = minimize(
        lambda x: (scales @ (x - 3) ** 2, 2 * scales * (x - 3)), np.zeros(6)
    )
    assert solution == pytest.approx(3, abs=1e-2)


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer).of(pyarrow.array(['a b'])).counts)"
    output = subprocess.check_output(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(Words),
        cwd=tmp_path,
    )
    assert output.strip() == b"[2]"
