"""Tests for the class-based bigram model: exact counts, normalised probabilities, and gains over the unigram baseline."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.class_model import N_SUFFIXES, ClassModel
from tests.llm.brute_force import assign_fold, build_unigram_scorer, words_of
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows

PARTS_OF_SPEECH = [
    "the a some every",
    "cat dog bird fish horse",
    "sees likes follows avoids",
]


def sentences(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(PARTS_OF_SPEECH[part].split()) for part in (0, 1, 2, 0, 1)
    )


@pytest.fixture(scope="module")
def grammar(spark):
    return ClassModel.fit(
        documents(spark, [sentences(seed) for seed in range(400)]), n_classes=4
    )


def test_baseline_is_exact_and_class_model_outperforms_it_on_held_out_texts(
    spark, medium, texts
):
    training_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    score_baseline = build_unigram_scorer(training_texts)
    n_tokens = sum(len(words_of(text)) + 1 for text in training_texts)
    rows = jobs.language_model_scores(spark, medium.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            score_baseline(texts[row.doc_id]), rel=1e-10
        )
        assert (row.held_out, row.train_tokens) == (
            assign_fold(row.doc_id, 7) == 2,
            n_tokens,
        )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


def test_exchange_clustering_recovers_parts_of_speech(grammar):
    assert sorted(
        tuple(set(grammar.classes_of(words))) for words in PARTS_OF_SPEECH
    ) == [(1,), (2,), (3,)]


def test_clusters_every_word_of_large_vocabulary_by_context(spark):
    # The synthetic words share a suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(6000)] for prefix in "nv")
    texts = [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs)]
    docs = documents(spark, texts * 10)
    model = ClassModel.fit(docs, n_classes=5)
    assert len(model.units.frequent) == 12_002
    class_sets = [
        set(model.classes_of(" ".join(words)))
        for words in (["the"], nouns, ["will"], verbs)
    ]
    assert sorted(map(tuple, class_sets)) == [(1,), (2,), (3,), (4,)]
    expected_bigrams = dict.fromkeys(
        pairwise([0, *model.classes_of(texts[0]), 0]), 60_000
    )
    assert expected_bigrams == {
        bigram: count for bigram, count in np.ndenumerate(model.bigrams) if count
    }
    assert np.array_equal(
        ClassModel.fit(docs.repartition(5), n_classes=5).classes, model.classes
    )


def test_next_token_probabilities_sum_to_one_for_every_class(grammar):
    vocab_sizes = grammar.words_per_unit + (np.arange(len(grammar.units)) <= N_SUFFIXES)
    smoothed_counts = grammar.bigrams.sum(axis=0) + np.bincount(
        grammar.classes, vocab_sizes
    )
    assert grammar.step_weights() @ smoothed_counts == pytest.approx(np.ones(4))


def test_score_sums_bigram_log_probabilities_and_prefers_grammatical_order(
    spark, grammar
):
    training_texts = [sentences(seed) for seed in range(400)]
    expected_bigrams = Counter(
        bigram
        for text in training_texts
        for bigram in pairwise([0, *grammar.classes_of(text), 0])
    )
    assert expected_bigrams == {
        bigram: count for bigram, count in np.ndenumerate(grammar.bigrams) if count
    }

    word_counts = Counter(
        word for text in training_texts for word in [*text.split(), None]
    )
    texts = ["the cat sees a dog", "cat the a dog sees", "the unknown sees a dog", ""]
    scores = dict(
        grammar.score(documents(spark, texts)).select("doc_id", "score").collect()
    )
    for doc_id, text in enumerate(texts):
        transitions = zip(
            pairwise([0, *grammar.classes_of(text), 0]), [*text.split(), None]
        )
        expected = sum(
            math.log10(grammar.step_weights()[bigram] * (word_counts[word] + 1))
            for bigram, word in transitions
        )
        assert scores[doc_id] == pytest.approx(expected)
    assert scores[0] > scores[2] > -math.inf and scores[0] > scores[1] + 5


def test_edge_case_scores_are_exact_when_rare_words_are_joined(shuffling_spark):
    docs = make_edge_case_documents(shuffling_spark)
    score_baseline = build_unigram_scorer(row[1] for row in make_edge_case_rows())
    model = ClassModel.fit(docs, n_classes=8, max_sweeps=1, max_common=500)
    assert 0 < len(model.common) < model.n_distinct / 10
    actual = sorted(
        model.score(docs).collect(), key=lambda row: (row.n_tokens, str(row.doc_id))
    )
    expected = sorted(
        ((row[0], *score_baseline(row[1])) for row in make_edge_case_rows()),
        key=lambda row: (row[1], str(row[0])),
    )
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = ClassModel.fit(documents(spark, []))
    [row] = model.score(documents(spark, ["one"])).collect()
    assert row[1:] == pytest.approx(
        (2, 0, 0, -2 * math.log10(N_SUFFIXES + 1), N_SUFFIXES + 1)
    )
    assert model.score(documents(spark, [])).isEmpty()
