"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, fold_case=True):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER_TABLE if fold_case else {}),
    )


def plain_words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER_TABLE)
    )


def get_ngrams(words, width):
    """Return all n-grams of ``width`` words. A shorter, non-empty sequence is returned as a single n-gram."""
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def compute_quality_counts(text):
    words = words_of(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = get_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_duplicate_groups(texts):
    """Cluster near-duplicate texts, keyed by document ID, using Jaccard similarity.

    Returns one row per document: its ID, shingle count, smallest ID in its cluster, and whether that ID is its own.
    """
    shingle_sets = {
        doc_id: set(get_ngrams(words_of(text), 5)) for doc_id, text in texts.items()
    }
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def build_unigram_scorer(training_texts):
    """Build a function that returns a text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), None]
    )
    total = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(math.log10((count + 1) / total) for count in token_counts),
        )

    return score


def build_passage_finder(items):
    """Index (item ID, text) pairs and build a function returning a text's words, hit positions and sorted item IDs."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        for ngram in get_ngrams(plain_words_of(text), 10):
            inverted_index[ngram].add(item_id)
    widths = {len(ngram) for ngram in inverted_index}

    def find_matches(text):
        words = plain_words_of(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in inverted_index:
                    hit_positions.update(range(start, start + width))
                    item_ids.update(
                        str(matched_id)
                        for matched_id in inverted_index[ngram]
                        if matched_id is not None
                    )
        return words, hit_positions, sorted(item_ids)

    return find_matches


def compute_overlap_digest(words, hit_positions, item_ids):
    return (
        len(words),
        len(hit_positions),
        len(item_ids),
        hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        bool(hit_positions),
    )
