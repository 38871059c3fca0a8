"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "ka ko ku ta to tu sa so kk tt ää".split(),
    "south": "li le la mi me ma ni ne ll ño ía".split(),
    "east": "ва во бы ры да до жи ше щу ём".split(),
}
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """label score kept held_out count n key row part summary version digest node nodes component passages
    n_tokens cluster shard piece sized turn lowered sentences host path canonical is_possible verdict _salt""".split()


def generate_prose(seed, n_words=60, language="south"):
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(f"{seed} {language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    )
    return text.rstrip(",. \n") + "."


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 + 34 = ?",
    "one",
    "ONE\x00 Äb äb\xa0c\x1cd  e\u0085f 😀 ́",
    "a b c d e " * 3 + "\n\nsame line\nsame line\r\nsame line\n \n",
    "x" * 300_000,
    generate_prose("long", 120_000),
]


def documents(spark, texts, langs=None):
    """Create a documents DataFrame from a dict of texts keyed by ID, or from an iterable with IDs assigned from 0."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (
            doc_id,
            text,
            langs and langs[doc_id],
            f"source{doc_id % 7}",
            text and len(text) or 0,
        )
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return all edge-case texts with null metadata, plus a duplicated row and rows with a null ID."""
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return (
        rows
        + [(-5, generate_prose("twice"), "south", "a", 1)] * 2
        + [(None, generate_prose("no id"), "south", "a", 1), (None,) * 5]
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
