"""Rule-based license detection, following German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files".

Texts are split into sentences, each normalised sentence is mapped to the identifier of a known license sentence,
and the sequence of identifiers is matched against ordered rules. The scan is a single projection of built-in
functions, so it needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from quayside.llm import license_rules as known
from quayside.llm.license_rules import LicenseRule

NO_LICENSE = "none"

# Split sentences at terminal punctuation (except the "v." of a version), at a colon that ends a line, at a line
# containing only comment markers, and around a license tag line. Other line breaks are treated as line wrapping.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|:[ \t\r]*+\n|\n[ \t\r#*/;-]*+\n"
_TAG_LINE_PATTERN = r"(?m)(spdx-license-identifier|^[ \t#*/]*+licen[sc]e:)[^\n]*"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = known.RULES
) -> DataFrame:
    """Detect licenses in the full ``text`` of each document, returning one row per input row.

    - ``sentences``: the identifiers of the license sentences, in order of appearance.
    - ``licenses``: the distinct licenses whose rules match, in the same order. Where rules overlap, the earlier
      rule takes precedence. A grant of an unlisted license, or a fragment of a license text, is ``Unknown``.
    - ``category``: the category of the most restrictive matched license, or ``none``.

    Null or empty text yields empty arrays. Duplicate rows and null ids are scanned normally, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    lowered_df = docs.select(
        "doc_id", lower(col("text").cast("string")).alias("lowered")
    )
    sentences = split(
        regexp_replace("lowered", _TAG_LINE_PATTERN, "\n\n$0\n\n"),
        _SENTENCE_END_PATTERN,
    )
    sentence_ids = flatten(
        transform(
            transform(F.filter(sentences, _contains_legal_stem), _normalise_sentence),
            _identify_sentence,
        )
    )
    sentence_ids_or_empty = when(
        _contains_legal_stem(col("lowered")), sentence_ids
    ).otherwise(array())
    sentences_df = lowered_df.select("doc_id", sentence_ids_or_empty.alias("sentences"))

    licenses = when(
        size("sentences") > 0, _match_licenses(col("sentences"), rules)
    ).otherwise(array())
    ranks = {rule.name: known.CATEGORIES.index(rule.category) for rule in rules}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    strictest_category = get(
        lit(list(known.CATEGORIES)),
        array_max(transform("licenses", lambda name: rank_map[name])),
    )
    return sentences_df.withColumn("licenses", licenses).withColumn(
        "category", coalesce(strictest_category, lit(NO_LICENSE))
    )


def _contains_legal_stem(lowered: Column) -> Column:
    return reduce(operator.or_, map(lowered.contains, known.LEGAL_STEMS))


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in (
        ("licenc", "licens"),
        ("©", " copyright "),
        (r"(?<=\d)\+", " or later"),
        (r"[^\p{L}\p{N}]+", " "),
    ):
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _identify_sentence(sentence: Column) -> Column:
    """Return the sentence's identifiers as an array: empty if unrecognised, several if it grants multiple licenses."""
    name_pattern = "|".join(
        named_license.spelling for named_license in known.NAMED_LICENSES
    )
    # The license name must closely follow the grant phrase; additional names are joined by "or" or "and".
    named_grant_pattern = rf"(?:{known.GRANT_PATTERN}|\G(?!^)(?: \w+){{0,4}}? (?:or|and))(?: \w+){{0,7}}? (?<name>{name_pattern})\b"
    license_names = transform(
        regexp_extract_all(sentence, lit(named_grant_pattern), 0),
        lambda phrase: _first_match(
            phrase,
            (
                (rf"\b(?:{named_license.spelling})$", named_license.name)
                for named_license in known.NAMED_LICENSES
            ),
        ),
    )
    grant_ids = transform(license_names, lambda name: concat(lit("grants:"), name))
    other_grant_pattern = rf"\blicensed under|spdx license identifier|{known.GRANT_PATTERN}( \w+){{0,9}} license\b"
    return coalesce(
        when(sentence.rlike(known.NEGATED_GRANT_PATTERN), lit(["denial"])),
        when(sentence.rlike(named_grant_pattern), grant_ids),
        _first_match(
            sentence,
            ((pattern, [name]) for name, pattern in known.TEXT_SENTENCES.items()),
        ),
        when(sentence.rlike(other_grant_pattern), lit(["grants:other"])),
        _first_match(
            sentence,
            ((pattern, [name]) for name, pattern in known.NOTICE_SENTENCES.items()),
        ),
        array(),
    )


def _first_match(text: Column, cases: Iterable[tuple[str, object]]) -> Column:
    return coalesce(
        *(when(text.rlike(pattern), lit(result)) for pattern, result in cases)
    )


def _match_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to rewrite ``<id><id>`` sequences as ``[license]``, and return the distinct licenses."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        sequence = regexp_replace(sequence, rule.pattern, f"[{rule.name}]")
    return array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]"), 1))
