"""Allow or block web pages using a small set of host and path rules and a URL blocklist of any size.

A blocked Bloom filter built from the blocklist rules out most pages without a shuffle. Only candidate matches are
shuffled into an exact hash join, which removes the false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    greatest,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    url_encode,
    when,
)

from quayside.llm.bloom import BlockedBloomFilter
from quayside.operators.joins import SideTable
from quayside.scratch import measure

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(?i:utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"
# Matches a percent-encoded byte, a run of non-ASCII characters, a bare percent sign, or a run of other ASCII.
_ESCAPE_TOKEN_PATTERN = r"%[0-9A-Fa-f]{2}|[^\x00-\x7F]+|%|[\x00-\x7F&&[^%]]+"
# Characters that are equivalent to their percent-encoded form.
_UNRESERVED = string.ascii_letters + string.digits + "-._~"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, repeated and trailing slashes, dot segments, fragment and
    tracking parameters, and sorts the remaining parameters. Percent-encoding is normalised per RFC 3986.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = _remove_dot_segments(_normalise_percent_encoding(extract_path(url)))
    parameters = split(_normalise_percent_encoding(_extract_url_part(url, 3)), "&")
    parameters = F.filter(
        parameters, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` for each row of ``pages``.

    The longest matching rule applies; ties go to the longer host, then to ``block``. If no rule matches, a page is
    blocked if and only if its canonical ``url`` matches that of a ``url`` in ``blocklist``. The Bloom filter size
    affects how many rows are shuffled, but never a verdict.

    A null URL, or one without ``://``, has an empty host and path, is never listed and is allowed. Duplicate rows
    and null ids are classified like any other, other columns are ignored, and either table may be empty.
    """
    url = col("url").cast("string")
    entries, metrics = measure(
        blocklist.select(canonicalise_url(url).alias("canonical")).dropna().distinct(),
        n="count(*)",
    )
    parsed_pages = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonicalise_url(url).alias("canonical"),
    )
    bloom_filter = BlockedBloomFilter.of(
        entries, metrics["n"], bits_per_url, max_filter_bytes
    )
    probed = bloom_filter.probe(parsed_pages, "canonical", "is_possible")
    candidates = probed.filter("is_possible")
    # Deduplicate first so that each URL is looked up once, however many pages share it.
    matched_urls = (
        candidates.select("canonical")
        .distinct()
        .hint("shuffle_hash")
        .join(entries, "canonical")
    )
    checked = SideTable.of(matched_urls.withColumn("is_listed", lit(True))).join_to(
        candidates, ["canonical"], "left"
    )
    all_pages = checked.unionByName(
        probed.filter("NOT is_possible"), allowMissingColumns=True
    ).fillna({"is_listed": False})
    verdict = coalesce(
        "decided.verdict", when(col("is_listed"), BLOCK).otherwise(ALLOW)
    )
    return all_pages.withColumn("decided", _best_matching_rule(rules)).select(
        "page_id", "host", "path", "decided.rule", verdict.alias("verdict"), "is_listed"
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group), lit(""))


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode unreserved characters, percent-encode non-ASCII characters, and uppercase the remaining escapes."""

    def normalise_token(token: Column) -> Column:
        byte = unhex(substring(token, 2, 2))
        escape = when(
            contains(lit(_UNRESERVED.encode()), byte), byte.cast("string")
        ).otherwise(upper(token))
        return (
            when(token.like(r"\%__"), escape)
            .when(octet_length(token) > length(token), url_encode(token))
            .otherwise(token)
        )

    return array_join(
        transform(
            regexp_extract_all(text, lit(_ESCAPE_TOKEN_PATTERN), 0), normalise_token
        ),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    """Remove empty and ``.`` segments, and resolve ``..`` by scanning backwards and skipping one segment for each."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        suffix, n_to_skip = acc["kept"], acc["owed"]
        is_skipped = segment.isin("", "..") | (n_to_skip > 0)
        return struct(
            when(is_skipped, suffix)
            .otherwise(concat(lit("/"), segment, suffix))
            .alias("kept"),
            when(segment == "..", n_to_skip + 1)
            .otherwise(greatest(n_to_skip - 1, lit(0)))
            .alias("owed"),
        )

    segments = reverse(array_remove(split(path, "/"), "."))
    return aggregate(
        segments, struct(lit("").alias("kept"), lit(0).alias("owed")), merge_segment
    )["kept"]


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct with the name and verdict of the best rule matching ``host`` and ``path``, or null."""
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
