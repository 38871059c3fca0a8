"""Test URL allow/block classification. All URLs are fictional."""

import pytest
from pyspark.sql.functions import col

from quayside.llm.bloom import BlockedBloomFilter
from quayside.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonicalise_url,
    classify_urls,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(BLOCK, "tie.test"),
]
LISTED_URLS = [
    "https://bad.example.org/a?x=1&y=2",
    "http://shop.example.com/listed",
    None,
    "no address",
]
EXPECTED_RESULTS = {
    "http://M.Example.COM/en/A?q=/x#y": (
        "m.example.com",
        "/en/A",
        "example.com/en/",
        BLOCK,
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
    "http://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "http://example.com?next=http://example.com/en/": ("example.com", "", None, ALLOW),
    "http://shop.example.com/listed": ("shop.example.com", "/listed", "com/", ALLOW),
    "http://tie.test/": ("tie.test", "/", "tie.test/", BLOCK),
    "HTTP://me@www.BAD.example.org:80//a/?y=2&utm_source=z&x=1#t": (
        "me@www.bad.example.org:80",
        "//a/",
        None,
        BLOCK,
    ),
    "https://bad.example.org/A?x=1&y=2": ("bad.example.org", "/A", None, ALLOW),
    "://Ä.test/a\nb" + "c" * 200_000: ("Ä.test", "/a\nb" + "c" * 200_000, None, ALLOW),
    "no address": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    classified_df = classify_urls(
        make_pages(spark, EXPECTED_RESULTS), make_pages(spark, LISTED_URLS * 2), RULES
    )
    assert_same_rows(
        classified_df.drop("is_listed"),
        [
            (page_id, *expected)
            for page_id, expected in enumerate(EXPECTED_RESULTS.values())
        ],
    )


def test_canonicalises_urls(spark):
    canonical_by_url = {
        "http://www.a.test.:443/?ref=x": "a.test",
        "ftp://a.test:8080/b/?r=1&a": "a.test:8080/b?a&r=1",
    }
    assert [
        row[0]
        for row in make_pages(spark, canonical_by_url)
        .select(canonicalise_url(col("url")))
        .collect()
    ] == list(canonical_by_url.values())


def test_percent_encoding_and_dot_segments_do_not_bypass_blocklist(spark):
    blocklist = [
        "http://a.test/b~c/ä?q=x%2fy",
        "http://a.test/d/e",
        "http://a.test/100%",
    ]
    expected_verdicts = {
        "http://a.test/%62%7ec/%c3%A4?%71=x%2Fy": BLOCK,
        "http://a.test/b~c/ä?q=x/y": ALLOW,
        "http://a.test/../d/./x/y/../%2e%2E/e/.": BLOCK,
        "http://a.test/d//../e": BLOCK,
        "http://a.test" + "/x" * 3000 + "/.." * 3000 + "/d/e": BLOCK,
        "http://a.test/d/e/..": ALLOW,
        "http://a.test/d/.../e": ALLOW,
        "http://a.test/d%2Fe": ALLOW,
        "http://a.test/%2564/e": ALLOW,
        "http://a.test/%3100%": BLOCK,
    }
    classified_df = classify_urls(
        make_pages(spark, expected_verdicts), make_pages(spark, blocklist)
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"),
        enumerate(expected_verdicts.values()),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(60_000).selectExpr("id", "string(id) AS value")
    bloom_filter = BlockedBloomFilter.of(
        values_df.filter("id < 10000").select("value"), 10_000, 16, 1 << 20
    )
    matched_df = bloom_filter.probe(values_df, "value", "passes").filter("passes")
    assert (
        matched_df.filter("id < 10000").count() == 10_000
        and matched_df.count() < 10_000 + 0.004 * 50_000
    )


def test_saturated_bloom_filter_and_skewed_urls_do_not_affect_verdicts(either_spark):
    pages_df = either_spark.range(3000).selectExpr(
        "nullif(id div 2, 0) AS page_id",
        "concat('http://a.test/', IF(id % 3 = 0, 0, id div 2)) AS url",
    )
    blocklist_df = either_spark.range(0, 9000, 2).selectExpr(
        "concat('https://a.test/', id) AS url"
    )
    expected = [
        (page_id, ALLOW if int(url[-1]) % 2 else BLOCK)
        for page_id, url in pages_df.collect()
    ]
    assert_same_rows(
        classify_urls(pages_df, blocklist_df, max_filter_bytes=64).select(
            "page_id", "verdict"
        ),
        expected,
    )


@pytest.mark.parametrize(("urls", "listed"), [([], LISTED_URLS), (LISTED_URLS, [])])
def test_handles_empty_pages_or_blocklist(spark, urls, listed):
    classified_df = classify_urls(make_pages(spark, urls), make_pages(spark, listed))
    assert_same_rows(classified_df.select("verdict"), [(ALLOW,)] * len(urls))
