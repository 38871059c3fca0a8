"""Value-level tests for field parsing, casts, regex matching and text functions."""

import random
from datetime import datetime
from itertools import product

import pytest

from quayside.functions import sql
from quayside.functions.casts import (
    cast_fails,
    cast_may_fail,
    cast_to,
    normalize_type_name,
)
from quayside.functions.fields import (
    has_open_quote,
    count_occurrences,
    collapse_quoted_sections,
    split_fields,
)
from quayside.functions.matching import matches, register_regex_udfs
from quayside.functions.regex import usable_pattern
from quayside.functions.status import is_active
from quayside.functions.text import clean
from tests.model.values import FAILED, cast, split_line
from tests.support import evaluate_sql

NUMBERS = [
    "".join(parts)
    for parts in product(
        ["", "+", "-"], ["", "0", "7", "999", "32768"], ["", ".", ".995", "e2"]
    )
]
EDGE_CASE_VALUES = [
    *NUMBERS,
    *"2147483647 2147483648 -9223372036854775808 9223372036854775808 1e400 1e-400 1d 1f 0x1 1,5 1_0 ٣ NaN inf".split(),
    *"t TRUE Yes oN 2 tru oﬀ 2024-02-29 2023-02-29 0000-01-01 0001-01-01 1582-10-10 2024-3-9 2024-04-31".split(),
    *(
        "2024-03-09 23:59:59",
        "2024-03-09T24:00:00",
        "2024-03-09T10:00:60",
        "2024-03-09 10:00",
        "2024-03-09 10:00:00Z",
    ),
    *(
        "\t1\n",
        "\x0b1\x0c",
        "\xa01",
        "\x001",
        "1 1",
        " t ",
        "\r2024-01-01 ",
        "0" * 50 + "1",
        "0." + "4" * 50,
    ),
]


@pytest.mark.parametrize("delimiter", [",", "\t", "|~|", "||", "\\", "]"])
def test_split_fields_matches_reference_model(spark, delimiter):
    rng = random.Random(delimiter)
    tokens = ['"', '""', delimiter, delimiter[0], "a", " ", "😀", "\n"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(1500)] + [
        '"' + 'x""' * 50_000 + '"'
    ]
    field_count_expr = f"{count_occurrences(collapse_quoted_sections('value'), sql.literal(delimiter))} + 1"
    results = evaluate_sql(
        spark,
        lines,
        split_fields("value", delimiter),
        has_open_quote("value"),
        field_count_expr,
    )
    for line, result in zip(lines, results):
        fields, is_quote_open = split_line(line, delimiter)
        assert result == (fields, is_quote_open, len(fields)), repr(line[:80])


@pytest.mark.parametrize(
    "type_name",
    "int2 int4 int8 float8 numeric(5,2) numeric(2,2) bool date timestamp varchar(3) text money".split(),
)
def test_casts_and_failure_checks_match_reference_model(spark, type_name):
    expressions = [
        build_expr("value", type_name)
        for build_expr in (cast_to, cast_fails, cast_may_fail)
    ]
    for text, (value, fails, may_fail) in zip(
        [None, *EDGE_CASE_VALUES],
        evaluate_sql(spark, [None, *EDGE_CASE_VALUES], *expressions),
    ):
        expected = cast(text, type_name)
        assert (value, fails) == (
            (None, True) if expected is FAILED else (expected, False)
        ), repr(text)
        assert may_fail or not fails, repr(text)


@pytest.mark.parametrize(
    ("name", "standard"),
    [
        ("INTEGER", "int4"),
        ("character  varying (20)", "varchar(20)"),
        ("decimal(8, 2)", "numeric(8,2)"),
        ("numeric(8)", "numeric(8,0)"),
        ("numeric", "numeric(38,18)"),
        ("money", "money"),
    ],
)
def test_type_aliases_are_normalized(name, standard):
    assert normalize_type_name(name) == standard


def test_regex_patterns_preserve_postgresql_semantics(spark):
    cases = [
        ("^[[:alpha:]]+$", "Größe", "a1"),
        (r"^\d$", "3", "٣"),
        ("^[[:space:]]$", "\t", "\xa0"),
        ("^a$", "a", "a\n"),
        ("^a.b$", "a\nb", "ab"),
        (r"\ym3\y", "5 m3.", "äm3"),
        (r"\mcat\M", "a cat", "cats"),
        (r"a\b", "a\b", "a"),
        ("^[]a[]+$", "][a", "b"),
        ("^[a&&b]$", "&", "c"),
        ("^[^]-]$", "x", "-"),
        ("a{", "a{", "a"),
        (r"^(a|b)\1$", "bb", "ab"),
        ("(?i)ä", "Ä", "a"),
        ("***=a.b", "a.b", "axb"),
        ("(?x)^ [0-9 ]+ \\# $  # a remark", "1 2#", "1 2"),
        ("(?n)^a.*[^x]$", "x\nab\nx", "a\nb"),
        ("(?<=^a+c*)b", "aacb", "cacb"),
        ("^([[:alpha:]]| |😀)*$", "ab 😀" * 25_000, "ab 😀" * 25_000 + "1"),
        ("^([a-z]+,|[0-9]{2})+$", "abc,12" * 20_000, "abc,12" * 20_000 + "3"),
        (r"(?i)^(\w+\s)*end$", "Größe " * 20_000 + "END", "a\xa0end"),
    ]
    rows = [
        (i, text, text is match)
        for i, (_, match, non_match) in enumerate(cases)
        for text in (match, non_match)
    ]
    match_exprs = {
        i: matches(f"IF(at = {i}, text, NULL)", usable_pattern(case[0]))
        for i, case in enumerate(cases)
    }
    cases_df = spark.createDataFrame(rows, "at int, text string, expected boolean")
    failures_df = cases_df.filter(
        register_regex_udfs(
            spark, f"NOT expected <=> {sql.switch('at', match_exprs, 'NULL')}"
        )
    )
    assert [cases[row.at][0] for row in failures_df.collect()] == []


@pytest.mark.parametrize(
    "pattern",
    [None, *r"( a) [a a++ *a a{3,2} a{256} [z-a] \p{L} [[:x:]] \1 (?<n>a)".split()],
)
def test_invalid_patterns_are_unusable(pattern):
    assert usable_pattern(pattern) is None


def test_clean_applies_substring_then_trim_then_null_token(spark):
    values = ["😀 NA x", "x\tNA ", "x", None]
    results = evaluate_sql(
        spark, values, clean("value", 2, 4, "NA"), clean("value", 2), clean("value", 0)
    )
    assert results == [
        (None, "NA x", None),
        ("\tNA", "\tNA", None),
        ("", None, None),
        (None, None, None),
    ]


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "it's",
        "\\",
        "\\u0041",
        "${java.home}",
        "%\\_",
        "a\nb",
        "\x00",
        "--",
        "😀",
    ]
    assert evaluate_sql(spark, [""], *map(sql.literal, texts)) == [tuple(texts)]


def test_only_completed_and_error_statuses_are_inactive(spark):
    statuses = {
        None: True,
        "completed": False,
        "completed ": True,
        "error: x": False,
        "Error": True,
    }
    assert evaluate_sql(spark, statuses, is_active("value")) == list(
        zip(statuses.values())
    )


@pytest.mark.parametrize(
    ("type_name", "cases"),
    [
        (
            "text[]",
            {
                "{}": [],
                r'{ a b ,"c,\"",NuLL,"NULL"}': ["a b", 'c,"', None, "NULL"],
                "{a,}": None,
                "a": None,
            },
        ),
        (
            "interval",
            {
                "1 year 2 mons 3 day": (14, 3),
                "0 days": (0, 0),
                "-1 day": None,
                "999999999 years": None,
            },
        ),
        (
            "timestamptz",
            {
                "2024-12-31T23:30:00-01:45": datetime(2025, 1, 1, 1, 15),
                "2024-12-31T23:30:00": None,
            },
        ),
        (
            "uuid",
            {
                "0A0A0A0A-0000-0000-0000-00000000000F": "0a0a0a0a-0000-0000-0000-00000000000f",
                "": None,
            },
        ),
        (
            "UUID",
            {
                "{0a0a0a0a0000-0000-0000-0000-0000000f}": "0a0a0a0a-0000-0000-0000-00000000000f",
                "{0a0a}": None,
            },
        ),
        (
            "integer[]",
            {'{1, "2",NULL}': [1, 2, None], "{1,x}": None, "{2147483648}": None},
        ),
        (
            "json",
            {
                '{"a": [1], "a": null} ': '{"a": [1], "a": null} ',
                "1]": None,
                "1}": None,
                "'a'": None,
                "": None,
            },
        ),
        ("char(3)", {"a": "a  ", "abcd": "abc"}),
    ],
)
def test_casts_to_extended_types(spark, type_name, cases):
    expressions = [
        build_expr("value", normalize_type_name(type_name))
        for build_expr in (cast_to, cast_may_fail)
    ]
    assert evaluate_sql(spark, cases, *expressions) == [
        (value, value is None) for value in cases.values()
    ]
