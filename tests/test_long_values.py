"""Test that values long or deeply nested enough to overflow the stack behave the same as small values."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.drafting.fields import infer_json_target
from quayside.functions import matching
from quayside.functions.json_text import StrictDecoder
from quayside.plans.binding import Expression, Scope, bind
from quayside.plans.mapping import Mapping, Source
from quayside.sources.deliveries import Deliveries
from tests.shop import make_lines
from tests.support import assert_same_rows, get_executed_plan

N_REPETITIONS = 30_000
REGEX_CALL_TEMPLATES = [
    "a ~ '{}'",
    "substring(a from '{}')",
    "regexp_match(a, '{}')",
    "regexp_substr(a, '{}', 2, 2)",
    "regexp_substr(a, '{}', 1, 2, 'i', 2)",
    "regexp_substr(a, '{}', 1, 1, 'c', 7)",
    "regexp_count(a, '{}')",
    "regexp_instr(a, '{}')",
    r"regexp_replace(a, '{}', '<\1\2\7$\\\x>')",
    r"regexp_replace(a, '{}', '[\&]', 'g')",
    "regexp_split_to_array(a, '{}')",
]


def evaluate_expressions(spark, values, expression_texts):
    expressions = [
        Expression(Scope.of_columns(["a"]), text) for text in expression_texts
    ]
    df, bound = bind(
        spark.createDataFrame(list(enumerate(values)), "at int, a string"),
        expressions,
        strict=True,
    )
    return df.selectExpr(*map(bound.get, expressions))


def test_regex_functions_handle_repeated_groups_on_long_values(spark):
    expected = {
        "regexp_replace(a, '([a-z]+,|[0-9]{2})+', '-', 'g')": "😀 - -",
        r"regexp_replace(a, '([a-z]+,|[0-9]{2})+', '<\1>')": "😀 <12> z,",
        "substring(a from '([a-z]+,|[0-9]{2})+')": "12",
        "length(regexp_substr(a, '([a-z]+,|[0-9]{2})+'))": str(6 * N_REPETITIONS),
        "regexp_match(a, '(x)?([a-z]+,|[0-9]{2})+')": "{NULL,12}",
        "regexp_count(a, '([a-z]+,|[0-9]{2})+') || regexp_instr(a, '([a-z]+,|[0-9]{2})+')": "23",
        "regexp_split_to_array(a, '([a-z]+,|[0-9]{2})+')": '{"😀 "," ",""}',
        "regexp_substr(a, '(?<= +)z,')": "z,",
        "regexp_replace(split_part(a, ' ', 0), '(?<=1+)2', '')": None,
        "split_part(a, ' ', 0) ~ '^(1|23)+$'": None,
    }
    [row] = evaluate_expressions(
        spark, ["😀 " + "abc,12" * N_REPETITIONS + " z,"], expected
    ).collect()
    assert dict(zip(expected, row)) == expected


@pytest.mark.parametrize("pattern", ["(ab|c)+(,)?", "(ab|c)*(,*)", r"\y(a+ ?)+$"])
def test_jvm_and_python_regex_engines_agree(spark, monkeypatch, pattern):
    rng = random.Random(pattern)
    values = [
        None,
        *(
            "".join(rng.choices([*"aAc, \n😀", "ab"], k=rng.randrange(8)))
            for _ in range(300)
        ),
    ]
    calls = [template.format(pattern) for template in REGEX_CALL_TEMPLATES]

    def collect_results():
        rows = evaluate_expressions(spark, values, calls).collect()
        return [
            (call, value, result)
            for value, row in zip(values, rows)
            for call, result in zip(calls, row)
        ]

    jvm_results = collect_results()
    monkeypatch.setattr(matching, "_LONGEST_ON_STACK", -1)
    assert_same_rows(collect_results(), jvm_results)


def test_stack_safe_patterns_avoid_python_udfs(spark):
    assert "Python" not in get_executed_plan(
        evaluate_expressions(
            spark,
            ["a"],
            [template.format("([a-z]+)(,)?") for template in REGEX_CALL_TEMPLATES],
        )
    )


def test_pre_import_steps_rewrite_long_lines(spark):
    source = Source(
        "notes", pre_import_steps="s/(-=|~)+/\\1$/g\ns/(?<=^a+)b/c/g\n/^ac/d"
    )
    lines_df = make_lines(
        spark, {1: ("notes", ["x" + "-=~" * N_REPETITIONS + "y", "x~y", "aab", "ab"])}
    )
    records_df = (
        Deliveries.of(lines_df, Mapping((source,)))
        .records()
        .selectExpr("line_no", "field_values[0]")
    )
    assert_same_rows(records_df, [(1, "x\\1$y"), (2, "x\\1$y"), (3, "aac")])


def test_json_is_parsed_at_any_nesting_depth(spark):
    nested_json = '[{"k": ' * N_REPETITIONS + "1.50" + "}]" * N_REPETITIONS
    documents = [
        f'{{"deep": {inner}, "n": 2}}'
        for inner in (nested_json, nested_json[:-1], nested_json.replace("1.50", "NaN"))
    ]
    rows = evaluate_expressions(
        spark, documents, ["a::json->>'n'", "a::json->>'deep'"]
    ).collect()
    assert rows == [("2", nested_json), (None, None), (None, None)]


def test_draft_maps_deeply_nested_json_to_single_column(spark):
    document = (
        '{"n": 2, "k": ' + '{"k": ' * N_REPETITIONS + "1" + "}" * (N_REPETITIONS + 1)
    )
    records_df = spark.createDataFrame(
        [("feed", [document])], "import_name string, field_values array<string>"
    )
    assert [
        column.name for column in infer_json_target(records_df, "feed").columns
    ] == ["_".join("k" * 32), "n"]


@given(
    st.lists(
        st.sampled_from(
            [*'[]{},: "', '"k"', '"k":', "-1.5", "null", "[]", "{}", '{"a": [1, 2]}']
        ),
        max_size=9,
    )
)
def test_iterative_and_recursive_json_decoders_agree(tokens):
    def try_decode(decode):
        try:
            return json.dumps(decode("".join(tokens), 0))
        except ValueError:
            return None

    decoder = StrictDecoder(number=str)
    assert try_decode(decoder.raw_decode_flat) == try_decode(decoder.raw_decode)
