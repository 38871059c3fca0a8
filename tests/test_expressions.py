"""Test that mapping expressions follow PostgreSQL semantics."""

import pytest

from quayside.functions.expressions import ExpressionError, field_names_in
from quayside.operators.staging import extract_columns
from quayside.plans.binding import Expression, Scope, bind
from quayside.plans.expression_checks import MappingExpression, validate_expressions
from quayside.plans.mapping import TargetColumn

RECORD = {
    "a": "Straße 12",
    "Net (€)": "1.204,50",
    "doc": '{"n": 12345678.50, "list": [1, {"k" : "\\u00e4"}], "yes": true, "k": 1, "k": 2, "nil": null, "0": "z"}',
    "cut": '{"n": 1',
}
EXPECTED_RESULTS = {
    "A || '!'": "Straße 12!",
    '"A"': None,
    "absent || a": None,
    "concat(absent, a)": "Straße 12",
    "replace(replace(\"Net (€)\", '.', ''), ',', '.')": "1204.50",
    r"'it''s \n'": r"it's \n",
    r"E'it\'s\t\\'": "it's\t\\",
    "a::character varying(2) || '1.5'::double precision": "St1.5",
    "upper(a)": "STRAßE 12",
    "initcap('ab-cD ef')": "Ab-Cd Ef",
    "left(a, -3) || right(a, -7)": "Straße12",
    "substring(a from 0 for 3) || substr(a, 8) || substring(a for 1)": "St12S",
    "substring(a from '([0-9])[0-9]')": "1",
    "trim(both 'S2' from a) || ltrim('xxa', 'x') || rtrim('axx', 'x')": "traße 1aa",
    "strpos(a, 'ß') + position('t' in a)": "7",
    "split_part(a, ' ', -1) || split_part(a, ' ', 3)": "12",
    "lpad('7', 3, '0')": "007",
    r"regexp_replace(a, '([0-9])', '<\1$>')": "Straße <1$>2",
    "regexp_replace(a, '[[:digit:]]', '', 'g')": "Straße ",
    "CASE WHEN a ~* '^STR' AND a !~ 'x' AND a LIKE 'S_r%' THEN 'y' ELSE 'n' END": "y",
    "CASE absent IS NULL WHEN true THEN coalesce(nullif(a, a), 'none') END": "none",
    "a NOT IN ('x', 'y')": "true",
    "'007'::integer + cast('1' as bigint)": "8",
    "to_date('31.12.2024', 'DD.MM.YYYY')": "2024-12-31",
    "doc::json->>'n'": "12345678.50",
    "doc::json->>'list'": '[1, {"k" : "\\u00e4"}]',
    "doc::json#>>'{list,1}'": '{"k" : "\\u00e4"}',
    "doc::json#>>'{list, -1, k}'": "ä",
    "(doc::jsonb->'list')->>0": "1",
    "doc::json->>'yes' || doc::json->>'k' || doc::json#>>'{0}'": "true2z",
    "doc::json->>'nil'": None,
    "doc::json#>>'{n,deeper}'": None,
    "cut::json->>'n'": None,
    "split_part(a, ' ', 0)": None,
    "a::int4": None,
    "format('%s|%5s|%-3s|%1$L|%I|%%', 'it''s', absent, 7)": None,
    "format('%s|%3s|%-3s|%1$L|%3$I|%%', 'it''s', absent, 7)": "it's|   |7  |'it''s'|\"7\"|%",
    "quote_literal(a) || quote_nullable(absent) -- a remark": "'Straße 12'NULL",
    r"regexp_substr(a, '\d', 1, 2) || regexp_substr(a, 's(.)', 1, 1, 'i', 1) || regexp_count(a, '[ae]')": "2t2",
    "regexp_match(a, '(x)?(e )(y*)([0-9]+)')": '{NULL,"e ","",12}',
    "(regexp_match(a, '[0-9]+'))[1] || coalesce((regexp_match(a, 'x'))[1], '-')": "12-",
    "regexp_like(a, '^s', 'i') AND 'x' || a ~ '^xS'": "true",
    r"regexp_instr('😀 a', 'a') || regexp_replace('😀', 'x*', '-', 'g') || regexp_replace(a, '(.+) ', '\10')": (
        "3-😀-Straße012"
    ),
    "string_to_array('a.b..c', '.', 'b')": '{a,NULL,"",c}',
    "(regexp_split_to_array(a, '[aß]+'))[2] || cardinality(string_to_array('', ','))": "e 120",
    "array_to_string(ARRAY[a, absent, chr(64 + 1)], '+')": "Straße 12+A",
    "to_number('12,454.8-', '99G999D9S')": "-12454.8",
    "to_number('$1,234.567', 'L9,999.99') || '|' || to_number(' -007', '9999')": "1234.56|-7",
    "to_number('1.5', '9.99') * 2 > 2.9": "true",
    "to_number('n/a', '999')": None,
    "concat_ws('|', to_char(485, '9,999'), to_char(-0.1, '99.99'), to_char(-0.1, 'FM90.99'))": "   485|  -.10|-0.1",
    "concat_ws('|', to_char(12, '9990999.9'), to_char(1234.565, 'FM9G999D00'), to_char(0, '99'))": (
        "    0012.0|1,234.57|  0"
    ),
    "concat_ws('|', to_char(-485, '999S'), to_char(485, 'S9999'), to_char(485, '999MI'), to_char(100, '99.9'))": (
        "485-| +485|485 | ##.#"
    ),
    "to_char(to_date('9/mar/24', 'DD-Mon-YY'), 'Dy, FMDD Month YYYY \"Q\"Q')": "Sat, 9 March     2024 Q1",
    "to_char(to_timestamp('20240309 1:05 pm', 'YYYYMMDD HH12:MI AM'), 'MON DD HH24:MI:SS')": "MAR 09 13:05:00",
    "to_date('2023-02-29', 'YYYY-MM-DD')": None,
    "date '2024-01-31' + 1": "2024-02-01",
}
INVALID_EXPRESSIONS = [
    "",
    "a ||",
    "(a",
    "'a",
    "a, a",
    "nope(a)",
    "lower(a, a)",
    "a->>'k'",
    "(SELECT 1)",
    "reflect(a, a)",
]


@pytest.fixture(scope="module")
def record(spark):
    return spark.createDataFrame([tuple(RECORD.values())], list(RECORD))


def evaluate_expressions(df, texts, is_condition=False):
    expressions = [
        Expression(Scope.of_columns(df.columns), text, is_condition) for text in texts
    ]
    bound_df, bound_sql = bind(df, expressions)
    return dict(
        zip(texts, bound_df.selectExpr(*map(bound_sql.get, expressions)).collect()[0])
    )


def test_expressions_match_postgresql_text_output(record):
    assert evaluate_expressions(record, EXPECTED_RESULTS) == EXPECTED_RESULTS


def test_invalid_expressions_return_null_without_affecting_others(record):
    assert evaluate_expressions(record, [*INVALID_EXPRESSIONS, "a"]) == {
        **dict.fromkeys(INVALID_EXPRESSIONS),
        "a": RECORD["a"],
    }


def test_expressions_sharing_a_failing_subexpression_return_null(record):
    invalid_date_expr = "make_date(2023, 2, length(a) + 20)"
    assert set(
        evaluate_expressions(
            record, [f"{invalid_date_expr} || 'x'", f"{invalid_date_expr} + 1"]
        ).values()
    ) == {None}


def test_conditions_treat_nulls_and_errors_as_false(record):
    conditions = {
        "a <> ''": True,
        "absent <> ''": False,
        "nope(a)": False,
        "1 / 0 = 1": False,
    }
    assert evaluate_expressions(record, conditions, is_condition=True) == conditions


@pytest.mark.parametrize("text", INVALID_EXPRESSIONS)
def test_extract_columns_rejects_invalid_expression_before_execution(record, text):
    with pytest.raises(ExpressionError):
        extract_columns(record, [TargetColumn("out", text)], keep=[])


def test_field_names_in_returns_referenced_fields():
    assert field_names_in("upper(A) || \"B c\"::json->>'k' || 'd'") == {"a", "B c"}
    assert field_names_in("nope(a)") == field_names_in(None) == set()


def test_validate_expressions_reports_fields_status_and_error(spark):
    expected = {
        "to_char(C1::date, 'YYYY') || c0": (["c0", "c1"], "usable"),
        "c01 || c0": (["c0", "c01"], "unknown_field"),
        "sqrt(c0::float8)": ([], "unsupported"),
        "c0 SIMILAR TO 'a%'": ([], "unsupported"),
        "c0 ~ '('": ([], "invalid"),
    } | dict.fromkeys(set(INVALID_EXPRESSIONS) - {"(SELECT 1)"}, ([], "invalid"))
    results = validate_expressions(
        spark,
        [MappingExpression("plain", "t", "c", "value_path", text) for text in expected],
        ["plain"],
    )
    assert {row[4]: row[5:7] for row in results} == expected
    assert all((row[7] is None) == (row[6] == "usable") for row in results)
