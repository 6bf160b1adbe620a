import json
import random
from datetime import date

import pytest

from tests.comparing import evaluate_expression
from tourlake.functions import golf, numbers
from tourlake.functions.documents import (
    parse_document,
    parse_extended_date,
    parse_extended_int,
    is_json,
    array_schema,
    shape,
)

JAN_18 = date(2026, 1, 18)


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_is_json_accepts_only_a_single_complete_value(spark):
    valid = ["{}", " [1]\n", "null", '"x"', "7", '{"a": 1, "a": 2}']
    # Deliberately corrupted for the test.
    invalid = [
        None,
        "",
        " ",
        "{",
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
        "<html>",
    ]
    invalid += ['1],"x":[2', '1]},"x":{"y":[2']
    assert_expression_results(
        spark,
        is_json("text"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_schema_mismatch_in_one_field_does_not_affect_others(spark):
    schema = shape(items=array_schema("id"), after="string")
    cases = {
        '{"items": [1, {"id": 7}, null, [2]], "after": "kept"}': '{"items":[null,{"id":"7"},null,null],"after":"kept"}',
        '{"items": {"id": 7}, "after": true}': '{"after":"true"}',
        '{"items": "", "after": [1, 2]}': '{"after":"[1,2]"}',
        '{"after": "cut off"': None,
        '[{"after": "in a list"}]': None,
    }
    assert_expression_results(
        spark, f"to_json({parse_document('text', schema)})", cases
    )


def test_parse_document_matches_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(5)
    valid_json = json.dumps(
        {
            "skipped": [1, {"a": 'b"\n'}, True],
            "items": [{"id": "x"}, {"id": "é"}],
            "after": "kept",
        }
    )
    cases = {}
    for _ in range(3000):
        # Deliberately corrupted for the test: up to three characters are replaced by a random token.
        pos = rng.randrange(len(valid_json) + 1)
        text = (
            valid_json[:pos]
            + rng.choice([*"{}[],:\"\\' \t0-x", "", "null"])
            + valid_json[pos + rng.randrange(4) :]
        )
        try:
            after = json.loads(text).get("after")
            cases[text] = (True, after)
        except ValueError:
            cases[text] = (False, None)
    parse_expr = parse_document("text", shape("after", items=array_schema("id")))
    assert_expression_results(
        spark, f"struct({parse_expr} IS NOT NULL, {parse_expr}.after)", cases
    )


def test_key_with_json_null_counts_as_present(spark):
    has_team = f"{parse_document('text', shape(team='variant'))}.team IS NOT NULL"
    assert_expression_results(
        spark,
        has_team,
        {
            '{"team": null}': True,
            '{"team": 1}': True,
            '{"Team": 1}': False,
            "{}": False,
        },
    )


def test_parse_extended_int(spark):
    valid = ['{"$numberInt": "3"}', '{ "$numberLong" : "03" }', "3", '"3"']
    out_of_range = '{"$numberLong": "3000000000"}'
    invalid = [
        out_of_range,
        "3.5",
        '" 3"',
        '"3}"',
        '"3\\n"',
        '"٣"',
        "true",
        "[3]",
        '{"n": "3"}',
        "null",
    ]
    valid += [
        '{"unit": "$", "$numberInt": "3"}',
        '{"more": {"a": 1}, "$numberLong": "3"}',
    ]
    invalid += [
        '{"$numberInt": 3}',
        '{"$numberLong": 3}',
        "3.0",
        "3e0",
        json.dumps('{"$numberInt": "3"}'),
    ]
    invalid += [
        '{"$numberInt": "3,000"}',
        '{"$numberInt": 3.5}',
        '{"inner": {"a": 1, "$numberInt": "3"}}',
    ]
    cases = dict.fromkeys(valid, 3) | dict.fromkeys(invalid) | {"-4": -4}
    assert_expression_results(
        spark, parse_extended_int(parse_document("text", "variant")), cases
    )


def test_parse_extended_date(spark):
    valid = [
        '{"$date": {"$numberLong": "1768694400000"}}',
        '{"$date": 1768780799999}',
        '{"$date": "2026-01-18T23:00:00-08:00"}',
        '"2026-01-18T00:00:00Z"',
        '{"$date": 1768694400000.5}',
        '{"zone": "UTC", "$date": {"$numberLong": "1768694400000", "exact": true}}',
        '{"zone": "UTC", "$date": "2026-01-18"}',
    ]
    out_of_range = '{"$date": 1000000000000000000}'
    invalid = [
        out_of_range,
        '"2026-02-30"',
        '"2026-1-18"',
        "1768694400000",
        '{"$date": "1768694400000"}',
    ]
    invalid += [
        '{"$date": {"$numberLong": 1768694400000}}',
        '{"$date": 1e400}',
        json.dumps('{"$date": 0}'),
    ]
    cases = (
        dict.fromkeys(valid, JAN_18)
        | dict.fromkeys(invalid)
        | {'{"$date": -1}': date(1969, 12, 31)}
    )
    assert_expression_results(
        spark, parse_extended_date(parse_document("text", "variant")), cases
    )


def test_score_to_par(spark):
    unparseable = dict.fromkeys(["WD", "-", "1000", "1.5", "3\n", "\t3", "٣", "", None])
    assert_expression_results(
        spark,
        golf.score_to_par("text"),
        {"E": 0, " e ": 0, "+3": 3, " -16 ": -16, "007": 7} | unparseable,
    )


def test_finish_rank(spark):
    unranked = dict.fromkeys(["t3", "CUT", "T1000", " 1", "1\n", "TT1", "T", None])
    assert_expression_results(
        spark, golf.finish_rank("text"), {"1": 1, "T10": 10, "001": 1} | unranked
    )


def test_score_label(spark):
    cases = {"e": "E", "3": "+3", "-04": "-4", "WD": "WD", "": "—", None: "—"}
    assert_expression_results(
        spark, golf.score_label(golf.score_to_par("text"), "text"), cases
    )


def test_parse_team_members_splits_combined_names(spark):
    cases = {
        "Ash/ Birch": "::Ash|::Birch",
        " Van Ash //Elm ": "::Van Ash|::Elm",
        "/": "",
    }
    assert_expression_results(
        spark, golf.format_members(golf.parse_team_members("text")), cases
    )


def test_extract_country_code_from_flag_url(spark):
    cases = {
        "/500/nir.png": "NIR",
        "/Us.png": "US",
        "/500/nir.png?w=40": None,
        "/abcd.png": None,
        "/ñu.png": None,
    }
    assert_expression_results(spark, golf.extract_country_code("text"), cases)


def test_season_range_label(spark):
    cases = {
        "2024": "2024",
        "2025 2023 2024": "2023–2025",
        "2025 2023": "2023, 2025",
        "9 10": "10, 9",
        "": "No seasons",
    }
    assert_expression_results(
        spark, golf.season_range_label("array_remove(split(text, ' '), '')"), cases
    )


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [(14001, 200, "70.01"), (-201, 200, "-1.01"), (1, 0, None)],
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, total, count, expected):
    assert evaluate_expression(
        spark, f"string({numbers.rounded_ratio(total, count, 2)})", [""]
    ) == [expected]
