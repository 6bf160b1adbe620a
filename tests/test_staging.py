"""Tests that staging parses only completed loads and reads each number with a single lookup."""

from tests import builders as make
from tests.comparing import evaluate_expression, values
from tourlake.functions.documents import parse_document, parse_extended_int
from tourlake.operators import records, results
from tourlake.operators.parsing import Detail
from tourlake.plans.analytics import Analytics
from tourlake.sources.snapshot import Snapshot


def test_loads_without_a_complete_checkpoint_are_not_parsed(
    spark, tmp_path, monkeypatch
):
    tables = make.small_season().add("raw_results", source_run_id="polling", payload={})
    tables.league_loaded(make.league_event("8", make.competitor("1")))
    tables.league_loaded(make.league_event("9", make.competitor("2")), status="failed")
    analytics = Analytics(Snapshot.of_folder(spark, tables.write(tmp_path)))
    expected = values(analytics.results(Detail.ALL), "feed raw_id player_id rounds")
    parsed_counts = {}

    def spy_on_parser(feed, parse):
        def wrapper(raw_df, *args):
            parsed_counts[feed] = raw_df.count()
            return parse(raw_df, *args)

        return wrapper

    monkeypatch.setattr(
        records, "typed_records", spy_on_parser("primary", records.typed_records)
    )
    monkeypatch.setattr(
        results, "league_results", spy_on_parser("league", results.league_results)
    )
    with analytics.staged(Detail.ALL) as staged:
        assert (
            values(staged.results(Detail.ALL), "feed raw_id player_id rounds")
            == expected
        )
    assert parsed_counts == {"primary": 9, "league": 1}


def test_extended_int_wrapper_accepts_only_strings(spark):
    inner_values = [
        '"7"',
        '"\\u0037"',
        "7",
        "7.0",
        "7e0",
        "true",
        "null",
        '["7"]',
        '{"n": "7"}',
        "7" * 25,
    ]
    payloads = [f'{{"$numberInt": {value}}}' for value in inner_values]
    assert evaluate_expression(
        spark, parse_extended_int(parse_document("text", "variant")), payloads
    ) == [7, 7, *[None] * 8]
