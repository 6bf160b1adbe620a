"""Tests that multi-step jobs parse and count each stored row once and match the results of running steps separately."""

from datetime import date

import pytest

from tests import builders as make
from tests.comparing import get_executed_plan, values
from tourlake import schemas
from tourlake.operators import records
from tourlake.operators.parsing import Detail
from tourlake.plans import backfill, corrections, dashboard, publish, quarantine
from tourlake.plans.analytics import Analytics
from tourlake.quality import gate
from tourlake.queries.exports import refresh_dashboard_export
from tourlake.queries.publishing import apply_corrections
from tourlake.sources import warehouse as storage
from tourlake.sources.snapshot import Snapshot

AS_OF = date(2026, 9, 9)


def make_new_and_corrected_events() -> make.Tables:
    """Build the small season and a league event, with one new event and one corrected event in each feed."""
    return (
        make.small_season()
        .add("schedule_responses", body=make.schedule(make.event("new")))
        .responded(make.leaderboard("new", make.player("7", "Gus Gum")))
        .responded(make.leaderboard("006", make.player("2", "Bo Birch")))
        .league_loaded(make.league_event("8", make.competitor("1")))
        .league_responded(make.league_event("8", make.competitor("2", "Mo M")))
        .add("league_listings", body=make.event_listing("8", "9"))
        .league_responded(make.league_event("9", make.competitor("3", "Ned N")))
    )


@pytest.fixture
def parsed_rows(monkeypatch) -> list[int]:
    """Capture the number of stored records passed to each call of the primary feed parser."""
    row_counts = []
    original_parse = records.typed_records

    def count_and_parse(raw_df, *args):
        if "raw_id" in raw_df.columns:
            row_counts.append(raw_df.count())
        return original_parse(raw_df, *args)

    monkeypatch.setattr(records, "typed_records", count_and_parse)
    return row_counts


def test_repeated_refreshes_parse_each_load_and_count_each_publication_once(
    spark, tmp_path, monkeypatch, parsed_rows
):
    signature_row_counts = []
    original_signature = dashboard.dataset_signature
    monkeypatch.setattr(
        dashboard,
        "dataset_signature",
        lambda df, *args: signature_row_counts.append(df.count())
        or original_signature(df, *args),
    )
    report_df = refresh_dashboard_export(
        spark, make_new_and_corrected_events().write(tmp_path)
    )
    assert values(report_df, "outcome player_rows refresh_no") == [
        ("exported", 8, 2),
        ("exported", 8, 3),
        ("exported", 10, 5),
        ("not_ready", None, 1),
        ("unchanged", 8, 4),
    ]
    assert parsed_rows == [9, 1] and signature_row_counts == [10, 0, 0, 12]


@pytest.mark.parametrize("compacting", [False, True])
def test_incremental_parse_matches_full_parse(start, monkeypatch, compacting):
    if compacting:
        monkeypatch.setattr(storage, "_UPSERTS_BEFORE_COMPACTION", 1)
    tables = make_new_and_corrected_events().loaded(
        make.event("odd"), make.player(None), *[make.player("5")] * 2
    )
    tables.add("raw_results", source_run_id="run-2025-006", payload=None)
    tables.league_loaded(make.league_event("7", make.competitor(None)), league=None)
    tables.rows["leaderboard_responses"] *= 2
    warehouse, inbox = start(tables)
    with warehouse.writing() as writer, publish.stage_parsed_feeds(
        writer
    ) as parsed_feeds:
        backfill.load_both_feeds(writer, inbox, AS_OF)
        corrections.reload_corrected(writer, inbox)
        quarantine.quarantine_invalid_events(writer)
        expected_df = Analytics(writer.snapshot).results(Detail.ALL)
        columns = " ".join(f"string({name})" for name in expected_df.columns)
        with parsed_feeds.caught_up(writer.snapshot) as updated_feeds:
            assert values(updated_feeds.results(), columns) == values(
                expected_df, columns
            )
    assert {"new", "8", "9"} <= set(
        values(expected_df, "tournament_id")
    ) and "odd" not in values(expected_df, "tournament_id")


def test_quality_gate_scans_results_once_and_exempts_only_stableford_records_with_raw_id(
    spark, tmp_path
):
    def round_trip_parquet(name: str, rows: list[tuple], schema: str):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name)).selectExpr(
            "*", "'primary' AS feed"
        )

    completed_df = round_trip_parquet(
        "completed",
        [(raw_id, "run", "player", None, "stableford") for raw_id in (1, 1, None)]
        + [(2, None, "player", None, None)],
        "raw_id long, source_run_id string, result_kind string, ambiguous boolean, format string",
    )
    players_df = round_trip_parquet(
        "players",
        [
            (raw_id, None, None, None, text)
            for raw_id, text in [(1, "?"), (None, "?"), (2, "?"), (2, "?"), (3, None)]
        ],
        "raw_id long, player_id string, player_name string, score_to_par int, score_text string",
    )
    empty_snapshot = Snapshot(spark, {})
    checkpoint_dfs = map(
        empty_snapshot.read, (schemas.RESULT_CHECKPOINTS, schemas.LEAGUE_CHECKPOINTS)
    )
    checks_df = gate.gate_checks(
        completed_df,
        *checkpoint_dfs,
        players_df,
        empty_snapshot.read(schemas.TEAM_RESULTS),
    )
    assert (
        len(
            [
                line
                for line in get_executed_plan(checks_df).splitlines()
                if "FileScan" in line and "score_text" in line
            ]
        )
        == 1
    )
    gate_result = gate.judge(checks_df)
    assert gate_result.failed_checks == {
        "player_count": 1,
        "unexpected_score_format": 3,
        "no_completed_events": 1,
    }
    assert list(gate_result.violations) == list(gate.GATE_CHECKS)


def test_corrections_and_both_rebuilds_reuse_parsed_feeds(spark, tmp_path, parsed_rows):
    report_df = apply_corrections(
        spark, make_new_and_corrected_events().write(tmp_path)
    )
    assert values(
        report_df,
        "tournament_id previous_row_count visible_rows winners_before winners_after published",
    ) == [
        ("006", 3, 1, "Ana Ash, Bo Birch", "Bo Birch", True),
        ("8", 1, 1, "Lu Larch", "Mo M", True),
    ]
    assert [row_count for row_count in parsed_rows if row_count] == [9, 1]
    assert (
        len(
            [
                line
                for line in get_executed_plan(report_df).splitlines()
                if "FileScan" in line and "player_name" in line
            ]
        )
        == 1
    )


def test_parsed_and_raw_feeds_yield_same_corrections_with_null_ids_duplicates_and_shared_run_ids(
    start,
):
    null_id_player = make.player(None, position="9")
    duplicate_players = [make.player("1", position=label) for label in (None, "3")]
    tables = (
        make_new_and_corrected_events()
        .loaded(make.event("a"), null_id_player, *duplicate_players)
        .responded(make.leaderboard("a", duplicate_players[1]))
    )
    for row in tables.rows["raw_results"] + tables.rows["result_checkpoints"]:
        row["source_run_id"] = "polling"
    tables.rows["result_checkpoints"] *= 2
    warehouse, inbox = start(tables)
    with warehouse.writing() as writer, publish.stage_parsed_feeds(
        writer
    ) as parsed_feeds:
        change_dfs = (
            corrections.find_corrections(inbox, inbox, parsed=feeds).changes
            for feeds in (None, parsed_feeds)
        )
        from_raw, from_parsed = (
            values(df, "tournament_id entry_id change loaded_position")
            for df in change_dfs
        )
    assert from_parsed == from_raw and ("a", None, "removed", "9") in from_raw
    assert {change[0] for change in from_raw} == {"006", "8", "a"}
