"""Tests for the result model and reports against hand-calculated values."""

import pytest

from tests import builders as make
from tests.comparing import values
from tourlake.queries import events, model, players, quality, scoring


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return make.small_season().write(tmp_path_factory.mktemp("small"))


def test_completed_results_require_complete_checkpoint(spark, folder):
    result_kinds = values(model.completed_results(spark, folder), "result_kind")
    assert result_kinds == ["combined_team"] + ["player"] * 7 + ["team"]
    assert values(quality.unpublished_raw(spark, folder), "tournament_id") == ["500"]


def test_completed_results_ignore_duplicate_from_another_run(spark, tmp_path):
    tables = make.small_season()
    tables.add(
        "raw_results",
        source_run_id="another run",
        payload=tables.rows["raw_results"][0]["payload"],
    )
    assert model.completed_results(spark, tables.write(tmp_path)).count() == 9


def test_score_to_par_is_null_for_stableford_points_and_withdrawals(spark, folder):
    unscored_df = model.player_results(spark, folder).filter("score_to_par IS NULL")
    assert values(unscored_df, "score_text") == ["+30", "-", "45 pts"]


def test_team_results_include_explicit_and_combined_teams(spark, folder):
    assert values(
        model.team_results(spark, folder), "team_id members score_to_par"
    ) == [
        ("00119", "1:Van:Member1|2:Van:Member2", -31),
        ("900", "::Cedar|::Dale", -30),
    ]


def test_season_leaders_count_shared_wins_but_not_team_wins(spark, folder):
    assert values(
        players.season_leaders(spark, folder),
        "place player_name events_played wins top_10s cuts",
    ) == [
        (1, "Ana Ash-Elm", 2, 1, 1, 0),
        (2, "Bo Birch", 1, 1, 1, 0),
        (3, "Cy Cedar", 2, 1, 1, 0),
    ]


def test_career_standings_aggregate_across_seasons(spark, folder):
    [leader] = players.career_standings(spark, folder).filter("place = 1").collect()
    assert (leader.player_id, leader.events_played, leader.wins, leader.seasons) == (
        "1",
        3,
        2,
        "2025–2026",
    )
    assert (leader.top_10_rate, leader.avg_finish) == (200 / 3, 13 / 3)


def test_tournament_summary_separates_same_id_by_season(spark, folder):
    summary_df = events.tournament_summary(spark, folder)
    assert values(
        summary_df,
        "tournament_id season_year field_size missed_cut winner_count course_count",
    ) == [
        ("006", "2025", 2, 1, 1, 1),
        ("006", "2026", 3, 0, 2, None),
        ("472", "2026", 2, 0, 1, None),
    ]


def test_event_winners(spark, folder):
    assert values(
        events.event_winners(spark, folder).filter("season_year = '2026'"),
        "winners winning_score",
    ) == [
        ("Ana Ash, Bo Birch", "-9"),
        ("Cy Cedar", "45 pts"),
        ("Van Member1 & Van Member2", "-31"),
    ]


def test_scorecards(spark, folder):
    assert values(scoring.scorecards(spark, folder), "total_strokes round_detail") == [
        (132, "1:66:-6:Old Links|2:66:-6:Old Links"),
        (148, "1:73:1:Old Links|2:75:3:Old Links"),
    ]


def test_league_player_who_missed_cut_has_null_rank(spark, tmp_path):
    event = make.league_event(
        "9", make.competitor(1, position="T2"), make.competitor("2", position="CUT")
    )
    tables = make.Tables().add("raw_league_events", event_id="9", payload=event)
    tables.add("league_checkpoints", event_id="9", status="complete")
    results_df = model.league_player_results(spark, tables.write(tmp_path))
    assert values(
        results_df, "player_id finish_position finish_rank rounds_played"
    ) == [
        ("espn-1", "T2", 2, 2),
        ("espn-2", "CUT", None, 2),
    ]


def test_folder_without_tables_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        players.season_leaders(spark, str(tmp_path))
