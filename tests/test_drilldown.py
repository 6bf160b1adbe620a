"""Tests for scope filters and event and player pages, against both raw and published tables."""

import pytest

from tests import builders as make
from tests.comparing import values
from tourlake.plans import drilldown, refresh
from tourlake.plans.analytics import Analytics
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["raw", "published"])
def analytics(request, spark, tmp_path_factory):
    tables = make.small_season()
    tables.add(
        "raw_league_events",
        event_id="9",
        payload=make.league_event("9", make.competitor("1")),
    )
    tables.add("league_checkpoints", event_id="9", status="complete", row_count=1)
    snapshot = Snapshot.of_folder(
        spark, tables.write(tmp_path_factory.mktemp("tables"))
    )
    if request.param == "raw":
        return Analytics(snapshot)
    return refresh.rebuild_only(
        Warehouse(spark, str(tmp_path_factory.mktemp("warehouse"))).create(snapshot)
    ).candidate


def test_scope_filters_results_but_not_countries(analytics):
    assert values(analytics.within(tours=["north"]).entries(), "entry_id") == ["espn-1"]
    past_seasons = analytics.within(seasons=["2023", "2025"])
    assert values(past_seasons.season_summary(), "season_year player_id") == [
        ("2025", "1"),
        ("2025", "2"),
    ]
    assert values(past_seasons.countries(), "player_id country") == [
        ("espn-1", "Norland")
    ]
    assert analytics.within(seasons=[]).entries().isEmpty()


def test_builds_individual_event_page(analytics):
    page = drilldown.event_page(analytics, "1", "2025", "006")
    assert values(page.header, "format field_size missed_cut") == [("stroke", 2, 1)]
    assert values(page.players, "place player_name total_strokes") == [
        (1, "Ana Ash", 132),
        (2, "Bo Birch", 148),
    ]
    assert page.teams.isEmpty()


def test_builds_team_event_page(analytics):
    page = drilldown.event_page(analytics, "1", "2026", "018")
    assert page.header.isEmpty()
    assert values(page.teams, "place team_id") == [(1, "00119"), (2, "900")]


def test_builds_player_page(analytics):
    page = drilldown.player_page(analytics, "1", "1")
    assert values(page.career, "player_name events_played wins") == [
        ("Ana Ash-Elm", 3, 2)
    ]
    assert values(page.seasons, "season_year best_finish scoring_avg") == [
        ("2025", 1, 66.0),
        ("2026", 1, None),
    ]
    assert values(page.history, "start_no finish_position") == [
        (1, "1"),
        (2, "T1"),
        (3, "11"),
    ]
