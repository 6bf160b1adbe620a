"""Tests that compare reports with manually calculated values, focusing on boundary conditions."""

from datetime import date

import pytest

from tests import builders as make
from tests.comparing import QUERIES, values
from tourlake.plans import refresh
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse

MAIN_TOUR_FILTER = "org_id = '1'"


def make_report_reader(spark, location: str):
    def read_report(name: str, columns: str, condition: str = "true", **kwargs) -> list:
        return values(
            QUERIES[name](spark, location, **kwargs).filter(condition), columns
        )

    return read_report


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a report reader over five seasons of one tour, a league event, a schedule and a player directory.

    The latest season contains only a tied team event.
    """
    bo = make.player("2", "Bo Birch", "1", "-15", rounds=(-12, -13, 12, 13, 0))
    dee = make.player("4", "Dee Dock", "10", "E", rounds=(0,))
    tied_teams = make.team("t1", ("1", "7"), "T1"), make.team("t2", ("8", "9"), "T1")
    competitors = make.competitor("1"), make.competitor(
        "2", "Mo Maple", "CUT", "+2", "Sudria"
    )
    end_dates = {
        "006": "2026-01-18",
        "018": "2026-04-26",
        "500": "2026-09-07",
        "600": "2026-09-09",
        "700": "2026-09-10",
    }
    tables = (
        make.small_season()
        .loaded(make.event("001", "2023-03-05"), bo, dee, season="2023")
        .loaded(
            make.event("001", "2024-03-03"),
            make.player("4", "Dee Dock", "1", "-12"),
            season="2024",
        )
        .loaded(make.event("018", "2027-04-25", "team"), *tied_teams, season="2027")
        .add(
            "raw_league_events",
            event_id="9",
            payload=make.league_event("9", *competitors),
        )
        .add("league_checkpoints", event_id="9", status="complete", row_count=2)
        .add(
            "raw_schedules",
            payload=make.schedule(
                *(make.event(*event_args) for event_args in end_dates.items())
            ),
        )
        .responded(make.leaderboard("500", make.player("3"), make.player("4")))
        .responded(make.leaderboard("600", make.player("3")))
        .add("league_listings", body=make.event_listing("8", "9"))
        .add("league_listings", body=make.event_listing("7", "8"))
        .league_responded(make.league_event("8"))
    )
    directory_entries = [
        ("1", "Estmark", "EST"),
        ("2", "Estmark", "est"),
        ("7", "Norway", "NOR"),
        ("0", "Oz", "OZZ"),
    ]
    for player_id, country, code in directory_entries:
        tables.add(
            "raw_directory",
            source_run_id="run",
            payload={"id": player_id, "country": country, "countryFlag": code},
        )
    return make_report_reader(spark, tables.write(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="module")
def long_season(spark, tmp_path_factory):
    """Return a report reader for testing the minimum start and round thresholds.

    Ana has 25 starts and 50 rounds on one course; Bo has 24 starts, all wins, and 49 rounds on another.
    """
    tables = make.Tables()
    for week in range(25):
        ana = make.player(
            "1", "Ana Ash", "10" if week == 0 else "11", rounds=(week % 5, 0)
        )
        bo = make.player("2", "Bo Birch", rounds=(9, 9, 9) if week == 1 else (9, 9))
        bo["rounds"] = [
            round_score | {"courseName": "New Links"} for round_score in bo["rounds"]
        ]
        tables.loaded(make.event(str(week)), *([ana, bo] if week else [ana]))
    return make_report_reader(spark, tables.write(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="module", params=["raw", "published"])
def mixed_field(request, spark, tmp_path_factory):
    entries = (
        make.player("a", "Ana Ash", "2", "-5", rounds=(0, 0)),
        make.player("b", "Bo Birch", "1", "-3", rounds=(0,)),
        make.player("c", "Cy Cedar", "CUT", "+4", rounds=(0, 0, 0)),
        make.player("t", "Dale/ Elm", "3", "-", rounds=(0, 0, 0, 0)),
    )
    location = (
        make.Tables()
        .loaded(make.event("1"), *entries)
        .write(tmp_path_factory.mktemp("tables"))
    )
    if request.param == "published":
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        assert refresh.rebuild_only(
            warehouse.create(Snapshot.of_folder(spark, location))
        ).published
        location = warehouse.root.path
    return make_report_reader(spark, location)


@pytest.mark.parametrize(
    ("column", "ascending", "descending"),
    [
        ("finish_rank", "batc", "tabc"),
        ("score_to_par", "abct", "cbat"),
        ("rounds_played", "bact", "cabt"),
    ],
)
def test_event_results_sort_nulls_last_in_both_directions(
    mixed_field, column, ascending, descending
):
    for is_descending, expected in ((False, ascending), (True, descending)):
        actual = mixed_field(
            "sorted_event_results",
            "place entry_id",
            sort_by=column,
            descending=is_descending,
        )
        assert actual == list(enumerate(expected, 1))


def test_team_only_latest_season_has_no_metric_leaders(report):
    leaders = [(1, "espn-1", 1), (2, "espn-2", 0)]
    expected = [
        ("north", metric, *leader)
        for metric in ("top_10s", "wins")
        for leader in leaders
    ]
    assert (
        report("metric_leaders", "org_id metric place player_id metric_value")
        == expected
    )


def test_only_top_10_rate_requires_25_starts(long_season):
    assert long_season(
        "career_leaders",
        "metric player_id metric_value",
        "place = 1 OR metric = 'top_10_rate'",
    ) == [
        ("events_played", "1", 25),
        ("top_10_rate", "1", 4),
        ("top_10s", "2", 24),
        ("wins", "2", 24),
    ]


def test_best_seasons_breaks_ties_by_name_then_latest_season(report):
    actual = report("best_seasons", "place player_id season_year", MAIN_TOUR_FILTER)
    assert [row[1:] for row in actual] == [
        ("1", "2025"),
        ("1", "2026"),
        ("2", "2026"),
        ("2", "2023"),
        ("3", "2026"),
        ("4", "2024"),
    ]


def test_wins_by_country(report):
    assert report("wins_by_country", "*") == [
        ("1", 1, "Estmark", 4, 2),
        ("1", 2, "Country not listed", 2, 2),
        ("north", 1, "Norland", 1, 1),
    ]


def test_kpis_separate_teams_and_count_distinct_players(report):
    assert report(
        "overview_kpis", "*", f"{MAIN_TOUR_FILTER} AND season_year >= '2026'"
    ) == [
        ("1", "2026", 3, 2, 1, 3, 5, 2, 3, date(2026, 1, 18), date(2026, 7, 19)),
        ("1", "2027", 1, 0, 1, 0, 0, 2, 0, date(2027, 4, 25), date(2027, 4, 25)),
    ]
    assert report("alltime_kpis", "*") == [
        ("1", 5, 7, 5, 2, 4, 4, 6),
        ("north", 1, 1, 1, 0, 2, 1, 1),
    ]


def test_kpis_leaders_and_export_support_non_consecutive_seasons(report):
    filters = {"tour": "1", "seasons": ["2023", "2025", "2026"]}
    kpis = report(
        "tour_figures",
        "seasons events players player_records winners titles",
        **filters,
    )
    assert kpis == [(3, 5, 4, 9, 3, 5)]
    leaders = report(
        "tour_leaders", "place player_id metric_value", "metric = 'top_10s'", **filters
    )
    assert leaders == [(1, "1", 2), (2, "2", 2), (3, "3", 1), (4, "4", 1)]
    columns_with_row_order = (
        "monotonically_increasing_id() player_name seasons top_10_percent"
    )
    csv_rows = report(
        "export_standings_view_csv",
        columns_with_row_order,
        term="D",
        sort_by="top_10_rate",
        **filters,
    )
    assert [row[1:] for row in csv_rows] == [
        ("Dee Dock", "2023", "100.0"),
        ("Cy Cedar", "2026", "50.0"),
    ]


def test_events_are_sorted_newest_first(report):
    assert report(
        "event_catalog",
        "place season_year tournament_id event_type entries",
        MAIN_TOUR_FILTER,
    )[:4] == [
        (1, "2027", "018", "team", 2),
        (2, "2026", "472", "individual", 2),
        (3, "2026", "018", "team", 2),
        (4, "2026", "006", "individual", 3),
    ]
    latest_event, *earlier_events = report(
        "recent_events", "place winners winning_score", MAIN_TOUR_FILTER
    )
    assert latest_event == (
        1,
        "Van Member1 & Van Member7, Van Member8 & Van Member9",
        "-31",
    )
    assert earlier_events == [(2, None, None), (3, None, None), (4, None, None)]


def test_season_timeline_excludes_team_events(report):
    actual = report(
        "season_timeline",
        "season_year event_no tournament_id missed_cut",
        MAIN_TOUR_FILTER,
    )
    assert actual[2:] == [
        ("2025", 1, "006", 1),
        ("2026", 1, "006", 0),
        ("2026", 2, "472", 0),
    ]


def test_winner_reports(report):
    assert report("latest_winners", "place player_id") == list(
        enumerate(["3", "espn-1", "1", "2", "1", "4", "2"], 1)
    )
    assert report("team_winners", "team_id score_to_par") == [("00119", -31)]
    lowest_scores = report(
        "lowest_winning_scores", "place player_id score_to_par", MAIN_TOUR_FILTER
    )
    assert lowest_scores == [
        (1, "2", -15),
        (2, "1", -12),
        (3, "4", -12),
        (4, "1", -9),
        (5, "2", -9),
    ]


def test_searches_are_case_insensitive_and_only_tournament_search_trims_whitespace(
    report,
):
    name_matches = report(
        "search_event_results",
        "tournament_id entry_id field_size",
        term="CEDAR",
        sort_by="rounds_played",
    )
    assert name_matches == [("006", "3", 3), ("018", "900", 2), ("472", "3", 2)]
    assert report("search_event_results", "entry_id", term=" bo ") == []
    assert report("search_tournaments", "season_year winner", term=" bo ") == [
        ("2023", "Bo Birch")
    ]
    course_matches = report(
        "search_tournaments",
        "place season_year",
        term="old l",
        sort_by="winner",
        descending=True,
    )
    assert course_matches == [(1, "2023"), (2, "2025")]


def test_pages_default_to_latest_event_and_leading_player(report):
    default_page = report("event_page", "season_year place entry_id field_size")
    assert default_page == [("2027", 1, "t1", None), ("2027", 2, "t2", None)]
    selected_page = report(
        "event_page",
        "place entry_name total_strokes missed_cut",
        season="2025",
        tournament_id="006",
    )
    assert selected_page == [(1, "Ana Ash", 132, 1), (2, "Bo Birch", 148, 1)]
    assert report(
        "player_page",
        "start_no finish_position season_starts scoring_avg career_wins player_name",
    ) == [
        (1, "1", 1, 66, 2, "Ana Ash-Elm"),
        (2, "T1", 2, None, 2, "Ana Ash-Elm"),
        (3, "11", 2, None, 2, "Ana Ash-Elm"),
    ]
    assert (
        report("event_page", "place", tour="unknown")
        == report("player_page", "start_no", tour="unknown")
        == []
    )


def test_course_reports_require_50_rounds(long_season):
    assert long_season("course_difficulty", "*") == [
        (1, "Old Links", 25, 50, 1, 73, 72)
    ]
    assert long_season("approx_course_quantiles", "*") == [
        ("Old Links", 50, 72, 72, 75)
    ]


def test_round_reports_apply_round_number_and_score_to_par_limits(report):
    by_round = report("scoring_by_round", "*")
    assert by_round == [
        (1, 4, 67.75, -4.25),
        (2, 3, 66.67, -5.333),
        (3, 1, 84, 12),
        (4, 1, 85, 13),
    ]
    counts = {-12: 1, -6: 2, 0: 2, 1: 1, 3: 1, 12: 1}
    assert report("score_distribution", "*") == [
        (score, count, 12.5 * count) for score, count in counts.items()
    ]
    assert report("lowest_rounds", "place round_no strokes")[:4] == [
        (1, 2, 59),
        (2, 1, 60),
        (3, 1, 66),
        (4, 2, 66),
    ]


def test_status_distribution_preserves_source_labels(report):
    actual = report("outcome_mix", "place status results round(share_pct,1)")
    assert actual == [
        (1, "complete", 8, 66.7),
        (2, "Done", 2, 16.7),
        (3, "cut", 1, 8.3),
        (4, "wd", 1, 8.3),
    ]


def test_dimensions(report):
    players = report(
        "player_dimension",
        "player_id origin player_name name_count",
        "player_id IN ('1', '7', '900')",
    )
    assert players == [
        ("1", "individual", "Ana Ash", 2),
        ("7", "team", "Van Member7", 1),
    ]
    assert report("tournament_dimension", "tournament_id") == [
        "001",
        "006",
        "018",
        "472",
    ]
    assert report("referenced_countries", "country_code origin country") == [
        ("EST", "directory", "Estmark"),
        ("NOR", "directory", "Norway"),
        ("SUD", "league", "Sudria"),
    ]


def test_event_ending_today_is_missing_but_not_yet_eligible_to_load(report):
    states = [state for _, state in report("schedule_coverage", "tournament_id state")]
    assert states == ["loaded", "loaded", "missing", "missing", "upcoming"]
    assert report(
        "coverage_summary", "scheduled loaded upcoming missing loaded_pct"
    ) == [(5, 2, 1, 2, 40)]
    assert report("next_events", "tournament_id") == ["700"]
    assert report(
        "load_summary",
        "feed scheduled eligible pending completed failed unanswered blocks_publish",
    ) == [
        ("league", 3, 3, 2, 0, 1, 1, False),
        ("primary", 5, 3, 1, 1, 0, 0, False),
    ]


def test_league_events_are_queued_in_first_seen_order(report):
    assert report("listed_league_events", "listing_no event_id queue_no") == [
        (1, "8", 1),
        (2, "9", None),
        (3, "7", 2),
    ]


def test_data_quality_reports(report):
    assert report(
        "checkpoint_reconciliation", "tournament_id row_count player_rows", "NOT agrees"
    ) == [("500", 1, 0)]
    assert report("ingestion_runs", "raw_rows") == [1, 1, 2, 2, 2, 2, 2, 3]
    assert report("dataset_signature", "player_rows team_rows") == [(12, 4)]
    assert report("quality_profile", "*") == [
        ("Checkpoints not marked complete", 1, 8),
        ("Duplicate player rows per event", 0, 12),
        ("Player results missing a finish rank", 3, 12),
        ("Player results missing a score to par", 3, 12),
        ("Player results with zero rounds recorded", 6, 12),
        ("Raw records excluded from analytics", 1, 15),
    ]
    inventory_columns = "raw_runs raw_excluded players tournaments team_only_events round_records courses total_strokes"
    assert report("warehouse_inventory", inventory_columns) == [
        (8, 1, 6, 6, 2, 10, 1, 712)
    ]


def test_audit_detects_rows_loaded_since_publication(report):
    assert report(
        "audit_published", "*", "violations_before + violations_after > 0"
    ) == [("player_count", 0, 2, True)]


def test_schedule_validation_reports_first_error(spark, tmp_path):
    valid_event = make.event("a")
    bad_date_event = make.event("b", "soon")
    bad_id_event = make.event(7, "soon")
    # Deliberately invalid schedules, most with multiple errors.
    cases = [
        ("{", "invalid_json"),
        (make.schedule(bad_id_event, season="2025", tour="2"), "wrong_structure"),
        (make.schedule(bad_id_event, tour="2"), "wrong_tour"),
        (make.schedule(valid_event, bad_id_event, valid_event), "bad_id"),
        (make.schedule(bad_date_event, bad_id_event), "bad_date"),
        (make.schedule(valid_event, valid_event, bad_date_event), "duplicate_id"),
        ({"year": 2026, "schedule": [valid_event]}, None),
    ]
    tables = make.Tables()
    for body, _ in cases:
        tables.add("schedule_responses", body=body)
    report = make_report_reader(
        spark, tables.add("schedule_responses", body="<html>").write(tmp_path)
    )
    actual = report(
        "validate_schedules", "response_id reason storable", "response_id < 8"
    )
    assert actual == [
        (response_id, reason, response_id > 3)
        for response_id, (_, reason) in enumerate(cases, 1)
    ]
    assert (
        report("cache_schedules", "response_id"),
        report("refresh_schedules", "response_id"),
    ) == ([4], [7])
