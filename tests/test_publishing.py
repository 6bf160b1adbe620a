"""Tests that each quality check detects its violation and blocked or failed rebuilds leave published data unchanged."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.comparing import values
from tourlake import schemas
from tourlake.operators.results import union_results
from tourlake.plans import backfill, publish, refresh
from tourlake.plans.analytics import Analytics, PublishedAnalytics
from tourlake.quality import gate
from tourlake.queries import events, publishing, quality
from tourlake.queries.inputs import NothingPublished
from tourlake.scratch import truncate_lineage
from tourlake.sources.snapshot import Snapshot

AS_OF = date(2026, 9, 9)


def make_valid_tables() -> make.Tables:
    return (
        make.small_season()
        .add(
            "raw_league_events",
            event_id="9",
            raw_id=8,
            payload=make.league_event("9", make.competitor("1")),
        )
        .add(
            "league_checkpoints", event_id="9", raw_id=8, status="complete", row_count=1
        )
        .add(
            "schedule_responses",
            body=make.schedule(make.event("new"), make.event("late")),
        )
    )


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    analytics = Analytics(
        Snapshot.of_folder(
            spark, make_valid_tables().write(tmp_path_factory.mktemp("sound"))
        )
    )
    return {
        "completed": truncate_lineage(analytics.completed_results()),
        "checkpoints": analytics.read(schemas.RESULT_CHECKPOINTS),
        "league_checkpoints": analytics.read(schemas.LEAGUE_CHECKPOINTS),
        "players": truncate_lineage(analytics.player_results()),
        "teams": truncate_lineage(analytics.teams()),
        "raw_events": analytics.read(schemas.RAW_LEAGUE_EVENTS),
    }


def update_where(condition: str, **updates: str):
    return lambda df: df.withColumns(
        {
            name: F.expr(f"IF({condition}, {new_value}, {name})")
            for name, new_value in updates.items()
        }
    )


def delete_where(condition: str):
    return lambda df: df.filter(f"NOT ({condition})")


@pytest.mark.parametrize(
    ("table", "damage", "expected"),
    [
        ("players", delete_where("false"), {}),
        (
            "checkpoints",
            update_where("tournament_id = '006'", row_count="9"),
            {"checkpoint_counts": 2},
        ),
        (
            "completed",
            update_where("raw_id = 1", ambiguous="true"),
            {"unclassified_raw_rows": 1},
        ),
        ("players", delete_where("raw_id = 1"), {"player_count": 1}),
        ("players", delete_where("feed = 'league'"), {"espn_player_count": 1}),
        (
            "teams",
            lambda teams_df: teams_df.union(teams_df),
            {"team_count": 2, "team_duplicate_key": 2},
        ),
        (
            "players",
            update_where("raw_id = 1", player_name="'A/ B'"),
            {"team_in_player_results": 1},
        ),
        (
            "players",
            update_where("raw_id = 1", player_id="' '"),
            {"missing_player_identity": 1},
        ),
        # Raw id 8 is both a league event and a primary stableford record; only the latter is exempt.
        (
            "players",
            update_where("raw_id = 8", score_text="'?'", score_to_par="NULL"),
            {"unexpected_score_format": 1},
        ),
        (
            "checkpoints",
            update_where("true", status="'Complete'"),
            {"no_completed_events": 1, "bad_status": 5},
        ),
        (
            "players",
            update_where("raw_id = 2", player_id="'1'"),
            {"player_duplicate_key": 1},
        ),
        (
            "players",
            update_where("raw_id <= 2", player_id="NULL"),
            {"player_null_required": 2},
        ),
        (
            "teams",
            update_where("team_id = '900'", members="NULL"),
            {"team_null_required": 1},
        ),
        ("raw_events", delete_where("true"), {"dangling_raw_id": 1}),
    ],
)
def test_quality_gate_reports_failed_checks_by_name(sound, table, damage, expected):
    tables = sound | {table: damage(sound[table])}
    raw_events_df = tables.pop("raw_events")
    results_df = union_results(tables["players"], tables["teams"])
    gate_result = gate.judge(
        gate.gate_checks(**tables),
        gate.constraint_checks(
            results_df,
            tables["checkpoints"],
            tables["league_checkpoints"],
            raw_events_df,
        ),
    )
    assert gate_result.failed_checks == expected
    assert gate_result.passed == (not expected)
    assert all(name in str(gate_result) for name in expected)


def collect_published_players(warehouse):
    return values(
        PublishedAnalytics(warehouse.snapshot()).players(),
        "feed raw_id player_id tournament_id",
    )


def test_invalid_data_is_ingested_but_not_published(start, caplog):
    leaderboard_with_duplicates = make.leaderboard(
        "new", make.player("7"), make.player("7")
    )
    warehouse, inbox = start(make_valid_tables().responded(leaderboard_with_duplicates))
    assert refresh.rebuild_only(warehouse).published
    players_before = collect_published_players(warehouse)

    run = refresh.refresh_season(warehouse, inbox, "2026", AS_OF)
    assert (run.outcome, run.rebuild.row_counts["players"]) == ("gate_blocked", 10)
    assert "player_duplicate_key: 1" in caplog.text
    assert (
        collect_published_players(warehouse) == players_before
        and len(players_before) == 8
    )
    assert publish.audit_published(warehouse.snapshot()).failed_checks == {
        "player_count": 2
    }


@pytest.mark.parametrize(
    ("stored_name", "drift"),
    [
        ("Di Dale", {"player_count": (0, 2)}),
        (
            " ",
            {
                "player_count": (8, 10),
                "espn_player_count": (1, 1),
                "team_count": (2, 2),
            },
        ),
    ],
    ids=["published", "blocked"],
)
def test_audit_reconciles_published_tables_with_raw_layer(
    spark, tmp_path, stored_name, drift
):
    tables = make_valid_tables().loaded(
        make.event("more"), make.player("4", stored_name)
    )
    tables.responded(
        make.leaderboard("new", make.player("7", total="?"), make.player("7"))
    )
    rows = publishing.audit_published(spark, tables.write(tmp_path)).collect()
    violations = {
        row.check_name: (row.violations_before, row.violations_after) for row in rows
    }
    assert violations == dict.fromkeys(gate.GATE_CHECKS, (0, 0)) | drift
    assert [row.published for row in rows] == [stored_name != " "] * 9


def test_country_coverage_matches_expected_values(spark, tmp_path):
    tables = make_valid_tables().loaded(
        make.event("more"), make.player("4"), make.player(None), make.player(None)
    )
    for directory_entry in (
        {"id": "1", "country": "Norland"},
        {"id": "2", "country": " "},
        {"country": "Sudria"},
    ):
        tables.add("raw_directory", source_run_id="newest", payload=directory_entry)
    assert values(quality.country_coverage(spark, tables.write(tmp_path)), "*") == [
        ("1", 5, 1, 10, 3, 30.0, 3, 1),
        ("north", 1, 1, 1, 1, 100.0, 0, 0),
    ]


def test_failed_rebuild_commits_nothing_and_retry_is_idempotent(start, monkeypatch):
    warehouse, _ = start(make_valid_tables())
    refresh.rebuild_only(warehouse)
    folders_before = warehouse.snapshot().folders
    players_before = collect_published_players(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gate, "judge", lambda *checks: 1 / 0)
        refresh.rebuild_only(warehouse)
    assert warehouse.snapshot().folders == folders_before
    assert refresh.rebuild_only(warehouse).published
    assert collect_published_players(warehouse) == players_before


def test_deferred_event_blocks_refresh_but_completed_events_are_retained(start):
    tables = make_valid_tables().responded(make.leaderboard("new", make.player("7")))
    warehouse, inbox = start(
        tables.responded(make.leaderboard("late", make.player("7"), status="Suspended"))
    )
    assert (
        refresh.refresh_season(warehouse, inbox, "2026", AS_OF).outcome
        == "ingest_blocked"
    )
    assert collect_published_players(warehouse) == []
    assert (
        Analytics(warehouse.snapshot())
        .players()
        .filter("tournament_id = 'new'")
        .count()
        == 1
    )


def test_unreadable_directory_and_league_files_only_log_warnings(
    start, tmp_path, caplog
):
    warehouse, inbox = start(make_valid_tables())
    for table in ("directory_pages", "league_listings"):
        # Deliberately corrupted for the test.
        (tmp_path / "tables" / f"{table}.parquet").write_text("not Parquet at all")
    assert (
        refresh.refresh_season(warehouse, inbox, "2026", AS_OF).outcome == "published"
    )
    assert (
        "without the directory refresh" in caplog.text
        and "without the league load" in caplog.text
    )


def test_excluded_record_counts_use_current_checkpoints(spark, start):
    tables = make.small_season().add(
        "raw_schedules", payload=make.schedule(make.event("new"))
    )
    warehouse, inbox = start(
        tables.responded(make.leaderboard("new", make.player("1"), make.player("2")))
    )
    with warehouse.writing() as writer:
        assert publish.rebuild(writer).published
        assert (
            backfill.load_leaderboards(writer, inbox, date(2026, 9, 9)).completed == 1
        )
    location = warehouse.root.path
    excluded_df = quality.quality_profile(spark, location).filter(
        "check_name LIKE 'Raw records%'"
    )
    assert quality.unpublished_raw(spark, location).count() == 1
    assert values(excluded_df, "flagged total") == [(1, 12)]
    assert values(
        quality.warehouse_inventory(spark, location), "raw_excluded player_results"
    ) == [(1, 7)]


def test_report_raises_when_nothing_is_published(spark, start):
    warehouse, _ = start(make.small_season())
    with pytest.raises(NothingPublished):
        events.tournament_summary(spark, warehouse.root.path)
    assert values(
        quality.warehouse_inventory(spark, warehouse.root.path),
        "raw_results player_results",
    ) == [(10, 0)]
