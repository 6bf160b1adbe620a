"""End-to-end CLI tests, from warehouse initialization to published reports."""

import json

import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tourlake import cli, schemas
from tourlake.sources.landing import Landing
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def write_sample_responses(folder) -> str:
    return (
        make.Tables()
        .add(
            "schedule_responses",
            body=make.schedule(make.event("a"), make.event("b", "2026-03-01")),
        )
        .responded(make.leaderboard("a", make.player("1", "Ana Ash")))
        .responded(make.leaderboard("a", make.player("1")), round_id="4")
        .responded(make.leaderboard("b"))
        .add("league_listings", body=make.event_listing("7"))
        .league_responded(make.league_event("7", make.competitor("1", "Lu Larch")))
        .write(folder)
    )


def test_end_to_end_from_init_to_reports(run, tmp_path, capsys):
    inbox = write_sample_responses(tmp_path / "inbox")
    warehouse = tmp_path / "warehouse"
    assert run("init", warehouse) == 0
    assert run("query", "season_leaders", warehouse) == 1
    assert run("backfill", "league", warehouse, inbox) == 0
    assert run("snapshot", warehouse, inbox) == 0
    assert run("refresh", warehouse, inbox, "--as-of", "2026-09-09") == 1
    assert run("refresh", warehouse, inbox, "--as-of", "2026-09-09") == 0
    assert run("audit", warehouse) == 0
    assert (
        run(
            "query",
            "season_leaders",
            warehouse,
            "--season",
            "2026",
            "--output",
            tmp_path / "leaders",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "leaders")["player_name"].to_pylist() == [
        "Ana Ash",
        "Lu Larch",
    ]
    assert run("export", "histories", warehouse, tmp_path / "csv") == 0
    statement = "SELECT player_name FROM player_results WHERE feed = :feed"
    assert run("sql", warehouse, statement, "--bind", "feed", "league") == 0
    assert "Lu Larch" in capsys.readouterr().out


def test_streams_from_landing_zone(spark, run, tmp_path):
    snapshot = Snapshot.of_folder(spark, write_sample_responses(tmp_path / "saved"))
    landing = Landing(spark, str(tmp_path / "landing"))
    for table in (schemas.SCHEDULE_RESPONSES, schemas.LEADERBOARD_RESPONSES):
        landing.save(table, snapshot.read(table))
    source_folder = landing.folder(schemas.LEADERBOARD_RESPONSES)
    folders = (
        tmp_path / "warehouse",
        landing.root,
        source_folder,
        tmp_path / "progress",
    )
    assert (
        run("stream", "primary", *folders, "--format", "json", "--as-of", "2026-09-09")
        == 0
    )


def test_locked_warehouse_returns_error_and_can_be_unlocked(spark, run, tmp_path):
    with Warehouse(spark, str(tmp_path)).writing():
        assert run("rebuild", tmp_path) == 1
        assert run("unlock", tmp_path) == 0
        assert run("init", tmp_path) == 0


def test_query_and_export_commands_apply_options(run, tmp_path):
    folder = make.small_season().write(tmp_path / "tables")
    query_args = ("--set", "seasons", "2023,2025", "--set", "k", "1")
    assert (
        run(
            "query",
            "tour_leaders",
            folder,
            *query_args,
            "--output",
            tmp_path / "leaders"
        )
        == 0
    )
    assert (
        pq.read_table(tmp_path / "leaders")["player_name"].to_pylist()
        == ["Ana Ash"] * 2
    )
    assert run("query", "tour_leaders", folder, "--set", "colour", "red") == 1
    export_args = ("--seasons", "2026", "--term", "ana", "--sort-by", "event_end_date")
    assert run("export", "histories", folder, tmp_path / "csv", *export_args) == 0
    lines = [
        line
        for file in sorted((tmp_path / "csv").glob("part-*"))
        for line in file.read_text().splitlines()[1:]
    ]
    assert [line.split(",")[3] for line in lines] == ['"2026-01-18"', '"2026-07-19"']


def test_snapshot_and_directory_loads_warn_on_malformed_records(run, tmp_path, caplog):
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    # Simulate partially written records.
    for table, lines in {
        "leaderboard_responses": '{"response_id": 9, "bo\n{}\n',
        "directory_pages": "<p>\n",
    }.items():
        (landing / table).mkdir(parents=True)
        (landing / table / "broken.json").write_text(lines)
    run("init", warehouse)
    assert run("snapshot", warehouse, landing, "--format", "json") == 0
    run("rebuild", warehouse, "--inbox", landing, "--format", "json")
    assert [
        message for message in caplog.messages if message.startswith("Skipped")
    ] == [
        "Skipped 2 unreadable lines of leaderboard_responses",
        "Skipped 1 unreadable lines of directory_pages",
    ]


def test_publishes_pages_and_dashboard_after_quarantining_invalid_correction(
    run, tmp_path, capsys
):
    tables = make.small_season().responded(
        make.leaderboard("472", make.player("3"), make.player("3"))
    )
    source_folder = tables.write(tmp_path / "tables")
    warehouse = tmp_path / "warehouse"
    pages = tmp_path / "pages"
    run("init", warehouse, "--adopt", source_folder)
    assert (
        run("corrections", warehouse, source_folder, "--output", tmp_path / "changes")
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "changes")["change"].to_pylist()) == [
        "changed",
        "removed",
    ]
    assert run("corrections", warehouse, source_folder, "--apply") == 1
    assert run("dashboard", warehouse, tmp_path / "dashboard") == 1
    assert run("quarantine", warehouse) == 0
    assert "player_duplicate_key:1" in capsys.readouterr().out
    assert run("dashboard", warehouse, tmp_path / "dashboard") == 0
    assert run("pages", warehouse, pages) == 0
    assert run("event", pages, "1", "2025", "006") == 0
    assert (
        json.loads(capsys.readouterr().out)["header"]["event_end_date"] == "2025-01-12"
    )
    assert run("player", pages, "1", "2", "--output", tmp_path / "history") == 0
    assert (
        json.loads(capsys.readouterr().out)["events_played"]
        == pq.read_table(tmp_path / "history").num_rows
        == 2
    )
