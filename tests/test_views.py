"""Tests for filtered, searched and sorted view exports, and for dashboard refreshes as the warehouse changes."""

import csv
from datetime import date

import pytest

from tests import builders as make
from tests.comparing import values
from tourlake.plans import backfill, exports, publish
from tourlake.plans.analytics import Analytics
from tourlake.plans.dashboard import DashboardExports
from tourlake.queries.exports import export_views_csv
from tourlake.sources.exports import read_sheets, write_csv
from tourlake.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = make.small_season().loaded(
        make.event("006", "2024-01-14"), make.player("1", "Ana Ash"), season="2024"
    )
    tables.add(
        "raw_directory",
        source_run_id="newest",
        payload={"id": "1", "country": "=Nor\r\nland"},
    )
    return tables.write(tmp_path_factory.mktemp("tables"))


def test_exports_three_views_for_selected_seasons(spark, folder):
    # entry_term spans two team members' names. player_term matches only Ana's latest name but returns earlier starts too.
    lines_df = export_views_csv(
        spark, folder, player_term="-ELM", entry_term="member1 van"
    )
    assert values(lines_df, "view_name player_id line_no cells") == [
        ("history", "1", 1, "1|1|Open|2026-07-19|Ana Ash-Elm|11||0"),
        ("history", "1", 2, "1|1|Open|2026-01-18|Ana Ash|T1|-9|0"),
        ("history", "1", 3, "1|1|Open|2025-01-12|Ana Ash|1|-12|2"),
        (
            "leaderboard",
            None,
            1,
            "1|2026|018|Open|2026-04-26|team|Van Member1 / Van Member2|1|-31|'-31|||",
        ),
        ("standings", None, 1, "1|Ana Ash-Elm|'=Nor\r\nland|2025–2026|3|2|2|0|66.7"),
    ]


def test_export_view_accepts_sort_column_and_direction(spark, folder, tmp_path):
    analytics = Analytics(Snapshot.of_folder(spark, folder))

    def export_and_read(view: str, **options):
        return exports.export_view(
            analytics, view, str(tmp_path / view), tour="1", **options
        ).read(spark)

    standings_df = export_and_read("standings", sort_by="player_name", descending=True)
    first, _, last = values(standings_df, "line_no player_name average_finish")
    assert [first, last] == [(1, "Cy Cedar", "1.0"), (3, "Ana Ash-Elm", "3.5")]
    leaderboard_df = export_and_read(
        "leaderboard", seasons=["2025"], sort_by="score_to_par", descending=True
    )
    assert values(leaderboard_df, "line_no name") == [(1, "Bo Birch"), (2, "Ana Ash")]
    assert export_and_read("history", term="nobody").isEmpty()
    with pytest.raises(ValueError):
        export_and_read("history", sort_by="score_to_par")


def test_line_numbers_follow_file_order(as_if_large, tmp_path):
    # No column encodes the row order, values contain line breaks, and the second sheet spans all files.
    exprs = (
        "IF(id < 7 OR id > 590, 'a', 'b') AS sheet",
        "concat(md5(string(id)), '\\r\\n\"\\n') AS note",
    )
    write_csv(
        as_if_large.range(600, numPartitions=12).selectExpr(*exprs),
        str(tmp_path / "out"),
    )
    sheets = {"a": [], "b": []}
    files = sorted((tmp_path / "out").glob("part-*"))
    for path in files:
        with path.open(newline="") as file:
            for row in csv.DictReader(file):
                sheets[row["sheet"]].append(row["note"])
    expected = [
        (sheet, line_no, note)
        for sheet, notes in sheets.items()
        for line_no, note in enumerate(notes, start=1)
    ]
    actual_df = read_sheets(
        as_if_large, str(tmp_path / "out"), ["sheet", "note"], ["sheet"]
    )
    assert len(files) == 12 and values(actual_df, "sheet line_no note") == expected


def test_dashboard_is_exported_only_when_published_data_changes(
    spark, start, tmp_path, monkeypatch
):
    tables = make.small_season().add(
        "raw_schedules", payload=make.schedule(make.event("new"))
    )
    tables.add(
        "schedule_responses",
        body=make.schedule(make.event("new")),
        fetched_at=make.timestamp_at(9),
    )
    warehouse, inbox = start(
        tables.responded(make.leaderboard("new", make.player("7")))
    )
    dashboard = DashboardExports(spark, str(tmp_path / "dashboard"))

    def refresh_dashboard() -> tuple[str, int | None]:
        paths_before = set(tmp_path.rglob("*"))
        outcome = dashboard.refresh(warehouse.snapshot())
        export = dashboard.current()
        changed_dirs = {
            path.relative_to(tmp_path).parts[0]
            for path in set(tmp_path.rglob("*")) ^ paths_before
        }
        assert changed_dirs == ({"dashboard"} if outcome == "exported" else set())
        return (
            outcome,
            export and dashboard.read(export, "players", "player_id string").count(),
        )

    with warehouse.writing() as writer:
        assert refresh_dashboard() == ("not_ready", None)
        publish.rebuild(writer)
        assert refresh_dashboard() == ("exported", 7)
        backfill.load_leaderboards(writer, inbox, date(2026, 9, 9))
        assert refresh_dashboard() == ("unchanged", 7)
        backfill.update_schedules(writer, inbox, refresh=True)
        assert refresh_dashboard() == ("exported", 7)
        publish.rebuild(writer)
    previous = dashboard.current()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_write = exports.write_json
        patch.setattr(
            exports,
            "write_json",
            lambda df, path: (
                1 / 0 if path.endswith("teams") else original_write(df, path)
            ),
        )
        refresh_dashboard()
    assert dashboard.current() == previous
    assert refresh_dashboard() == ("exported", 8)
    assert dashboard.read(previous, "players", "player_id string").count() == 7
