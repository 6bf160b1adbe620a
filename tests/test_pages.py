"""Tests for the contents of materialized pages and for data skipping during lookups."""

import gzip
import json
import zlib
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests.comparing import get_executed_plan, values
from tourlake.plans import refresh
from tourlake.plans.analytics import Analytics
from tourlake.plans.pages import EventPages, PlayerPages
from tourlake.queries.pages import tour_overview
from tourlake.sources import keyed
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse

SPECIAL_CHARS_TEXT = '=Ü "N"\\ \r\n李\u2028 '


def season() -> make.Tables:
    """Build the small season plus a league event and an edge-case event.

    The edge-case event has a duplicated player who shares another player's name, and a player with a null ID.
    """
    duplicates = [
        make.player("01", "Ana Ash", "5", rounds=(2,)),
        make.player("01", "Ana Ash", "CUT", rounds=(-1, 0)),
    ]
    tables = make.small_season().loaded(
        make.event("x/y"),
        *duplicates,
        make.player(None, SPECIAL_CHARS_TEXT, "1", rounds=(0,)),
    )
    return tables.league_loaded(make.league_event("006", make.competitor("1")))


@pytest.fixture(scope="module", params=["raw", "rebuilt"])
def analytics(request, spark, tmp_path_factory):
    snapshot = Snapshot.of_folder(
        spark, season().write(tmp_path_factory.mktemp("tables"))
    )
    if request.param == "raw":
        return Analytics(snapshot)
    return refresh.rebuild_only(
        Warehouse(spark, str(tmp_path_factory.mktemp("warehouse"))).create(snapshot)
    ).candidate


@pytest.fixture(scope="module")
def events(analytics, tmp_path_factory):
    return EventPages.write(analytics, str(tmp_path_factory.mktemp("events")))


@pytest.fixture(scope="module")
def players(analytics, tmp_path_factory):
    return PlayerPages.write(analytics, str(tmp_path_factory.mktemp("players")))


def test_event_lookup_uses_full_composite_key(events):
    page = events.open("1", "2025", "006")
    assert (
        page["header"].items()
        >= {
            "event_end_date": date(2025, 1, 12),
            "format": "stroke",
            "purse": None,
        }.items()
    )
    assert [
        (entry["player_id"], entry["total_strokes"]) for entry in page["players"]
    ] == [("1", 132), ("2", 148)]
    last_round = page["players"][1]["rounds"][1]
    assert last_round == {
        "round_no": 2,
        "strokes": 75,
        "score_to_par": 3,
        "course_name": "Old Links",
    }
    assert page["teams"] == [] and len(events.open("1", "2026", "006")["players"]) == 3
    assert [
        entry["rounds"] for entry in events.open("north", "2026", "006")["players"]
    ] == [[]]


def test_team_only_event_has_no_header(events):
    page = events.open("1", "2026", "018")
    assert (page["header"], page["players"]) == (None, [])
    teams = [
        (team["place"], [member["lastName"] for member in team["members"]])
        for team in page["teams"]
    ]
    assert teams == [(1, ["Member1", "Member2"]), (2, ["Cedar", "Dale"])]


def test_preserves_special_characters_and_merges_duplicate_player_scorecards(events):
    null_id_entry, *duplicates = events.open("1", "2026", "x/y")["players"]
    assert (
        null_id_entry["player_name"],
        null_id_entry["rounds"],
        null_id_entry["total_strokes"],
    ) == (SPECIAL_CHARS_TEXT, [], None)
    assert [
        [round_["strokes"] for round_ in entry["rounds"]] for entry in duplicates
    ] == [[71, 74, 72]] * 2


@pytest.mark.parametrize(
    "key",
    [("1", "2026", "500"), ("1", "2026", "6"), ("1", "2026/x", "y"), ("'", "", "*")],
)
def test_unknown_event_returns_empty_page(events, key):
    assert list(events.open(*key).values()) == [*key, None, [], []]


def test_player_pages_are_keyed_by_id_not_name(players):
    page = players.open("1", "1")
    totals = {
        "player_name": "Ana Ash-Elm",
        "events_played": 3,
        "wins": 2,
        "latest_event_date": date(2026, 7, 19),
    }
    assert (
        page.profile.items()
        >= (
            totals | {"rounds_logged": 2, "scoring_avg": 66.0, "avg_to_par": -6.0}
        ).items()
    )
    assert [(row.start_no, row.finish_position) for row in page.history.collect()] == [
        (1, "1"),
        (2, "T1"),
        (3, "11"),
    ]
    assert values(players.open("1", "01").history, "start_no total_strokes") == [
        (1, 217),
        (2, 217),
    ]
    assert (
        players.open("north", "espn-1").profile.items()
        >= {"wins": 1, "rounds_logged": None}.items()
    )
    assert "json" not in get_executed_plan(page.history).lower()


@pytest.mark.parametrize(
    "key", [("north", "1"), ("1", "900"), ("1", "15"), ("zz", "1")]
)
def test_team_id_or_unknown_player_returns_empty_page(players, key):
    page = players.open(*key)
    assert page.profile is None and page.history.isEmpty()


def test_pages_handle_empty_input(spark, tmp_path):
    empty_analytics = Analytics(
        Snapshot.of_folder(spark, make.Tables().write(tmp_path / "tables"))
    )
    with pytest.raises(FileNotFoundError):
        EventPages(spark, str(tmp_path / "events"))
    assert EventPages.write(empty_analytics, str(tmp_path / "events")).read().isEmpty()
    assert (
        PlayerPages.write(empty_analytics, str(tmp_path / "players"))
        .open("1", "1")
        .profile
        is None
    )


def test_document_lookup_reads_one_bucket_computable_without_spark(spark, tmp_path):
    documents_df = spark.range(40_000).selectExpr(
        "'é' AS kind", "string(id) AS name", "array(id) AS items"
    )
    buckets = keyed.DocumentBuckets.write(
        documents_df, str(tmp_path), ["kind", "name"], expected=40_000
    )
    [file] = (
        tmp_path / "documents" / f"bucket={zlib.crc32('é/77'.encode()) % 40}"
    ).glob("*.gz")
    records = [
        json.loads(line) for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert {"kind": "é", "name": "77", "items": [77]} in records and len(records) < 1200
    result_df = buckets.look_up("é", "77")
    assert [path.rpartition("/documents/")[2] for path in result_df.inputFiles()] == [
        f"{file.parent.name}/{file.name}"
    ]
    assert values(result_df, "items") == [[77]] and buckets.read().count() == 40_000


def test_lookup_prunes_files_and_row_groups_and_hot_key_spans_files(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(keyed, "ROW_GROUP_BYTES", 20_000)
    df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 3000)) AS name", "id", "md5(string(id))"
    )
    table = keyed.ClusteredTable.write(
        df.toDF("name", "id", "note"), str(tmp_path), ["name"], ["id"]
    )
    hot_key_df = table.look_up("hot")
    rare_key_df = table.look_up("1502")
    assert hot_key_df.count() == 30_000 and 2 < len(hot_key_df.inputFiles()) < 6
    [file] = rare_key_df.inputFiles()
    assert (
        pq.ParquetFile(file.removeprefix("file://")).num_row_groups > 10
        and len(rare_key_df.collect()) == 30
    )
    scan = rare_key_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 30 <= scan.metrics().apply("numOutputRows").value() < 1500


def test_tour_overview_aggregates_selected_seasons(spark, tmp_path):
    folder = (
        make.small_season()
        .league_loaded(make.league_event("9", make.competitor("1")))
        .write(tmp_path)
    )
    primary, league = values(tour_overview(spark, folder), "*")
    assert primary[:10] == (
        "1",
        4,
        3,
        1,
        3,
        7,
        2,
        3,
        date(2025, 1, 12),
        date(2026, 7, 19),
    )
    assert primary[10:] == ("1:Ana Ash-Elm:2|2:Bo Birch:1|3:Cy Cedar:1",) * 2 + (
        "Open",
        "Cy Cedar",
    )
    assert league[10:] == (
        "espn-1:Lu Larch:1",
        "espn-1:Lu Larch:1",
        "Cup 9",
        "Lu Larch",
    )
    filtered_df = tour_overview(spark, folder, seasons=["2023", "2025"], tour="1")
    assert values(filtered_df, "events wins_leaders latest_winners") == [
        (1, "1:Ana Ash:1|2:Bo Birch:0", "Ana Ash")
    ]
