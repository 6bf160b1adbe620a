"""Tests that an incremental page refresh matches a full rebuild while writing only the changed pages."""

import pytest

from tests import builders as make
from tests.comparing import get_executed_plan, values
from tourlake.operators.changes import diff_fingerprints, stamps
from tourlake.plans import refresh, releases
from tourlake.plans.analytics import Analytics
from tourlake.plans.pages import EventPages, PlayerPages
from tourlake.plans.releases import PAGE_TYPES, PageReleases
from tourlake.sources.markers import add_marker
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse


def make_previous_week_tables() -> make.Tables:
    tables = make.small_season().loaded(
        make.event("600"), make.player("4", "Di Dale", rounds=(-1, -2))
    )
    return tables.loaded(
        make.event("700"), make.player("5", "Ed Elm"), make.player("2", "Bo Birch", "2")
    )


def make_current_week_tables() -> make.Tables:
    """Build this week's tables, with two rounds swapped in one event, one event removed and a league event added."""
    tables = make.small_season().loaded(
        make.event("600"), make.player("4", "Di Dale", rounds=(-2, -1))
    )
    return tables.league_loaded(make.league_event("9", make.competitor("1")))


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory):
    folders = (
        tables.write(tmp_path_factory.mktemp("tables"))
        for tables in (
            make_previous_week_tables(),
            make_current_week_tables(),
            make.Tables(),
        )
    )
    return [Analytics(Snapshot.of_folder(spark, folder)) for folder in folders]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    return PageReleases(spark, str(tmp_path_factory.mktemp("pages")))


@pytest.fixture(scope="module")
def weekly(site, states):
    return site.refresh(states[0]), site.refresh(states[1])


def collect_sorted_rows(pages_df) -> list[str]:
    return sorted(map(str, pages_df.select(*sorted(pages_df.columns)).collect()))


@pytest.mark.parametrize("kind", PAGE_TYPES)
def test_incremental_refresh_matches_full_rebuild(weekly, states, kind, tmp_path):
    assert collect_sorted_rows(weekly[1].read(kind)) == collect_sorted_rows(
        kind.write(states[1], str(tmp_path)).read()
    )


def test_only_changed_pages_are_written(spark, weekly):
    previous, current = weekly
    assert (current.version, current.layers[:-1]) == (2, previous.layers)
    layer_path = f"{current.root}/{current.layers[-1]}"
    assert sorted(
        values(EventPages(spark, f"{layer_path}/events").read(), "tournament_id")
    ) == ["600", "9"]
    assert sorted(
        values(PlayerPages(spark, f"{layer_path}/players").profiles.read(), "player_id")
    ) == ["2", "4", "espn-1"]


def test_release_reports_changes_since_previous_release(weekly):
    previous, current = weekly
    event_changes_df = current.changes_since(previous, EventPages).filter(
        "change != 'kept'"
    )
    assert dict(values(event_changes_df, "tournament_id change")) == {
        "600": "changed",
        "700": "removed",
        "9": "added",
    }
    player_changes = dict(
        values(current.changes_since(previous, PlayerPages), "player_id change")
    )
    assert player_changes == {
        "1": "kept",
        "2": "changed",
        "3": "kept",
        "4": "changed",
        "5": "removed",
        "espn-1": "added",
    }


def test_page_lookup_reads_correct_layer_and_previous_release_is_unchanged(weekly):
    scorecards = (
        release.open_event("1", "2026", "600")["players"][0]["rounds"]
        for release in weekly
    )
    assert [
        [round_score["strokes"] for round_score in scorecard]
        for scorecard in scorecards
    ] == [[71, 70], [70, 71]]
    assert [
        len(release.open_event("1", "2026", "700")["players"]) for release in weekly
    ] == [2, 0]
    assert [release.open_player("1", "5").history.count() for release in weekly] == [
        1,
        0,
    ]
    assert len(weekly[1].open_event("1", "2026", "018")["teams"]) == 2
    assert weekly[1].open_player("1", "1").profile["events_played"] == 3


def test_refresh_is_idempotent(site, weekly, states):
    assert site.refresh(states[1]) == weekly[1] == site.current()
    assert site.root.last_name("layer-*") == max(weekly[1].layers)


def test_write_failure_or_commit_conflict_leaves_current_release_unchanged(
    site, weekly, states, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("The disk is full.")

    with pytest.raises(FileExistsError):
        add_marker(site.root, weekly[1].version, layers=["late"])
    monkeypatch.setattr(releases.ClusteredTable, "write", raise_disk_full)
    with pytest.raises(OSError, match="full"):
        site.refresh(states[0])
    assert site.current() == weekly[1]


def test_refresh_populates_empty_release_and_compacts_layers(spark, states, tmp_path):
    site = PageReleases(spark, str(tmp_path / "pages"))
    assert site.current() is None and site.refresh(states[2]).read(EventPages).isEmpty()
    published = refresh.rebuild_only(
        Warehouse(spark, str(tmp_path / "lake")).create(states[1].snapshot)
    ).candidate
    assert len(site.refresh(published, most_layers=2).layers) == 2
    compacted = site.refresh(published.within(tours=["1"]), most_layers=2)
    assert (
        compacted.version,
        len(compacted.layers),
        compacted.read(EventPages).count(),
    ) == (3, 1, 5)
    assert compacted.open_player("north", "espn-1").profile is None


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_position(spark):
    def compute_fingerprints(*rows):
        return stamps(
            spark.createDataFrame(rows, "key string, a string, b string"), ["key"]
        )

    before_df = compute_fingerprints(
        ("order", "x", "y"),
        ("order", "y", "x"),
        ("repeat", "x", "y"),
        ("null", "x", None),
    )
    after_df = compute_fingerprints(
        ("order", "y", "x"),
        ("order", "x", "y"),
        *[("repeat", "x", "y")] * 3,
        ("null", None, "x"),
    )
    changes = dict(
        values(diff_fingerprints(before_df, after_df, ["key"]), "key change")
    )
    assert changes == {"order": "kept", "repeat": "changed", "null": "changed"}


def test_fingerprint_distinguishes_nested_nulls_without_json_serialization(spark):
    scorecards = [
        None,
        [],
        [None],
        [(None, None)],
        [(1, None)],
        [(None, 1)],
        [(1, None), None],
        [None, (1, None)],
    ]
    df = spark.createDataFrame(
        [("key", scorecard) for scorecard in scorecards],
        "key string, card array<struct<a: int, b: int>>",
    )
    fingerprint_dfs = [
        stamps(df.limit(i + 1).offset(i), ["key"]) for i in range(len(scorecards))
    ]
    assert len(
        {fingerprint_df.first().stamp for fingerprint_df in fingerprint_dfs}
    ) == len(scorecards)
    assert "json" not in get_executed_plan(stamps(df, ["key"])).lower()
