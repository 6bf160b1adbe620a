"""Tests for attributing quality gate violations to events and excluding those events from publication."""

from tests import builders as make
from tests.comparing import values
from tourlake import schemas
from tourlake.plans import ledgers, quarantine
from tourlake.plans.analytics import PublishedAnalytics
from tourlake.queries import publishing


def test_quarantine_excludes_only_invalid_events_and_is_idempotent(start):
    tables = (
        make.Tables()
        .loaded(
            make.event("sound", format="stableford"), make.player("1", total="45 pts")
        )
        .loaded(
            make.event("twice"),
            make.player("1"),
            make.player("1", total="?"),
            make.player("2", total="??"),
        )
        .loaded(make.event("undated", end=None, format="team"), make.team("10"))
        .add(
            "result_checkpoints",
            tournament_id="lost",
            status="complete",
            source_run_id="run-2026-sound",
            row_count=1,
        )
        .league_loaded(make.league_event("twice", make.competitor("1")), league="1")
        .league_loaded(
            make.league_event("short", make.competitor("1", "A/ B")), row_count=4
        )
    )
    warehouse, initial_snapshot = start(tables)
    with warehouse.writing() as writer:
        run = quarantine.quarantine_then_publish(writer)
        snapshot = writer.snapshot
        assert values(quarantine.quarantine_invalid_events(writer), "violations") == [
            None,
            None,
        ]
        assert writer.snapshot.folders == snapshot.folders
    assert values(run.judged, "feed tournament_id violations result_rows") == [
        ("league", "short", "espn_player_count:3|team_in_player_results:1", 1),
        ("league", "twice", None, 1),
        ("primary", "lost", "checkpoint_counts:1", 0),
        ("primary", "sound", None, 1),
        ("primary", "twice", "player_duplicate_key:1|unexpected_score_format:2", 3),
        ("primary", "undated", "team_null_required:1", 1),
    ]
    published_df = PublishedAnalytics(snapshot).results()
    assert values(published_df, "feed tournament_id") == [
        ("league", "twice"),
        ("primary", "sound"),
    ]
    checkpoint = (
        ledgers.build_league_ledger(snapshot).filter("event_id = 'short'").first()
    )
    assert (checkpoint.status, checkpoint.raw_id, checkpoint.row_count) == (
        "failed",
        2,
        4,
    ) and "espn_player_count" in checkpoint.error_text
    for raw_table in (schemas.RAW_RESULTS, schemas.RAW_LEAGUE_EVENTS):
        assert snapshot.folders_of(raw_table) == initial_snapshot.folders_of(raw_table)


def test_violation_remaining_after_quarantine_blocks_publication(
    spark, tmp_path, caplog
):
    tables = make.Tables().loaded(make.event("a"), make.player("1"))
    tables.add(
        "league_checkpoints", event_id="9", status="complete", raw_id=77, row_count=2
    )
    report_df = publishing.quarantine_then_publish(spark, tables.write(tmp_path))
    assert values(
        report_df, "tournament_id violations status result_rows published_rows"
    ) == [
        ("9", "dangling_raw_id:1|espn_player_count:2", "failed", 0, None),
        ("a", None, "complete", 1, None),
    ]
    assert "failed dangling_raw_id: 1" in caplog.text
