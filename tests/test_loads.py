"""Tests for load output, including that reruns and interruptions do not lose or duplicate rows."""

import json
import uuid
from datetime import date

import pytest
from pyspark import TaskContext

from tests import builders as make
from tests.comparing import get_executed_plan, run_sql, values
from tourlake import schemas
from tourlake.operators import leaderboards, leagues
from tourlake.plans import backfill, ledgers, snapshots
from tourlake.plans.analytics import Analytics
from tourlake.plans.backfill import LoadReport, Scope
from tourlake.plans.raw_layer import RowCountMismatch
from tourlake.queries import loads, sql
from tourlake.sources.landing import Landing
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse

AS_OF = date(2026, 9, 9)
FINAL_CUP = make.league_event("7", make.competitor("1"), make.competitor("2")) | {
    "recap": {"kept": [1.5, None]}
}


def make_response_tables() -> make.Tables:
    player_1 = make.player("1")
    player_2 = make.player("2")
    return (
        make.small_season()
        .add(
            "schedule_responses",
            body=make.schedule(
                *map(make.event, ["006", "good", "bad", "open", "silent"])
            ),
        )
        .responded(make.leaderboard("006", player_1))
        .responded(make.leaderboard("good", player_1, status="In Progress"))
        .responded(make.leaderboard("good", player_1, player_2))
        .responded(make.leaderboard("good", player_1))
        .responded(make.leaderboard("bad"))
        .responded(make.leaderboard("bad", player_2))
        .responded(make.leaderboard("open", player_1, status="Suspended"))
        .add("league_listings", body=make.event_listing("7", "8"))
        .league_responded(FINAL_CUP)
        .league_responded(make.league_event("8"))
        .league_responded(make.league_event("unlisted", make.competitor("1")))
    )


def load(warehouse, inbox, scope=backfill.FULL_SCOPE):
    with warehouse.writing() as writer:
        return backfill.load_both_feeds(writer, inbox, AS_OF, scope)


def collect_ledger_rows(warehouse):
    ledger_df = ledgers.build_combined_ledger(warehouse.snapshot()).filter(
        "response_id IS NOT NULL"
    )
    return values(ledger_df, "tournament_id status response_id visible_rows")


def test_load_is_idempotent_and_retries_failed_events_on_request(start):
    warehouse, inbox = start(make_response_tables())
    assert load(warehouse, inbox) == [LoadReport(1, 1, 1), LoadReport(1, 1, 0)]
    expected = [
        ("7", "complete", 1, 2),
        ("8", "failed", 2, 0),
        ("bad", "failed", 5, 0),
        ("good", "complete", 3, 2),
    ]
    assert collect_ledger_rows(warehouse) == [*expected, ("open", "deferred", 7, 0)]
    snapshot = warehouse.snapshot()
    assert [
        json.loads(text)
        for text in values(snapshot.read(schemas.RAW_LEAGUE_EVENTS), "payload")
    ] == [FINAL_CUP]
    for table in (schemas.RESULT_CHECKPOINTS, schemas.LEAGUE_CHECKPOINTS):
        for status, error_text in values(
            snapshot.read(table).filter("response_id IS NOT NULL"), "status error_text"
        ):
            assert (
                error_text is None
                if status == "complete"
                else 0 < len(error_text) <= 500
            )

    assert load(warehouse, inbox) == [LoadReport(deferred=1), LoadReport()]
    for table in (
        schemas.RAW_RESULTS,
        schemas.RAW_LEAGUE_EVENTS,
        schemas.RAW_SCHEDULES,
    ):
        assert values(warehouse.snapshot().read(table), "*") == values(
            snapshot.read(table), "*"
        )

    assert load(warehouse, inbox, Scope(retry_failed=True))[0] == LoadReport(
        completed=1, deferred=1
    )
    retried_df = ledgers.build_primary_ledger(warehouse.snapshot()).filter(
        "tournament_id = 'bad'"
    )
    assert values(retried_df, "status error_text visible_rows") == [
        ("complete", None, 1)
    ]
    raw_ids = values(warehouse.snapshot().read(schemas.RAW_RESULTS), "raw_id")
    assert len(raw_ids) == len(set(raw_ids)) == 13


def test_load_skips_seasons_and_tours_outside_scope(start):
    warehouse, inbox = start(make_response_tables())
    assert load(warehouse, inbox, Scope(seasons=["2025"])) == [
        LoadReport(),
        LoadReport(),
    ]
    assert load(warehouse, inbox, Scope(tours=["north"], limit=1)) == [
        LoadReport(),
        LoadReport(completed=1),
    ]


def test_row_count_mismatch_aborts_commit(start, monkeypatch):
    warehouse, inbox = start(make_response_tables())
    original_split = leaderboards.split_boards
    monkeypatch.setattr(
        leaderboards,
        "split_boards",
        lambda boards: original_split(boards).filter("entry_no > 1"),
    )
    with pytest.raises(RowCountMismatch):
        load(warehouse, inbox)
    assert collect_ledger_rows(warehouse) == []
    assert warehouse.snapshot().read(schemas.RAW_RESULTS).count() == 10


def test_task_retries_do_not_lose_or_duplicate_rows(start, monkeypatch):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    def flaky_split(boards, original_split=leaderboards.split_boards):
        records_df = original_split(boards)
        return records_df.mapInArrow(fail_on_first_attempt, records_df.schema)

    warehouse, inbox = start(make_response_tables())
    monkeypatch.setattr(leaderboards, "split_boards", flaky_split)
    load(warehouse, inbox)
    assert ("good", "complete", 3, 2) in collect_ledger_rows(warehouse)
    assert warehouse.snapshot().read(schemas.RAW_RESULTS).count() == 12


def test_orphaned_checkpoint_does_not_match_new_event(start):
    warehouse, inbox = start(
        make_response_tables().add(
            "league_checkpoints", event_id="lost", status="complete", raw_id=1
        )
    )
    load(warehouse, inbox, Scope(tours=["north"]))
    assert values(
        Analytics(warehouse.snapshot()).league_results(), "tournament_id"
    ) == ["7", "7"]


def test_round_snapshots_match_validation_results(spark, hostile_folder):
    expected = run_sql(
        hostile_folder,
        f"""SELECT DISTINCT response_id, status != 'failed' AS loaded, if(loaded, NULL, reason), entries
        FROM ({sql.statement('validate_leaderboards')}) JOIN leaderboard_responses USING (response_id)
        WHERE round_id IS NOT NULL ORDER BY response_id""",
    )
    report_df = loads.snapshot_leaderboards(spark, hostile_folder)
    assert values(report_df, "response_id loaded reason stored_rows") == [
        tuple(r.values()) for r in expected.to_pylist()
    ]
    run_ids = values(report_df.filter("loaded"), "source_run_id")
    assert run_ids and sorted({str(uuid.UUID(run_id)) for run_id in run_ids}) == run_ids


def test_round_snapshots_are_appended_and_excluded_from_analytics(start):
    warehouse, inbox = start(
        make.small_season().responded(
            make.leaderboard("006", make.player("8")), round_id="4"
        )
    )
    with warehouse.writing() as writer:
        for _ in range(2):
            snapshots.land_round_snapshots(
                writer, inbox.read(schemas.LEADERBOARD_RESPONSES)
            )
    new_rows = writer.read(schemas.RAW_RESULTS).filter("response_id = 1").collect()
    assert (
        len({row.source_run_id for row in new_rows})
        == len({row.raw_id for row in new_rows})
        == 2
    )
    assert set(json.loads(new_rows[0].payload)) == {"tournament", "player"}
    assert Analytics(writer.snapshot).completed_results().count() == 9


def test_invalid_fetch_preserves_last_valid_directory(start, caplog):
    tables = make.Tables().add(
        "raw_directory",
        source_run_id="old",
        ingested_at=make.timestamp_at(0),
        payload={"id": "9"},
    )
    for player in [
        {"id": "1", "country": "First"},
        {"id": 1, "country": "Last", "extra": None},
    ]:
        tables.add(
            "directory_pages",
            source_run_id="good",
            html=make.directory_page_html(make.directory_page_data(player)),
        )
    tables.add(
        "directory_pages",
        source_run_id="broken",
        html=make.directory_page_html(make.directory_page_data({"id": "2"})),
    )
    warehouse, inbox = start(
        tables.add("directory_pages", source_run_id="broken", html="<html>")
    )
    with warehouse.writing() as writer:
        for _ in range(2):
            snapshots.land_directory(writer, inbox.read(schemas.DIRECTORY_PAGES))
    stored_rows = values(writer.read(schemas.RAW_DIRECTORY), "raw_id payload")
    assert len(stored_rows) == 3 and json.loads(stored_rows[-1][1]) == {
        "id": 1,
        "country": "Last",
        "extra": None,
    }
    assert values(Analytics(writer.snapshot).directory(), "player_id country") == [
        ("1", "Last")
    ]
    assert values(
        writer.read(schemas.REFUSED_DIRECTORY_PAGES), "source_run_id reason"
    ) == [("broken", "no_data")]
    assert "Refused 1 directory fetches" in caplog.text


def test_stores_reason_for_every_rejected_fetch(start):
    tables = make.Tables()
    for i in range(25):
        tables.add(
            "directory_pages",
            source_run_id=f"{i:02d}",
            html=make.directory_page_html({}) if i % 2 else "<html>",
        )
    warehouse, inbox = start(tables)
    with warehouse.writing() as writer:
        snapshots.land_directory(writer, inbox.read(schemas.DIRECTORY_PAGES))
    rejections = values(
        warehouse.snapshot().read(schemas.REFUSED_DIRECTORY_PAGES),
        "source_run_id reason",
    )
    assert rejections == [
        (f"{i:02d}", "no_directory" if i % 2 else "no_data") for i in range(25)
    ]


def make_settled_and_open_events() -> make.Tables:
    tables = make.Tables().add(
        "schedule_responses", body=make.schedule(make.event("a"), make.event("b"))
    )
    tables.loaded(make.event("a"), make.player("1")).add(
        "league_listings", body=make.event_listing("a", "b")
    )
    for event_id in "ab":
        tables.responded(make.leaderboard(event_id, make.player("2"))).league_responded(
            make.league_event(event_id, make.competitor("1"))
        )
    return tables.add("league_checkpoints", event_id="a", status="failed")


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_parses_responses_only_for_pending_events(
    as_if_large, monkeypatch, tmp_path, limit, join
):
    captured_dfs = []

    def spy_on(module, name: str) -> None:
        validate = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda responses: captured_dfs.append(responses) or validate(responses),
        )

    spy_on(leaderboards, "judge_both_ways")
    spy_on(leagues, "judge_responses")
    monkeypatch.setattr(backfill, "MAX_BROADCAST_KEYS", limit)
    inbox = Snapshot.of_folder(
        as_if_large, make_settled_and_open_events().write(tmp_path / "tables")
    )
    warehouse = Warehouse(as_if_large, str(tmp_path / "warehouse")).create(inbox)
    assert load(warehouse, inbox) == [LoadReport(completed=1)] * 2
    assert [values(responses, "response_id") for responses in captured_dfs] == [
        [2],
        [2],
    ]
    assert all(join in get_executed_plan(responses) for responses in captured_dfs)


def test_load_counts_corrupt_lines_in_landing_zone(spark, start, tmp_path):
    warehouse, source = start(make_settled_and_open_events())
    landing = Landing(spark, str(tmp_path / "landing"))
    for table in schemas.RESPONSE_TABLES:
        landing.save(table, source.read(table))
    # Simulate partially written and malformed lines.
    (tmp_path / "landing/leaderboard_responses/broken.json").write_text(
        '{"response_id": 9, "bo\n{}\n'
    )
    (tmp_path / "landing/league_listings/broken.json").write_text("<html>\n")
    assert load(warehouse, landing) == [
        LoadReport(1, unreadable_lines=2),
        LoadReport(1, unreadable_lines=1),
    ]
