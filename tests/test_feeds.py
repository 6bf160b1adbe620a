"""Tests for response validation, plus exact round-trip checks for behavior that SQL cannot express."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests.comparing import run_sql, values
from tourlake.queries import feeds, sql
from tourlake.schemas import LEADERBOARD_RESPONSES
from tourlake.sources.landing import Landing, read_body_files
from tourlake.sources.snapshot import Snapshot

NOT_JSON = object()


def try_parse_json(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return NOT_JSON


def read_responses(folder):
    return {
        row["response_id"]: row
        for row in pq.read_table(f"{folder}/leaderboard_responses.parquet").to_pylist()
    }


@pytest.fixture(params=["hostile", "sf0.01"])
def folder(request, data_root, hostile_folder):
    return (
        hostile_folder if request.param == "hostile" else str(data_root / request.param)
    )


def test_leaderboard_validation_statuses_and_reasons(spark, tmp_path):
    tables = make.Tables().add(
        "raw_schedules",
        payload=make.schedule(make.event("T", format="team"), make.event("S")),
    )
    cases = [
        (make.leaderboard("T", make.team("00119")), {}, ("complete", None)),
        (make.leaderboard("S", make.team("00119")), {}, ("failed", "entry_identity")),
        (
            make.leaderboard("T", make.team("00119")),
            {"round_id": "4"},
            ("failed", "entry_identity"),
        ),
        (
            make.leaderboard("T", make.team("00119", ["1", None])),
            {},
            ("failed", "entry_identity"),
        ),
        (
            make.leaderboard("S", make.player("1"), 7, {}),
            {},
            ("failed", "entry_not_object"),
        ),
        (
            make.leaderboard("S", make.player("1")),
            {"round_id": "4"},
            ("complete", None),
        ),
        (
            make.leaderboard("S", make.player("1")),
            {"round_id": "3"},
            ("failed", "request_mismatch"),
        ),
        (
            make.leaderboard("S", make.player("1"), season="2025"),
            {},
            ("failed", "request_mismatch"),
        ),
        (
            make.leaderboard("S", make.player("1"), status="Official "),
            {},
            ("deferred", "not_official"),
        ),
        (make.leaderboard("S", status="In Progress"), {}, ("failed", "no_rows")),
        ("[]", {"tournament_id": "S"}, ("failed", "not_object")),
        (None, {"tournament_id": "S"}, ("failed", "invalid_json")),
    ]
    for body, request, _ in cases:
        tables.responded(body, **request)
    results = values(
        feeds.validate_leaderboards(spark, tables.write(tmp_path)),
        "response_id status reason",
    )
    assert [result[1:] for result in results] == [expected for _, _, expected in cases]


def test_league_validation_reasons(spark, tmp_path):
    final_event = make.league_event("9", make.competitor("1"))
    tables = (
        make.Tables()
        .league_responded(final_event)
        .league_responded(make.league_event("9", status="STATUS_IN_PROGRESS"))
        .league_responded(final_event | {"competitions": [final_event["competitions"]]})
        .league_responded(make.league_event("9"))
        .league_responded(make.league_event("9", {"team": {"id": "5"}}))
        .league_responded(final_event, event_id="09")
    )
    results = values(
        feeds.validate_league_responses(spark, tables.write(tmp_path)),
        "response_id reason",
    )
    reasons = [
        None,
        "not_final",
        "not_single_board",
        "no_competitors",
        "missing_athlete",
        "event_missing",
    ]
    assert results == list(enumerate(reasons, start=1))


def test_queues_only_events_ending_before_as_of_date(spark, tmp_path):
    end_dates = {
        "020": "2026-03-29",
        "006": "2026-01-18",
        "500": "2026-09-07",
        "999": "2026-12-01",
    }
    tables = make.Tables().add(
        "raw_schedules",
        payload=make.schedule(*map(make.event, end_dates, end_dates.values())),
    )
    pending_df = feeds.pending_events(
        spark, tables.write(tmp_path), as_of=date(2026, 9, 7)
    )
    assert values(pending_df, "queue_no tournament_id") == [(1, "006"), (2, "020")]


def test_rejects_unexpected_directory_layout_with_reason(spark, tmp_path):
    tables = make.Tables()
    for html in [
        make.directory_page_html(make.directory_page_data({"id": "01"})),
        "<html>",
        make.directory_page_html({}),
        make.directory_page_html(make.directory_page_data({})),
    ]:
        tables.add("directory_pages", source_run_id="run", html=html)
    assert values(
        feeds.extract_directory_players(spark, tables.write(tmp_path)),
        "page_id reason player_id",
    ) == [
        (1, None, "01"),
        (2, "no_data", None),
        (3, "no_directory", None),
        (4, "bad_players", None),
    ]


def test_split_records_preserve_all_source_fields(spark, folder):
    responses = read_responses(folder)
    listings = sorted(
        run_sql(folder, sql.statement("schedule_listings")).to_pylist(),
        key=lambda row: -row["entry_no"],
    )
    first_listings = {
        (row["org_id"], row["season_year"], row["tournament_id"]): row["event"]
        for row in listings
    }
    expected = {}
    for validation in run_sql(
        folder, sql.statement("validate_leaderboards")
    ).to_pylist():
        if validation["status"] == "failed":
            continue
        response = responses[validation["response_id"]]
        tournament = json.loads(response["body"])
        listing = first_listings.get(
            (response["org_id"], response["season_year"], response["tournament_id"])
        )
        schedule = (
            {"schedule": json.loads(listing)}
            if listing and response["round_id"] is None
            else {}
        )
        for entry_no, entry in enumerate(tournament.pop("leaderboardRows"), start=1):
            entry_type = "team" if entry.get("playerId") in (None, "") else "player"
            payload = json.dumps(
                {"tournament": tournament, entry_type: entry} | schedule, sort_keys=True
            )
            entry_id = json.dumps(
                entry[f"{entry_type}Id"], separators=(",", ":")
            ).strip('"')
            fields = (",".join(sorted(tournament)), ",".join(sorted(entry)))
            expected[validation["response_id"], entry_no] = (
                entry_type,
                entry_id,
                payload,
                *fields,
                bool(schedule),
            )

    records = feeds.split_leaderboards(spark, folder).collect()
    assert len(records) == len(expected) > 0
    assert {
        r[:2]: (*r[2:4], json.dumps(json.loads(r.payload), sort_keys=True), *r[5:])
        for r in records
    } == expected


def test_response_file_metadata_matches_saved_responses(spark, folder):
    expected = []
    for response_id, row in sorted(read_responses(folder).items()):
        body = try_parse_json(row["body"])
        fields = body if isinstance(body, dict) else {}
        status = fields.get("status")
        rows = fields.get("leaderboardRows")
        status = (
            status
            if isinstance(status, str | None)
            else json.dumps(status, separators=(",", ":"))
        )
        request = (
            response_id,
            row["org_id"],
            row["season_year"],
            row["tournament_id"],
            row["round_id"],
        )
        size = len((row["body"] or "").encode())
        expected.append(
            (
                *request,
                size,
                body is not NOT_JSON,
                status,
                len(rows) if isinstance(rows, list) else 0,
            )
        )
    assert values(feeds.read_response_files(spark, folder), "*") == expected


def test_landing_zone_round_trips_rows_and_isolates_corrupt_lines(
    spark, hostile_folder, tmp_path
):
    source_df = Snapshot.of_folder(spark, hostile_folder).read(LEADERBOARD_RESPONSES)
    landing = Landing(spark, str(tmp_path))
    landing.save(LEADERBOARD_RESPONSES, source_df)
    # Simulate a partially written file.
    (tmp_path / "leaderboard_responses" / "broken.json").write_text(
        '{"response_id": 1, "bo'
    )
    assert values(landing.read(LEADERBOARD_RESPONSES), "*") == values(source_df, "*")
    assert landing.read(LEADERBOARD_RESPONSES).count() == source_df.count()
    corrupt_df = landing.read_lines(LEADERBOARD_RESPONSES).filter("fetched_at IS NULL")
    assert values(corrupt_df, "unreadable_line") == ['{"response_id": 1, "bo']


def test_read_body_files_preserves_partition_values_and_multiline_bodies(
    spark, tmp_path
):
    leaderboard_json = json.dumps(make.leaderboard("006", make.player("1")), indent=1)
    for response_id, round_id, body in [
        (7, "04", leaderboard_json),
        (8, "__HIVE_DEFAULT_PARTITION__", "<html>"),
    ]:
        partition_dir = (
            tmp_path
            / "org_id=1"
            / "season_year=2026"
            / "tournament_id=006"
            / f"round_id={round_id}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / f"{response_id}.json").write_text(body)
    responses_df = read_body_files(spark, str(tmp_path), LEADERBOARD_RESPONSES)
    assert tuple(responses_df.columns) == LEADERBOARD_RESPONSES.columns
    expected = [(7, "006", "04", leaderboard_json), (8, "006", None, "<html>")]
    assert values(responses_df, "response_id tournament_id round_id body") == expected
