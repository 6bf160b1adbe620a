"""Tests for exported file contents (read without Spark) and the SQL interface."""

import csv
import gzip
import json
from datetime import date
from itertools import groupby

import pyarrow as pa
import pytest

from tests import builders as make
from tests.comparing import run_sql, values
from tourlake.plans import exports, sql
from tourlake.plans.analytics import Analytics
from tourlake.queries.exports import audit_score_labels_sql
from tourlake.queries.sql import statement
from tourlake.sources.exports import read_csv, write_csv
from tourlake.sources.snapshot import Snapshot


@pytest.fixture
def analytics(spark, data_root):
    session = spark.newSession()
    # Disable partition coalescing so exports span multiple files and ordering across files is tested too.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Analytics(Snapshot.of_folder(session, str(data_root / "sf0.001")))


def read_csv_rows(folder) -> list[dict]:
    rows = []
    for path in sorted(folder.glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_lines(folder) -> list[dict]:
    contents = (gzip.decompress(path.read_bytes()) for path in folder.glob("*.gz"))
    return [json.loads(line) for content in contents for line in content.splitlines()]


def test_csv_output_matches_expected_bytes(spark, tmp_path):
    table = pa.table(
        {"name": ['=A "B", \\', " pad ", None, "-16"], "score": [-16, None, 0, 3]}
    )
    write_csv(spark.createDataFrame(table).coalesce(1), str(tmp_path / "out"))
    [file] = (tmp_path / "out").glob("part-*")
    assert (
        file.read_bytes()
        == b'"name","score"\r\n"\'=A ""B"", \\","-16"\r\n" pad ",""\r\n"","0"\r\n"\'-16","3"\r\n'
    )


def test_csv_round_trips_special_characters_and_escapes_formulas(spark, tmp_path):
    literals = [
        '"',
        '""',
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#note",
        "李",
        " ",
        "null",
        "a\x00b",
    ]
    formulas = ["=1", "+1", "-1", "@a", "\tb", "\rc"]
    table = pa.table({"other": literals + formulas, "cell": literals + formulas})
    write_csv(spark.createDataFrame(table), str(tmp_path / "out"))
    expected = sorted(literals + [f"'{cell}" for cell in formulas])
    assert (
        values(read_csv(spark, str(tmp_path / "out"), ["other", "cell"]), "cell")
        == expected
    )
    assert sorted(row["cell"] for row in read_csv_rows(tmp_path / "out")) == expected


def test_empty_export_includes_header(spark, tmp_path):
    write_csv(spark.range(0), str(tmp_path / "out"))
    assert (
        b"".join(file.read_bytes() for file in (tmp_path / "out").glob("part-*"))
        == b'"id"\r\n'
    )


def test_standings_are_written_in_rank_order(analytics, data_root, tmp_path):
    exports.export_standings(analytics, str(tmp_path / "out"))
    expected = run_sql(
        str(data_root / "sf0.001"),
        statement("career_standings") + " ORDER BY org_id, place",
    )
    names = [row["player_name"].lstrip("'") for row in read_csv_rows(tmp_path / "out")]
    assert names == expected["player_name"].to_pylist()


def test_leaderboards_are_written_in_finishing_order(analytics, tmp_path):
    exports.export_leaderboards(analytics, str(tmp_path / "out"))
    seen_events = []
    for event_key, rows in groupby(
        read_csv_rows(tmp_path / "out"), lambda row: list(row.values())[:3]
    ):
        labels = [row["position"].removeprefix("T") for row in rows]
        ranks = [
            (
                int(label)
                if label.isascii() and label.isdigit() and len(label) < 4
                else 9999
            )
            for label in labels
        ]
        assert ranks == sorted(ranks) and event_key not in seen_events
        seen_events.append(event_key)
    assert len(seen_events) > 5


def test_histories_are_written_newest_first(analytics, tmp_path):
    exports.export_player_histories(analytics, str(tmp_path / "out"))
    sort_keys = [
        (
            row["org_id"],
            row["player_id"],
            -date.fromisoformat(row["event_end_date"]).toordinal(),
        )
        for row in read_csv_rows(tmp_path / "out")
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_exports_dashboard_json_without_directory_table(spark, tmp_path):
    folder = (
        make.small_season()
        .add("raw_schedules", payload="{}")
        .write(tmp_path / "tables")
    )
    (tmp_path / "tables" / "raw_directory.parquet").unlink()
    names = exports.export_dashboard(
        Analytics(Snapshot.of_folder(spark, folder)), str(tmp_path)
    )
    data = {name: read_json_lines(tmp_path / name) for name in names}
    row_counts = {name: len(rows) for name, rows in data.items()}
    assert row_counts == {
        "players": 7,
        "teams": 2,
        "summaries": 5,
        "countries": 0,
        "freshness": 1,
    }
    [withdrawn] = [row for row in data["players"] if row["finish_position"] == "WD"]
    assert (
        withdrawn.items()
        >= {
            "tournament_id": "006",
            "event_end_date": "2026-01-18",
            "finish_rank": None,
        }.items()
    )
    assert not {"raw_id", "source_run_id", "ingested_at"} & (
        withdrawn.keys() | data["teams"][0].keys()
    )
    assert {"playerId": None, "firstName": "", "lastName": "Dale"} in [
        row["members"][1] for row in data["teams"]
    ]
    assert data["freshness"][0]["fetched_at"] == "2026-09-01T00:01:00.000000Z"


def test_ad_hoc_sql(spark, tmp_path):
    folder = make.small_season().write(tmp_path)
    sql.register(Analytics(Snapshot.of_folder(spark, folder)))
    parsed_payloads_df = spark.sql(
        """SELECT score_to_par(get_json_object(payload, '$.player.total')),
            event_date(get_json_object(payload, '$.schedule.date.end')), wins
        FROM completed_results JOIN player_season_summary USING (org_id, season_year, player_id)
        WHERE raw_id = :id""",
        {"id": 1},
    )
    assert values(parsed_payloads_df, "*") == [(-12, date(2025, 1, 12), 1)]
    json_with_whitespace = {"day": '{ "$date": 0 }', "n": '{"$numberInt": "7"}'}
    parsed_json_df = spark.sql(
        "SELECT event_date(:day), extended_int(:n)", json_with_whitespace
    )
    assert values(parsed_json_df, "*") == [(date(1970, 1, 1), 7)]
    assert audit_score_labels_sql(spark, folder, kind="player' OR 'a' = 'a").isEmpty()
