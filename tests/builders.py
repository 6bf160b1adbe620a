"""Builders for small feed payloads and test tables. All names and results are fictional."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tourlake import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TRACE_COLUMNS = {"response_id", "entry_no", "reason"}


def timestamp_at(minute: int) -> datetime:
    return datetime(2026, 9, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)


def player(
    player_id, name="Ana Ash", position="1", total="-3", rounds=(), status="complete"
) -> dict:
    first_name, _, last_name = name.partition(" ")
    round_records = [
        {
            "roundId": {"$numberInt": str(round_number)},
            "strokes": {"$numberInt": str(72 + score)},
            "scoreToPar": f"{score:+d}" if score else "E",
            "courseName": "Old Links",
        }
        for round_number, score in enumerate(rounds, start=1)
    ]
    return {
        "playerId": player_id,
        "firstName": first_name,
        "lastName": last_name,
        "position": position,
        "total": total,
        "status": status,
        "rounds": round_records,
    }


def team(team_id, member_ids=("1", "2"), position="1", total="-31") -> dict:
    members = [
        {"playerId": member, "firstName": "Van", "lastName": f"Member{member}"}
        for member in member_ids
    ]
    return {"teamId": team_id, "players": members, "position": position, "total": total}


def event(tournament_id, end="2026-01-18", format="stroke") -> dict:
    return {
        "tournId": tournament_id,
        "name": f"Open {tournament_id}",
        "format": format,
        "date": {"end": end},
    }


def schedule(*events, season="2026", tour="1") -> dict:
    return {"orgId": tour, "year": season, "schedule": list(events)}


def leaderboard(
    tournament_id, *entries, status="Official", season="2026", tour="1"
) -> dict:
    return {
        "orgId": tour,
        "year": season,
        "tournId": tournament_id,
        "status": status,
        "roundId": {"$numberInt": "4"},
        "leaderboardRows": list(entries),
    }


def competitor(
    athlete_id, name="Lu Larch", position="1", score="-5", country="Norland"
) -> dict:
    finished = position not in ("CUT", "WD")
    status_type = {
        "name": "STATUS_FINISH" if finished else "STATUS_CUT",
        "shortDetail": position,
        "description": "Done",
    }
    return {
        "athlete": {
            "id": athlete_id,
            "displayName": name,
            "flag": {"alt": country, "href": f"/500/{country[:3]}.png"},
        },
        "score": {"displayValue": score},
        "linescores": [{"value": 70}, {"value": None}, {}],
        "status": {
            "displayValue": "",
            "position": {"displayName": position if finished else "71"},
            "type": status_type,
        },
    }


def league_event(
    event_id, *competitors, status="STATUS_FINAL", end="2026-02-01T00:00Z"
) -> dict:
    return {
        "id": event_id,
        "name": f"Cup {event_id}",
        "endDate": end,
        "status": {"type": {"name": status}},
        "competitions": [{"competitors": list(competitors)}],
    }


def event_listing(*event_ids) -> dict:
    return {
        "items": [
            {"$ref": f"https://feed.example/events/{event_id}?lang=en"}
            for event_id in event_ids
        ]
    }


def directory_page_data(*players) -> dict:
    unrelated_query = {
        "queryKey": ["news"],
        "state": {"data": {"players": [{"id": "decoy"}]}},
    }
    directory_query = {
        "queryKey": ["playerDirectory", {}],
        "state": {"data": {"players": list(players)}},
    }
    return {
        "props": {
            "pageProps": {
                "dehydratedState": {"queries": [unrelated_query, directory_query]}
            }
        }
    }


def directory_page_html(data) -> str:
    page_json = json.dumps(data, indent=1)
    return f'<script>1</script><script id="__NEXT_DATA__" type="application/json">{page_json}</script><script></script>'


class Tables:
    """Builder for a directory of Parquet test tables. Ids and timestamps auto-increment unless specified."""

    def __init__(self):
        self.rows = {
            table.name: []
            for table in (*schemas.STORED_TABLES, *schemas.RESPONSE_TABLES)
        }

    def add(self, table: str, **values) -> "Tables":
        row_number = len(self.rows[table]) + 1
        defaults = {
            "org_id": "1",
            "league": "north",
            "season_year": "2026",
            "row_count": 0,
            "tournament_name": "Open",
        }
        defaults |= dict.fromkeys(("raw_id", "page_id", "response_id"), row_number)
        defaults |= dict.fromkeys(
            ("fetched_at", "ingested_at", "updated_at"), timestamp_at(row_number)
        )
        row = {
            name: json.dumps(value) if isinstance(value, dict | list) else value
            for name, value in values.items()
        }
        self.rows[table].append(defaults | row)
        return self

    def loaded(
        self, tournament: dict, *entries, season="2026", status="complete"
    ) -> "Tables":
        """Add the raw results and checkpoint for a previously loaded primary event."""
        key = {"season_year": season, "tournament_id": tournament["tournId"]}
        run_id = "run-{season_year}-{tournament_id}".format(**key)
        context = {"orgId": "1", "year": season, "tournId": tournament["tournId"]}
        for entry in entries:
            record = {
                "tournament": context,
                "team" if "teamId" in entry else "player": entry,
                "schedule": tournament,
            }
            self.add("raw_results", source_run_id=run_id, payload=record)
        return self.add(
            "result_checkpoints",
            **key,
            status=status,
            source_run_id=run_id,
            row_count=len(entries),
        )

    def league_loaded(self, payload: dict, **values) -> "Tables":
        """Add the raw payload and checkpoint for a previously loaded league event."""
        key = {
            "event_id": payload["id"],
            "raw_id": len(self.rows["raw_league_events"]) + 1,
        }
        state = {
            "status": "complete",
            "row_count": len(payload["competitions"][0]["competitors"]),
            "event_name": "Cup",
        }
        return self.add("raw_league_events", **key, payload=payload).add(
            "league_checkpoints", **key | state | values
        )

    def responded(self, body, tournament_id=None, **values) -> "Tables":
        return self.add(
            "leaderboard_responses",
            tournament_id=tournament_id or body["tournId"],
            body=body,
            **values,
        )

    def league_responded(self, payload: dict, **values) -> "Tables":
        return self.add(
            "league_responses",
            **{"event_id": payload["id"], "body": {"events": [payload]}, **values},
        )

    def write(self, folder: Path) -> str:
        folder.mkdir(parents=True, exist_ok=True)
        for table in (*schemas.STORED_TABLES, *schemas.RESPONSE_TABLES):
            excluded = _TRACE_COLUMNS if table in schemas.STORED_TABLES else ()
            fields = [
                (col, _ARROW_TYPES[dtype])
                for col, dtype in map(str.split, table.fields)
                if col not in excluded
            ]
            arrow_table = pa.Table.from_pylist(self.rows[table.name], pa.schema(fields))
            pq.write_table(arrow_table, folder / f"{table.name}.parquet")
        return str(folder)


def small_season() -> Tables:
    """Build two seasons with a tied win, a renamed player, both team formats, a stableford event and a deferred load."""
    return (
        Tables()
        .loaded(
            event("006", "2025-01-12"),
            player("1", "Ana Ash", "1", "-12", rounds=(-6, -6)),
            player("2", "Bo Birch", "CUT", "+4", rounds=(1, 3), status="cut"),
            season="2025",
        )
        .loaded(
            event("006", "2026-01-18"),
            player("1", "Ana Ash", "T1", "-9"),
            player("2", "Bo Birch", "T1", "-9"),
            player("3", "Cy Cedar", "WD", "-", status="wd"),
        )
        .loaded(
            event("018", "2026-04-26", "team"),
            team("00119"),
            player("900", "Cedar/ Dale", "2", "-30"),
        )
        .loaded(
            event("472", "2026-07-19", "stableford"),
            player("1", "Ana Ash-Elm", "11", "+30"),
            player("3", "Cy Cedar", "1", "45 pts"),
        )
        .loaded(
            event("500", "2026-09-07"),
            player("3", "Cy Cedar", "1", "-20"),
            status="deferred",
        )
    )
