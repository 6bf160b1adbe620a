"""Generate a deliberately corrupted synthetic dataset for tests.

Valid documents are generated from a seed, then fields are randomly dropped, nulled or changed to another type, and
entire payloads are truncated or replaced. The data also includes key collisions, duplicate rows and tied timestamps.
"""

import json
import random
from pathlib import Path

from tests import builders as make

TOURS = ("1", "02", "north")
LEAGUES = ("north", "=south")
SEASONS = ("2023", "2025", "2026")
EVENTS = ("001", "01", "7", "x/y")
NAMES = (
    "Ana Van Ash",
    "ana van ash",
    " Bo  Eldan",
    '=Cy "C", Jr\\',
    "Ünal İan",
    "李 娜",
    "-\t Dash",
    "Ash/ Birch",
    "/ ",
)
PLAYER_IDS = ("1", "01", "2", "3", "4", "5", 6, "espn-1", " ")
POSITIONS = (
    "1",
    "T1",
    "1",
    "2",
    "T3",
    "10",
    "011",
    "t3",
    " 1",
    "1\n",
    "T1000",
    "CUT",
    "CUT",
    "cut",
    "WD",
    "٣",
)
TOTALS = (
    "-16",
    "+3",
    "E",
    " e ",
    "-0",
    7,
    "1000",
    "-",
    "",
    "WD",
    " dns",
    "N/A",
    "3\n",
    "\t2",
)
COUNTRIES = ("Norland", "norland", " Sudria ", "", "@Estmark", "ñu")
DATES = (
    "2026-09-08T23:59:59-08:00",
    "2026-09-09",
    "2026-12-01",
    "2025-03-02",
    {"$date": "2024-02-29"},
    {"$date": 1768694399999},
    {"$date": {"$numberLong": "1768694400000"}},
    {"$date": -1},
)
EDGE_CASE_VALUES = (
    None,
    "",
    " ",
    0,
    12,
    True,
    [],
    {},
    [None],
    [[1]],
    {"a": 1},
    "2026-02-30",
    {"$numberLong": "9" * 11},
)
MALFORMED_PAYLOADS = (
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "<html>Busy</html>",
    "{'a': 1}",
    "{} {}",
)


def write(folder: Path, seed: int) -> str:
    return _Generator(seed).tables().write(folder)


class _Generator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.any = self.random.choice
        self.out = make.Tables()

    def tables(self) -> make.Tables:
        for season in SEASONS:
            for tour in TOURS:
                self.primary_season(tour, season)
            for league in LEAGUES:
                self.league_season(league, season)
        self.directory()
        for table_name, rows in self.out.rows.items():
            if not table_name.startswith("raw_") and not table_name.endswith(
                "_checkpoints"
            ):
                rows.extend(self.random.choices(rows, k=len(rows) // 4))
            self.random.shuffle(rows)
        return self.out

    def primary_season(self, tour: str, season: str) -> None:
        season_key = {"org_id": tour, "season_year": season}
        events = [self.event(tournament_id) for tournament_id in (*EVENTS, *"abcdef")]
        if self.chance(0.7):
            self.out.add(
                "raw_schedules",
                **season_key,
                payload=self.schedule(events, tour, season),
            )
        for _ in self.times(0, 3):
            self.respond(
                "schedule_responses", self.schedule(events, tour, season), **season_key
            )
        for tournament in events:
            key = {**season_key, "tournament_id": tournament["tournId"]}
            if tournament["tournId"] in EVENTS:
                self.stored_event(key, tournament)
            for _ in self.times(0, 4):
                entries = [self.entry(tournament) for _ in self.times(0, 5)]
                status = self.any(
                    ("Official", "OFFICIAL", "official", "official ", "In Progress")
                )
                body = make.leaderboard(
                    tournament["tournId"],
                    *entries,
                    status=status,
                    season=season,
                    tour=tour,
                )
                round_id = self.any((None,) * 6 + ("4", "04"))
                self.respond(
                    "leaderboard_responses",
                    self.text(body, 0.02),
                    **key,
                    round_id=round_id,
                )

    def stored_event(self, key: dict, tournament: dict) -> None:
        run_id = self.any((str(key), str(key), "shared run"))
        cut_line = {
            "cutScore": self.any(TOTALS),
            "cutCount": self.any((3, "65", {"$numberInt": "70"})),
        }
        year = self.any((key["season_year"], int(key["season_year"])))
        context = {
            "orgId": key["org_id"],
            "year": year,
            "tournId": key["tournament_id"],
            "cutLines": [cut_line, {}],
        }
        entries = [self.entry(tournament) for _ in self.times(0, 24)]
        for entry in entries:
            record = {
                "tournament": context,
                "team" if "teamId" in entry else "player": entry,
                "schedule": tournament,
            }
            if self.chance(0.04):
                record.setdefault(self.any(("team", "player")), None)
            payload = self.text(record, 0.03)
            if self.chance(0.1):
                payload = payload.replace('"202', '"\\u003202')
            self.out.add(
                "raw_results",
                source_run_id=run_id if self.chance(0.95) else "stray",
                payload=payload,
            )
        self.out.add(
            "result_checkpoints",
            **key,
            status=self.status(),
            source_run_id=run_id,
            row_count=len(entries),
        )

    def league_season(self, league: str, season: str) -> None:
        season_key = {"league": league, "season_year": season}
        event_ids = (*EVENTS, *"12345")
        for _ in range(3):
            listing = make.event_listing(
                *self.random.sample(event_ids, 5), "", "9/events/8"
            )
            self.respond("league_listings", self.text(listing, 0.03), **season_key)
        for event_id in event_ids:
            key = {**season_key, "event_id": event_id}
            if event_id in EVENTS:
                self.out.add(
                    "raw_league_events",
                    **key,
                    payload=self.text(self.league_event(event_id), 0.03),
                )
                latest_raw_id = len(self.out.rows["raw_league_events"])
                raw_id = self.any((latest_raw_id,) * 8 + (1, None, -5))
                self.out.add(
                    "league_checkpoints",
                    **key,
                    status=self.status(),
                    raw_id=raw_id,
                    row_count=4,
                )
            for _ in self.times(0, 3):
                body = {
                    "events": [self.league_event("other"), self.league_event(event_id)]
                }
                self.respond("league_responses", self.text(body, 0.02), **key)

    def directory(self) -> None:
        for i in range(60):
            payload = self.text(self.person(), 0.05)
            self.out.add(
                "raw_directory",
                source_run_id=f"run {i % 3}",
                ingested_at=make.timestamp_at(1),
                payload=payload,
            )
        for run_number in range(2, 12):
            for _ in self.times(1, 3):
                data = self.spoiled(
                    make.directory_page_data(
                        *(self.person() for _ in self.times(1, 6))
                    ),
                    0.015,
                )
                html = (
                    make.directory_page_html(data)
                    if self.chance(0.9)
                    else self.any(
                        (None, "<html>", make.directory_page_html(data)[:-60])
                    )
                )
                self.out.add(
                    "directory_pages",
                    source_run_id=f"run {run_number}",
                    fetched_at=self.moment(),
                    html=html,
                )

    def event(self, tournament_id: str) -> dict:
        tournament = make.event(
            tournament_id,
            self.any(DATES),
            self.any(("stroke", "stroke", "team", "stableford")),
        )
        tournament["date"]["weekNumber"] = self.any(("9", "10"))
        amounts = (5, "900", {"$numberInt": "70"}, {"$numberLong": "5000000000"})
        return tournament | {
            name: self.any(amounts)
            for name in ("purse", "winnersShare", "fedexCupPoints")
        }

    def schedule(self, events: list[dict], tour: str, season: str) -> str:
        sampled_events = self.random.sample(
            events, self.any((0, 8, 9, 9, 10, 10, 10, 10))
        )
        duplicate_events = (
            [self.event("a"), self.event("a")] if self.chance(0.1) else []
        )
        return self.text(
            make.schedule(*sampled_events, *duplicate_events, season=season, tour=tour),
            0.004,
        )

    def entry(self, tournament: dict) -> dict:
        if self.chance(0.7 if tournament["format"] == "team" else 0.02):
            member_ids = self.random.choices((*PLAYER_IDS, "77"), k=2)
            return make.team(
                self.any(("t1", "t2", "1")),
                member_ids,
                self.any(POSITIONS),
                self.any(TOTALS),
            )
        rounds = [self.random.randint(-14, 14) for _ in self.times(0, 5)]
        status = self.any(("complete", "Complete", "cut", "wd", "dq", "unknown"))
        return make.player(
            self.any(PLAYER_IDS),
            self.any(NAMES),
            self.any(POSITIONS),
            self.any(TOTALS),
            rounds,
            status,
        )

    def league_event(self, event_id: str) -> dict:
        competitors = [
            make.competitor(
                *(
                    self.any(values)
                    for values in (PLAYER_IDS, NAMES, POSITIONS, TOTALS, COUNTRIES)
                )
            )
            for _ in self.times(0, 8)
        ]
        status = "STATUS_FINAL" if self.chance(0.7) else "STATUS_IN_PROGRESS"
        return make.league_event(
            event_id, *competitors, status=status, end=self.any(DATES[:5])
        )

    def person(self) -> dict:
        flag = self.any(("NOR", " sud ", "", "EN", "ñor"))
        name = self.any(NAMES)
        country = self.any(COUNTRIES)
        return {
            "id": self.any(PLAYER_IDS),
            "displayName": name,
            "country": country,
            "countryFlag": flag,
        }

    def respond(self, table: str, body: str, **request_params) -> None:
        self.out.add(
            table,
            **request_params,
            fetched_at=self.moment(),
            body=body if self.chance(0.98) else None,
        )

    def text(self, document: dict, rate: float) -> str:
        payload = json.dumps(
            self.spoiled(document, rate),
            indent=self.any((None, 1)),
            ensure_ascii=self.chance(0.5),
        )
        return (
            payload
            if self.chance(0.95)
            else self.any(
                (*MALFORMED_PAYLOADS, payload[:-1], payload + "]", f"[{payload}]")
            )
        )

    def spoiled(self, value, rate: float):
        if self.chance(rate):
            return self.any(EDGE_CASE_VALUES)
        if isinstance(value, dict):
            return {
                name: self.spoiled(item, rate)
                for name, item in value.items()
                if not self.chance(rate / 2)
            }
        return (
            [self.spoiled(item, rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def status(self) -> str:
        return self.any(("complete",) * 8 + ("failed", "deferred", "Complete"))

    def moment(self):
        return make.timestamp_at(self.random.randint(0, 5))

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
