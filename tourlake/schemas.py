"""Declared schemas of every table. Nothing is inferred, so ids and years keep their leading zeros."""

from dataclasses import dataclass

TOUR_KEY = ("org_id",)
TOUR_SEASON_KEY = ("org_id", "season_year")
EVENT_KEY = ("org_id", "season_year", "tournament_id")
# Identifies an event in either feed. For league events, league maps to org_id and event_id to tournament_id.
FEED_EVENT_KEY = ("feed", *EVENT_KEY)
PLAYER_KEY = ("org_id", "player_id")
PLAYER_SEASON_KEY = ("org_id", "season_year", "player_id")
LEAGUE_SEASON_KEY = ("league", "season_year")
LEAGUE_EVENT_KEY = ("league", "season_year", "event_id")


@dataclass(frozen=True)
class Table:
    """A table's name and ``"column type"`` fields.

    A table with a ``key`` is upserted: a later row replaces the earlier one with the same key.
    """

    name: str
    fields: tuple[str, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(self.fields)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.split()[0] for field in self.fields)


def _string_fields(*names: str) -> tuple[str, ...]:
    return tuple(f"{name} string" for name in names)


def _response_table(name: str, *request_columns: str) -> Table:
    return Table(
        name,
        (
            "response_id bigint",
            *_string_fields(*request_columns),
            "fetched_at timestamp",
            "body string",
        ),
    )


# Saved feed responses. The key columns identify the request; the body is not validated.
SCHEDULE_RESPONSES = _response_table("schedule_responses", *TOUR_SEASON_KEY)
LEADERBOARD_RESPONSES = _response_table("leaderboard_responses", *EVENT_KEY, "round_id")
LEAGUE_LISTINGS = _response_table("league_listings", *LEAGUE_SEASON_KEY)
LEAGUE_RESPONSES = _response_table("league_responses", *LEAGUE_EVENT_KEY)
DIRECTORY_PAGES = Table(
    "directory_pages",
    ("page_id bigint", "source_run_id string", "fetched_at timestamp", "html string"),
)
RESPONSE_TABLES = (
    SCHEDULE_RESPONSES,
    LEADERBOARD_RESPONSES,
    LEAGUE_LISTINGS,
    LEAGUE_RESPONSES,
    DIRECTORY_PAGES,
)

# The raw layer. response_id, entry_no and reason trace a row to its source response; they read as null
# in files that were written without them.
_RAW_RECORD_FIELDS = (
    "raw_id bigint",
    "ingested_at timestamp",
    "source_run_id string",
    "payload string",
)
RAW_RESULTS = Table(
    "raw_results", (*_RAW_RECORD_FIELDS, "response_id bigint", "entry_no int")
)
RAW_DIRECTORY = Table("raw_directory", _RAW_RECORD_FIELDS)
RAW_LEAGUE_EVENTS = Table(
    "raw_league_events",
    (
        "raw_id bigint",
        *_string_fields(*LEAGUE_EVENT_KEY),
        "ingested_at timestamp",
        "payload string",
    ),
)
RAW_SCHEDULES = Table(
    "raw_schedules",
    (
        *_string_fields(*TOUR_SEASON_KEY),
        "fetched_at timestamp",
        "payload string",
        "response_id bigint",
    ),
    key=TOUR_SEASON_KEY,
)

# Load state, one row per event. A raw row is visible only while a complete checkpoint references it.
_OUTCOME_FIELDS = (
    "row_count int",
    "error_text string",
    "updated_at timestamp",
    "response_id bigint",
    "reason string",
)
RESULT_CHECKPOINTS = Table(
    "result_checkpoints",
    (
        *_string_fields(*EVENT_KEY, "tournament_name", "status", "source_run_id"),
        *_OUTCOME_FIELDS,
    ),
    key=EVENT_KEY,
)
LEAGUE_CHECKPOINTS = Table(
    "league_checkpoints",
    (
        *_string_fields(*LEAGUE_EVENT_KEY, "event_name", "status"),
        "raw_id bigint",
        *_OUTCOME_FIELDS,
    ),
    key=LEAGUE_EVENT_KEY,
)
# Rejected directory pages and their rejection reasons. One rejected page rejects the whole fetch.
REFUSED_DIRECTORY_PAGES = Table(
    "refused_directory_pages",
    ("page_id bigint", "source_run_id string", "fetched_at timestamp", "reason string"),
    key=("page_id",),
)

STORED_TABLES = (
    RAW_RESULTS,
    RESULT_CHECKPOINTS,
    RAW_SCHEDULES,
    RAW_LEAGUE_EVENTS,
    LEAGUE_CHECKPOINTS,
    RAW_DIRECTORY,
)

# The analytics layer.
MEMBERS_TYPE = "array<struct<playerId: string, firstName: string, lastName: string>>"
ROUNDS_TYPE = (
    "array<struct<round_no: int, strokes: int, score_to_par: int, course_name: string>>"
)
LINEAGE_COLUMNS = ("raw_id", "source_run_id", "ingested_at")

PLAYER_RESULTS = Table(
    "player_results",
    (
        *_string_fields("feed", *EVENT_KEY, "player_id", "tournament_name"),
        "event_end_date date",
        "player_name string",
        "finish_position string",
        "finish_rank int",
        "score_text string",
        "score_to_par int",
        "player_status string",
        "rounds_played int",
        "raw_id bigint",
        "source_run_id string",
        "ingested_at timestamp",
    ),
    partition="season_year",
)
# Published results nest their rounds, so reports avoid joining the two largest relations.
PLAYER_RESULTS_WITH_ROUNDS = Table(
    PLAYER_RESULTS.name,
    (*PLAYER_RESULTS.fields, "entry_no int", f"rounds {ROUNDS_TYPE}"),
    partition=PLAYER_RESULTS.partition,
)
TEAM_RESULTS = Table(
    "team_results",
    (
        "raw_id bigint",
        *_string_fields(*EVENT_KEY, "tournament_name", "result_kind", "team_id"),
        "event_end_date date",
        f"members {MEMBERS_TYPE}",
        "finish_position string",
        "score_text string",
        "score_to_par int",
        "source_run_id string",
        "ingested_at timestamp",
    ),
)
LEAGUE_PLAYER_COUNTRIES = Table(
    "league_player_countries", _string_fields("player_id", "country", "country_code")
)
PLAYER_DIRECTORY = Table(
    "player_directory",
    (
        *_string_fields("player_id", "display_name", "country", "country_code"),
        "ingested_at timestamp",
    ),
)
PLAYER_SEASON_SUMMARY = Table(
    "player_season_summary",
    (
        *_string_fields(*PLAYER_SEASON_KEY, "player_name"),
        "events_played bigint",
        "wins bigint",
        "top_10s bigint",
        "cuts bigint",
        "latest_event_date date",
    ),
    partition="season_year",
)
EVENT_METADATA = Table(
    "event_metadata",
    (
        *_string_fields(*EVENT_KEY, "schedule_name", "format", "week_number"),
        "purse bigint",
        "winners_share bigint",
        "fedex_points int",
        "cut_score string",
        "cut_count int",
    ),
)

# Tables maintained by streaming jobs.
EVENT_STATUS = Table(
    "event_status",
    (
        *_string_fields(*EVENT_KEY, "status"),
        "response_id bigint",
        "status_with_retry string",
        "responses bigint",
    ),
    key=EVENT_KEY,
)
LIVE_SEASON_SUMMARY = Table(
    "live_season_summary",
    (*PLAYER_SEASON_SUMMARY.fields, "latest_tournament_id string", "batch_no bigint"),
    key=PLAYER_SEASON_KEY,
)
