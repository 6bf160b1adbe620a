"""Parse the league feed's event listings and validate its responses."""

from pyspark.sql import DataFrame

from tourlake.functions.documents import (
    size_or_zero,
    parse_document,
    is_json,
    array_schema,
    unescape_numbers,
    shape,
    escape_numbers,
)
from tourlake.operators.decisions import (
    deciding_response,
    is_terminal_status,
    status_of,
)
from tourlake.operators.ordering import number_rows
from tourlake.operators.parsing import with_parsed_json
from tourlake.operators.relational import summarise
from tourlake.schemas import LEAGUE_EVENT_KEY, LEAGUE_SEASON_KEY

LOADING_ORDER = ("first_listed",)

_LISTING_SCHEMA = shape(items=array_schema("$ref"))
_COMPETITIONS_SCHEMA = array_schema(competitors=array_schema(athlete=shape("id")))
_RESPONSE_SCHEMA = shape(
    events=array_schema(
        "id",
        "name",
        status=shape(type=shape("name")),
        competitions=_COMPETITIONS_SCHEMA,
    )
)
_EVENT_INDEX = "CAST(array_position(doc.events.id, event_id) AS int) - 1"
_COMPETITORS = "get(event.competitions, 0).competitors"
_FIRST_ERROR = f"""CASE
    WHEN doc IS NULL AND NOT {is_json('body')} THEN 'invalid_json'
    WHEN event IS NULL THEN 'event_missing'
    WHEN NOT event.status.type.name <=> 'STATUS_FINAL' THEN 'not_final'
    WHEN {size_or_zero('event.competitions')} != 1 OR get(event.competitions, 0) IS NULL THEN 'not_single_board'
    WHEN {size_or_zero(_COMPETITORS)} = 0 THEN 'no_competitors'
    WHEN exists({_COMPETITORS}, entry -> coalesce(entry.athlete.id, '') = '') THEN 'missing_athlete'
END"""


def parse_listed_events(listings: DataFrame) -> DataFrame:
    """Return one row per event that a listing links to as ``.../events/<id>?...``.

    ``first_listed`` sorts the events by their first appearance. Malformed listings and links are skipped.
    """
    items = with_parsed_json(listings, "body", _LISTING_SCHEMA).selectExpr(
        "*", "posexplode(doc.items) AS (index, item)"
    )
    event_refs = items.selectExpr(
        "*", "split_part(split_part(item.`$ref`, '/events/', 2), '?', 1) AS event_id"
    )
    return summarise(
        event_refs.filter("event_id != ''"),
        LEAGUE_EVENT_KEY,
        "min(struct(fetched_at, response_id, index)) AS first_listed",
    )


def build_loading_queue(events: DataFrame, *, retry_failed: bool = False) -> DataFrame:
    """Number listed events per league and season: all as ``listing_no``, non-terminal ones as ``queue_no``."""
    is_terminal = is_terminal_status("checkpoint_status", retry_failed)
    numbered = number_rows(
        events,
        LEAGUE_SEASON_KEY,
        LOADING_ORDER,
        "listing_no",
        open_events=f"NOT {is_terminal}",
    )
    return numbered.selectExpr(
        "* EXCEPT (open_events)", f"IF({is_terminal}, NULL, open_events) AS queue_no"
    )


def judge_responses(responses: DataFrame) -> DataFrame:
    """Validate each response, adding its ``status``, ``reason``, event name and number of ``competitors``.

    Final status is checked before structure, so an unfinished event is treated as pending regardless of its structure.
    Finished team and match-play events fail because they have no individual stroke-play leaderboard.
    """
    with_event = with_parsed_json(responses, "body", _RESPONSE_SCHEMA).selectExpr(
        "*",
        f"{_EVENT_INDEX} AS event_index",
        f"get(doc.events, {_EVENT_INDEX}) AS event",
    )
    return with_event.selectExpr("*", f"{_FIRST_ERROR} AS reason").selectExpr(
        "* EXCEPT (body, doc, event)",
        f"{status_of('reason')} AS status",
        f"IF({status_of('reason')} = 'failed', NULL, event.name) AS event_name",
        f"IF(reason IS NULL, size({_COMPETITORS}), 0) AS competitors",
    )


def with_decisions(
    events: DataFrame, responses: DataFrame, *, retry_failed: bool = False
) -> DataFrame:
    """Add the ``response_id``, ``status``, ``reason`` and ``row_count`` of each event's deciding response.

    These columns are null for an event with no responses.
    """
    extra_columns = ("event_name", "event_index", "competitors AS row_count")
    decisions = summarise(
        judge_responses(responses),
        LEAGUE_EVENT_KEY,
        f"{deciding_response('reason', extra_columns, retry_failed)} AS decision",
    )
    return events.join(
        decisions.selectExpr(*LEAGUE_EVENT_KEY, "decision.*"),
        list(LEAGUE_EVENT_KEY),
        "left",
    )


def with_event_index(responses: DataFrame) -> DataFrame:
    """Add the ``event_index`` of the requested event, as ``judge_responses`` does, and keep the body."""
    parsed = with_parsed_json(responses, "body", shape(events=array_schema("id")))
    return parsed.selectExpr("* EXCEPT (doc)", f"{_EVENT_INDEX} AS event_index")


def with_event_payload(responses: DataFrame) -> DataFrame:
    """Extract the event at ``event_index`` of each ``body`` as ``payload``, preserving all fields and numbers."""
    event_json = f"get({parse_document(escape_numbers('body'), shape(events=['string']))}.events, event_index)"
    return responses.selectExpr(
        "* EXCEPT (body)", f"{unescape_numbers(event_json)} AS payload"
    )
