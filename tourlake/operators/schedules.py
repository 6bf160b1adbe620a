"""Validate, cache and flatten the primary feed's season schedules."""

from datetime import date

from pyspark.sql import DataFrame

from tourlake.functions import documents
from tourlake.functions.documents import (
    size_or_zero,
    parse_extended_date,
    parse_extended_int,
    field,
    is_json,
    let,
    array_schema,
    shape,
)
from tourlake.operators.ordering import By, top_k_per_group
from tourlake.operators.parsing import with_parsed_json
from tourlake.schemas import TOUR_SEASON_KEY

# Schedules without an orgId default to the main tour.
DEFAULT_TOUR = "1"
LOADING_ORDER = ("event_end_date", "tournament_id")

_VALIDATION_SCHEMA = shape(
    "orgId", "year", schedule=array_schema(tournId="variant", date=shape(end="variant"))
)
_LISTING_SCHEMA = shape(
    schedule=array_schema(
        "tournId", "name", "format", purse="variant", date=shape(end="variant")
    )
)
_END_DATE = parse_extended_date("event.date.end")
_DOCUMENT_ERROR = f"""CASE
    WHEN doc IS NULL AND NOT {is_json('payload')} THEN 'invalid_json'
    WHEN NOT doc.year <=> season_year OR doc.schedule IS NULL THEN 'wrong_structure'
    WHEN coalesce(doc.orgId, '{DEFAULT_TOUR}') != org_id THEN 'wrong_tour'
END"""
# Sort by id so that duplicates can be detected by comparing each event with the previous one.
_EVENTS_BY_ID = f"""sort_array(transform(doc.schedule, (event, position) -> named_struct(
    'id', IF(schema_of_variant(event.tournId) = 'STRING', {field('event.tournId', '$')}, ''),
    'position', position,
    'undated', {_END_DATE} IS NULL)))"""
_FIRST_EVENT_ERROR = let(
    "events",
    _EVENTS_BY_ID,
    """array_min(transform(events, (event, i) -> CASE
        WHEN event.id = '' THEN named_struct('position', event.position, 'fault', 'bad_id')
        WHEN event.undated THEN named_struct('position', event.position, 'fault', 'bad_date')
        WHEN event.id = get(events, i - 1).id THEN named_struct('position', event.position, 'fault', 'duplicate_id')
    END)).fault""",
)


def validate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each ``payload`` and add its first error as ``reason``, or null if it is valid.

    A schedule with the expected tour, season and structure is ``storable`` even if it contains an invalid
    event; the invalid event only prevents the schedule from being used to load events.
    """
    parsed = with_parsed_json(schedules, "payload", _VALIDATION_SCHEMA)
    return parsed.selectExpr("*", f"{_DOCUMENT_ERROR} AS document_fault").selectExpr(
        "* EXCEPT (doc, document_fault)",
        "document_fault IS NULL AS storable",
        f"coalesce(document_fault, {_FIRST_EVENT_ERROR}) AS reason",
        "IF(document_fault IS NULL, size(doc.schedule), NULL) AS scheduled_events",
    )


def judge_responses(responses: DataFrame) -> DataFrame:
    """Apply ``validate_schedules`` to the bodies of saved responses."""
    return validate_schedules(responses.withColumnRenamed("body", "payload"))


def get_cache_upserts(
    cache: DataFrame, responses: DataFrame, *, refresh: bool
) -> DataFrame:
    """Return the rows to upsert into the schedule cache.

    Without ``refresh``, select the earliest storable response for each uncached season and skip cached seasons.
    With ``refresh``, select the latest one for every season. Rejected responses never overwrite cached rows.
    """
    fetch_order = [
        By("fetched_at", descending=refresh),
        By("response_id", descending=refresh),
    ]
    candidates = top_k_per_group(
        judge_responses(responses).filter("storable"), TOUR_SEASON_KEY, fetch_order, 1
    )
    return (
        candidates
        if refresh
        else candidates.join(cache, list(TOUR_SEASON_KEY), "left_anti")
    )


def with_event_count(schedules: DataFrame) -> DataFrame:
    """Add ``scheduled_events``, the number of events in each payload, whether or not the schedule is valid."""
    parsed = with_parsed_json(schedules, "payload", shape(schedule=array_schema()))
    return parsed.selectExpr(
        "* EXCEPT (doc)", f"{size_or_zero('doc.schedule')} AS scheduled_events"
    )


def schedule_events(schedules: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode schedules into one typed row per listed event, without validation.

    With ``keep_empty``, a schedule with no events produces one row with a null ``entry_no``.
    """
    source_doc = documents.parse_document(
        documents.escape_numbers("payload"), shape(schedule=["string"])
    )
    parsed = with_parsed_json(schedules, "payload", _LISTING_SCHEMA).selectExpr(
        "*", f"{source_doc}.schedule AS sources"
    )
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return parsed.selectExpr(
        "*", f"{explode_fn}(doc.schedule) AS (index, event)"
    ).selectExpr(
        *TOUR_SEASON_KEY,
        "fetched_at AS schedule_checked_at",
        "index + 1 AS entry_no",
        "event.tournId AS tournament_id",
        "event.name AS tournament_name",
        "event.format AS format",
        f"{_END_DATE} AS event_end_date",
        f"{parse_extended_int('event.purse', 'bigint')} AS purse",
        f"{documents.unescape_numbers('get(sources, index)')} AS schedule_json",
    )


def loadable_events(schedules: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return ``schedule_events`` for fully valid schedules only, so ids are unique and dates are non-null."""
    return schedule_events(
        validate_schedules(schedules).filter("reason IS NULL"), keep_empty=keep_empty
    )


def has_ended(as_of: date) -> str:
    """Return a SQL predicate for events that ended before ``as_of``. Events become eligible the day after they end."""
    return f"event_end_date < DATE'{as_of.isoformat()}'"


def eligible_events(schedules: DataFrame, as_of: date) -> DataFrame:
    """Return the loadable events that ended before ``as_of``."""
    return loadable_events(schedules).filter(has_ended(as_of))


def first_listings(schedules: DataFrame) -> DataFrame:
    """Deduplicate scheduled events by event key, keeping the first occurrence."""
    return top_k_per_group(
        schedule_events(schedules), (*TOUR_SEASON_KEY, "tournament_id"), ["entry_no"], 1
    )


def schedule_freshness(schedules: DataFrame) -> DataFrame:
    """Return the fetch timestamp of each cached schedule."""
    return schedules.selectExpr(*TOUR_SEASON_KEY, "fetched_at")
