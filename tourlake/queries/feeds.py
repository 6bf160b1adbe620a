"""Queries for inspecting saved feed responses and events pending ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators import decisions, directory, leaderboards, leagues, schedules
from tourlake.operators.ordering import number_small_groups
from tourlake.operators.relational import select_columns, union_all
from tourlake.plans.corrections import find_corrections, preview_standings
from tourlake.quality import health
from tourlake.queries.inputs import AS_OF, load_snapshot
from tourlake.scratch import scratch_folder
from tourlake.sources.landing import Landing
from tourlake.sources.snapshot import Snapshot


def read_response_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the leaderboard responses to a landing zone, read them back and summarize each one."""
    landing = Landing(spark, scratch_folder(spark, "landing"))
    landing.save(
        schemas.LEADERBOARD_RESPONSES,
        load_snapshot(spark, location).read(schemas.LEADERBOARD_RESPONSES),
    )
    return select_columns(
        leaderboards.describe_responses(landing.read(schemas.LEADERBOARD_RESPONSES)),
        "response_id org_id season_year tournament_id round_id body_bytes is_json board_status entries",
    ).distinct()


def validate_schedules(spark: SparkSession, location: str) -> DataFrame:
    """Validate each distinct schedule response, reporting whether it is cacheable and its first validation error."""
    validated = schedules.judge_responses(
        load_snapshot(spark, location).read(schemas.SCHEDULE_RESPONSES)
    )
    return select_columns(
        validated, "response_id org_id season_year storable reason scheduled_events"
    ).distinct()


def validate_leaderboards(spark: SparkSession, location: str) -> DataFrame:
    """Classify each distinct leaderboard response as complete, deferred or failed, with the first applicable reason."""
    tables = load_snapshot(spark, location)
    validated = leaderboards.judge_responses(
        tables.read(schemas.LEADERBOARD_RESPONSES), _read_schedule_listings(tables)
    )
    return select_columns(
        validated, "response_id org_id season_year tournament_id status reason entries"
    )


def validate_league_responses(spark: SparkSession, location: str) -> DataFrame:
    """Classify each distinct league response as complete, deferred or failed, with the first applicable reason."""
    validated = leagues.judge_responses(
        load_snapshot(spark, location).read(schemas.LEAGUE_RESPONSES)
    )
    return select_columns(
        validated,
        "response_id league season_year event_id status reason event_name competitors",
    ).distinct()


def split_leaderboards(spark: SparkSession, location: str) -> DataFrame:
    """Explode valid leaderboards, including unfinished ones, into raw records."""
    tables = load_snapshot(spark, location)
    valid_leaderboards = leaderboards.get_valid_leaderboards(
        tables.read(schemas.LEADERBOARD_RESPONSES), _read_schedule_listings(tables)
    )
    return select_columns(
        leaderboards.split_boards(valid_leaderboards),
        "response_id entry_no entry_key entry_id payload context_fields entry_fields has_schedule",
    )


def provider_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Return entries in either feed that the provider added, removed or changed after their event was loaded.

    Each complete event is compared with its latest complete response on the raw position and score values.
    """
    tables = load_snapshot(spark, location)
    return find_corrections(tables, tables).changes


def correction_impact(spark: SparkSession, location: str) -> DataFrame:
    """Preview how provider corrections would change players' season totals, without applying them.

    Returns one row per tour, season and affected player, with place, starts, wins, top tens and missed cuts
    before and after the corrections.
    """
    tables = load_snapshot(spark, location)
    return preview_standings(tables, tables)


def schedule_events(spark: SparkSession, location: str) -> DataFrame:
    """Parse the cached schedules into one typed row per event, exactly as listed."""
    return select_columns(
        schedules.schedule_events(
            load_snapshot(spark, location).read(schemas.RAW_SCHEDULES)
        ),
        "org_id season_year entry_no tournament_id tournament_name format event_end_date purse",
    )


def eligible_events(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return events from valid schedules that ended before ``as_of``, regardless of load status."""
    return select_columns(
        schedules.eligible_events(
            load_snapshot(spark, location).read(schemas.RAW_SCHEDULES), as_of
        ),
        "org_id season_year tournament_id tournament_name format event_end_date",
    )


def pending_events(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return primary feed events that have ended and still need loading, numbered in load order."""
    tables = load_snapshot(spark, location)
    ended_events = schedules.eligible_events(tables.read(schemas.RAW_SCHEDULES), as_of)
    events_with_status = decisions.with_checkpoint_status(
        ended_events, tables.read(schemas.RESULT_CHECKPOINTS), schemas.EVENT_KEY
    )
    # Each season's queue comes from a single schedule document, so the window partitions stay small.
    queue = number_small_groups(
        decisions.filter_pending(events_with_status, retry_failed=False),
        schemas.TOUR_SEASON_KEY,
        schedules.LOADING_ORDER,
        "queue_no",
    )
    return select_columns(
        queue,
        "org_id season_year tournament_id tournament_name format event_end_date checkpoint_status queue_no",
    )


def listed_league_events(spark: SparkSession, location: str) -> DataFrame:
    """Return all league events in listing order, with a ``queue_no`` for those still pending."""
    tables = load_snapshot(spark, location)
    listed_events = leagues.parse_listed_events(tables.read(schemas.LEAGUE_LISTINGS))
    events_with_status = decisions.with_checkpoint_status(
        listed_events, tables.read(schemas.LEAGUE_CHECKPOINTS), schemas.LEAGUE_EVENT_KEY
    )
    return select_columns(
        leagues.build_loading_queue(events_with_status),
        "league season_year event_id listing_no checkpoint_status queue_no",
    )


def extract_directory_players(spark: SparkSession, location: str) -> DataFrame:
    """Extract the players from each directory page. An invalid page produces one row with the rejection reason."""
    pages = directory.validate_pages(
        load_snapshot(spark, location).read(schemas.DIRECTORY_PAGES)
    )
    return select_columns(
        directory.explode_page_players(pages),
        "page_id entry_no source_run_id reason player_id display_name country country_flag",
    )


def load_summary(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Dry-run both backfills and return the expected load outcomes per tour and season."""
    tables = load_snapshot(spark, location)
    cached_schedules = tables.read(schemas.RAW_SCHEDULES)
    upserts = schedules.get_cache_upserts(
        cached_schedules, tables.read(schemas.SCHEDULE_RESPONSES), refresh=False
    )
    return union_all(
        health.primary_load_summary(
            union_all(
                cached_schedules, upserts.selectExpr(*schemas.RAW_SCHEDULES.columns)
            ),
            tables.read(schemas.RESULT_CHECKPOINTS),
            tables.read(schemas.LEADERBOARD_RESPONSES),
            as_of,
        ),
        health.league_load_summary(
            tables.read(schemas.LEAGUE_LISTINGS),
            tables.read(schemas.LEAGUE_CHECKPOINTS),
            tables.read(schemas.LEAGUE_RESPONSES),
        ),
    )


def _read_schedule_listings(tables: Snapshot) -> DataFrame:
    return schedules.first_listings(tables.read(schemas.RAW_SCHEDULES))
