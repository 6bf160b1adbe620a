"""Run loads against a scratch warehouse seeded from the stored tables and report what was written."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators import decisions, dimensions, schedules
from tourlake.operators.relational import look_up, select_columns, summarise
from tourlake.plans import backfill, ledgers, snapshots
from tourlake.plans.backfill import FULL_SCOPE, Scope
from tourlake.queries.inputs import (
    AS_OF,
    create_scratch_warehouse,
    scratch_writer,
    load_snapshot,
)
from tourlake.sources.snapshot import Snapshot


def cache_schedules(spark: SparkSession, location: str) -> DataFrame:
    """Populate the schedule cache from the saved responses without overwriting cached schedules."""
    return select_columns(
        _update_schedules(load_snapshot(spark, location), refresh=False),
        "org_id season_year response_id fetched_at scheduled_events",
    )


def refresh_schedules(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the latest valid schedule for each tour and season, and report the changes."""
    tables = load_snapshot(spark, location)
    cached_keys = tables.read(schemas.RAW_SCHEDULES).selectExpr(
        *schemas.TOUR_SEASON_KEY, "true AS was_cached"
    )
    comparison = _update_schedules(tables, refresh=True).join(
        cached_keys, list(schemas.TOUR_SEASON_KEY), "left"
    )
    return comparison.selectExpr(
        *schemas.TOUR_SEASON_KEY,
        "CASE WHEN response_id IS NULL THEN 'kept' WHEN was_cached THEN 'replaced' ELSE 'inserted' END AS change",
        "response_id",
        "fetched_at",
        "scheduled_events",
    )


def backfill_leaderboards(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill all ended primary-feed events and return each checkpoint with its visible row count."""
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer:
        backfill.load_leaderboards(writer, tables, as_of)
    return select_columns(
        ledgers.build_primary_ledger(writer.snapshot),
        "org_id season_year tournament_id tournament_name status row_count response_id reason visible_rows",
    )


def backfill_league_events(spark: SparkSession, location: str) -> DataFrame:
    """Backfill all listed league events and return each checkpoint with its visible row count."""
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer:
        backfill.load_league_events(writer, tables)
    return select_columns(
        ledgers.build_league_ledger(writer.snapshot),
        "league season_year event_id event_name status row_count response_id reason visible_rows",
    )


def backfill_retry_failed(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill both feeds, retrying failed events, and return one row per event checkpointed by this run."""
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer:
        backfill.load_both_feeds(writer, tables, as_of, Scope(retry_failed=True))
    processed = ledgers.build_combined_ledger(writer.snapshot).filter(
        "response_id IS NOT NULL"
    )
    return select_columns(
        processed.join(
            ledgers.get_checkpoint_statuses(tables, "previous_status"),
            list(schemas.FEED_EVENT_KEY),
            "left",
        ),
        "feed org_id season_year tournament_id previous_status status response_id row_count visible_rows",
    )


def backfill_resume(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Simulate failure recovery with a limited run, a run interrupted before checkpointing, and a completed restart.

    Returns one row per initially pending event, with its status after each run.
    """
    tables = load_snapshot(spark, location)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.writing(adopt=tables) as writer:
        backfill.load_both_feeds(writer, tables, as_of, Scope(limit=1))
    after_limit = warehouse.snapshot()
    with warehouse.writing() as writer:
        backfill.stage_both_feeds(writer, tables, as_of, FULL_SCOPE)
    after_stop = warehouse.snapshot()
    with warehouse.writing() as writer:
        backfill.load_both_feeds(writer, tables, as_of)
    after_restart = warehouse.snapshot()

    events = ledgers.union_feeds(
        backfill.scheduled_events(after_restart, as_of),
        backfill.read_listed_events(tables),
    )
    statuses = events.join(
        ledgers.get_checkpoint_statuses(tables, "checkpoint_status"),
        list(schemas.FEED_EVENT_KEY),
        "left",
    )
    history = (
        decisions.filter_pending(statuses, retry_failed=False)
        .join(
            ledgers.get_checkpoint_statuses(after_limit, "status_after_limit"),
            list(schemas.FEED_EVENT_KEY),
            "left",
        )
        .join(
            ledgers.get_checkpoint_statuses(after_stop, "status_after_stop"),
            list(schemas.FEED_EVENT_KEY),
            "left",
        )
        .join(
            ledgers.build_combined_ledger(after_restart),
            list(schemas.FEED_EVENT_KEY),
            "left",
        )
    )
    return history.selectExpr(
        *schemas.FEED_EVENT_KEY,
        "status_after_limit",
        "status_after_stop",
        "status",
        "row_count",
        "coalesce(visible_rows, 0) AS visible_rows",
    )


def snapshot_leaderboards(spark: SparkSession, location: str) -> DataFrame:
    """Append single-round leaderboards as raw snapshots and return each response with its stored row count."""
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer:
        load_results = snapshots.land_round_snapshots(
            writer, tables.read(schemas.LEADERBOARD_RESPONSES)
        )
    row_counts = summarise(
        writer.read(schemas.RAW_RESULTS), ["source_run_id"], "count(*) AS found"
    )
    return look_up(load_results, row_counts, ["source_run_id"]).selectExpr(
        "response_id",
        *schemas.EVENT_KEY,
        "round_id",
        "loaded",
        "reason",
        "source_run_id",
        "coalesce(found, 0) AS stored_rows",
    )


def load_player_directory(spark: SparkSession, location: str) -> DataFrame:
    """Ingest each complete directory fetch and return one row per existing, newly ingested or rejected run."""
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer:
        fetches = snapshots.land_directory(writer, tables.read(schemas.DIRECTORY_PAGES))
    raw_directory = writer.read(schemas.RAW_DIRECTORY)
    run_stats = summarise(
        raw_directory,
        ["source_run_id"],
        "count(*) AS found",
        "max(ingested_at) AS ingested_at",
    )
    latest_run = dimensions.latest_directory_run(raw_directory).selectExpr(
        "*", "true AS latest"
    )
    runs = run_stats.join(latest_run, "source_run_id", "left").join(
        fetches, "source_run_id", "full"
    )
    return runs.selectExpr(
        "source_run_id",
        "CASE WHEN refused_pages > 0 THEN 'refused' WHEN refused_pages = 0 THEN 'landed' ELSE 'stored' END AS outcome",
        "coalesce(refused_pages, 0) AS refused_pages",
        "coalesce(found, 0) AS stored_rows",
        "ingested_at",
        "latest IS NOT NULL AS is_latest",
    )


def _update_schedules(tables: Snapshot, refresh: bool) -> DataFrame:
    with scratch_writer(tables) as writer:
        backfill.update_schedules(writer, tables, refresh=refresh)
    return schedules.with_event_count(writer.read(schemas.RAW_SCHEDULES))
