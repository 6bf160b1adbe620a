"""Replay an archived table through a streaming job, which is stopped and restarted between input batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators.relational import select_columns
from tourlake.operators.results import select_entries
from tourlake.plans import backfill, ledgers, publish
from tourlake.plans.analytics import Analytics
from tourlake.queries.inputs import AS_OF, scratch_writer, load_snapshot
from tourlake.scratch import scratch_folder, scratch_tables
from tourlake.streaming import ingest
from tourlake.streaming import tables as live
from tourlake.streaming.arrivals import replay

_FETCH_ORDER = ("fetched_at", "response_id")
_INGESTION_ORDER = ("ingested_at", "raw_id")


def stream_ingest(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Ingest leaderboard responses as a stream, rebuild, and return one row per visible record added."""
    snapshot = load_snapshot(spark, location)
    with scratch_writer(snapshot) as writer, scratch_tables(spark) as materialize:
        backfill.update_schedules(writer, snapshot)
        events = materialize(backfill.scheduled_events(writer.snapshot, as_of))
        for source in replay(
            snapshot.read(schemas.LEADERBOARD_RESPONSES),
            _FETCH_ORDER,
            _new_stream_folder(spark),
        ):
            ingest.ingest_leaderboards(writer, source, events)
        publish.rebuild(writer)
    new_results = (
        Analytics(writer.snapshot).completed_results().filter("response_id IS NOT NULL")
    )
    return select_columns(
        select_entries(new_results),
        "org_id season_year tournament_id entry_no response_id result_kind entry_id",
    )


def stream_league_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest league responses as a stream and return one row per checkpoint written."""
    snapshot = load_snapshot(spark, location)
    with scratch_writer(snapshot) as writer, scratch_tables(spark) as materialize:
        events = materialize(backfill.read_listed_events(snapshot))
        for source in replay(
            snapshot.read(schemas.LEAGUE_RESPONSES),
            _FETCH_ORDER,
            _new_stream_folder(spark),
        ):
            ingest.ingest_league_events(writer, source, events)
    return select_columns(
        ledgers.build_league_ledger(writer.snapshot).filter("response_id IS NOT NULL"),
        "league season_year event_id event_name status row_count response_id visible_rows",
    )


def stream_event_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the load status of each primary-feed event, tracked over the stream of its responses."""
    snapshot = load_snapshot(spark, location)
    with scratch_writer(snapshot) as writer:
        for source in replay(
            snapshot.read(schemas.LEADERBOARD_RESPONSES),
            _FETCH_ORDER,
            _new_stream_folder(spark),
        ):
            live.track_event_status(writer, source)
    return writer.read(schemas.EVENT_STATUS)


def stream_season_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the primary feed's season summary, updated incrementally as its raw results arrive."""
    snapshot = load_snapshot(spark, location)
    with scratch_writer(snapshot) as writer:
        for source in replay(
            snapshot.read(schemas.RAW_RESULTS),
            _INGESTION_ORDER,
            _new_stream_folder(spark),
        ):
            live.track_season_summary(writer, source)
    return writer.read(schemas.LIVE_SEASON_SUMMARY).selectExpr(
        *schemas.PLAYER_SEASON_SUMMARY.columns
    )


def _new_stream_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
