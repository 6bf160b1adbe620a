"""Streaming ingestion of responses, using the same rules and code as a backfill.

The warehouse checkpoints are the only state. Each batch commits its raw rows and checkpoints atomically, and
further responses for a finalized event are ignored, so replaying a batch is idempotent. Responses for events that
are not yet listed or finished are skipped; those events stay pending until a later response or a backfill.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tourlake import schemas
from tourlake.plans import backfill
from tourlake.plans.backfill import FULL_SCOPE, LoadReport, Scope, StagedLoad
from tourlake.sources.landing import is_valid_response
from tourlake.sources.warehouse import Writer
from tourlake.streaming.arrivals import Arrivals


def ingest_leaderboards(
    writer: Writer, source: Arrivals, events: DataFrame, scope: Scope = FULL_SCOPE
) -> list[LoadReport]:
    """Ingest new responses for ``events`` (from ``backfill.scheduled_events``) and return one report per batch."""
    stage_batch = partial(backfill.stage_leaderboards, writer, events, scope=scope)
    return _ingest(writer, source, schemas.LEADERBOARD_RESPONSES, stage_batch)


def ingest_league_events(
    writer: Writer, source: Arrivals, events: DataFrame, scope: Scope = FULL_SCOPE
) -> list[LoadReport]:
    """Ingest new responses for ``events`` (from ``backfill.read_listed_events``) and return one report per batch."""
    stage_batch = partial(backfill.stage_league_events, writer, events, scope=scope)
    return _ingest(writer, source, schemas.LEAGUE_RESPONSES, stage_batch)


def _ingest(
    writer: Writer,
    source: Arrivals,
    table: schemas.Table,
    stage_batch: Callable[[DataFrame], StagedLoad],
) -> list[LoadReport]:
    reports = []

    def process_batch(batch_df: DataFrame, _: int) -> None:
        unreadable_count = (
            batch_df.filter(f"NOT {is_valid_response(table)}").count()
            if source.file_format == "json"
            else 0
        )
        reports.append(
            backfill.commit_load(
                writer,
                stage_batch(batch_df.filter(is_valid_response(table))).noting(
                    unreadable_count
                ),
            )
        )

    source.drain(source.read(writer.spark, table), process_batch)
    return reports
