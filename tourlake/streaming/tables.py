"""Streaming jobs that incrementally update warehouse tables.

Each micro-batch is pre-aggregated before the shuffle to avoid skew from hot keys, then merged into the warehouse in
one commit. All aggregates are counts, minima and maxima, so results do not depend on arrival order or batch
boundaries. Replaying a batch is idempotent.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tourlake import schemas
from tourlake.operators import leaderboards, records, results, schedules, standings
from tourlake.operators.bloom import bloom_prefilter
from tourlake.operators.decisions import deciding_response, is_terminal_status
from tourlake.operators.relational import summarise
from tourlake.schemas import EVENT_KEY
from tourlake.scratch import scratch_tables
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Writer
from tourlake.streaming.arrivals import Arrivals


def event_outcomes(responses: DataFrame) -> DataFrame:
    """Return each event's distinct response count and its deciding responses for the ``solo`` and ``team`` formats.

    For streaming input, seen response ids and per-event aggregates are kept in the keyed state store.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    reason_cols = ("solo_reason", "team_reason")
    validated = leaderboards.judge_both_ways(responses).selectExpr(
        "response_id", *EVENT_KEY, "fetched_at", *reason_cols
    )
    # Deduplicate locally first: unlike an aggregation, streaming deduplication has no map-side combine.
    deduplicated = validated.mapInArrow(
        deduplicate_within_batches, validated.schema
    ).dropDuplicates(["response_id"])
    solo_expr, team_expr = (
        f"""struct({deciding_response(reason_col, (), retry_failed=False)} AS plain,
            {deciding_response(reason_col, (), retry_failed=True)} AS retried)"""
        for reason_col in reason_cols
    )
    return summarise(
        deduplicated,
        EVENT_KEY,
        f"{solo_expr} AS solo",
        f"{team_expr} AS team",
        "count(*) AS responses",
    )


def event_status(outcomes: DataFrame, known_events: DataFrame) -> DataFrame:
    """Derive each event's status from its outcome and checkpoint, with and without retries."""
    resolved = outcomes.join(known_events, list(EVENT_KEY), "left").selectExpr(
        "*", "IF(format = 'team', team, solo) AS outcome"
    )
    is_terminal = is_terminal_status("checkpoint_status", retry_failed=False)
    is_terminal_with_retry = is_terminal_status("checkpoint_status", retry_failed=True)
    return resolved.selectExpr(
        *EVENT_KEY,
        f"IF({is_terminal}, checkpoint_status, outcome.plain.status) AS status",
        f"IF({is_terminal}, NULL, outcome.plain.response_id) AS response_id",
        f"IF({is_terminal_with_retry}, checkpoint_status, outcome.retried.status) AS status_with_retry",
        "responses",
    )


def track_event_status(
    writer: Writer, arrivals: Arrivals
) -> list[StreamingQueryProgress]:
    """Incrementally update the ``event_status`` table from new leaderboard responses.

    Each micro-batch looks up only its own response ids and events in the state store and upserts those events, without
    reading earlier batches' output. Schedules are parsed once per run. Returns the latest batches' progress.
    """
    responses = arrivals.read(writer.spark, schemas.LEADERBOARD_RESPONSES).filter(
        "round_id IS NULL"
    )
    with scratch_tables(writer.spark) as materialize:
        known_events = materialize(_read_known_events(writer.snapshot))

        def upsert_batch(outcomes: DataFrame, _: int) -> None:
            updated_outcomes = materialize(outcomes)
            statuses = event_status(
                updated_outcomes,
                bloom_prefilter(known_events, updated_outcomes, EVENT_KEY),
            )
            writer.commit(writer.stage(schemas.EVENT_STATUS, statuses))

        return arrivals.drain(event_outcomes(responses), upsert_batch)


def track_season_summary(writer: Writer, arrivals: Arrivals) -> None:
    """Incrementally update the ``live_season_summary`` table from new raw results.

    Each row stores the id of the last batch merged into it, so replays are idempotent. Batch 0 overwrites the table.
    """
    table = schemas.LIVE_SEASON_SUMMARY

    def upsert_batch(raw_results: DataFrame, batch_id: int) -> None:
        completed = records.completed_results(
            raw_results, writer.read(schemas.RESULT_CHECKPOINTS)
        )
        updated_totals = standings.season_totals(
            results.select_player_results(completed), batch_id
        )
        if batch_id > 0:
            updated_totals = standings.merge_season_totals(
                updated_totals, writer.read(table)
            )
        writer.commit(writer.stage(table, updated_totals, replace=batch_id == 0))

    arrivals.drain(arrivals.read(writer.spark, schemas.RAW_RESULTS), upsert_batch)


def _read_known_events(snapshot: Snapshot) -> DataFrame:
    """Read the format and checkpoint status of events that are scheduled as team events or have a checkpoint."""
    team_events = schedules.first_listings(snapshot.read(schemas.RAW_SCHEDULES)).filter(
        "format = 'team'"
    )
    statuses = snapshot.read(schemas.RESULT_CHECKPOINTS).selectExpr(
        *EVENT_KEY, "status AS checkpoint_status"
    )
    return team_events.selectExpr(*EVENT_KEY, "format").join(
        statuses, list(EVENT_KEY), "full"
    )
