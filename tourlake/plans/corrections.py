"""Detect and load provider corrections to completed events, which backfills never revisit.

Each event's latest complete response is converted to the raw rows a load would store, then run through the same
transformations as the stored rows, so the diff is exactly what a reload would change. Detection writes nothing to the
warehouse and shuffles no raw documents: both sides are pruned with Bloom filters and parsed within their partitions.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tourlake import schemas
from tourlake.operators import (
    leaderboards,
    leagues,
    records,
    results,
    schedules,
    standings,
)
from tourlake.operators.bloom import bloom_prefilter
from tourlake.operators.changes import diff_entries
from tourlake.operators.decisions import with_latest_complete
from tourlake.operators.relational import union_all
from tourlake.plans import backfill, ledgers, publish, raw_layer
from tourlake.plans.analytics import Analytics, StagedAnalytics
from tourlake.plans.backfill import FULL_SCOPE, Scope
from tourlake.schemas import EVENT_KEY, FEED_EVENT_KEY, LEAGUE_EVENT_KEY
from tourlake.scratch import truncate_lineage
from tourlake.session import run_in_parallel
from tourlake.sources.landing import ResponseSource
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import StagedWrite, Writer

log = logging.getLogger(__name__)

# Checkpoint columns set by a reload, in addition to the id of the new load.
_RELOAD_COLUMNS = (
    "status",
    "row_count AS previous_row_count",
    "latest.row_count",
    "latest.response_id",
    "string(NULL) AS error_text",
    "string(NULL) AS reason",
    "current_timestamp() AS updated_at",
)
_START_COLUMNS = (
    *FEED_EVENT_KEY,
    "event_end_date",
    "player_id",
    "player_name",
    "finish_position",
    "finish_rank",
)


@dataclass(frozen=True)
class Corrections:
    """Detected ``changes``, and each feed's complete checkpoints with the ``latest`` response used for comparison."""

    changes: DataFrame
    primary: DataFrame
    league: DataFrame

    def events(self) -> DataFrame:
        """Return the distinct keys of the changed events, which a reload replaces."""
        return truncate_lineage(self.changes.selectExpr(*FEED_EVENT_KEY).distinct())


@dataclass(frozen=True)
class ReloadResult:
    """One row per ``reloaded`` event, with its response id and row counts, and the result of the subsequent rebuild."""

    reloaded: DataFrame
    rebuild: publish.RebuildResult


def find_corrections(
    snapshot: Snapshot,
    inbox: ResponseSource,
    scope: Scope = FULL_SCOPE,
    parsed: StagedAnalytics | None = None,
) -> Corrections:
    """Compare every complete event with its latest complete response. An event without one has no changes.

    Pass ``parsed`` to avoid rereading the raw layer. It must hold the parsed feeds of this same ``snapshot``.
    """
    primary_responses = scope.of_primary(
        inbox.read(schemas.LEADERBOARD_RESPONSES)
    ).filter("round_id IS NULL")
    league_responses = scope.of_leagues(inbox.read(schemas.LEAGUE_RESPONSES))
    primary, league = run_in_parallel(
        snapshot.spark,
        lambda: _match_primary_responses(snapshot, primary_responses, scope),
        lambda: _match_league_responses(snapshot, league_responses, scope),
    )
    loaded_results = (
        _loaded_results_from_parsed(parsed, primary, league)
        if parsed
        else _loaded_results_from_raw(snapshot, primary, league)
    )
    latest_results = union_all(
        _preview_primary_results(primary, primary_responses),
        _preview_league_results(league, league_responses),
    )
    return Corrections(diff_entries(loaded_results, latest_results), primary, league)


def preview_standings(
    snapshot: Snapshot, inbox: ResponseSource, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Preview how reloading corrected events would change season standings; see ``standings.diff_season_standings``.

    Nothing is written to the warehouse and the quality gate is not run. Starts in unchanged events are parsed once
    and used on both sides of the diff. Deduplicating the corrected events' responses requires a shuffle.
    """
    corrections = find_corrections(snapshot, inbox, scope)
    corrected_events = corrections.events()
    stored_starts = (
        Analytics(snapshot)
        .within(tours=scope.tours, seasons=scope.seasons)
        .players()
        .selectExpr(*_START_COLUMNS)
    )
    side_expr = (
        "explode(IF(replaced, array('before'), array('before', 'after'))) AS side"
    )
    flagged_starts = stored_starts.join(
        corrected_events.selectExpr("*", "true AS replaced"),
        list(FEED_EVENT_KEY),
        "left",
    )
    primary, league = ledgers.join_feeds_to_events(
        corrections.primary, corrections.league, corrected_events
    )
    corrected_results = union_all(
        _preview_primary_results(
            primary,
            _deduplicate_responses(inbox.read(schemas.LEADERBOARD_RESPONSES), primary),
        ),
        _preview_league_results(
            league, _deduplicate_responses(inbox.read(schemas.LEAGUE_RESPONSES), league)
        ),
    )
    incoming_starts = results.select_player_results(corrected_results).selectExpr(
        *_START_COLUMNS, "'after' AS side"
    )
    return standings.diff_season_standings(
        union_all(
            flagged_starts.selectExpr(*_START_COLUMNS, side_expr), incoming_starts
        )
    )


def reload_corrected(
    writer: Writer,
    inbox: ResponseSource,
    scope: Scope = FULL_SCOPE,
    parsed: StagedAnalytics | None = None,
) -> DataFrame:
    """Fully reload every corrected event and return one row per event.

    New raw rows are appended and earlier ones are retained. Both feeds' checkpoints are updated in one commit, so
    readers see an event's old load or its new one, never both. A rerun finds no changes and writes nothing.
    """
    corrections = find_corrections(writer.snapshot, inbox, scope, parsed)
    primary, league = ledgers.join_feeds_to_events(
        corrections.primary, corrections.league, corrections.events()
    )
    (primary, primary_writes), (league, league_writes) = run_in_parallel(
        writer.spark,
        lambda: _stage_primary(
            writer, primary, inbox.read(schemas.LEADERBOARD_RESPONSES)
        ),
        lambda: _stage_league(writer, league, inbox.read(schemas.LEAGUE_RESPONSES)),
    )
    if writes := [*primary_writes, *league_writes]:
        writer.commit(*writes)
    return ledgers.union_feeds(
        primary, league, "response_id", "previous_row_count", "row_count"
    )


def apply_corrections(
    writer: Writer,
    inbox: ResponseSource,
    scope: Scope = FULL_SCOPE,
    parsed: StagedAnalytics | None = None,
) -> ReloadResult:
    """Reload corrected events, then rebuild. A correction that fails the quality gate stays loaded but unpublished.

    Detection and the rebuild share one parse of the raw layer, or reuse ``parsed`` from ``publish.stage_parsed_feeds``.
    """
    with (
        parsed.caught_up(writer.snapshot)
        if parsed
        else publish.stage_parsed_feeds(writer)
    ) as parsed_feeds:
        return ReloadResult(
            reload_corrected(writer, inbox, scope, parsed_feeds),
            publish.rebuild(writer, parsed_feeds),
        )


def _match_primary_responses(
    snapshot: Snapshot, responses: DataFrame, scope: Scope
) -> DataFrame:
    checkpoints = scope.of_primary(snapshot.read(schemas.RESULT_CHECKPOINTS)).filter(
        "status = 'complete'"
    )
    listings = schedules.first_listings(
        scope.of_primary(snapshot.read(schemas.RAW_SCHEDULES))
    )
    classified = leaderboards.judge_responses(
        bloom_prefilter(responses, checkpoints, EVENT_KEY), listings
    )
    return truncate_lineage(
        with_latest_complete(
            checkpoints, classified, EVENT_KEY, "entries AS row_count", "schedule_json"
        )
    )


def _match_league_responses(
    snapshot: Snapshot, responses: DataFrame, scope: Scope
) -> DataFrame:
    checkpoints = scope.of_leagues(snapshot.read(schemas.LEAGUE_CHECKPOINTS)).filter(
        "status = 'complete'"
    )
    classified = leagues.judge_responses(
        bloom_prefilter(responses, checkpoints, LEAGUE_EVENT_KEY)
    )
    extra_columns = ("competitors AS row_count", "event_index")
    return truncate_lineage(
        with_latest_complete(checkpoints, classified, LEAGUE_EVENT_KEY, *extra_columns)
    )


def _loaded_results_from_raw(
    snapshot: Snapshot, primary: DataFrame, league: DataFrame
) -> DataFrame:
    return union_all(
        records.completed_results(
            records.prefilter_visible(snapshot.read(schemas.RAW_RESULTS), primary),
            primary,
        ),
        results.league_results(
            results.prefilter_visible_events(
                snapshot.read(schemas.RAW_LEAGUE_EVENTS), league
            ),
            league,
        ),
    )


def _loaded_results_from_parsed(
    parsed: StagedAnalytics, primary: DataFrame, league: DataFrame
) -> DataFrame:
    candidates = union_all(
        records.prefilter_visible(parsed.primary_results(), primary),
        results.prefilter_visible_events(parsed.league_results(), league),
    )
    return candidates.join(
        ledgers.union_feeds(primary, league), list(FEED_EVENT_KEY), "left_semi"
    )


def _deduplicate_responses(
    responses: DataFrame, matched_events: DataFrame
) -> DataFrame:
    latest_ids = matched_events.selectExpr("latest.response_id")
    return bloom_prefilter(responses, latest_ids, ["response_id"]).dropDuplicates(
        ["response_id"]
    )


def _preview_primary_results(
    matched_events: DataFrame, responses: DataFrame
) -> DataFrame:
    """Parse the latest responses into results, using the response id as a placeholder for the run id."""
    checkpoints = matched_events.selectExpr(
        *EVENT_KEY, "tournament_name", "status", "latest.response_id"
    )
    run_id_expr = "string(response_id) AS source_run_id"
    null_schedule_expr = "string(NULL) AS schedule_json"
    candidates = bloom_prefilter(responses, checkpoints, ["response_id"]).selectExpr(
        run_id_expr, "body", null_schedule_expr
    )
    raw_records = leaderboards.split_boards(candidates).selectExpr(
        "source_run_id", "payload"
    )
    return records.completed_results(
        raw_records, checkpoints.selectExpr("*", run_id_expr)
    )


def _preview_league_results(
    matched_events: DataFrame, responses: DataFrame
) -> DataFrame:
    """Parse the latest responses into results, using the response id as a placeholder for the raw id."""
    checkpoints = matched_events.selectExpr(
        *LEAGUE_EVENT_KEY, "status", "latest.response_id AS raw_id"
    )
    renamed_responses = responses.selectExpr(
        "response_id AS raw_id", "fetched_at AS ingested_at", "event_id", "body"
    )
    raw_events = leagues.with_event_payload(
        leagues.with_event_index(
            bloom_prefilter(renamed_responses, checkpoints, ["raw_id"])
        )
    )
    return results.league_results(raw_events, checkpoints)


def _stage_primary(
    writer: Writer, corrected_events: DataFrame, responses: DataFrame
) -> tuple[DataFrame, list[StagedWrite]]:
    """Stage corrected primary events. Those on no cached schedule reuse the previous load's, to retain their date."""
    unscheduled = corrected_events.filter("latest.schedule_json IS NULL")
    previous_schedules = records.loaded_schedules(
        writer.read(schemas.RAW_RESULTS), unscheduled
    )
    scheduled = corrected_events.join(
        previous_schedules, list(EVENT_KEY), "left"
    ).selectExpr(
        *EVENT_KEY,
        "tournament_name",
        *_RELOAD_COLUMNS,
        "coalesce(latest.schedule_json, schedule_json) AS schedule_json",
    )
    checkpoints = truncate_lineage(
        scheduled.selectExpr("*", f"{raw_layer.new_run_id()} AS source_run_id")
    )
    event_count = checkpoints.count()
    log.info("Reloading %d corrected primary events", event_count)
    if not event_count:
        return checkpoints, []
    events_to_load = checkpoints.selectExpr(
        "response_id", "source_run_id", "schedule_json", "updated_at AS ingested_at"
    )
    raw_records = leaderboards.split_boards(
        backfill.with_bodies(events_to_load, event_count, responses)
    )
    raw_write = raw_layer.stage_runs(
        writer, schemas.RAW_RESULTS, raw_records, checkpoints
    )
    return checkpoints, [
        raw_write,
        writer.stage(schemas.RESULT_CHECKPOINTS, checkpoints),
    ]


def _stage_league(
    writer: Writer, corrected_events: DataFrame, responses: DataFrame
) -> tuple[DataFrame, list[StagedWrite]]:
    checkpoint_history = writer.snapshot.read_history(schemas.LEAGUE_CHECKPOINTS)
    raw_id_expr = raw_layer.new_raw_id(
        writer, schemas.RAW_LEAGUE_EVENTS, checkpoint_history
    )
    checkpoints = truncate_lineage(
        corrected_events.selectExpr(
            *LEAGUE_EVENT_KEY,
            "event_name",
            *_RELOAD_COLUMNS,
            "latest.event_index",
            f"{raw_id_expr} AS raw_id",
        )
    )
    event_count = checkpoints.count()
    log.info("Reloading %d corrected league events", event_count)
    if not event_count:
        return checkpoints, []
    events_to_load = checkpoints.withColumnRenamed("updated_at", "ingested_at")
    raw_write = writer.stage(
        schemas.RAW_LEAGUE_EVENTS,
        leagues.with_event_payload(
            backfill.with_bodies(events_to_load, event_count, responses)
        ),
    )
    raw_layer.verify_row_counts(
        raw_write,
        results.league_results(writer.read_back(raw_write), checkpoints),
        checkpoints,
        "raw_id",
    )
    return checkpoints, [
        raw_write,
        writer.stage(schemas.LEAGUE_CHECKPOINTS, checkpoints),
    ]
