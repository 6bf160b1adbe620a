"""Resumable loads of both feeds, from saved responses to raw rows and checkpoints.

All pending events are processed in one set of Spark jobs, and a bad response only fails its own event. A load
has two steps: ``stage_*`` classifies the events and writes their raw rows, and ``commit_load`` writes the checkpoints
and commits both. A run interrupted in between has no visible effect, and the next one resumes from the checkpoints.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake import schemas
from tourlake.operators import decisions, leaderboards, leagues, schedules
from tourlake.operators.ordering import top_k_per_group
from tourlake.operators.relational import filter_by_values
from tourlake.plans import raw_layer
from tourlake.scratch import truncate_lineage
from tourlake.session import run_in_parallel
from tourlake.sources.landing import ResponseSource, unreadable_lines
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import StagedWrite, Writer

log = logging.getLogger(__name__)

# Broadcast up to this many hashed keys (8 MB of values) to avoid shuffling unneeded response bodies.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class Scope:
    """Filters selecting the events to load. ``None`` means every season or tour; a league counts as a tour.

    ``limit`` caps the pending events attempted per tour and season, in loading order. Failed events are
    skipped unless ``retry_failed`` is set, since most failures are format errors that would recur.
    """

    seasons: Collection[str] | None = None
    tours: Collection[str] | None = None
    retry_failed: bool = False
    limit: int | None = None

    def __post_init__(self):
        if self.limit is not None and self.limit < 1:
            raise ValueError("A limit must be at least 1.")

    def of_primary(self, rows: DataFrame) -> DataFrame:
        return filter_by_values(rows, season_year=self.seasons, org_id=self.tours)

    def of_leagues(self, rows: DataFrame) -> DataFrame:
        return filter_by_values(rows, season_year=self.seasons, league=self.tours)


FULL_SCOPE = Scope()


@dataclass(frozen=True)
class LoadReport:
    """A load's event counts by status, plus the number of malformed lines in its landing folder.

    Malformed lines belong to no event and stay in the folder, so they trigger a warning but do not fail the load.
    """

    completed: int = 0
    failed: int = 0
    deferred: int = 0
    unreadable_lines: int = 0

    @property
    def succeeded(self) -> bool:
        return not self.failed and not self.deferred


@dataclass(frozen=True)
class StagedLoad:
    """A load whose raw rows are written but uncommitted, and whose checkpoints are not yet written."""

    report: LoadReport
    raw: Sequence[StagedWrite]
    checkpoint_table: schemas.Table
    checkpoints: DataFrame

    def noting(self, unreadable_count: int) -> "StagedLoad":
        return replace(
            self, report=replace(self.report, unreadable_lines=unreadable_count)
        )


def update_schedules(
    writer: Writer,
    inbox: ResponseSource,
    scope: Scope = FULL_SCOPE,
    *,
    refresh: bool = False,
) -> None:
    """Populate the schedule cache from saved responses; with ``refresh``, also overwrite cached schedules."""
    responses = scope.of_primary(inbox.read(schemas.SCHEDULE_RESPONSES))
    upserts = schedules.get_cache_upserts(
        writer.read(schemas.RAW_SCHEDULES), responses, refresh=refresh
    )
    writer.commit(writer.stage(schemas.RAW_SCHEDULES, upserts))


def scheduled_events(
    state: Snapshot, as_of: date, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the primary-feed events that have ended according to the cached schedules."""
    return schedules.eligible_events(
        scope.of_primary(state.read(schemas.RAW_SCHEDULES)), as_of
    )


def read_listed_events(inbox: ResponseSource, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read the league events from the saved listings."""
    return leagues.parse_listed_events(
        scope.of_leagues(inbox.read(schemas.LEAGUE_LISTINGS))
    )


def load_leaderboards(
    writer: Writer,
    inbox: ResponseSource,
    as_of: date,
    scope: Scope = FULL_SCOPE,
    *,
    refresh_schedules: bool = False,
) -> LoadReport:
    """Update the schedule cache and load every pending primary-feed event that ended before ``as_of``."""
    return commit_load(
        writer, _stage_primary_feed(writer, inbox, as_of, scope, refresh_schedules)
    )


def load_league_events(
    writer: Writer, inbox: ResponseSource, scope: Scope = FULL_SCOPE
) -> LoadReport:
    """Load every pending event in the league listings."""
    return commit_load(writer, _stage_league_feed(writer, inbox, scope))


def load_both_feeds(
    writer: Writer, inbox: ResponseSource, as_of: date, scope: Scope = FULL_SCOPE
) -> list[LoadReport]:
    """Load the primary feed and the league feed, and return their reports in that order."""
    return [
        commit_load(writer, staged_load)
        for staged_load in stage_both_feeds(writer, inbox, as_of, scope)
    ]


def stage_both_feeds(
    writer: Writer, inbox: ResponseSource, as_of: date, scope: Scope
) -> list[StagedLoad]:
    """Populate the schedule cache and stage both feeds. They share no tables, so they run in parallel."""
    return run_in_parallel(
        writer.spark,
        lambda: _stage_primary_feed(
            writer, inbox, as_of, scope, refresh_schedules=False
        ),
        lambda: _stage_league_feed(writer, inbox, scope),
    )


def stage_leaderboards(
    writer: Writer, events: DataFrame, responses: DataFrame, scope: Scope
) -> StagedLoad:
    """Classify the pending ``events`` and stage each complete event's records under a new run id."""
    checkpoint_table = schemas.RESULT_CHECKPOINTS
    pending = _select_pending_events(
        writer, checkpoint_table, events, schedules.LOADING_ORDER, scope
    )
    responses = _prefilter_responses(
        scope.of_primary(responses), pending, checkpoint_table.key, pending.count()
    )
    checkpoints, report = _materialize_decisions(
        leaderboards.with_decisions(
            pending, responses, retry_failed=scope.retry_failed
        ),
        *checkpoint_table.key,
        "coalesce(tournament_name, tournament_id) AS tournament_name",
        f"IF(status = 'complete', {raw_layer.new_run_id()}, NULL) AS source_run_id",
        "schedule_json",
    )
    if not report.completed:
        return StagedLoad(report, [], checkpoint_table, checkpoints)
    completed_events = checkpoints.filter("status = 'complete'")
    events_to_ingest = completed_events.selectExpr(
        "response_id", "source_run_id", "schedule_json", "updated_at AS ingested_at"
    )
    records = leaderboards.split_boards(
        with_bodies(events_to_ingest, report.completed, responses)
    )
    return StagedLoad(
        report,
        [raw_layer.stage_runs(writer, schemas.RAW_RESULTS, records, completed_events)],
        checkpoint_table,
        checkpoints,
    )


def stage_league_events(
    writer: Writer, events: DataFrame, responses: DataFrame, scope: Scope
) -> StagedLoad:
    """Classify the pending ``events`` and stage each complete event's full payload under a new raw id."""
    checkpoint_table = schemas.LEAGUE_CHECKPOINTS
    pending = _select_pending_events(
        writer, checkpoint_table, events, leagues.LOADING_ORDER, scope
    )
    responses = _prefilter_responses(
        scope.of_leagues(responses), pending, checkpoint_table.key, pending.count()
    )
    raw_id = raw_layer.new_raw_id(
        writer,
        schemas.RAW_LEAGUE_EVENTS,
        writer.snapshot.read_history(checkpoint_table),
    )
    checkpoints, report = _materialize_decisions(
        leagues.with_decisions(pending, responses, retry_failed=scope.retry_failed),
        *checkpoint_table.key,
        "event_name",
        f"IF(status = 'complete', {raw_id}, NULL) AS raw_id",
        "event_index",
    )
    if not report.completed:
        return StagedLoad(report, [], checkpoint_table, checkpoints)
    events_to_ingest = checkpoints.filter("status = 'complete'").withColumnRenamed(
        "updated_at", "ingested_at"
    )
    records = leagues.with_event_payload(
        with_bodies(events_to_ingest, report.completed, responses)
    )
    return StagedLoad(
        report,
        [writer.stage(schemas.RAW_LEAGUE_EVENTS, records)],
        checkpoint_table,
        checkpoints,
    )


def commit_load(writer: Writer, staged_load: StagedLoad) -> LoadReport:
    """Upsert a load's checkpoints and commit them together with its raw rows."""
    report = staged_load.report
    if report.completed or report.failed or report.deferred:
        writer.commit(
            *staged_load.raw,
            writer.stage(staged_load.checkpoint_table, staged_load.checkpoints),
        )
    level = (
        logging.INFO
        if report.succeeded and not report.unreadable_lines
        else logging.WARNING
    )
    outcome = "succeeded" if report.succeeded else "was unsuccessful"
    log.log(
        level,
        "The load into %s %s: %s",
        staged_load.checkpoint_table.name,
        outcome,
        report,
    )
    return report


def with_bodies(events: DataFrame, event_count: int, responses: DataFrame) -> DataFrame:
    """Join response bodies to the ``event_count`` rows of ``events`` on ``response_id``. Only matching bodies are parsed."""
    return decisions.with_bodies(
        events, _prefilter_responses(responses, events, ["response_id"], event_count)
    )


def _stage_primary_feed(
    writer: Writer,
    inbox: ResponseSource,
    as_of: date,
    scope: Scope,
    refresh_schedules: bool,
) -> StagedLoad:
    update_schedules(writer, inbox, scope, refresh=refresh_schedules)
    events = scheduled_events(writer.snapshot, as_of, scope)
    staged_load = stage_leaderboards(
        writer, events, inbox.read(schemas.LEADERBOARD_RESPONSES), scope
    )
    return staged_load.noting(
        unreadable_lines(
            inbox, schemas.SCHEDULE_RESPONSES, schemas.LEADERBOARD_RESPONSES
        )
    )


def _stage_league_feed(
    writer: Writer, inbox: ResponseSource, scope: Scope
) -> StagedLoad:
    staged_load = stage_league_events(
        writer,
        read_listed_events(inbox, scope),
        inbox.read(schemas.LEAGUE_RESPONSES),
        scope,
    )
    return staged_load.noting(
        unreadable_lines(inbox, schemas.LEAGUE_LISTINGS, schemas.LEAGUE_RESPONSES)
    )


def _select_pending_events(
    writer: Writer,
    checkpoint_table: schemas.Table,
    events: DataFrame,
    order: Sequence[str],
    scope: Scope,
) -> DataFrame:
    events_with_status = decisions.with_checkpoint_status(
        events, writer.read(checkpoint_table), checkpoint_table.key
    )
    pending = decisions.filter_pending(events_with_status, scope.retry_failed)
    tour_season_key = checkpoint_table.key[:2]
    return truncate_lineage(
        pending
        if scope.limit is None
        else top_k_per_group(pending, tour_season_key, order, scope.limit)
    )


def _materialize_decisions(
    events: DataFrame, *columns: str
) -> tuple[DataFrame, LoadReport]:
    """Materialize events that have a status, so raw rows and checkpoints get the same ids, and count them by status."""
    checkpoints = truncate_lineage(
        events.filter("status IS NOT NULL").selectExpr(
            *columns,
            "response_id",
            "status",
            "reason",
            "row_count",
            f"{decisions.explanation_of('reason')} AS error_text",
            "current_timestamp() AS updated_at",
        )
    )
    [status_counts] = checkpoints.selectExpr(
        *(
            f"count_if(status = '{status}')"
            for status in ("complete", "failed", "deferred")
        )
    ).collect()
    return checkpoints, LoadReport(*status_counts)


def _prefilter_responses(
    responses: DataFrame, events: DataFrame, key: Sequence[str], event_count: int
) -> DataFrame:
    """Semi-join responses to the ``event_count`` rows of ``events`` on ``key``, before their bodies are parsed.

    Keys are hashed to a fixed size. Hash collisions are harmless because an exact join follows.
    """
    key_hashes = events.select(F.xxhash64(*key).alias("wanted"))
    lookup_df = (
        F.broadcast(key_hashes) if event_count <= MAX_BROADCAST_KEYS else key_hashes
    )
    return responses.join(lookup_df, F.xxhash64(*key) == F.col("wanted"), "left_semi")
