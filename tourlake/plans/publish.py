"""Rebuild the analytics tables from the raw layer using write-audit-publish with an atomic commit."""

import logging
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tourlake import schemas
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import compute_measures, union_all
from tourlake.plans.analytics import Analytics, PublishedAnalytics, StagedAnalytics
from tourlake.quality import gate
from tourlake.scratch import scratch_tables
from tourlake.session import run_in_parallel
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import StagedWrite, Writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildResult:
    """The outcome of a rebuild. ``candidate`` reads the staged tables, even if they failed the quality gate."""

    verdict: gate.ValidationResult
    row_counts: Mapping[str, int]
    candidate: PublishedAnalytics

    @property
    def published(self) -> bool:
        return self.verdict.passed


def stage_parsed_feeds(writer: Writer) -> AbstractContextManager[StagedAnalytics]:
    """Parse and stage both feeds once, for reuse by every rebuild inside the ``with`` block."""
    return Analytics(writer.snapshot).staged(Detail.ALL)


def rebuild(
    writer: Writer, parsed_feeds: StagedAnalytics | None = None
) -> RebuildResult:
    """Rebuild every analytics table from one snapshot of the raw layer and publish them if all checks pass.

    The checks run on the staged files, and no rows are dropped or repaired to pass them. Readers see the previous
    tables until the single final commit. If ``parsed_feeds`` is given (from ``stage_parsed_feeds`` for the same
    writer), only subsequent loads are parsed.
    """
    with (
        parsed_feeds.caught_up(writer.snapshot)
        if parsed_feeds
        else stage_parsed_feeds(writer)
    ) as source:
        staged = _stage_tables(writer, source)
        preview = PublishedAnalytics(writer.preview(staged))
        result, row_counts = run_in_parallel(
            writer.spark, lambda: _audit(source, preview), lambda: _row_counts(preview)
        )
    if result.passed:
        writer.commit(*staged)
        log.info("Published analytics: %s", row_counts)
    return RebuildResult(result, row_counts, preview)


def audit_published(snapshot: Snapshot) -> gate.ValidationResult:
    """Rerun the quality gate checks on the published tables to detect drift from the raw layer.

    Tables are treated as empty if nothing has been published. The audit does not modify the warehouse.
    """
    published = PublishedAnalytics(snapshot)
    with scratch_tables(snapshot.spark) as materialize:
        completed_results = materialize(
            Analytics(snapshot).primary_results().selectExpr(*gate.RECORD_COLUMNS)
        )
        checkpoints = map(
            snapshot.read, (schemas.RESULT_CHECKPOINTS, schemas.LEAGUE_CHECKPOINTS)
        )
        return gate.judge(
            gate.gate_checks(
                completed_results, *checkpoints, published.players(), published.teams()
            )
        )


def gate_checks(source: Analytics, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the quality gate checks that compare ``players`` and ``teams`` with the raw layer of ``source``."""
    return gate.gate_checks(
        source.completed_results(),
        source.read(schemas.RESULT_CHECKPOINTS),
        source.read(schemas.LEAGUE_CHECKPOINTS),
        players,
        teams,
    )


def constraint_checks(analytics: Analytics) -> DataFrame:
    """Return the key, required-column, status and referential integrity checks for a warehouse."""
    return gate.constraint_checks(
        analytics.results(),
        analytics.read(schemas.RESULT_CHECKPOINTS),
        analytics.read(schemas.LEAGUE_CHECKPOINTS),
        analytics.read(schemas.RAW_LEAGUE_EVENTS),
    )


def _stage_tables(writer: Writer, source: Analytics) -> list[StagedWrite]:
    tables = {
        schemas.PLAYER_RESULTS_WITH_ROUNDS: source.players(Detail.SCORECARDS),
        schemas.PLAYER_SEASON_SUMMARY: source.season_summary(),
        schemas.TEAM_RESULTS: source.teams(),
        schemas.LEAGUE_PLAYER_COUNTRIES: source.league_countries(),
        schemas.PLAYER_DIRECTORY: source.directory(),
        schemas.EVENT_METADATA: source.event_metadata(),
    }
    write_tasks = (
        partial(writer.stage, table, df, replace=True) for table, df in tables.items()
    )
    return run_in_parallel(writer.spark, *write_tasks)


def _audit(source: Analytics, candidate: Analytics) -> gate.ValidationResult:
    return gate.judge(
        gate_checks(source, candidate.players(), candidate.teams()),
        constraint_checks(candidate),
    )


def _row_counts(candidate: Analytics) -> dict[str, int]:
    counts = union_all(
        compute_measures(
            candidate.season_summary(),
            players="sum(events_played)",
            season_rows="count(*)",
        ),
        compute_measures(candidate.teams(), teams="count(*)"),
        compute_measures(candidate.league_countries(), league_countries="count(*)"),
        compute_measures(candidate.directory(), directory="count(*)"),
    )
    return dict(counts.collect())
