"""Scheduler entry points: the weekly refresh, and a rebuild without loading results."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tourlake.plans import backfill, publish, snapshots
from tourlake.plans.backfill import LoadReport
from tourlake.plans.raw_layer import RowCountMismatch
from tourlake.schemas import DIRECTORY_PAGES
from tourlake.sources.landing import ResponseSource, read_responses
from tourlake.sources.warehouse import Warehouse, Writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a weekly refresh. ``rebuild`` is ``None`` if the primary load did not succeed."""

    primary: LoadReport
    league: LoadReport = LoadReport()
    rebuild: publish.RebuildResult | None = None

    @property
    def outcome(self) -> str:
        if self.rebuild is None:
            return "ingest_blocked"
        return "published" if self.rebuild.published else "gate_blocked"


def refresh_season(
    warehouse: Warehouse,
    source: ResponseSource,
    season: str,
    as_of: date,
    *,
    refresh_schedules: bool = True
) -> RefreshResult:
    """Load one season from both feeds, refresh the directory, then rebuild and publish all seasons.

    A failed or deferred primary event stops the run before publication so that it can be investigated.
    Completed events stay loaded, and a rerun resumes from the checkpoints. The directory and league loads
    only enrich the results, so their failures are logged as warnings.
    """
    scope = backfill.Scope(seasons=[season])
    with warehouse.writing() as writer:
        primary_report = backfill.load_leaderboards(
            writer, source, as_of, scope, refresh_schedules=refresh_schedules
        )
        if not primary_report.succeeded:
            return RefreshResult(primary_report)
        _refresh_directory(writer, source)
        league_report = LoadReport()
        with _optional_step("league load"):
            league_report = backfill.load_league_events(writer, source, scope)
        return RefreshResult(primary_report, league_report, publish.rebuild(writer))


def rebuild_only(
    warehouse: Warehouse, directory_from: ResponseSource | None = None
) -> publish.RebuildResult:
    """Rebuild from the existing raw data, first loading directory pages from ``directory_from`` if given."""
    with warehouse.writing() as writer:
        if directory_from:
            _refresh_directory(writer, directory_from)
        return publish.rebuild(writer)


def _refresh_directory(writer: Writer, source: ResponseSource) -> None:
    with _optional_step("directory refresh"):
        snapshots.land_directory(writer, read_responses(source, DIRECTORY_PAGES))


@contextmanager
def _optional_step(step: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError, RowCountMismatch) as error:
        log.warning("Going on without the %s: %s", step, error)
