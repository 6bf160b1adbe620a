"""Unblock publication without relaxing the quality gate by quarantining only the events with violations.

Each complete event is validated in isolation using the gate's checks. Quarantining an event only marks its
checkpoint as failed. Its raw rows and checkpoint pointer are retained for inspection, and a backfill that retries
failed events will reload it.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake import schemas
from tourlake.operators.relational import compute_measures, summarise, union_all
from tourlake.operators.results import IS_TEAM
from tourlake.plans import ledgers, publish
from tourlake.plans.analytics import Analytics
from tourlake.quality import gate
from tourlake.schemas import FEED_EVENT_KEY
from tourlake.scratch import truncate_lineage
from tourlake.session import run_in_parallel
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Writer

log = logging.getLogger(__name__)

_CHECKPOINT_TABLES = (schemas.RESULT_CHECKPOINTS, schemas.LEAGUE_CHECKPOINTS)
_QUARANTINE_UPDATES = {
    "status": "'failed'",
    "reason": "'withdrawn'",
    "error_text": "concat('Withdrawn for failing ', violations)",
    "updated_at": "current_timestamp()",
}


@dataclass(frozen=True)
class QuarantineResult:
    """Per-event validation results (``judged``) and the rebuild that ran after invalid events were quarantined."""

    judged: DataFrame
    rebuild: publish.RebuildResult


def validate_events(snapshot: Snapshot) -> DataFrame:
    """Return one row per complete event with its ``result_rows`` and ``violations`` (``check:count|...`` or null)."""
    complete_checkpoints = (
        snapshot.read(table).filter("status = 'complete'")
        for table in _CHECKPOINT_TABLES
    )
    primary, league = ledgers.with_feed_keys(*complete_checkpoints)
    with Analytics(snapshot).staged() as source:
        completed = source.completed_results()
        results = source.results()
        metrics = union_all(
            gate.gate_checks(
                completed,
                primary,
                league,
                source.players(),
                completed.filter(IS_TEAM),
                FEED_EVENT_KEY,
            ),
            gate.constraint_checks(
                results,
                primary,
                league,
                snapshot.read(schemas.RAW_LEAGUE_EVENTS),
                FEED_EVENT_KEY,
            ),
            compute_measures(results, FEED_EVENT_KEY, result_rows="count(result_kind)"),
        )
        failed_checks = "sort_array(collect_list(concat(check_name, ':', violations)) FILTER (WHERE violations > 0))"
        violations = f"nullif(array_join({failed_checks}, '|'), '') AS violations"
        return truncate_lineage(
            summarise(
                metrics,
                FEED_EVENT_KEY,
                violations,
                "coalesce(sum(amount), 0) AS result_rows",
            )
        )


def quarantine_invalid_events(writer: Writer) -> DataFrame:
    """Mark the checkpoints of invalid events as failed in one commit, and return the ``validate_events`` results."""
    validated = validate_events(writer.snapshot)
    invalid = validated.filter("violations IS NOT NULL")
    if invalid_count := invalid.count():
        updates = {name: F.expr(expr) for name, expr in _QUARANTINE_UPDATES.items()}
        checkpoints = zip(
            _CHECKPOINT_TABLES,
            ledgers.join_feeds_to_events(
                *map(writer.read, _CHECKPOINT_TABLES), invalid
            ),
        )
        write_tasks = (
            partial(writer.stage, table, df.withColumns(updates))
            for table, df in checkpoints
        )
        writer.commit(*run_in_parallel(writer.spark, *write_tasks))
        log.warning(
            "Withdrew %d events; their checkpoints name the failed checks",
            invalid_count,
        )
    return validated


def quarantine_then_publish(writer: Writer) -> QuarantineResult:
    """Quarantine invalid events and rebuild. Violations not tied to a complete event still block publication."""
    return QuarantineResult(quarantine_invalid_events(writer), publish.rebuild(writer))
