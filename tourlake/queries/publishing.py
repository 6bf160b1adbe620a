"""Run a rebuild or end-to-end refresh against a scratch warehouse seeded from the stored tables and report the outcome."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators import events
from tourlake.operators.bloom import bloom_prefilter
from tourlake.operators.relational import (
    select_columns,
    create_report_df,
    summarise,
    union_all,
)
from tourlake.plans import (
    backfill,
    corrections,
    drilldown,
    ledgers,
    publish,
    quarantine,
    refresh,
)
from tourlake.plans.analytics import Analytics, PublishedAnalytics
from tourlake.quality.gate import CONSTRAINTS, GATE_CHECKS
from tourlake.queries.inputs import (
    AS_OF,
    SEASON,
    create_scratch_warehouse,
    scratch_writer,
    load_snapshot,
)
from tourlake.schemas import EVENT_KEY, FEED_EVENT_KEY
from tourlake.scratch import truncate_lineage
from tourlake.sources.warehouse import Warehouse

_REPORT_COLUMNS = f"{' '.join(FEED_EVENT_KEY)} result_kind finish_rank entry_type entry_id entry_name score_label members"


def rebuild_analytics(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild, publish if the quality gate passes, and return one row per row-count metric and check."""
    with scratch_writer(load_snapshot(spark, location)) as writer:
        return _build_metrics_report(spark, publish.rebuild(writer))


def published_tournament_summary(spark: SparkSession, location: str) -> DataFrame:
    """Publish, then summarise the events using only the published tables.

    If the quality gate blocks the rebuild, returns a single row with the failed checks in ``blocked_by``.
    """
    warehouse = create_scratch_warehouse(spark).create(load_snapshot(spark, location))
    rebuilt = refresh.rebuild_only(warehouse)
    failure_rows = (
        []
        if rebuilt.published
        else [{"blocked_by": ", ".join(rebuilt.verdict.failed_checks)}]
    )
    summary = drilldown.tournament_summary(PublishedAnalytics(warehouse.snapshot()))
    return union_all(
        summary, create_report_df(spark, failure_rows, "blocked_by: string")
    )


def audit_published(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild and audit, then backfill pending events and audit again, returning one row per quality gate check.

    The second audit shows how far the published tables lag behind the raw layer. If the rebuild was not
    ``published``, both audits run against empty tables.
    """
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer:
        published = publish.rebuild(writer).published
        before = publish.audit_published(writer.snapshot).violations
        backfill.load_both_feeds(writer, tables, as_of)
        after = publish.audit_published(writer.snapshot).violations
    rows = [
        {
            "check_name": name,
            "violations_before": before[name],
            "violations_after": after[name],
            "published": published,
        }
        for name in GATE_CHECKS
    ]
    return create_report_df(
        spark,
        rows,
        "check_name: string, violations_before: bigint, violations_after: bigint, published: boolean",
    )


def apply_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Publish, reload finalised events with provider corrections and rebuild, returning one row per reloaded event.

    The before and after row counts and winners reflect the two rebuilds, whether or not they passed the quality gate.
    ``published`` indicates whether the second rebuild passed.
    """
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer, publish.stage_parsed_feeds(writer) as parsed:
        before = publish.rebuild(writer, parsed).candidate.entries()
        run = corrections.apply_corrections(writer, tables, parsed=parsed)
    # Read the reloaded events once and reuse them for both row counts and winners.
    after = truncate_lineage(
        select_columns(
            bloom_prefilter(run.rebuild.candidate.entries(), run.reloaded, EVENT_KEY),
            _REPORT_COLUMNS,
        )
    )
    report = _with_result_count(run.reloaded, after, "visible_rows")
    for name, entries in (("winners_before", before), ("winners_after", after)):
        winners = events.event_winners(entries.filter("finish_rank = 1"))
        report = report.join(
            winners.selectExpr(*EVENT_KEY, f"winners AS {name}"),
            list(EVENT_KEY),
            "left",
        )
    return select_columns(
        report.selectExpr("*", f"{run.rebuild.published} AS published"),
        """feed org_id season_year tournament_id response_id previous_row_count row_count visible_rows winners_before
        winners_after published""",
    )


def quarantine_then_publish(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill all history, quarantine events that would fail the quality gate, and publish the rest.

    Returns one row per evaluated event. ``published_rows`` is its final visible row count, or null if still blocked.
    """
    tables = load_snapshot(spark, location)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.writing(adopt=tables) as writer:
        backfill.load_both_feeds(writer, tables, as_of)
        run = quarantine.quarantine_then_publish(writer)
    snapshot = warehouse.snapshot()
    evaluated_events = ledgers.join_on_feed_key(
        run.judged, ledgers.get_checkpoint_statuses(snapshot, "status")
    )
    published_rows_expr = (
        f"IF({run.rebuild.published}, visible, NULL) AS published_rows"
    )
    events_with_counts = _with_result_count(
        evaluated_events, PublishedAnalytics(snapshot).results(), "visible"
    )
    return events_with_counts.selectExpr(
        *FEED_EVENT_KEY, "violations", "status", "result_rows", published_rows_expr
    )


def backfill_then_rebuild(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish, backfill all history and rebuild, returning the second rebuild's metrics and the published row counts."""
    tables = load_snapshot(spark, location)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.writing(adopt=tables) as writer:
        publish.rebuild(writer)
        backfill.load_both_feeds(writer, tables, as_of)
        second_rebuild = publish.rebuild(writer)
    player_rows, team_rows = _count_published_results(warehouse)
    return _build_metrics_report(
        spark,
        second_rebuild,
        visible_players=player_rows or 0,
        visible_teams=team_rows or 0,
    )


def rebuild_with_directory_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the directory and rebuild without loading results, returning the new directory with previous countries."""
    tables = load_snapshot(spark, location)
    rebuilt = refresh.rebuild_only(
        create_scratch_warehouse(spark).create(tables), directory_from=tables
    )
    previous = (
        Analytics(tables)
        .directory()
        .selectExpr("player_id AS previous_id", "country AS previous_country")
    )
    directory = rebuilt.candidate.directory()
    return directory.join(
        previous, directory["player_id"].eqNullSafe(previous["previous_id"]), "left"
    ).selectExpr("* EXCEPT (previous_id)", f"{rebuilt.published} AS published")


def weekly_refresh(
    spark: SparkSession, location: str, season: str = SEASON, as_of: date = AS_OF
) -> DataFrame:
    """Run the weekly refresh, rerun it with no new leaderboard responses, and return one row per run."""
    tables = load_snapshot(spark, location)
    warehouse = create_scratch_warehouse(spark).create(tables)
    runs = []
    for run_no, source in enumerate(
        [tables, tables.with_folders(schemas.LEADERBOARD_RESPONSES)], start=1
    ):
        run = refresh.refresh_season(warehouse, source, season, as_of)
        player_rows, team_rows = _count_published_results(warehouse)
        runs.append(
            {
                "run_no": run_no,
                "outcome": run.outcome,
                **asdict(run.primary),
                "league_completed": run.league.completed,
                "player_rows": player_rows,
                "team_rows": team_rows,
            }
        )
    return create_report_df(
        spark,
        runs,
        """run_no: int, outcome: string, completed: bigint, failed: bigint, deferred: bigint,
        league_completed: bigint, player_rows: bigint, team_rows: bigint""",
    )


def _with_result_count(
    events_df: DataFrame, results_df: DataFrame, name: str
) -> DataFrame:
    counts = summarise(results_df, FEED_EVENT_KEY, f"count(*) AS {name}")
    return ledgers.join_on_feed_key(events_df, counts, "left").fillna(0, name)


def _count_published_results(warehouse: Warehouse) -> tuple[int | None, int | None]:
    """Return the published player and team result counts, or ``(None, None)`` if nothing is published."""
    snapshot = warehouse.snapshot()
    if not snapshot.has(schemas.PLAYER_RESULTS):
        return None, None
    published = PublishedAnalytics(snapshot)
    return published.players().count(), published.teams().count()


def _build_metrics_report(
    spark: SparkSession, rebuilt: publish.RebuildResult, **further: int
) -> DataFrame:
    violations = rebuilt.verdict.violations
    metrics = {
        **rebuilt.row_counts,
        **{name: violations[name] for name in GATE_CHECKS},
        "constraints": sum(violations[name] for name in CONSTRAINTS),
        "published": int(rebuilt.published),
        **further,
    }
    rows = [{"measure": name, "amount": value} for name, value in metrics.items()]
    return create_report_df(spark, rows, "measure: string, amount: bigint")
