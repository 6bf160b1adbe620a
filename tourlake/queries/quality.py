"""Quality gate and pipeline health reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators import dimensions, records, schedules
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import select_columns
from tourlake.plans import backfill, publish
from tourlake.plans.analytics import Analytics
from tourlake.quality import gate, health
from tourlake.queries.inputs import AS_OF, load_analytics, scratch_writer, load_snapshot
from tourlake.scratch import truncate_lineage


def quality_gate(spark: SparkSession, location: str) -> DataFrame:
    """Run the nine quality checks that gate a rebuild of the stored tables, and log the result."""
    with Analytics(load_snapshot(spark, location)).staged() as analytics:
        return gate.judge(
            publish.gate_checks(analytics, analytics.players(), analytics.teams())
        ).as_rows(spark)


def constraint_violations(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Count key, not-null, status and referential integrity violations before and after backfilling both feeds."""
    tables = load_snapshot(spark, location)
    with scratch_writer(tables) as writer:
        backfill.load_both_feeds(writer, tables, as_of)
    before = publish.constraint_checks(Analytics(tables)).withColumnRenamed(
        "violations", "stored"
    )
    after = publish.constraint_checks(Analytics(writer.snapshot)).withColumnRenamed(
        "violations", "backfilled"
    )
    return before.join(after, "check_name")


def quality_profile(spark: SparkSession, location: str) -> DataFrame:
    """Report informational data quality issues that do not block publication."""
    analytics = load_analytics(spark, location, unpublished_ok=True)
    return health.quality_profile(
        analytics.results(Detail.ROUNDS_PLAYED),
        analytics.read(schemas.RAW_RESULTS),
        analytics.read(schemas.RESULT_CHECKPOINTS),
        analytics.current_records(),
    )


def country_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count each tour's players and results with a country, and the remaining players who are unlisted or have one start."""
    analytics = load_analytics(spark, location).for_countries()
    directory = truncate_lineage(analytics.directory())
    countries = dimensions.player_countries(directory, analytics.league_countries())
    return dimensions.country_coverage(analytics.players(), directory, countries)


def unpublished_raw(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw records not covered by a complete checkpoint, each with its own event key."""
    tables = load_snapshot(spark, location)
    return select_columns(
        records.get_unpublished_records(
            tables.read(schemas.RAW_RESULTS), tables.read(schemas.RESULT_CHECKPOINTS)
        ),
        "raw_id source_run_id ingested_at org_id season_year tournament_id",
    )


def checkpoint_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each checkpoint's row count with the results derived for its event.

    A failed checkpoint reconciles as long as it reports no rows.
    """
    analytics = load_analytics(spark, location, unpublished_ok=True)
    return select_columns(
        health.checkpoint_reconciliation(
            analytics.read(schemas.RESULT_CHECKPOINTS), analytics.primary_results()
        ),
        """org_id season_year tournament_id tournament_name status source_run_id error_text updated_at row_count
        player_rows team_rows agrees""",
    )


def schedule_coverage(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Classify each scheduled event as loaded, upcoming or missing.

    An event that has not been loaded counts as missing even if it ends on ``as_of`` or has no parseable date.
    """
    return select_columns(
        _load_schedule_coverage(spark, location, as_of),
        "org_id season_year entry_no tournament_id tournament_name format event_end_date purse state row_count",
    )


def coverage_summary(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise load coverage and schedule freshness per tour and season."""
    return health.coverage_summary(
        _load_schedule_coverage(spark, location, as_of, keep_empty=True)
    )


def next_events(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Return the next four upcoming events for each tour."""
    return select_columns(
        health.next_events(_load_schedule_coverage(spark, location, as_of)),
        "org_id place season_year tournament_id tournament_name event_end_date purse",
    )


def ingestion_runs(spark: SparkSession, location: str) -> DataFrame:
    """Return each ingestion run in the raw results, with its row count and first and last ingestion timestamps."""
    return health.ingestion_runs(
        load_snapshot(spark, location).read(schemas.RAW_RESULTS)
    )


def warehouse_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Return a single row of summary statistics covering all warehouse layers.

    Distinct counts are exact; use ``approx_player_counts`` for a cheaper estimate.
    """
    analytics = load_analytics(spark, location, unpublished_ok=True)
    inventory = health.warehouse_inventory(
        analytics.results(Detail.ROUNDS),
        analytics.read(schemas.RAW_RESULTS),
        analytics.read(schemas.RESULT_CHECKPOINTS),
        analytics.read(schemas.RAW_SCHEDULES),
        analytics.current_records(),
    )
    return select_columns(
        inventory,
        """raw_results raw_runs raw_excluded raw_schedules checkpoints checkpoints_complete player_results
        team_results season_rows players tournaments team_only_events first_event last_event last_ingest
        schedule_fetched scheduled_events round_records courses total_strokes""",
    )


def dataset_signature(spark: SparkSession, location: str) -> DataFrame:
    """Return the dataset fingerprint that consumers use for cache invalidation."""
    analytics = load_analytics(spark, location, unpublished_ok=True)
    return health.dataset_signature(
        analytics.results(),
        analytics.read(schemas.RAW_SCHEDULES),
        analytics.read(schemas.RAW_DIRECTORY),
    )


def _load_schedule_coverage(
    spark: SparkSession, location: str, as_of: date, keep_empty: bool = False
) -> DataFrame:
    tables = load_snapshot(spark, location)
    events = schedules.schedule_events(
        tables.read(schemas.RAW_SCHEDULES), keep_empty=keep_empty
    )
    return health.schedule_coverage(
        events, tables.read(schemas.RESULT_CHECKPOINTS), as_of
    )
