"""Queries that export to the shared directory and read the output back as a consumer would, plus the SQL interface."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators import standings
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import (
    as_allowed_values,
    select_columns,
    create_report_df,
    summarise,
    union_all,
)
from tourlake.plans import backfill, exports, publish, sql
from tourlake.plans.analytics import Analytics
from tourlake.plans.dashboard import DashboardExports, Export
from tourlake.queries.inputs import (
    AS_OF,
    MAIN_TOUR,
    SEASON,
    SOME_SEASONS,
    load_analytics,
    scratch_writer,
    load_snapshot,
)
from tourlake.scratch import scratch_folder
from tourlake.session import run_in_parallel
from tourlake.sources.exports import read_csv, read_json

SCORE_LABEL_AUDIT = """
    SELECT score_text, score_to_par(score_text) AS score_to_par, results, first_date, last_date
    FROM (
        SELECT score_text, count(*) AS results, min(ended) AS first_date, max(ended) AS last_date
        FROM (SELECT score_text, event_date(end_date_text) AS ended FROM completed_results WHERE result_kind = :kind)
        GROUP BY score_text
    )"""

_EXPORT_SUMMARY_SCHEMA = "org_id string, season_year string, event_end_date string, latest_event_date string, fetched_at string"
_DATASET_COUNTS = {
    "players": "player_rows",
    "teams": "team_rows",
    "summaries": "summary_rows",
    "countries": "country_rows",
    "freshness": "freshness_rows",
}


def export_standings_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export each tour's career standings as spreadsheet-safe CSV.

    To prevent formula injection, all three CSV exports prefix formula-like text with an apostrophe.
    """
    return _csv_round_trip(spark, location, exports.export_standings)


def export_standings_view_csv(
    spark: SparkSession,
    location: str,
    tour: str = MAIN_TOUR,
    seasons: Collection[str] = SOME_SEASONS,
    term: str = "AN",
    sort_by: str = "top_10_rate",
    descending: bool | None = None,
) -> DataFrame:
    """Export a tour's standings for the given seasons as CSV, filtered by name, sorted and unpaginated."""
    analytics = load_analytics(spark, location).within(tours=[tour], seasons=seasons)
    output_dir = scratch_folder(spark, "export")
    sort_order = [standings.sort_by_column(sort_by, descending)]
    return read_csv(
        spark,
        output_dir,
        exports.export_standings(analytics, output_dir, term, sort_order),
    )


def export_views_csv(
    spark: SparkSession,
    location: str,
    seasons: Collection[str] = SOME_SEASONS,
    tour: str | None = None,
    player_term: str = "AN",
    entry_term: str = "Van",
) -> DataFrame:
    """Export three views of the given seasons as CSV and read back one row per line, numbered within each sheet.

    Standings of players matching ``player_term`` are sorted by top-ten rate, with one sheet per tour. Their
    histories are sorted newest first, with one sheet per player. Leaderboard entries matching ``entry_term`` are
    sorted by score, with one sheet per event.
    """
    view_options = {
        "standings": {"term": player_term, "sort_by": "top_10_rate"},
        "leaderboard": {"term": entry_term, "sort_by": "score_to_par"},
        "history": {"term": player_term},
    }

    def export_and_read(analytics: Analytics, view: str) -> DataFrame:
        output_dir = scratch_folder(spark, "export")
        exported = exports.export_view(
            analytics,
            view,
            output_dir,
            seasons=seasons,
            tour=tour,
            **view_options[view],
        )
        cells_expr = f"concat_ws('|', {', '.join(exported.columns)}) AS cells"
        return exported.read(spark).selectExpr(
            f"'{view}' AS view_name",
            *exports.VIEW_PARTITION_KEYS[view],
            "line_no",
            cells_expr,
        )

    filtered_analytics = load_analytics(spark, location).within(
        tours=as_allowed_values(tour), seasons=seasons
    )
    with filtered_analytics.staged(
        Detail.ROUNDS_PLAYED | Detail.FLAGS
    ) as staged_analytics:
        views = run_in_parallel(
            spark,
            *(
                partial(export_and_read, staged_analytics, view)
                for view in view_options
            ),
        )
    return select_columns(
        union_all(*views),
        "view_name org_id season_year tournament_id player_id line_no cells",
    )


def export_leaderboards_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export each event's final leaderboard, including players and teams, as spreadsheet-safe CSV."""
    return _csv_round_trip(spark, location, exports.export_leaderboards)


def export_player_history_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export each player's tournament history as spreadsheet-safe CSV."""
    return _csv_round_trip(spark, location, exports.export_player_histories)


def export_dashboard_json(spark: SparkSession, location: str) -> DataFrame:
    """Export dashboard datasets as compressed JSON and return their row counts and latest dates per tour and season."""
    output_dir = scratch_folder(spark, "export")
    datasets = [
        read_json(spark, f"{output_dir}/{dataset}", _EXPORT_SUMMARY_SCHEMA).selectExpr(
            f"'{dataset}' AS dataset",
            "coalesce(org_id, '') AS org_id",
            "coalesce(season_year, '') AS season_year",
            "left(coalesce(event_end_date, latest_event_date, fetched_at), 10) AS day",
        )
        for dataset in exports.export_dashboard(
            load_analytics(spark, location), output_dir
        )
    ]
    return summarise(
        union_all(*datasets),
        ["dataset", "org_id", "season_year"],
        "count(*) AS records",
        "max(day) AS latest_day",
    )


def refresh_dashboard_export(
    spark: SparkSession, location: str, season: str = SEASON, as_of: date = AS_OF
) -> DataFrame:
    """Simulate a weekly cycle of five dashboard refreshes and return each outcome with the current export's metrics.

    Refreshes run at the start, after a rebuild, after a schedule refresh, after loading a season from both feeds,
    and after a second rebuild. Metrics are null until an export exists.
    """
    tables = load_snapshot(spark, location)
    dashboard = DashboardExports(spark, scratch_folder(spark, "dashboard"))
    refreshes, export_metrics = [], {}
    with scratch_writer(tables) as writer, publish.stage_parsed_feeds(
        writer
    ) as parsed_feeds:
        steps = [
            lambda: None,
            lambda: publish.rebuild(writer, parsed_feeds),
            lambda: backfill.update_schedules(writer, tables, refresh=True),
            lambda: backfill.load_both_feeds(
                writer, tables, as_of, backfill.Scope(seasons=[season])
            ),
            lambda: publish.rebuild(writer, parsed_feeds),
        ]
        for refresh_no, step in enumerate(steps, start=1):
            step()
            outcome = dashboard.refresh(writer.snapshot)
            if outcome == "exported":
                export_metrics = _summarize_export(dashboard, dashboard.current())
            refreshes.append(
                {"refresh_no": refresh_no, "outcome": outcome, **export_metrics}
            )
    count_fields = ", ".join(f"{name}: bigint" for name in _DATASET_COUNTS.values())
    report = create_report_df(
        spark,
        refreshes,
        f"refresh_no: int, outcome: string, {count_fields}, day: int, micros: bigint",
    )
    return report.selectExpr(
        "* EXCEPT (day, micros)",
        "date_from_unix_date(day) AS latest_event_date",
        "timestamp_micros(micros) AS latest_schedule_at",
    )


def audit_score_labels_sql(
    spark: SparkSession, location: str, kind: str = "player"
) -> DataFrame:
    """Register the analytics with Spark SQL and audit score labels for one result kind using a parameterized query."""
    sql.register(load_analytics(spark, location))
    return spark.sql(SCORE_LABEL_AUDIT, {"kind": kind})


def _summarize_export(dashboard: DashboardExports, export: Export) -> dict:
    """Return an export's row count per dataset, latest event date and latest schedule fetch time."""
    schema = "event_end_date date, fetched_at timestamp"
    datasets = (
        dashboard.read(export, name, schema).selectExpr("*", f"'{name}' AS dataset")
        for name in _DATASET_COUNTS
    )
    metrics = union_all(*datasets).selectExpr(
        *(
            f"count_if(dataset = '{name}') AS {count_col}"
            for name, count_col in _DATASET_COUNTS.items()
        ),
        "unix_date(max(event_end_date) FILTER (WHERE dataset = 'players')) AS day",
        "unix_micros(max(fetched_at)) AS micros",
    )
    return metrics.first().asDict()


def _csv_round_trip(
    spark: SparkSession, location: str, export: Callable[[Analytics, str], list[str]]
) -> DataFrame:
    output_dir = scratch_folder(spark, "export")
    return read_csv(
        spark, output_dir, export(load_analytics(spark, location), output_dir)
    )
