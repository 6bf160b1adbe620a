"""Drill-down pages for an event, a player, or selected seasons of a tour."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.functions import golf
from tourlake.operators import standings
from tourlake.operators.relational import select_columns, summarise, union_all
from tourlake.plans import corrections, drilldown
from tourlake.plans.analytics import Analytics
from tourlake.plans.pages import EventPages, PlayerPages
from tourlake.plans.releases import PageType, PageReleases
from tourlake.queries.inputs import (
    MAIN_TOUR,
    SOME_SEASONS,
    load_analytics,
    scratch_writer,
    load_snapshot,
)
from tourlake.schemas import EVENT_KEY, TOUR_KEY
from tourlake.scratch import scratch_folder


def event_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write each event page as a JSON document and read back one row per page.

    Each row contains the header fields (all null for team-only events), the array sizes, and both leaderboards
    formatted as strings in finishing order.
    """
    pages = EventPages.write(
        load_analytics(spark, location), scratch_folder(spark, "event-pages")
    )
    return pages.read().selectExpr(
        *EVENT_KEY,
        "header.*",
        "bigint(size(players)) AS player_rows",
        "bigint(size(teams)) AS team_rows",
        "bigint(size(flatten(players.rounds))) AS round_rows",
        f"{golf.format_struct_array('players', 'player_id', 'finish_position', 'total_strokes')} AS player_board",
        f"{golf.format_struct_array('teams', 'team_id', 'finish_position', 'team_name')} AS team_board",
    )


def player_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write each player page and read back one row per start, with career totals and scoring metrics.

    A player has one page per tour. Scoring metrics are null for players without round data, such as league players.
    """
    return select_columns(
        PlayerPages.write(
            load_analytics(spark, location), scratch_folder(spark, "player-pages")
        ).read(),
        """org_id player_id player_name events_played wins top_10s cuts best_finish latest_event_date rounds_logged
        scoring_avg avg_to_par best_round start_no season_year tournament_id tournament_name event_end_date
        finish_position finish_rank score_text score_to_par player_status rounds_played total_strokes round_detail""",
    )


def refresh_pages(spark: SparkSession, location: str) -> DataFrame:
    """Release all pages, reload provider-corrected events and refresh, returning one row per page in either release.

    ``change`` is ``kept`` (unchanged), ``added``, ``changed`` or ``removed``. Metrics are read back from the second
    release. For events, ``page`` is ``season/id``. The quality gate is not run.
    """
    tables = load_snapshot(spark, location)
    releases = PageReleases(spark, scratch_folder(spark, "pages"))
    with scratch_writer(tables) as writer:
        previous = releases.refresh(Analytics(writer.snapshot))
        corrections.reload_corrected(writer, tables)
        current = releases.refresh(Analytics(writer.snapshot))

    def summarise_changes(
        page_type: PageType, df: DataFrame, *id_exprs: str
    ) -> DataFrame:
        aggs = (
            "count(*) AS results",
            "min(finish_rank) AS best_finish",
            "sum(score_to_par) AS total_to_par",
        )
        pages = current.changes_since(previous, page_type).join(
            summarise(df, page_type.KEY, *aggs), list(page_type.KEY), "left"
        )
        return pages.selectExpr(
            *id_exprs,
            "change",
            "zeroifnull(results) AS results",
            "best_finish",
            "total_to_par",
        )

    leaderboards = (
        f"transform({name}, row -> struct(row.finish_rank, row.score_to_par))"
        for name in ("players", "teams")
    )
    entries = current.read(EventPages).selectExpr(
        *EVENT_KEY, f"inline(concat({', '.join(leaderboards)}))"
    )
    return union_all(
        summarise_changes(
            EventPages,
            entries,
            "'event' AS kind",
            "org_id",
            "concat(season_year, '/', tournament_id) AS page",
        ),
        summarise_changes(
            PlayerPages,
            current.read(PlayerPages),
            "'player' AS kind",
            "org_id",
            "player_id AS page",
        ),
    )


def tour_overview(
    spark: SparkSession,
    location: str,
    seasons: Collection[str] = SOME_SEASONS,
    tour: str | None = None,
) -> DataFrame:
    """Return each tour's summary metrics, top players (``id:name:count|...``) and latest winners for the given seasons."""
    overview = drilldown.tour_overview(load_analytics(spark, location), seasons, tour)
    leader_columns = (f"{metric}_leaders" for metric in standings.TOP_PLAYER_METRICS)
    formatted = {
        name: F.expr(
            golf.format_struct_array(name, "player_id", "player_name", "count")
        )
        for name in leader_columns
    }
    return select_columns(
        overview.withColumns(formatted),
        """org_id events individual_events team_events players player_records team_records winners first_date last_date
        top_10s_leaders wins_leaders latest_event latest_winners""",
    )


def event_page(
    spark: SparkSession,
    location: str,
    tour: str = MAIN_TOUR,
    season: str | None = None,
    tournament_id: str | None = None,
) -> DataFrame:
    """Return one event's players, then its teams, in finishing order, with event metadata on each row.

    Selects the tour's latest event matching the optional ``season`` and ``tournament_id`` filters.
    """
    return select_columns(
        drilldown.event_page(
            load_analytics(spark, location), tour, season, tournament_id
        ).lines(),
        """org_id season_year tournament_id tournament_name event_end_date format purse winners_share fedex_points
        cut_score field_size missed_cut entry_type place entry_id entry_name finish_position score_text score_to_par
        total_strokes round_detail""",
    )


def player_page(
    spark: SparkSession,
    location: str,
    tour: str = MAIN_TOUR,
    player_id: str | None = None,
) -> DataFrame:
    """Return one player's starts in date order, with season and career metrics on each row.

    Defaults to the leader of the tour's career standings if ``player_id`` is omitted.
    """
    return select_columns(
        drilldown.player_page(load_analytics(spark, location), tour, player_id).lines(),
        """org_id player_id player_name career_starts career_wins career_top_10s season_year season_starts season_wins
        best_finish scoring_avg start_no tournament_id tournament_name event_end_date finish_position score_to_par
        total_strokes round_detail""",
    )


def tour_figures(
    spark: SparkSession,
    location: str,
    tour: str = MAIN_TOUR,
    seasons: Collection[str] = SOME_SEASONS,
) -> DataFrame:
    """Return a tour's summary metrics for the given seasons, counting each player once across seasons."""
    results = (
        load_analytics(spark, location).within(tours=[tour], seasons=seasons).results()
    )
    return standings.summary_metrics(results, TOUR_KEY)


def tour_leaders(
    spark: SparkSession,
    location: str,
    tour: str = MAIN_TOUR,
    seasons: Collection[str] = SOME_SEASONS,
    k: int = 8,
) -> DataFrame:
    """Return a tour's top ``k`` players by top-ten finishes and by wins, aggregated over the given seasons."""
    players = (
        load_analytics(spark, location).within(tours=[tour], seasons=seasons).players()
    )
    return select_columns(
        standings.top_players(standings.player_totals(players), TOUR_KEY, k),
        "org_id metric place player_id player_name metric_value events_played",
    )
