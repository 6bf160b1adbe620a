"""Standings, leaderboards and player profiles."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators import standings
from tourlake.operators.dimensions import with_country
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import (
    as_allowed_values,
    select_columns,
    create_report_df,
    union_all,
)
from tourlake.queries.inputs import SEASON, load_analytics
from tourlake.schemas import TOUR_KEY, TOUR_SEASON_KEY
from tourlake.scratch import truncate_lineage


def player_season_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's starts, wins, top-ten finishes and missed cuts per tour and season.

    Shared wins count as wins and withdrawals count as starts. Team results are excluded.
    """
    return load_analytics(spark, location).season_summary()


def season_leaders(
    spark: SparkSession, location: str, season: str = SEASON
) -> DataFrame:
    """Return a season's top 15 players across all tours.

    Rows are ordered by wins, top-ten finishes and name. A player on multiple tours is ranked separately for each.
    """
    summary = load_analytics(spark, location).within(seasons=[season]).season_summary()
    return select_columns(
        standings.season_leaders(summary),
        "place org_id player_id player_name events_played wins top_10s cuts",
    )


def career_standings(spark: SparkSession, location: str) -> DataFrame:
    """Rank each tour's players across all seasons, with rates, average finish and country.

    The top-ten rate uses all starts; the average finish uses ranked starts only. The ranking has no ties.
    """
    analytics = load_analytics(spark, location).for_countries()
    return select_columns(
        standings.rank_standings(
            with_country(
                standings.player_totals(analytics.players()), analytics.countries()
            )
        ),
        """org_id player_id place player_name country country_code seasons_played seasons events_played wins
        top_10s cuts top_10_rate best_finish avg_finish""",
    )


def selected_season_standings(
    spark: SparkSession,
    location: str,
    seasons: Collection[str] = ("2023", "2025"),
    sort_by: str = "avg_finish",
    descending: bool | None = None,
) -> DataFrame:
    """Recompute the standings for the given seasons, sorted by the ``sort_by`` column."""
    totals = standings.player_totals(
        load_analytics(spark, location).within(seasons=seasons).players()
    )
    return select_columns(
        standings.rank_standings(totals, standings.sort_by_column(sort_by, descending)),
        """org_id player_id place player_name seasons_played events_played wins top_10s cuts top_10_rate
        best_finish avg_finish""",
    )


def standings_search_page(
    spark: SparkSession,
    location: str,
    term: str = "AN",
    page: int = 3,
    sort_by: str = "top_10_rate",
    descending: bool | None = None,
) -> DataFrame:
    """Return one page (zero-indexed) of each tour's career standings, filtered by player name.

    ``page`` is clamped to each tour's last page. Tours with no matches return no rows.
    """
    totals = standings.player_totals(load_analytics(spark, location).players())
    return select_columns(
        standings.standings_page(
            totals, term, standings.sort_by_column(sort_by, descending), page
        ),
        "org_id place player_id player_name events_played wins top_10s top_10_rate page total_rows total_pages",
    )


def paginate_standings(
    spark: SparkSession,
    location: str,
    cursor: str | None = None,
    pages: int = 2,
    tour: str | None = None,
    term: str = "",
    sort_by: str = "avg_finish",
    descending: bool | None = None,
) -> DataFrame:
    """Return consecutive pages of the career standings using keyset pagination.

    Starts after the row identified by ``cursor``, at any depth, or at each tour's first row if no cursor is given.
    """
    totals = truncate_lineage(
        standings.player_totals(
            load_analytics(spark, location)
            .within(tours=as_allowed_values(tour))
            .players()
        )
    )
    page_df = (
        create_report_df(spark, [{"cursor": cursor}], "cursor: string")
        if cursor
        else None
    )
    sort_order = standings.sort_by_column(sort_by, descending)
    page_dfs = []
    for _ in range(pages):
        page_dfs.append(
            page_df := truncate_lineage(
                standings.standings_after(totals, term, sort_order, page_df)
            )
        )
    return select_columns(
        union_all(*page_dfs),
        "org_id place player_id player_name events_played wins top_10s avg_finish cursor",
    )


def player_list(spark: SparkSession, location: str) -> DataFrame:
    """Return each tour's players sorted by name, with their career totals."""
    totals = standings.player_totals(load_analytics(spark, location).players())
    return select_columns(
        standings.rank_standings(totals, standings.sort_by_column("player_name")),
        "org_id place player_id player_name seasons events_played wins top_10s",
    )


def metric_leaders(spark: SparkSession, location: str) -> DataFrame:
    """Return the top eight players in each tour's latest season, by top-ten finishes and by wins."""
    return select_columns(
        standings.metric_leaders(load_analytics(spark, location).results()),
        "org_id metric place season_year player_id player_name metric_value",
    )


def career_leaders(spark: SparkSession, location: str) -> DataFrame:
    """Return each tour's ten all-time leaders by wins, top-ten finishes, starts and top-ten rate.

    Only the rate requires a minimum of 25 starts, so that small samples cannot dominate the ranking.
    """
    return select_columns(
        standings.career_leaders(
            standings.player_totals(load_analytics(spark, location).players())
        ),
        "org_id metric place player_id player_name metric_value events_played",
    )


def best_seasons(spark: SparkSession, location: str) -> DataFrame:
    """Return the six best player seasons for each tour."""
    return select_columns(
        standings.best_seasons(load_analytics(spark, location).season_summary()),
        "org_id place season_year player_id player_name events_played wins top_10s",
    )


def wins_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return the eight countries with the most individual titles on each tour.

    Titles won by players with no known country are aggregated into a single group.
    """
    analytics = load_analytics(spark, location).for_countries()
    country_wins = standings.wins_by_country(analytics.players(), analytics.countries())
    return select_columns(country_wins, "org_id place country wins winners")


def overview_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return summary metrics per tour and season.

    Event and record counts are split into individual and team. Team members are not counted as players or winners.
    """
    return select_columns(
        standings.summary_metrics(
            load_analytics(spark, location).results(), TOUR_SEASON_KEY
        ),
        """org_id season_year events individual_events team_events players player_records team_records winners
        first_date last_date""",
    )


def alltime_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return all-time summary metrics per tour.

    Players are counted once across seasons. A shared win counts as one title per co-winner.
    """
    return select_columns(
        standings.summary_metrics(load_analytics(spark, location).results(), TOUR_KEY),
        "org_id seasons events individual_events team_events players winners titles",
    )


def player_roster(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's season totals, scoring metrics and best finish, in roster order.

    Scoring metrics use only that season's rounds and are null for league players, who have no round data.
    """
    return select_columns(
        standings.player_roster(
            standings.player_profiles(
                load_analytics(spark, location).players(Detail.ROUNDS)
            )
        ),
        """org_id season_year player_id place player_name events_played wins top_10s cuts latest_event_date
        best_finish rounds_logged scoring_avg avg_to_par best_round""",
    )


def player_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's results in date order, with total strokes and round-by-round detail."""
    return select_columns(
        standings.player_history(
            load_analytics(spark, location).players(Detail.SCORECARDS)
        ),
        """org_id player_id start_no season_year tournament_id tournament_name event_end_date finish_position
        finish_rank score_text score_to_par player_status rounds_played total_strokes round_detail""",
    )


def finish_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's finishes over time, grouped into runs of consecutive ranked results.

    A missed cut or withdrawal ends a run, marking a gap in the trend chart's line.
    """
    return select_columns(
        standings.finish_trend(load_analytics(spark, location).players()),
        """org_id player_id start_no season_year tournament_id event_end_date finish_position finish_rank
        run_no run_length""",
    )
