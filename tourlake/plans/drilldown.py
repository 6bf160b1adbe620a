"""Drill-down reports: tour overviews, the event list, and detail pages for a single event or player.

Each page first materializes the few rows it needs, so its sections do not parse or rank unrelated data.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tourlake.operators import events, results, standings
from tourlake.operators.ordering import desc, top_k_per_group
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import (
    as_allowed_values,
    select_columns,
    filter_by_values,
    summarise,
    union_all,
)
from tourlake.plans.analytics import Analytics
from tourlake.schemas import (
    EVENT_KEY,
    LINEAGE_COLUMNS,
    PLAYER_KEY,
    PLAYER_SEASON_KEY,
    TOUR_KEY,
)
from tourlake.scratch import truncate_lineage


@dataclass(frozen=True)
class EventPage:
    """An event's header and leaderboards. ``header`` is empty for a team-only event."""

    header: DataFrame
    players: DataFrame
    teams: DataFrame

    def lines(self) -> DataFrame:
        """Flatten the page to one row per player or team, joined with the header columns."""
        entries = union_all(
            self.players.selectExpr(
                "*", "'individual' AS entry_type", "player_id AS entry_id"
            ),
            self.teams.selectExpr("*", "'team' AS entry_type", "team_id AS entry_id"),
        ).selectExpr("*", "coalesce(player_name, team_name) AS entry_name")
        metadata = self.header.drop("tournament_name", "event_end_date")
        return entries.drop(*metadata.drop(*EVENT_KEY).columns).join(
            metadata, list(EVENT_KEY), "left"
        )


@dataclass(frozen=True)
class PlayerPage:
    """A player's statistics: ``career`` has one row, ``seasons`` one per season and ``history`` one per start."""

    career: DataFrame
    seasons: DataFrame
    history: DataFrame

    def lines(self) -> DataFrame:
        """Flatten the page to one row per start, joined with season and career statistics."""
        season_stats = self.seasons.selectExpr(
            *PLAYER_SEASON_KEY,
            "events_played AS season_starts",
            "wins AS season_wins",
            "best_finish",
            "scoring_avg",
        )
        career_exprs = (
            "events_played AS career_starts",
            "wins AS career_wins",
            "top_10s AS career_top_10s",
        )
        career_stats = self.career.selectExpr(*PLAYER_KEY, "player_name", *career_exprs)
        return self.history.join(season_stats, list(PLAYER_SEASON_KEY)).join(
            career_stats, list(PLAYER_KEY)
        )


def tournament_summary(analytics: Analytics) -> DataFrame:
    """Return the events that have individual entries, each with its cut, winner, purse and courses."""
    return select_columns(
        events.tournament_summary(
            analytics.results(Detail.ROUNDS | Detail.EVENT_FACTS)
        ),
        """org_id season_year tournament_id tournament_name event_end_date field_size missed_cut made_cut winner
        winner_count winning_score purse winners_share fedex_points format cut_score course_count course_name
        team_rows""",
    )


def event_page(
    analytics: Analytics,
    tour: str,
    season: str | None = None,
    tournament_id: str | None = None,
) -> EventPage:
    """Build the page for a tour's latest event, optionally filtered by season and tournament id."""

    def get_matching_results(detail: Detail) -> DataFrame:
        scoped = analytics.within(
            tours=[tour],
            seasons=as_allowed_values(season),
            tournaments=as_allowed_values(tournament_id),
        )
        return scoped.results(detail).filter("result_kind IS NOT NULL")

    if season is None or tournament_id is None:
        order_by = (desc("event_end_date"), desc("season_year"), "tournament_id")
        latest_event = select_columns(
            top_k_per_group(get_matching_results(Detail.NONE), (), order_by, 1),
            "season_year tournament_id",
        ).first()
        season, tournament_id = latest_event or (season, tournament_id)
    event_results = truncate_lineage(
        get_matching_results(Detail.SCORECARDS | Detail.EVENT_FACTS)
    )
    return EventPage(
        header=events.event_headers(event_results),
        players=events.event_leaderboards(results.select_player_results(event_results)),
        teams=events.team_leaderboards(results.select_team_results(event_results)),
    )


def player_page(
    analytics: Analytics, tour: str, player_id: str | None = None
) -> PlayerPage:
    """Build the page for one player on a tour, defaulting to the standings leader."""
    players = (
        analytics.within(tours=[tour])
        .players(Detail.SCORECARDS)
        .filter("player_id IS NOT NULL")
    )
    starts = truncate_lineage(
        filter_by_values(players, player_id=as_allowed_values(player_id))
    )
    if player_id is None:
        leader = select_columns(
            top_k_per_group(
                standings.player_totals(starts), (), standings.STANDINGS_ORDER, 1
            ),
            "player_id",
        ).first()
        starts = truncate_lineage(filter_by_values(starts, player_id=leader or []))
    return PlayerPage(
        career=standings.player_totals(starts),
        seasons=standings.player_profiles(starts),
        history=standings.player_history(starts),
    )


def tour_overview(
    analytics: Analytics, seasons: Collection[str], tour: str | None = None, k: int = 8
) -> DataFrame:
    """Return one row per tour, aggregated across ``seasons`` and optionally filtered to a single ``tour``.

    Each row has the summary metrics, the top ``k`` players by top-ten finishes and by wins, and the latest event with
    its winners. Results in scope are parsed once.
    """
    entries = results.select_entries(
        analytics.within(tours=as_allowed_values(tour), seasons=seasons).results()
    )
    materialized = truncate_lineage(
        entries.drop(
            "event_key",
            "score_text",
            "score_to_par",
            "player_status",
            "rounds",
            *LINEAGE_COLUMNS,
        )
    )
    leaders = standings.top_players(
        standings.player_totals(results.select_player_results(materialized)),
        TOUR_KEY,
        k,
    )
    leader_struct = "struct(place, player_id, player_name, metric_value AS count)"
    agg_exprs = (
        f"sort_array(collect_list({leader_struct}) FILTER (WHERE metric = '{metric}')) AS {metric}_leaders"
        for metric in standings.TOP_PLAYER_METRICS
    )
    latest_events = events.recent_events(materialized, 1).selectExpr(
        *TOUR_KEY, "tournament_name AS latest_event", "winners AS latest_winners"
    )
    summary = standings.summary_metrics(materialized, TOUR_KEY).join(
        latest_events, list(TOUR_KEY)
    )
    return summary.join(
        summarise(leaders, TOUR_KEY, *agg_exprs), list(TOUR_KEY), "left"
    )
