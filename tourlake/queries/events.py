"""Event catalogs, winners and leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators import events
from tourlake.operators.ordering import By
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import select_columns
from tourlake.operators.results import with_members_as_text
from tourlake.plans import drilldown
from tourlake.queries.inputs import load_analytics


def event_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Return all completed individual and team events, newest first within each tour."""
    return events.event_catalog(load_analytics(spark, location).entries())


def event_winners(spark: SparkSession, location: str) -> DataFrame:
    """Return each event's winners and winning score, including shared and team wins."""
    return events.event_winners(load_analytics(spark, location).entries())


def recent_events(spark: SparkSession, location: str) -> DataFrame:
    """Return each tour's latest completed event with its winners, plus the three preceding events."""
    return select_columns(
        events.recent_events(load_analytics(spark, location).entries()),
        """org_id place season_year tournament_id tournament_name event_end_date event_type entries winners
        winning_score""",
    )


def tournament_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each event's field, cut, winner, purse and courses.

    Team-only events are excluded because they have no individual field.
    """
    return drilldown.tournament_summary(load_analytics(spark, location))


def event_courses(spark: SparkSession, location: str) -> DataFrame:
    """Return the course count and first course name for each event with round data."""
    return events.event_courses(load_analytics(spark, location).rounds())


def season_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Return each season's events in date order, with field size, missed cuts and event metadata."""
    return select_columns(
        events.season_timeline(
            load_analytics(spark, location).results(Detail.EVENT_FACTS)
        ),
        """org_id season_year tournament_id event_no tournament_name event_end_date field_size missed_cut purse
        winners_share fedex_points format cut_score week_number""",
    )


def event_leaderboards(spark: SparkSession, location: str) -> DataFrame:
    """Return each event's individual leaderboard, with total strokes and round-by-round detail.

    Ties are broken by name so that each player has a unique place. Unranked players sort last.
    """
    return select_columns(
        events.event_leaderboards(
            load_analytics(spark, location).players(Detail.SCORECARDS)
        ),
        """org_id season_year tournament_id place player_id player_name finish_position finish_rank score_text
        score_to_par player_status rounds_played total_strokes round_detail""",
    )


def team_leaderboards(spark: SparkSession, location: str) -> DataFrame:
    """Return the leaderboard for each team event.

    Teams are ordered by the rank parsed from their position label, then by id.
    """
    return select_columns(
        events.team_leaderboards(load_analytics(spark, location).teams()),
        "org_id season_year tournament_id place team_id team_name finish_position finish_rank score_text score_to_par",
    )


def sorted_event_results(
    spark: SparkSession,
    location: str,
    sort_by: str = "finish_rank",
    descending: bool = False,
) -> DataFrame:
    """Return all player and team results for each event, sorted by rank, score or rounds played."""
    return select_columns(
        events.search_event_results(
            _read_entries(spark, location), "", By.named(sort_by, descending)
        ),
        """org_id season_year tournament_id place entry_type entry_id entry_name finish_position score_label
        finish_rank score_to_par rounds_played""",
    )


def search_event_results(
    spark: SparkSession,
    location: str,
    term: str = "Van",
    sort_by: str = "score_to_par",
    descending: bool = False,
) -> DataFrame:
    """Search each event's players and team members by name and sort the matches by ``sort_by``."""
    return select_columns(
        events.search_event_results(
            _read_entries(spark, location), term, By.named(sort_by, descending)
        ),
        "org_id season_year tournament_id place entry_type entry_id entry_name finish_position score_to_par field_size",
    )


def search_tournaments(
    spark: SparkSession,
    location: str,
    term: str = " Eld ",
    sort_by: str = "purse",
    descending: bool = True,
) -> DataFrame:
    """Search each tour's events by tournament, course or winner, sorted by descending purse by default."""
    return select_columns(
        events.search_tournaments(
            tournament_summary(spark, location), term, By.named(sort_by, descending)
        ),
        "org_id season_year tournament_id place tournament_name event_end_date course_name winner purse",
    )


def latest_winners(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten most recent individual winners across all tours.

    A shared win produces one row per winner.
    """
    return select_columns(
        events.latest_winners(load_analytics(spark, location).players()),
        "place org_id season_year tournament_id event_end_date tournament_name player_id player_name score_to_par",
    )


def team_winners(spark: SparkSession, location: str) -> DataFrame:
    """Return the outright winners of team events, with scores reported at the team level."""
    return select_columns(
        with_members_as_text(
            events.team_winners(load_analytics(spark, location).teams())
        ),
        "raw_id org_id season_year tournament_id tournament_name team_id members finish_position score_to_par",
    )


def lowest_winning_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return the six lowest individual winning scores for each tour.

    Stableford wins are excluded because they are scored in points.
    """
    return select_columns(
        events.lowest_winning_scores(load_analytics(spark, location).players()),
        "org_id place season_year tournament_id tournament_name event_end_date player_id player_name score_to_par",
    )


def _read_entries(spark: SparkSession, location: str) -> DataFrame:
    return load_analytics(spark, location).entries(Detail.ROUNDS_PLAYED)
