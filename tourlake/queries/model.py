"""Typed tables and lookups used by all reports."""

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators import dimensions, results
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import select_columns
from tourlake.queries.inputs import (
    load_analytics,
    create_scratch_warehouse,
    load_snapshot,
)


def completed_results(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw records referenced by a complete checkpoint, classified as player or team results.

    Records must match both the checkpoint's run and its event, which excludes unreferenced snapshots and mismatched rows.
    """
    return select_columns(
        load_analytics(spark, location).completed_results(),
        "raw_id org_id season_year tournament_id tournament_name result_kind source_run_id ingested_at",
    )


def primary_player_results(spark: SparkSession, location: str) -> DataFrame:
    """Return the primary feed's individual results, with source labels and the ranks and scores parsed from them."""
    return select_columns(
        load_analytics(spark, location).primary_players(Detail.ROUNDS_PLAYED),
        """raw_id org_id season_year tournament_id player_id tournament_name event_end_date player_name
        finish_position finish_rank score_text score_to_par player_status rounds_played source_run_id ingested_at""",
    )


def league_player_results(spark: SparkSession, location: str) -> DataFrame:
    """Return player results for completed league events, normalised to the primary feed's schema.

    The league is used as the tour. Athlete ids are prefixed to avoid id collisions between the feeds.
    """
    return select_columns(
        load_analytics(spark, location).league_results(Detail.ROUNDS_PLAYED),
        """org_id season_year tournament_id entry_no player_id tournament_name event_end_date player_name
        finish_position finish_rank score_text score_to_par player_status rounds_played raw_id ingested_at""",
    )


def player_results(spark: SparkSession, location: str) -> DataFrame:
    """Write the individual results of both feeds as one table, and read it back.

    Rows are not filtered or deduplicated; the quality gate is responsible for detecting issues such as duplicate players.
    """
    return _write_and_read_back(
        schemas.PLAYER_RESULTS, load_analytics(spark, location).player_results()
    )


def team_results(spark: SparkSession, location: str) -> DataFrame:
    """Write the team results with a members array, and read them back with the array formatted as a string."""
    return results.with_members_as_text(
        _write_and_read_back(
            schemas.TEAM_RESULTS, load_analytics(spark, location).teams()
        )
    )


def round_results(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per round played by a primary-feed player.

    Duplicate and incomplete rounds are retained. Teams and league events are excluded.
    """
    return select_columns(
        load_analytics(spark, location).rounds(),
        """raw_id entry_no org_id season_year tournament_id tournament_name player_id player_name
        course_name round_no strokes score_to_par""",
    )


def event_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Return each primary-feed event's purse, points, format and cut line.

    These fields are repeated on every record; conflicts within an event are resolved by taking the maximum value.
    """
    return load_analytics(spark, location).event_metadata()


def all_entries(spark: SparkSession, location: str) -> DataFrame:
    """Return the union of player and team results, with the keys and labels used in reports."""
    return select_columns(
        load_analytics(spark, location).entries(),
        """org_id season_year tournament_id event_key tournament_name event_end_date entry_type entry_id
        entry_name finish_position finish_rank score_text score_to_par score_label""",
    )


def latest_directory_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw rows of the latest directory snapshot, with all source fields."""
    snapshot = dimensions.latest_directory_snapshot(
        load_snapshot(spark, location).read(schemas.RAW_DIRECTORY)
    )
    return snapshot.selectExpr(*schemas.RAW_DIRECTORY.columns)


def player_directory(spark: SparkSession, location: str) -> DataFrame:
    """Return the players in the latest directory snapshot, with cleaned country names and codes.

    Players missing from that snapshot get no country rather than a stale one.
    """
    return load_analytics(spark, location).directory()


def league_player_countries(spark: SparkSession, location: str) -> DataFrame:
    """Return each league athlete's latest known country.

    A later event with no country flag does not overwrite an earlier value.
    """
    return load_analytics(spark, location).league_countries()


def player_countries(spark: SparkSession, location: str) -> DataFrame:
    """Combine directory and league countries into one lookup keyed by player id."""
    return load_analytics(spark, location).countries()


def team_members(spark: SparkSession, location: str) -> DataFrame:
    """Return the team members that have a player id.

    Teams with only a combined name have no member ids and produce no rows.
    """
    return dimensions.team_members(load_analytics(spark, location).teams())


def player_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Return one name per known player id, including players who only appear in teams."""
    return dimensions.player_dimension(load_analytics(spark, location).results())


def tournament_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Return the tournament ids and names for each primary-feed tour.

    A renamed tournament has one row per name.
    """
    return dimensions.tournament_dimension(
        load_analytics(spark, location).primary_results()
    )


def referenced_countries(spark: SparkSession, location: str) -> DataFrame:
    """Return the country codes needed to display flags for players in the results, with one country name per code."""
    analytics = load_analytics(spark, location).for_countries()
    players = dimensions.player_dimension(analytics.results())
    return dimensions.referenced_countries(
        analytics.directory(), analytics.league_countries(), players
    )


def available_seasons(spark: SparkSession, location: str) -> DataFrame:
    """Return the seasons with results for each tour and each player, with a short range label."""
    return dimensions.available_seasons(load_analytics(spark, location).results())


def _write_and_read_back(table: schemas.Table, rows: DataFrame) -> DataFrame:
    with create_scratch_warehouse(rows.sparkSession).writing() as writer:
        writer.commit(writer.stage(table, rows, replace=True))
        return writer.read(table)
