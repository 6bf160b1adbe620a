"""Round-level reports, estimates and models."""

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators import cut_model, estimates, ratings, scoring
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import select_columns
from tourlake.queries.inputs import SEASON, load_analytics


def scorecards(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate rounds into one scorecard per player and event.

    ``round_detail`` lists the rounds in playing order as ``round:strokes:to_par:course``, separated by ``|``.
    """
    return scoring.build_scorecards(
        load_analytics(spark, location).primary_players(Detail.ROUNDS)
    )


def player_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's career scoring average and best round per tour.

    Rounds without a score count as logged but are excluded from the averages.
    """
    return scoring.player_scoring(load_analytics(spark, location).rounds())


def course_difficulty(spark: SparkSession, location: str) -> DataFrame:
    """Rank courses with at least 50 rounds by scoring difficulty."""
    return select_columns(
        scoring.course_difficulty(load_analytics(spark, location).rounds()),
        "place course_name events rounds_logged avg_to_par avg_strokes low_round",
    )


def scoring_by_round(spark: SparkSession, location: str) -> DataFrame:
    """Compare scoring across rounds one to four."""
    return scoring.scoring_by_round(load_analytics(spark, location).rounds())


def score_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and share of rounds for each score from -12 to +12.

    Scores outside that range are excluded rather than clamped.
    """
    return scoring.score_distribution(load_analytics(spark, location).rounds())


def outcome_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and share of individual results for each status."""
    return select_columns(
        scoring.outcome_mix(load_analytics(spark, location).players()),
        "status place results share_pct",
    )


def lowest_rounds(spark: SparkSession, location: str) -> DataFrame:
    """Return the 15 lowest-scoring rounds on record.

    Rounds are ranked by score to par first, since par varies by course.
    """
    return select_columns(
        scoring.lowest_rounds(load_analytics(spark, location).rounds()),
        """place org_id season_year tournament_id tournament_name player_id player_name course_name round_no
        strokes score_to_par""",
    )


def approx_player_counts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct player and event counts per feed and season using mergeable sketches."""
    return estimates.approx_player_counts(load_analytics(spark, location).players())


def approx_course_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate quantiles of strokes per round for each course.

    Returns the 10th, 50th and 90th percentiles for courses with at least 50 scored rounds.
    """
    return estimates.course_quantiles(load_analytics(spark, location).rounds())


def adjusted_player_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Return scoring averages adjusted for course, day and strength of field.

    Each player has one rating across all tours, expressed as strokes on a par-72 course of average difficulty.
    """
    return ratings.compute_adjusted_ratings(load_analytics(spark, location).rounds())


def predict_missed_cut(
    spark: SparkSession, location: str, season: str = SEASON
) -> DataFrame:
    """Predict the missed-cut probability after round one for each start in a season, training on earlier seasons."""
    return cut_model.predict_missed_cut(
        load_analytics(spark, location).primary_players(Detail.ROUNDS), season
    )
