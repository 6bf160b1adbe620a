"""Summary statistics that are cheap to compute on a very large warehouse."""

from pyspark.sql import DataFrame

from tourlake.operators.ordering import over
from tourlake.operators.relational import summarise
from tourlake.operators.scoring import MIN_COURSE_ROUNDS
from tourlake.schemas import EVENT_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILES = (10, 50, 90)


def approx_player_counts(players: DataFrame) -> DataFrame:
    """Estimate distinct player and event counts per feed and season, and per feed across all seasons.

    Each task shuffles one small sketch per season instead of raw ids; the all-time rows merge those sketches.
    """
    season_sketches = summarise(
        players,
        ["feed", "season_year"],
        "count(*) AS results",
        f"hll_sketch_agg(IF(player_id IS NULL, NULL, xxhash64(player_id)), {_SKETCH_BITS}) AS players",
        f"hll_sketch_agg(xxhash64({', '.join(EVENT_KEY)}), {_SKETCH_BITS}) AS events",
    )
    scoped_sketches = season_sketches.selectExpr(
        "* EXCEPT (season_year)",
        "explode(map('season', season_year, 'all', '')) AS (scope, season_year)",
    )
    return summarise(
        scoped_sketches,
        ["feed", "scope", "season_year"],
        "sum(results) AS results",
        "hll_sketch_estimate(hll_union_agg(players)) AS approx_players",
        "hll_sketch_estimate(hll_union_agg(events)) AS approx_events",
    )


def course_quantiles(
    rounds: DataFrame, min_rounds: int = MIN_COURSE_ROUNDS
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of strokes per round for each course.

    Strokes take only a few dozen distinct values, so a histogram is both exact and smaller than a quantile sketch.
    """
    scored_rounds = rounds.filter("course_name IS NOT NULL AND strokes IS NOT NULL")
    histogram = summarise(
        scored_rounds, ["course_name", "strokes"], "count(*) AS rounds"
    ).selectExpr(
        "*",
        f"sum(rounds) {over(['course_name'], ['strokes'])} AS at_or_below",
        f"sum(rounds) {over(['course_name'])} AS total",
    )
    quantiles = (
        f"min(strokes) FILTER (WHERE 100 * at_or_below >= {p} * total) AS p{p}_strokes"
        for p in _PERCENTILES
    )
    course_stats = summarise(
        histogram, ["course_name"], "sum(rounds) AS rounds_scored", *quantiles
    )
    return course_stats.filter(f"rounds_scored >= {min_rounds:d}")
