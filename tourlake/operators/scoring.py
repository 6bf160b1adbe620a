"""Round-level analytics: scorecards, scoring averages, courses and distributions."""

from pyspark.sql import DataFrame

from tourlake.functions import golf, lists
from tourlake.functions.numbers import percent, rounded_mean, rounded_ratio
from tourlake.operators.ordering import By, desc, number_rows, over, top_k_per_group
from tourlake.operators.relational import summarise
from tourlake.schemas import EVENT_KEY, PLAYER_KEY

# Minimum sample size for meaningful course statistics.
MIN_COURSE_ROUNDS = 50

_SCORECARD_KEY = (*EVENT_KEY, "player_id")
_SCORECARD_COLUMNS = (
    f"{lists.array_sum('card.strokes')} AS total_strokes",
    f"{golf.format_rounds('card')} AS round_detail",
)


def _nested_mean(array_expr: str) -> str:
    return f"CAST({rounded_ratio(f'sum({lists.array_sum(array_expr)})', f'sum({lists.count_non_null(array_expr)})', 2)} AS double)"


# The ``player_scoring`` metrics, expressed as aggregates over results with a nested ``rounds`` array.
# Rounds without a player id are excluded.
_PLAYER_ROUNDS = "IF(player_id IS NULL, NULL, rounds)"
NESTED_SCORING_AGGS = (
    f"sum(nullif(array_size({_PLAYER_ROUNDS}), 0)) AS rounds_logged",
    f"{_nested_mean(f'{_PLAYER_ROUNDS}.strokes')} AS scoring_avg",
    f"{_nested_mean(f'{_PLAYER_ROUNDS}.score_to_par')} AS avg_to_par",
    f"min(array_min({_PLAYER_ROUNDS}.strokes)) AS best_round",
)


def build_scorecards(players_with_rounds: DataFrame) -> DataFrame:
    """Build one scorecard per event and player with rounds, concatenating the rounds of duplicate player rows."""
    scorecards = summarise(
        players_with_rounds, _SCORECARD_KEY, "flatten(collect_list(rounds)) AS card"
    )
    return scorecards.filter("size(card) > 0").selectExpr(
        *_SCORECARD_KEY,
        "CAST(size(card) AS bigint) AS rounds_logged",
        *_SCORECARD_COLUMNS,
    )


def with_scorecard_rounds(players_with_rounds: DataFrame) -> DataFrame:
    """Add ``card``, an array of all the player's rounds in the event, or null if the player id is null."""
    scorecard_expr = f"IF(player_id IS NULL, NULL, flatten(collect_list(rounds) {over(_SCORECARD_KEY)}))"
    return players_with_rounds.selectExpr("*", f"{scorecard_expr} AS card")


def with_scorecard_summary(players_with_rounds: DataFrame) -> DataFrame:
    """Add ``total_strokes`` and ``round_detail`` from the scorecard; both are null without a scorecard or player id."""
    return with_scorecard_rounds(players_with_rounds).selectExpr(
        "* EXCEPT (card)", *_SCORECARD_COLUMNS
    )


def player_scoring(rounds: DataFrame) -> DataFrame:
    """Compute the scoring average and best round per tour and player."""
    return summarise(
        rounds,
        PLAYER_KEY,
        "count(*) AS rounds_logged",
        f"{rounded_mean('strokes', 2)} AS scoring_avg",
        f"{rounded_mean('score_to_par', 2)} AS avg_to_par",
        "min(strokes) AS best_round",
    )


def course_difficulty(
    rounds: DataFrame, min_rounds: int = MIN_COURSE_ROUNDS
) -> DataFrame:
    """Rank courses from hardest to easiest by average score to par."""
    courses = summarise(
        rounds,
        ["course_name"],
        f"count(DISTINCT {', '.join(EVENT_KEY)}) AS events",
        "count(*) AS rounds_logged",
        f"{rounded_mean('score_to_par', 3)} AS avg_to_par",
        f"{rounded_mean('strokes', 2)} AS avg_strokes",
        "min(strokes) AS low_round",
    ).filter(f"rounds_logged >= {min_rounds:d}")
    return number_rows(
        courses,
        (),
        (By("avg_to_par", descending=True, nulls_first=True), "course_name"),
    )


def scoring_by_round(rounds: DataFrame, last_round: int = 4) -> DataFrame:
    """Compute average scores for each regulation round, excluding play-offs and unnumbered rounds."""
    by_round = summarise(
        rounds,
        ["round_no"],
        "count(*) AS rounds_logged",
        f"{rounded_mean('strokes', 2)} AS avg_strokes",
        f"{rounded_mean('score_to_par', 3)} AS avg_to_par",
    )
    return by_round.filter(f"round_no BETWEEN 1 AND {last_round:d}")


def score_distribution(rounds: DataFrame, max_abs_score: int = 12) -> DataFrame:
    """Count rounds per score within ``max_abs_score`` of par, with each score's percentage of those rounds."""
    rounds_in_range = rounds.filter(f"abs(score_to_par) <= {max_abs_score:d}")
    return with_share(
        summarise(rounds_in_range, ["score_to_par"], "count(*) AS rounds_logged"),
        "rounds_logged",
    )


def outcome_mix(players: DataFrame) -> DataFrame:
    """Count results per status, most frequent first. Status labels are not normalised across feeds."""
    statuses = players.selectExpr("coalesce(player_status, 'unknown') AS status")
    counts = number_rows(
        summarise(statuses, ["status"], "count(*) AS results"),
        (),
        (desc("results"), "status"),
    )
    counts_with_total = counts.withColumn(
        "total", counts.selectExpr("sum(results)").scalar()
    )
    return counts_with_total.selectExpr(
        "* EXCEPT (total)", f"{percent('results', 'total')} AS share_pct"
    )


def with_share(counts: DataFrame, column: str) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the ``column`` total. Expects a small, pre-aggregated input."""
    return counts.selectExpr(
        "*", f"{percent(column, f'sum({column}) OVER ()')} AS share_pct"
    )


def lowest_rounds(rounds: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` lowest rounds, ranked by score to par and then strokes."""
    return top_k_per_group(
        rounds, (), ("score_to_par", "strokes", "raw_id", "entry_no"), k
    )
