"""Predict the probability that a player misses the cut from first-round scores."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.functions.documents import evaluate_once
from tourlake.operators.ordering import over
from tourlake.operators.relational import summarise
from tourlake.schemas import EVENT_KEY
from tourlake.scratch import truncate_lineage

_CUT_FEATURES = ("strokes_behind_field", "share_ahead")


def build_first_round_examples(players_with_rounds: DataFrame) -> DataFrame:
    """Build features comparing each first-round score with the field's, dropping results without one."""
    first_round_score = (
        "array_min(filter(rounds, played -> played.round_no = 1).score_to_par)"
    )
    starts = players_with_rounds.selectExpr(
        "raw_id",
        *EVENT_KEY,
        "player_id",
        "finish_position <=> 'CUT' AS missed_cut",
        f"{evaluate_once(first_round_score)} AS opening",
    ).filter("opening IS NOT NULL")
    event_window = over(EVENT_KEY)
    return starts.selectExpr(
        "* EXCEPT (opening)",
        # Clip so that a single outlier cannot dominate the fit.
        f"least(greatest(opening - avg(opening) {event_window}, -10), 10) AS strokes_behind_field",
        f"(rank() {over(EVENT_KEY, ['opening'])} - 1) / count(*) {event_window} AS share_ahead",
    )


def predict_missed_cut(players_with_rounds: DataFrame, season: str) -> DataFrame:
    """Predict the probability, after round one, that each start in ``season`` ends in a missed cut.

    Trains a logistic regression on earlier seasons. With no training data, every start gets 0.5.
    """
    examples = truncate_lineage(build_first_round_examples(players_with_rounds))
    log_odds = _fit_log_odds(examples.filter(F.col("season_year") < season))
    return examples.filter(F.col("season_year") == season).selectExpr(
        f"* EXCEPT ({', '.join(_CUT_FEATURES)})",
        f"1 / (1 + exp(-({log_odds}))) AS cut_probability",
    )


def _fit_log_odds(training: DataFrame) -> str:
    """Fit the regression and return its log-odds as a SQL expression.

    Examples are counted in at most 81 x 21 bins per label. The optimizer iterates over the weighted bins
    instead of the raw data, in a fixed order, which also makes reruns deterministic.
    """
    binned = training.selectExpr(
        "round(strokes_behind_field * 4) / 4 AS strokes_behind_field",
        "round(share_ahead * 20) / 20 AS share_ahead",
        "CAST(missed_cut AS double) AS label",
    )
    bin_key = [*_CUT_FEATURES, "label"]
    bins = truncate_lineage(
        summarise(binned, bin_key, "count(*) AS weight")
        .coalesce(1)
        .sortWithinPartitions(*bin_key)
    )
    if bins.isEmpty():
        return "0D"
    vectors = VectorAssembler(
        inputCols=list(_CUT_FEATURES), outputCol="features"
    ).transform(bins)
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(vectors)
    terms = (
        f"double('{float(coef)}') * {name}"
        for name, coef in zip(_CUT_FEATURES, model.coefficients)
    )
    return " + ".join([f"double('{model.intercept}')", *terms])
