"""Tests for estimates and models against brute-force references and held-out data."""

from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.comparing import run_sql, values
from tourlake.operators import cut_model
from tourlake.operators.parsing import Detail
from tourlake.queries import scoring, sql
from tourlake.queries.inputs import load_analytics


@pytest.fixture(params=["hostile", "sf0.01"])
def folder(request, data_root, hostile_folder):
    return (
        hostile_folder if request.param == "hostile" else str(data_root / request.param)
    )


def query_relation(folder, name):
    return run_sql(folder, sql.statement(name)).to_pylist()


def mean_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(group) for key, group in groups.items()}


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in query_relation(folder, "player_results"):
        groups[row["feed"], "season", row["season_year"]].append(row)
        groups[row["feed"], "all", ""].append(row)
    estimates = {
        row[:3]: row for row in scoring.approx_player_counts(spark, folder).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        player_ids = {row["player_id"] for row in rows} - {None}
        event_keys = {
            (row["org_id"], row["season_year"], row["tournament_id"]) for row in rows
        }
        assert estimates[key].results == len(rows)
        assert estimates[key][4:] == pytest.approx(
            (len(player_ids), len(event_keys)), rel=0.03
        )


def test_adjusted_ratings_match_reference_implementation(spark, folder):
    session_key_columns = (
        "org_id",
        "season_year",
        "tournament_id",
        "round_no",
        "course_name",
    )
    rounds = [
        (
            row["player_id"],
            tuple(row[name] for name in session_key_columns),
            row["score_to_par"],
        )
        for row in query_relation(folder, "round_results")
        if row["player_id"] is not None and row["score_to_par"] is not None
    ]
    rating = defaultdict(float)
    for _ in range(10):
        difficulty = mean_by_key(
            (session, score - rating[player]) for player, session, score in rounds
        )
        rating = mean_by_key(
            (player, score - difficulty[session]) for player, session, score in rounds
        )

    actual = scoring.adjusted_player_ratings(spark, folder).collect()
    assert {row.player_id: row.adjusted_avg - 72 for row in actual} == pytest.approx(
        rating, abs=1e-9
    )
    assert {row.player_id: row.avg_to_par for row in actual} == pytest.approx(
        mean_by_key((p, s) for p, _, s in rounds)
    )
    assert sum(row.rounds_scored for row in actual) == len(rounds)


def test_cut_predictions_beat_base_rate_on_held_out_season(spark, data_root):
    folder = str(data_root / "sf0.01")
    rounds = query_relation(folder, "round_results")
    first_round_ids = {
        row["raw_id"]
        for row in rounds
        if row["round_no"] == 1 and row["score_to_par"] is not None
    }
    examples = [
        row
        for row in query_relation(folder, "primary_player_results")
        if row["raw_id"] in first_round_ids
    ]
    base_rate = fmean(
        row["finish_position"] == "CUT"
        for row in examples
        if row["season_year"] < "2026"
    )
    labels = {
        row["raw_id"]: row["finish_position"] == "CUT"
        for row in examples
        if row["season_year"] == "2026"
    }

    predictions = scoring.predict_missed_cut(spark, folder).collect()
    assert sorted((row.raw_id, row.missed_cut) for row in predictions) == sorted(
        labels.items()
    )
    brier_score = fmean(
        (row.cut_probability - row.missed_cut) ** 2 for row in predictions
    )
    assert brier_score <= 0.8 * fmean(
        (base_rate - label) ** 2 for label in labels.values()
    )


def test_cut_predictions_have_no_leakage_from_after_round_one(spark, hostile_folder):
    players_df = load_analytics(spark, hostile_folder).primary_players(Detail.ROUNDS)
    masked_df = players_df.repartition(3).withColumns(
        {
            "rounds": F.expr(
                "IF(season_year = '2026', filter(rounds, played -> played.round_no = 1), rounds)"
            ),
            "finish_position": F.expr(
                "IF(season_year = '2026', NULL, finish_position)"
            ),
        }
    )
    predictions, masked_predictions = (
        values(cut_model.predict_missed_cut(df, "2026"), "raw_id cut_probability")
        for df in (players_df, masked_df)
    )
    assert predictions == masked_predictions
    assert predictions and all(0 <= probability <= 1 for _, probability in predictions)


@pytest.mark.parametrize(
    ("history", "expected"), [((), 0.5), (("1",), 0.0), (("CUT",), 1.0)]
)
def test_cut_predictions_with_empty_or_single_class_training_data(
    spark, tmp_path, history, expected
):
    training_entries = [
        make.player("1", position=position, rounds=[2]) for position in history
    ]
    tables = make.Tables().loaded(make.event("a"), *training_entries, season="2025")
    tables.loaded(make.event("a"), make.player("1", rounds=[1]))
    assert values(
        scoring.predict_missed_cut(spark, tables.write(tmp_path)), "cut_probability"
    ) == [expected]
