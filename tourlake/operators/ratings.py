"""Scoring averages adjusted for course, day and strength of field, computed by alternating means.

A session is one round of an event on one course. Each iteration rates every session from its players' scores relative
to their ratings, then every player from their scores relative to the session ratings. Equivalently, a player's new
rating is their mean score relative to the field, which is constant, plus the mean rating of the fields they played in.

Events are range-partitioned into blocks of bounded size, as in block ALS. Each iteration then shuffles one value
per block and player instead of one per round, and even the most active player has at most one row per block.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tourlake.operators.ordering import over
from tourlake.operators.relational import summarise
from tourlake.schemas import EVENT_KEY
from tourlake.scratch import truncate_lineage

STANDARD_PAR = 72

_SESSION_KEY = (*EVENT_KEY, "round_no", "course_name")
_PLAYER_WINDOW = over(["player_id"])
_ROUNDS_PER_BLOCK = 2_000_000


def compute_adjusted_ratings(rounds: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return one row per player with ``rounds_scored``, unadjusted ``avg_to_par`` and ``adjusted_avg`` in strokes."""
    if num_iterations < 1:
        raise ValueError("At least one pass is needed.")
    blocks = _build_blocks(rounds)
    # Ratings start at 0, so the first iteration has no strength-of-field adjustment.
    partial_sums = blocks.selectExpr(
        "block", "player_id", "played", "to_par", "against_field AS adjusted"
    )
    for _ in range(num_iterations - 1):
        partial_sums = _run_iteration(blocks, partial_sums)
    return summarise(
        partial_sums,
        ["player_id"],
        "sum(played) AS rounds_scored",
        "sum(to_par) / sum(played) AS avg_to_par",
        f"{STANDARD_PAR} + sum(adjusted) / sum(played) AS adjusted_avg",
    )


def _build_blocks(rounds: DataFrame) -> DataFrame:
    """Return one row per block and player, with the block-local indices of the player's sessions."""
    scored = rounds.filter("player_id IS NOT NULL AND score_to_par IS NOT NULL")
    scored = truncate_lineage(
        scored.selectExpr(*_SESSION_KEY, "player_id", "score_to_par")
    )
    num_blocks = max(
        math.ceil(scored.count() / _ROUNDS_PER_BLOCK),
        scored.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = scored.repartitionByRange(num_blocks, *EVENT_KEY).selectExpr(
        "*", "spark_partition_id() AS block"
    )
    with_field_score = partitioned.selectExpr(
        "*", f"dense_rank() {over(['block'], _SESSION_KEY)} - 1 AS session"
    ).selectExpr("*", f"avg(score_to_par) {over(['block', 'session'])} AS field_score")
    return truncate_lineage(
        summarise(
            with_field_score,
            ["block", "player_id"],
            "collect_list(session) AS sessions",
            "count(*) AS played",
            "sum(score_to_par) AS to_par",
            "sum(score_to_par - field_score) AS against_field",
        )
    )


def _run_iteration(blocks: DataFrame, partial_sums: DataFrame) -> DataFrame:
    """Aggregate each player's partial sums into a rating, then recompute each block's partial sums from the ratings."""
    rating_expr = f"sum(adjusted) {_PLAYER_WINDOW} / sum(played) {_PLAYER_WINDOW}"
    ratings = partial_sums.selectExpr(
        "block AS rated_block", "player_id AS rated_id", f"{rating_expr} AS rating"
    )

    # Nested so that it is pickled by value and executors do not need the library installed.
    def adjust_for_field_strength(
        players: pa.Table, block_ratings: pa.Table
    ) -> pa.Table:
        player_ratings = (
            block_ratings["rating"]
            .take(pc.index_in(players["player_id"], block_ratings["rated_id"]))
            .to_numpy()
        )
        player_idx = np.repeat(np.arange(len(players)), players["played"].to_numpy())
        session_idx = pc.list_flatten(players["sessions"]).to_numpy()
        field_strength = np.bincount(
            session_idx, player_ratings[player_idx]
        ) / np.bincount(session_idx)
        adjusted = players["against_field"].to_numpy() + np.bincount(
            player_idx, field_strength[session_idx]
        )
        return players.select(["block", "player_id", "played", "to_par"]).append_column(
            "adjusted", pa.array(adjusted)
        )

    schema = (
        "block int, player_id string, played bigint, to_par bigint, adjusted double"
    )
    return (
        blocks.groupBy("block")
        .cogroup(ratings.groupBy("rated_block"))
        .applyInArrow(adjust_for_field_strength, schema)
    )
