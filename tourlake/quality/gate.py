"""Data quality checks that gate publishing. Each check counts violations and passes when the count is zero."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators.relational import (
    look_up,
    compute_measures,
    create_report_df,
    summarise,
    union_all,
)
from tourlake.operators.results import IS_PLAYER, IS_TEAM
from tourlake.schemas import EVENT_KEY
from tourlake.session import run_in_parallel

log = logging.getLogger(__name__)

GATE_CHECKS = {
    "checkpoint_counts": "complete checkpoints whose run does not show the number of rows they promise",
    "unclassified_raw_rows": "completed records with both a player and a team, or neither",
    "player_count": "primary player results gained or lost since the raw layer",
    "espn_player_count": "league player results gained or lost since their checkpoints",
    "team_count": "team results gained or lost since the raw layer",
    "team_in_player_results": "individual results under a combined team name",
    "missing_player_identity": "individual results with a blank name or id",
    "unexpected_score_format": "scores that are neither a number nor a known label",
    "no_completed_events": "the primary feed has no complete event at all",
}
CONSTRAINTS = {
    "player_duplicate_key": "players listed more than once in an event",
    "team_duplicate_key": "teams listed more than once in an event",
    "player_null_required": "individual results without an id, a name, an event name or a date",
    "team_null_required": "team results without an id, members or a date",
    "bad_status": "checkpoints with an unknown status",
    "dangling_raw_id": "league checkpoints that point to no raw event",
}

# Columns of the completed records that the checks require.
RECORD_COLUMNS = (
    "feed",
    "raw_id",
    "source_run_id",
    "result_kind",
    "ambiguous",
    "format",
)
# Placeholders that feeds use instead of a score, trimmed and uppercased.
NO_SCORE_LABELS = ("", "-", "--", "WD", "DQ", "DNS", "CUT")
_UNPARSED_SCORE = (
    f"score_to_par IS NULL AND upper(trim(score_text)) NOT IN {NO_SCORE_LABELS}"
)
_IS_POINTS_FORMAT = "format = 'stableford'"
_RECORD_KINDS = {
    "ambiguous": "ambiguous",
    "player_record": IS_PLAYER,
    "team_record": IS_TEAM,
    "in_points": _IS_POINTS_FORMAT,
}
_RESULT_KINDS = {
    "primary_result": "feed = 'primary'",
    "league_result": "feed = 'league'",
    "team_name": "contains(player_name, '/')",
    "blank_identity": "'' IN (trim(player_name), trim(player_id))",
    "odd_score": _UNPARSED_SCORE,
}
_INVALID_STATUS_COUNT = "count_if(status NOT IN ('complete', 'failed', 'deferred'))"


@dataclass(frozen=True)
class ValidationResult:
    """Violation counts keyed by check name."""

    violations: Mapping[str, int]

    @property
    def failed_checks(self) -> dict[str, int]:
        return {name: count for name, count in self.violations.items() if count}

    @property
    def passed(self) -> bool:
        return not self.failed_checks

    def __str__(self) -> str:
        if self.passed:
            return f"passed all {len(self.violations)} checks"
        descriptions = GATE_CHECKS | CONSTRAINTS
        return "failed " + "; ".join(
            f"{name}: {n} ({descriptions[name]})"
            for name, n in self.failed_checks.items()
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"check_name": name, "violations": count}
            for name, count in self.violations.items()
        ]
        return create_report_df(spark, rows, "check_name: string, violations: bigint")


def judge(*checks: DataFrame) -> ValidationResult:
    """Run the checks in parallel and log the result. Only one count per check is collected to the driver."""
    counts = dict(
        chain(
            *run_in_parallel(
                checks[0].sparkSession, *(check.collect for check in checks)
            )
        )
    )
    result = ValidationResult(
        {name: counts[name] for name in GATE_CHECKS | CONSTRAINTS if name in counts}
    )
    log.log(
        logging.INFO if result.passed else logging.WARNING,
        "The quality gate %s",
        result,
    )
    return result


def gate_checks(
    completed: DataFrame,
    checkpoints: DataFrame,
    league_checkpoints: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Reconcile results with their source records, returning ``GATE_CHECKS`` as ``(check_name, violations)``.

    Checks that compare two tables negate one of the counts, so summing the measures gives the difference.
    If ``group_cols`` is given, each group is validated independently, as if it were the whole warehouse.
    Every input must contain those columns.
    """
    complete_checkpoints = checkpoints.filter("status = 'complete'")
    run_key = [*group_cols, "source_run_id"]
    return _sum_violations(
        group_cols,
        compute_measures(
            look_up(
                complete_checkpoints,
                summarise(completed, run_key, "count(*) AS visible_rows"),
                run_key,
            ),
            group_cols,
            checkpoint_counts="count_if(row_count != coalesce(visible_rows, 0))",
            no_completed_events="IF(count(*) = 0, 1, 0)",
        ),
        compute_measures(
            _count_records_and_results(completed, players, group_cols),
            group_cols,
            unclassified_raw_rows="sum(ambiguous)",
            player_count="sum(player_record - primary_result)",
            team_count="sum(team_record)",
            espn_player_count="-sum(league_result)",
            team_in_player_results="sum(team_name)",
            missing_player_identity="sum(blank_identity)",
            unexpected_score_format="sum(odd_score) FILTER (WHERE in_points = 0 OR raw_id IS NULL)",
        ),
        compute_measures(
            league_checkpoints.filter("status = 'complete'"),
            group_cols,
            espn_player_count="sum(row_count)",
        ),
        compute_measures(
            teams,
            group_cols,
            team_count="-count(*)",
            unexpected_score_format=f"count_if({_UNPARSED_SCORE})",
        ),
    )


def constraint_checks(
    results: DataFrame,
    checkpoints: DataFrame,
    league_checkpoints: DataFrame,
    raw_league_events: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Check the integrity ``CONSTRAINTS`` that Parquet does not enforce, returning ``(check_name, violations)``."""
    missing_required = f"""event_end_date IS NULL OR IF({IS_PLAYER},
        player_id IS NULL OR player_name IS NULL OR tournament_name IS NULL,
        team_id IS NULL OR members IS NULL)"""
    entrant_counts = summarise(
        results,
        list(dict.fromkeys((*group_cols, *EVENT_KEY, "player_id", "team_id"))),
        "count(*) AS listings",
        f"count_if({IS_PLAYER} AND ({missing_required})) AS incomplete_players",
        f"count_if({IS_TEAM} AND ({missing_required})) AS incomplete_teams",
    )
    stored_events = raw_league_events.selectExpr("raw_id", "true AS stored")
    return _sum_violations(
        group_cols,
        compute_measures(
            entrant_counts,
            group_cols,
            player_duplicate_key="count_if(player_id IS NOT NULL AND listings > 1)",
            team_duplicate_key="count_if(team_id IS NOT NULL AND listings > 1)",
            player_null_required="sum(incomplete_players)",
            team_null_required="sum(incomplete_teams)",
        ),
        compute_measures(checkpoints, group_cols, bad_status=_INVALID_STATUS_COUNT),
        compute_measures(
            league_checkpoints.join(stored_events, "raw_id", "left"),
            group_cols,
            bad_status=_INVALID_STATUS_COUNT,
            dangling_raw_id="count_if(raw_id IS NOT NULL AND stored IS NULL)",
        ),
    )


def _count_records_and_results(
    completed: DataFrame, players: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count records and results by category, scanning each table once.

    Unparsed scores are valid in points formats, so results with an unparsed score and points-format records keep
    their ``raw_id`` to be grouped together. All other rows get a null ``raw_id`` and are pre-aggregated before
    the shuffle.
    """
    group_key = [*(name for name in group_cols if name != "feed"), "feed"]

    def select_flags(
        df: DataFrame, keep_id_condition: str, conditions: Mapping[str, str]
    ) -> DataFrame:
        flag_exprs = (
            f"{condition} AS {name}" for name, condition in conditions.items()
        )
        return df.selectExpr(
            *group_key, f"IF({keep_id_condition}, raw_id, NULL) AS raw_id", *flag_exprs
        )

    flags = union_all(
        select_flags(completed, _IS_POINTS_FORMAT, _RECORD_KINDS),
        select_flags(players, _UNPARSED_SCORE, _RESULT_KINDS),
    )
    count_exprs = (
        f"count_if({name}) AS {name}" for name in _RECORD_KINDS | _RESULT_KINDS
    )
    return summarise(flags, [*group_key, "raw_id"], *count_exprs)


def _sum_violations(group_cols: Sequence[str], *measures: DataFrame) -> DataFrame:
    totals = summarise(
        union_all(*measures), [*group_cols, "measure"], "abs(sum(amount)) AS violations"
    )
    return totals.withColumnRenamed("measure", "check_name")
