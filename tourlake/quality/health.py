"""Warehouse health reports. These are informational and never block publishing."""

from datetime import date

from pyspark.sql import DataFrame

from tourlake.functions import lists
from tourlake.functions.documents import size_or_zero
from tourlake.functions.numbers import percent
from tourlake.operators import leaderboards, leagues, schedules
from tourlake.operators.decisions import is_terminal_status, with_checkpoint_status
from tourlake.operators.ordering import top_k_per_group
from tourlake.operators.relational import merge_single_rows, summarise
from tourlake.operators.results import IS_PLAYER, IS_TEAM
from tourlake.schemas import (
    EVENT_KEY,
    LEAGUE_EVENT_KEY,
    PLAYER_SEASON_KEY,
    TOUR_KEY,
    TOUR_SEASON_KEY,
)


def checkpoint_reconciliation(
    checkpoints: DataFrame, primary_results: DataFrame
) -> DataFrame:
    """Join each checkpoint to its event's result counts and flag whether the row counts match."""
    counts = summarise(
        primary_results,
        EVENT_KEY,
        f"count_if({IS_PLAYER}) AS players",
        f"count_if({IS_TEAM}) AS teams",
    )
    return checkpoints.join(counts, list(EVENT_KEY), "left").selectExpr(
        "* EXCEPT (players, teams)",
        "coalesce(players, 0) AS player_rows",
        "coalesce(teams, 0) AS team_rows",
        "coalesce(players + teams, 0) = row_count AS agrees",
    )


def schedule_coverage(
    events: DataFrame, checkpoints: DataFrame, as_of: date
) -> DataFrame:
    """Add a ``state`` to each scheduled event: ``loaded``, ``upcoming`` (ends after ``as_of``) or ``missing``."""
    loaded_events = checkpoints.filter("status = 'complete'").selectExpr(
        *EVENT_KEY, "row_count"
    )
    state_expr = f"""CASE
        WHEN row_count IS NOT NULL THEN 'loaded'
        WHEN event_end_date > DATE'{as_of.isoformat()}' THEN 'upcoming'
        WHEN entry_no IS NOT NULL THEN 'missing'
    END"""
    return events.join(loaded_events, list(EVENT_KEY), "left").selectExpr(
        "*", f"{state_expr} AS state"
    )


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Return load coverage and the schedule fetch time for each tour and season."""
    loaded_count = "count_if(state = 'loaded')"
    return summarise(
        coverage,
        TOUR_SEASON_KEY,
        "count(state) AS scheduled",
        f"{loaded_count} AS loaded",
        "count_if(state = 'upcoming') AS upcoming",
        "count_if(state = 'missing') AS missing",
        f"{percent(loaded_count, 'count(state)')} AS loaded_pct",
        "max(schedule_checked_at) AS schedule_checked_at",
    )


def next_events(coverage: DataFrame, k: int = 4) -> DataFrame:
    """Return the next ``k`` upcoming events for each tour."""
    sort_cols = ("event_end_date", "season_year", "tournament_id", "entry_no")
    return top_k_per_group(
        coverage.filter("state = 'upcoming'"), TOUR_KEY, sort_cols, k
    )


def primary_load_summary(
    cached_schedules: DataFrame,
    checkpoints: DataFrame,
    responses: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize a dry run of the primary feed backfill for each valid schedule."""
    events = with_checkpoint_status(
        schedules.loadable_events(cached_schedules, keep_empty=True),
        checkpoints,
        EVENT_KEY,
    )
    counts = _count_load_outcomes(
        leaderboards.with_decisions(events, responses), schedules.has_ended(as_of)
    )
    return counts.selectExpr(
        "'primary' AS feed", "*", "failed + deferred > 0 AS blocks_publish"
    )


def league_load_summary(
    listings: DataFrame, checkpoints: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize a dry run of the league feed backfill. League failures never block publishing."""
    events = with_checkpoint_status(
        leagues.parse_listed_events(listings), checkpoints, LEAGUE_EVENT_KEY
    )
    outcomes = leagues.with_decisions(events, responses).withColumnsRenamed(
        dict(zip(LEAGUE_EVENT_KEY, EVENT_KEY))
    )
    return _count_load_outcomes(outcomes, "true").selectExpr(
        "'league' AS feed", "*", "false AS blocks_publish"
    )


def ingestion_runs(raw_records: DataFrame) -> DataFrame:
    """Return the row count and time range of every ingestion run, including runs that no checkpoint references."""
    return summarise(
        raw_records,
        ["source_run_id"],
        "count(*) AS raw_rows",
        "min(ingested_at) AS started",
        "max(ingested_at) AS finished",
    )


def quality_profile(
    results: DataFrame,
    raw_records: DataFrame,
    checkpoints: DataFrame,
    current_records: DataFrame | None = None,
) -> DataFrame:
    """Return data quality metrics, each as a count of ``flagged`` rows out of a ``total``.

    If ``results`` may be stale relative to the checkpoints, pass the currently active raw records as
    ``current_records``.
    """
    entrant_counts = summarise(
        results,
        (*EVENT_KEY, "player_id"),
        "count_if(feed = 'primary') AS completed",
        f"count_if({IS_PLAYER}) AS players",
        f"count_if({IS_PLAYER} AND finish_rank IS NULL) AS unranked",
        f"count_if({IS_PLAYER} AND score_to_par IS NULL) AS unscored",
        f"count_if({IS_PLAYER} AND rounds_played = 0) AS unplayed",
    )
    sum_exprs = (
        f"coalesce(sum({c}), 0) AS {c}"
        for c in ("completed", "players", "unranked", "unscored", "unplayed")
    )
    metrics = merge_single_rows(
        *_with_current_count(
            entrant_counts.selectExpr("count_if(players > 1) AS repeated", *sum_exprs),
            current_records,
        ),
        raw_records.selectExpr("count(*) AS raw_rows"),
        checkpoints.selectExpr(
            "count(*) AS checkpoints", "count_if(status != 'complete') AS unfinished"
        ),
    )
    return metrics.selectExpr("""stack(6,
            'Player results missing a finish rank', unranked, players,
            'Player results missing a score to par', unscored, players,
            'Player results with zero rounds recorded', unplayed, players,
            'Raw records excluded from analytics', raw_rows - completed, raw_rows,
            'Checkpoints not marked complete', unfinished, checkpoints,
            'Duplicate player rows per event', repeated, players
        ) AS (check_name, flagged, total)""")


def warehouse_inventory(
    results_with_rounds: DataFrame,
    raw_records: DataFrame,
    checkpoints: DataFrame,
    cached_schedules: DataFrame,
    current_records: DataFrame | None = None,
) -> DataFrame:
    """Return one row of summary metrics covering all layers. See ``quality_profile`` for ``current_records``."""
    metrics = merge_single_rows(
        *_with_current_count(
            _result_inventory_counts(results_with_rounds), current_records
        ),
        raw_records.selectExpr(
            "count(*) AS raw_results",
            "count(DISTINCT source_run_id) AS raw_runs",
            "max(ingested_at) AS last_ingest",
        ),
        checkpoints.selectExpr(
            "count(*) AS checkpoints",
            "count_if(status = 'complete') AS checkpoints_complete",
        ),
        schedules.with_event_count(cached_schedules).selectExpr(
            "count(*) AS raw_schedules",
            "coalesce(sum(scheduled_events), 0) AS scheduled_events",
            "max(fetched_at) AS schedule_fetched",
        ),
    )
    return metrics.selectExpr(
        "* EXCEPT (completed)", "raw_results - completed AS raw_excluded"
    )


def dataset_signature(
    results: DataFrame, cached_schedules: DataFrame, raw_directory: DataFrame
) -> DataFrame:
    """Fingerprint the data by row counts and latest timestamps. Changes that preserve both are not detected."""
    return merge_single_rows(
        results.selectExpr(
            f"count_if({IS_PLAYER}) AS player_rows",
            f"count_if({IS_TEAM}) AS team_rows",
            f"max(ingested_at) FILTER (WHERE {IS_PLAYER}) AS latest_result_at",
        ),
        cached_schedules.selectExpr("max(fetched_at) AS latest_schedule_at"),
        raw_directory.selectExpr("max(ingested_at) AS latest_directory_at"),
    )


def _with_current_count(
    result_metrics: DataFrame, current_records: DataFrame | None
) -> list[DataFrame]:
    if current_records is None:
        return [result_metrics]
    return [
        result_metrics.drop("completed"),
        current_records.selectExpr("count(*) AS completed"),
    ]


def _count_load_outcomes(outcomes: DataFrame, is_eligible: str) -> DataFrame:
    is_terminal = is_terminal_status("checkpoint_status", retry_failed=False)
    is_pending = f"{is_eligible} AND NOT {is_terminal}"
    return summarise(
        outcomes,
        TOUR_SEASON_KEY,
        "count(tournament_id) AS scheduled",
        f"count_if({is_eligible}) AS eligible",
        f"count_if({is_pending}) AS pending",
        f"count_if({is_eligible} AND {is_terminal}) AS skipped",
        f"count_if({is_pending} AND status = 'complete') AS completed",
        f"count_if({is_pending} AND status = 'failed') AS failed",
        f"count_if({is_pending} AND status = 'deferred') AS deferred",
        f"count_if({is_pending} AND status IS NULL) AS unanswered",
    )


def _result_inventory_counts(results_with_rounds: DataFrame) -> DataFrame:
    """Compute exact distinct counts of four entity types in a single shuffle.

    Each result is exploded into its entity keys: the event and, for player results, the season, player and
    courses. Additive metrics are summed over event rows only, since every result produces exactly one.
    """
    rounds_expr = f"IF({IS_PLAYER}, rounds, NULL)"
    entities_expr = f"""concat(
        array(('event' AS kind, array({', '.join(EVENT_KEY)}) AS id)),
        IF({IS_PLAYER}, array(
            ('season' AS kind, array({', '.join(PLAYER_SEASON_KEY)}) AS id),
            ('player' AS kind, array(player_id) AS id)), array()),
        coalesce(transform(array_distinct({rounds_expr}.course_name),
            course -> ('course' AS kind, array(course) AS id)), array()))"""
    entity_rows = results_with_rounds.selectExpr(
        "feed",
        "result_kind",
        "event_end_date",
        f"{size_or_zero(rounds_expr)} AS rounds_logged",
        f"{lists.array_sum(f'{rounds_expr}.strokes')} AS strokes",
        f"{entities_expr} AS things",
    ).selectExpr("* EXCEPT (things)", "inline_outer(things)")
    entity_metrics = summarise(
        entity_rows,
        ["kind", "id"],
        "count_if(feed = 'primary') AS completed",
        f"count_if({IS_PLAYER}) AS player_rows",
        f"count_if({IS_TEAM}) AS team_rows",
        "sum(rounds_logged) AS rounds_logged",
        "sum(strokes) AS strokes",
        f"min(event_end_date) FILTER (WHERE {IS_PLAYER}) AS first_day",
        f"max(event_end_date) FILTER (WHERE {IS_PLAYER}) AS last_day",
    )
    event_filter = "FILTER (WHERE kind = 'event')"
    return entity_metrics.selectExpr(
        f"coalesce(sum(completed) {event_filter}, 0) AS completed",
        f"coalesce(sum(player_rows) {event_filter}, 0) AS player_results",
        f"coalesce(sum(team_rows) {event_filter}, 0) AS team_results",
        f"coalesce(sum(rounds_logged) {event_filter}, 0) AS round_records",
        f"sum(strokes) {event_filter} AS total_strokes",
        "count_if(kind = 'event' AND player_rows > 0) AS tournaments",
        "count_if(kind = 'event' AND player_rows = 0 AND team_rows > 0) AS team_only_events",
        "count_if(kind = 'season') AS season_rows",
        "count_if(kind = 'player' AND id[0] IS NOT NULL) AS players",
        "count_if(kind = 'course' AND id[0] IS NOT NULL) AS courses",
        "min(first_day) AS first_event",
        "max(last_day) AS last_event",
    )
