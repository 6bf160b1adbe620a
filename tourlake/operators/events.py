"""Event reports: catalogs, winners, summaries and leaderboards.

An event's visible rows all come from one leaderboard document, so per-event windows and arrays are bounded in size.
"""

from pyspark.sql import DataFrame

from tourlake.functions import golf, lists
from tourlake.operators.ordering import (
    By,
    desc,
    number_rows,
    number_small_groups,
    over,
    top_k_per_group,
)
from tourlake.operators.records import EVENT_FACTS
from tourlake.operators.relational import search, summarise
from tourlake.operators.results import IS_PLAYER, IS_TEAM, with_team_rank
from tourlake.operators.scoring import with_scorecard_rounds, with_scorecard_summary
from tourlake.schemas import EVENT_KEY, TOUR_KEY, TOUR_SEASON_KEY

_NEWEST_FIRST = (
    desc("event_end_date"),
    "tournament_name",
    "season_year",
    "tournament_id",
)
_CATALOG_AGGS = (
    "min(tournament_name) AS tournament_name",
    "max(event_end_date) AS event_end_date",
    f"IF(any({IS_PLAYER}), 'individual', 'team') AS event_type",
    "count(*) AS entries",
)
_PLAYER_FILTER = f"FILTER (WHERE {IS_PLAYER})"
_WINNER_FILTER = f"FILTER (WHERE {IS_PLAYER} AND finish_rank = 1)"
_HEADER_AGGS = (
    f"min(tournament_name) {_PLAYER_FILTER} AS tournament_name",
    f"max(event_end_date) {_PLAYER_FILTER} AS event_end_date",
    f"count_if({IS_PLAYER}) AS field_size",
    f"count_if({IS_PLAYER} AND finish_position = 'CUT') AS missed_cut",
    *EVENT_FACTS,
)
# Players are sorted by name and teams by id.
_ENTRY_SORT_NAME = f"IF({IS_PLAYER}, entry_name, entry_id)"
_WINNER_SORT_KEY = lists.nulls_last_sort_key(
    "entry_type",
    _ENTRY_SORT_NAME,
    "entry_id",
    "entry_name",
    score_label="score_label",
    shown_as=f"IF({IS_PLAYER}, entry_name, {golf.team_name('members', ' & ')})",
)
_SORTED_WINNERS = (
    f"sort_array(collect_list(IF(finish_rank = 1, {_WINNER_SORT_KEY}, NULL)))"
)
_WINNER_NAMES = (
    f"array_join({lists.null_if_empty('array_compact(podium.shown_as)')}, ', ')"
)
_WINNING_SCORE = "get(podium, 0).score_label"

# Team searches match against the space-separated member names.
SEARCHABLE_NAMES = f"IF({IS_PLAYER}, entry_name, {golf.team_name('members', ' ')})"
ENTRY_TIEBREAKERS = (_ENTRY_SORT_NAME, "entry_id", "finish_position", "entry_name")

_PAGE_HEADER_COLUMNS = "tournament_name, event_end_date, purse, winners_share, fedex_points, format, cut_score, week_number"
_RESULT_COLUMNS = "finish_position, finish_rank, score_text, score_to_par"
_PLAYER_STRUCT = f"""struct(place, player_id, player_name, {_RESULT_COLUMNS}, player_status, rounds_played,
    {lists.array_sum('card.strokes')} AS total_strokes, coalesce({golf.sort_rounds('card')}, array()) AS rounds)"""
_TEAM_STRUCT = f"struct(place, team_id, {golf.team_name('members')} AS team_name, {_RESULT_COLUMNS}, members)"


def event_catalog(entries: DataFrame) -> DataFrame:
    """List each tour's events, newest first. An event with both players and teams counts as individual."""
    return number_rows(
        summarise(entries, EVENT_KEY, *_CATALOG_AGGS), TOUR_KEY, _NEWEST_FIRST
    )


def event_winners(entries: DataFrame) -> DataFrame:
    """Return each event's comma-separated winners and winning score, including shared and team wins."""
    return summarise(entries, EVENT_KEY, f"{_SORTED_WINNERS} AS podium").selectExpr(
        *EVENT_KEY,
        "CAST(size(podium) AS bigint) AS winner_count",
        f"{_WINNER_NAMES} AS winners",
        f"{_WINNING_SCORE} AS winning_score",
    )


def recent_events(entries: DataFrame, k: int = 4) -> DataFrame:
    """Return each tour's ``k`` latest events, with winners populated only for the most recent one."""
    events = summarise(
        entries, EVENT_KEY, *_CATALOG_AGGS, f"{_SORTED_WINNERS} AS podium"
    )
    return top_k_per_group(events, TOUR_KEY, _NEWEST_FIRST, k).selectExpr(
        "* EXCEPT (podium)",
        f"IF(place = 1, {_WINNER_NAMES}, NULL) AS winners",
        f"IF(place = 1, {_WINNING_SCORE}, NULL) AS winning_score",
    )


def event_headers(results_with_facts: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate each event's leaderboard header fields and any ``extra_aggs``. Team-only events are excluded."""
    return summarise(results_with_facts, EVENT_KEY, *_HEADER_AGGS, *extra_aggs).filter(
        "field_size > 0"
    )


def season_timeline(results_with_facts: DataFrame) -> DataFrame:
    """Return event headers numbered chronologically within each tour and season."""
    return number_rows(
        event_headers(results_with_facts),
        TOUR_SEASON_KEY,
        ("event_end_date", "tournament_id"),
        "event_no",
    )


def tournament_summary(results_with_rounds_and_facts: DataFrame) -> DataFrame:
    """Compute event headers with winner, cut and course statistics in a single aggregation.

    ``made_cut`` counts players with the status ``complete``, a value that the league feed does not normally use.
    """
    events = event_headers(
        results_with_rounds_and_facts,
        f"count_if({IS_PLAYER} AND player_status = 'complete') AS made_cut",
        f"min(player_name) {_WINNER_FILTER} AS winner",
        f"count(*) {_WINNER_FILTER} AS winner_count",
        f"min(score_to_par) {_WINNER_FILTER} AS winning_score",
        f"count_if({IS_TEAM}) AS team_rows",
        f"array_distinct(flatten(collect_set(array_distinct(rounds.course_name)) {_PLAYER_FILTER})) AS courses",
    )
    return events.selectExpr(
        "* EXCEPT (courses)",
        f"CAST({lists.count_non_null(lists.null_if_empty('courses'))} AS bigint) AS course_count",
        "array_min(courses) AS course_name",
    )


def event_courses(rounds: DataFrame) -> DataFrame:
    """Return each event's distinct course count and its first course name in sort order."""
    distinct_courses = rounds.selectExpr(*EVENT_KEY, "course_name").distinct()
    return summarise(
        distinct_courses,
        EVENT_KEY,
        "count(course_name) AS course_count",
        "min(course_name) AS course_name",
    )


def search_tournaments(summary: DataFrame, term: str, sort_by: By) -> DataFrame:
    """Find events whose name, course or winner contains the trimmed ``term``, ranked per tour by ``sort_by``."""
    matches = search(
        summary, ("tournament_name", "course_name", "winner"), term.strip(" ")
    )
    return number_rows(
        matches,
        TOUR_KEY,
        (sort_by, desc("event_end_date"), "season_year", "tournament_id"),
    )


def event_leaderboards(players_with_rounds: DataFrame) -> DataFrame:
    """Rank each event's players in finishing order and add their scorecards. Both windows share one shuffle."""
    order = ("finish_rank", "player_name", "player_id", "raw_id", "entry_no")
    return with_scorecard_summary(
        number_small_groups(players_with_rounds, EVENT_KEY, order)
    )


def team_leaderboards(teams: DataFrame) -> DataFrame:
    """Rank each event's teams in finishing order."""
    teams_with_names = with_team_rank(teams).selectExpr(
        "*", f"{golf.team_name('members')} AS team_name"
    )
    return number_small_groups(
        teams_with_names, EVENT_KEY, ("finish_rank", "team_id", "raw_id")
    )


def event_documents(results_with_rounds_and_facts: DataFrame) -> DataFrame:
    """Build one nested row per event: a ``header``, ``players`` with their rounds and ``teams`` with their members.

    Both arrays are sorted by place, matching the player and team leaderboards. A team-only event has a null header.
    The windows and the aggregation share one shuffle.
    """
    order = ("finish_rank", "player_name", "player_id", "team_id", "raw_id", "entry_no")
    running_window = over(EVENT_KEY, order, "ROWS UNBOUNDED PRECEDING")
    place = f"int(IF({IS_PLAYER}, count_if({IS_PLAYER}) {running_window}, count_if({IS_TEAM}) {running_window})) AS place"
    documents = summarise(
        with_scorecard_rounds(results_with_rounds_and_facts.selectExpr("*", place)),
        EVENT_KEY,
        *_HEADER_AGGS,
        f"sort_array(collect_list({_PLAYER_STRUCT}) {_PLAYER_FILTER}) AS players",
        f"sort_array(collect_list({_TEAM_STRUCT}) FILTER (WHERE {IS_TEAM})) AS teams",
    )
    header = f"IF(field_size > 0, struct({_PAGE_HEADER_COLUMNS}), NULL) AS header"
    return documents.filter("field_size > 0 OR size(teams) > 0").selectExpr(
        *EVENT_KEY, header, "players", "teams"
    )


def search_event_results(entries: DataFrame, term: str, sort_by: By) -> DataFrame:
    """Find entries whose player name or team member names contain ``term``, ranked per event by ``sort_by``.

    ``entries`` must include ``rounds_played``, which is set to null for teams.
    """
    searchable = entries.selectExpr(
        "* EXCEPT (rounds_played)",
        f"IF({IS_PLAYER}, rounds_played, NULL) AS rounds_played",
        f"{SEARCHABLE_NAMES} AS names",
        f"count(*) {over(EVENT_KEY)} AS field_size",
    )
    order = (sort_by, *ENTRY_TIEBREAKERS, "entry_type", "score_label")
    return number_small_groups(search(searchable, ["names"], term), EVENT_KEY, order)


def latest_winners(players: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recent individual winners across all tours."""
    order = (
        desc("event_end_date"),
        *EVENT_KEY,
        "player_id",
        "player_name",
        "score_to_par",
    )
    return top_k_per_group(players.filter("finish_rank = 1"), (), order, k)


def team_winners(teams: DataFrame) -> DataFrame:
    """Return teams that won outright, excluding ties for first (``T1``)."""
    return teams.filter("finish_position = '1'")


def lowest_winning_scores(players: DataFrame, k: int = 6) -> DataFrame:
    """Return each tour's ``k`` lowest individual winning scores, breaking ties by most recent event."""
    order = (
        "score_to_par",
        desc("event_end_date"),
        "tournament_name",
        "player_name",
        "season_year",
        "tournament_id",
        "player_id",
    )
    return top_k_per_group(
        players.filter("finish_rank = 1 AND score_to_par IS NOT NULL"),
        TOUR_KEY,
        order,
        k,
    )
