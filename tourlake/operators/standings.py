"""Player season and career totals, the rankings derived from them, and summary metrics per tour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.functions import golf
from tourlake.functions.lists import nulls_last_sort_key
from tourlake.functions.numbers import percent
from tourlake.operators.dimensions import with_country
from tourlake.operators.ordering import (
    By,
    Order,
    desc,
    number_rows,
    number_streaks,
    over,
    page_after,
    paginate,
    top_k_per_group,
)
from tourlake.operators.relational import look_up, select_columns, search, summarise
from tourlake.operators.results import IS_PLAYER, IS_TEAM
from tourlake.operators.scoring import NESTED_SCORING_AGGS, with_scorecard_summary
from tourlake.schemas import PLAYER_KEY, PLAYER_SEASON_KEY, TOUR_KEY, TOUR_SEASON_KEY
from tourlake.scratch import truncate_lineage

UNKNOWN_COUNTRY = "Country not listed"
# With fewer starts than this, the sample is too small to rank a player by top-ten rate.
MIN_STARTS_FOR_RATE = 25

TOP_PLAYER_METRICS = ("top_10s", "wins")
STANDINGS_ORDER = (desc("wins"), desc("top_10s"), "player_name", "player_id")
_ASCENDING_COLUMNS = ("player_name", "avg_finish", "best_finish")
CAREER_ORDER = ("event_end_date", "season_year", "tournament_id", "raw_id", "entry_no")

_LATEST_START_FIRST = nulls_last_sort_key(
    "-unix_date(event_end_date)", "tournament_id", "player_name"
)
_TOTALS_AGGS = (
    f"min_by(player_name, {_LATEST_START_FIRST}) AS player_name",
    "count(*) AS events_played",
    "count_if(finish_rank = 1) AS wins",
    "count_if(finish_rank <= 10) AS top_10s",
    "count_if(finish_position = 'CUT') AS cuts",
)
_SEASON_TOTALS_AGGS = (*_TOTALS_AGGS, "max(event_end_date) AS latest_event_date")
_COUNT_COLUMNS = ("events_played", "wins", "top_10s", "cuts")
_SIDES = ("before", "after")


def season_summary(player_results: DataFrame) -> DataFrame:
    """Count starts, wins (including ties), top tens and missed cuts per tour, season and player.

    If a player's name changed, the name from their latest start is used.
    """
    return summarise(player_results, PLAYER_SEASON_KEY, *_SEASON_TOTALS_AGGS)


def diff_season_standings(starts: DataFrame) -> DataFrame:
    """Return the players whose season totals differ between the ``before`` and ``after`` values of ``side``.

    Each total and ``place`` has one column per side. ``place`` ranks all players in the tour and season by wins, then
    top tens, with ties sharing a rank. A player with no starts on a side gets zero totals and a null place for it.
    The name matches ``season_summary`` of the ``before`` rows, falling back to the alphabetically first ``after`` name.
    """
    totals = truncate_lineage(
        summarise(
            starts,
            ["side", *PLAYER_SEASON_KEY],
            *_TOTALS_AGGS,
            "min(player_name) AS first_name",
        )
    )
    # Pre-aggregate to one row per (wins, top_10s) pair, so the window stays small regardless of player count.
    rank_key = ["side", *TOUR_SEASON_KEY, "wins", "top_10s"]
    cumulative_count = f"sum(tied) OVER (PARTITION BY side, {', '.join(TOUR_SEASON_KEY)} ORDER BY wins DESC, top_10s DESC)"
    ranks = summarise(totals, rank_key, "count(*) AS tied").selectExpr(
        *rank_key, f"int({cumulative_count} - tied + 1) AS place"
    )
    max_for_side = "max({}) FILTER (WHERE side = '{}')".format
    return summarise(
        look_up(totals, ranks, rank_key),
        PLAYER_SEASON_KEY,
        f"coalesce({max_for_side('player_name', 'before')}, {max_for_side('first_name', 'after')}) AS player_name",
        *(f"{max_for_side('place', side)} AS place_{side}" for side in _SIDES),
        *(
            f"coalesce({max_for_side(column, side)}, 0) AS {column}_{side}"
            for column in _COUNT_COLUMNS
            for side in _SIDES
        ),
    ).filter(
        " OR ".join(f"{column}_before != {column}_after" for column in _COUNT_COLUMNS)
    )


def season_totals(player_results: DataFrame, batch_no: int) -> DataFrame:
    """Compute the ``season_summary`` of one batch of starts, plus the columns ``merge_season_totals`` needs."""
    latest_tournament_agg = (
        f"min_by(tournament_id, {_LATEST_START_FIRST}) AS latest_tournament_id"
    )
    return summarise(
        player_results,
        PLAYER_SEASON_KEY,
        *_SEASON_TOTALS_AGGS,
        latest_tournament_agg,
        f"{batch_no:d}L AS batch_no",
    )


def merge_season_totals(
    batch_totals: DataFrame, existing_totals: DataFrame
) -> DataFrame:
    """Add a batch's ``season_totals`` to existing totals that do not include it yet, and return the rows to upsert."""
    new_df, old_df = (
        df.selectExpr(
            f"struct({', '.join(PLAYER_SEASON_KEY)}) AS key", f"struct(*) AS {side}"
        )
        for df, side in ((batch_totals, "new"), (existing_totals, "old"))
    )
    new_sort_key, old_sort_key = (
        nulls_last_sort_key(
            f"-unix_date({side}.latest_event_date)",
            f"{side}.latest_tournament_id",
            f"{side}.player_name",
        )
        for side in ("new", "old")
    )
    latest_struct = f"IF({old_sort_key} < {new_sort_key}, old, new)"
    joined = new_df.join(old_df, "key", "left").filter(
        "old IS NULL OR old.batch_no < new.batch_no"
    )
    return joined.selectExpr(
        "key.*",
        "new.batch_no",
        *(
            f"new.{column} + coalesce(old.{column}, 0) AS {column}"
            for column in ("events_played", "wins", "top_10s", "cuts")
        ),
        *(
            f"{latest_struct}.{column} AS {column}"
            for column in ("player_name", "latest_event_date", "latest_tournament_id")
        ),
    )


def season_leaders(summary: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows of a season summary across all tours."""
    return top_k_per_group(
        summary, (), (desc("wins"), desc("top_10s"), "player_name", *PLAYER_KEY), k
    )


def best_seasons(summary: DataFrame, k: int = 6) -> DataFrame:
    """Return the top ``k`` player seasons per tour; a player may appear more than once."""
    order = (
        desc("wins"),
        desc("top_10s"),
        "player_name",
        desc("season_year"),
        "player_id",
    )
    return top_k_per_group(summary, TOUR_KEY, order, k)


def player_totals(player_results: DataFrame) -> DataFrame:
    """Aggregate totals per tour and player across all seasons in ``player_results``.

    The top-ten rate uses all starts; the average finish uses ranked starts only.
    """
    return summarise(
        player_results,
        PLAYER_KEY,
        *_TOTALS_AGGS,
        "size(collect_set(season_year)) AS seasons_played",
        f"{golf.season_range_label('collect_set(season_year)')} AS seasons",
        f"{percent('count_if(finish_rank <= 10)', 'count(*)')} AS top_10_rate",
        "min(finish_rank) AS best_finish",
        "sum(finish_rank) AS rank_total",
        "count(finish_rank) AS ranked_starts",
        "try_divide(sum(finish_rank), count(finish_rank)) AS avg_finish",
    )


def sort_by_column(column: str, descending: bool | None = None) -> By:
    """Build the sort order for a standings column: best first, unless a direction is given."""
    return By.named(
        column, column not in _ASCENDING_COLUMNS if descending is None else descending
    )


def rank_standings(totals: DataFrame, sort_by: By | None = None) -> DataFrame:
    """Add a ``place`` within each tour, ordered by ``sort_by`` if given, then by wins, top tens and name."""
    return number_rows(totals, TOUR_KEY, _standings_order(sort_by))


def standings_page(
    totals: DataFrame,
    search_term: str,
    sort_by: By | None,
    page: int,
    page_size: int = 8,
) -> DataFrame:
    """Return one page per tour of players whose name contains ``search_term``, ranked after filtering."""
    return paginate(
        search(totals, ["player_name"], search_term),
        TOUR_KEY,
        _standings_order(sort_by),
        page,
        page_size,
    )


def standings_after(
    totals: DataFrame,
    search_term: str,
    sort_by: By | None,
    cursors: DataFrame | None,
    page_size: int = 8,
) -> DataFrame:
    """Return the page after each tour's last ``cursor``; the cursor-based variant of ``standings_page``."""
    return page_after(
        search(totals, ["player_name"], search_term),
        TOUR_KEY,
        _standings_order(sort_by),
        page_size,
        cursors,
    )


def career_leaders(
    totals: DataFrame, k: int = 10, min_starts: int = MIN_STARTS_FOR_RATE
) -> DataFrame:
    """Return each tour's all-time leaders by wins, top tens, starts and top-ten rate."""
    candidates = _unpivot_metrics(
        totals, ("wins", "top_10s", "events_played", "top_10_rate")
    )
    qualified = candidates.filter(
        f"metric != 'top_10_rate' OR events_played >= {min_starts:d}"
    )
    return top_k_per_group(
        qualified, (*TOUR_KEY, "metric"), _standings_order(desc("metric_value")), k
    )


def top_players(totals: DataFrame, scope: Sequence[str], k: int = 8) -> DataFrame:
    """Return the top ``k`` players per ``scope`` group, ranked separately by top tens and by wins."""
    candidates = _unpivot_metrics(totals, TOP_PLAYER_METRICS)
    return top_k_per_group(
        candidates, (*scope, "metric"), _standings_order(desc("metric_value")), k
    )


def metric_leaders(results: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` players of each tour's latest season, by top tens and by wins.

    Team results count when determining the latest season, so they are carried through as a separate group. Each
    season is reduced to its top ``k`` rows before the latest is selected, which keeps that window small.
    """
    classified = results.filter("result_kind IS NOT NULL").selectExpr(
        "*", f"{IS_PLAYER} AS individual"
    )
    summary = summarise(classified, (*PLAYER_SEASON_KEY, "individual"), *_TOTALS_AGGS)
    leaders = top_players(summary, (*TOUR_SEASON_KEY, "individual"), k)
    with_latest_season = leaders.selectExpr(
        "*", f"max(season_year) {over(TOUR_KEY)} AS latest_season"
    )
    return with_latest_season.filter("individual AND season_year = latest_season")


def wins_by_country(
    player_results: DataFrame, countries: DataFrame, k: int = 8
) -> DataFrame:
    """Return the ``k`` countries with the most individual titles on each tour."""
    winners = summarise(
        player_results.filter("finish_rank = 1"), PLAYER_KEY, "count(*) AS titles"
    )
    winners_with_country = with_country(winners, countries).selectExpr(
        *PLAYER_KEY,
        "titles",
        f"coalesce(nullif(country, ''), '{UNKNOWN_COUNTRY}') AS country",
    )
    totals = summarise(
        winners_with_country,
        (*TOUR_KEY, "country"),
        "sum(titles) AS wins",
        "count(player_id) AS winners",
    )
    return top_k_per_group(totals, TOUR_KEY, (desc("wins"), "country"), k)


def player_profiles(
    players_with_rounds: DataFrame, scope: Sequence[str] = PLAYER_SEASON_KEY
) -> DataFrame:
    """Compute totals, best finish and scoring in one aggregation, per season or (with ``PLAYER_KEY``) per career."""
    return summarise(
        players_with_rounds,
        scope,
        *_SEASON_TOTALS_AGGS,
        "min(finish_rank) AS best_finish",
        *NESTED_SCORING_AGGS,
    )


def player_roster(profiles: DataFrame) -> DataFrame:
    """Add a ``place`` that ranks profiles within their tour and season."""
    order = (
        desc("wins"),
        desc("top_10s"),
        desc("events_played"),
        "player_name",
        "player_id",
    )
    return number_rows(profiles, TOUR_SEASON_KEY, order)


def player_history(players_with_rounds: DataFrame) -> DataFrame:
    """Return each player's starts, numbered in date order, with scorecard summaries."""
    starts = select_columns(
        with_scorecard_summary(players_with_rounds),
        """org_id player_id season_year tournament_id tournament_name event_end_date finish_position
        finish_rank score_text score_to_par player_status rounds_played total_strokes round_detail
        raw_id entry_no""",
    )
    return number_rows(starts, PLAYER_KEY, CAREER_ORDER, "start_no")


def finish_trend(player_results: DataFrame) -> DataFrame:
    """Number each player's starts in date order and group them into streaks; an unranked start ends a streak."""
    starts = player_results.selectExpr(
        *PLAYER_KEY, *CAREER_ORDER, "finish_position", "finish_rank"
    )
    return number_streaks(
        starts, PLAYER_KEY, CAREER_ORDER, "start_no", "finish_rank IS NOT NULL"
    )


def summary_metrics(results: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Count events, players, records and winners, grouped by ``scope``: ``TOUR_KEY`` or ``TOUR_SEASON_KEY``.

    Grouping sets produce one row per event and one per player in a single pass; the metrics aggregate those rows.
    """
    event_key = list(dict.fromkeys([*scope, "season_year", "tournament_id"]))
    pre_aggregated = (
        results.filter("result_kind IS NOT NULL")
        .groupingSets([event_key, [*scope, "player_id"]], *event_key, "player_id")
        .agg(
            F.expr("grouping(player_id) = 1 AS is_event"),
            F.expr(f"count_if({IS_PLAYER}) AS player_rows"),
            F.expr(f"count_if({IS_TEAM}) AS team_rows"),
            F.expr(f"count_if({IS_PLAYER} AND finish_rank = 1) AS wins"),
            F.expr("max(event_end_date) AS ended"),
        )
    )
    return summarise(
        pre_aggregated,
        scope,
        "CAST(size(collect_set(season_year)) AS bigint) AS seasons",
        "count_if(is_event) AS events",
        "count_if(is_event AND player_rows > 0) AS individual_events",
        "count_if(is_event AND player_rows = 0) AS team_events",
        "count(player_id) AS players",
        "sum(IF(is_event, player_rows, 0)) AS player_records",
        "sum(IF(is_event, team_rows, 0)) AS team_records",
        "count_if(player_id IS NOT NULL AND wins > 0) AS winners",
        "sum(IF(is_event, wins, 0)) AS titles",
        "min(ended) FILTER (WHERE is_event) AS first_date",
        "max(ended) AS last_date",
    )


def _standings_order(primary_sort: By | None) -> Order:
    return (primary_sort, *STANDINGS_ORDER) if primary_sort else STANDINGS_ORDER


def _unpivot_metrics(totals: DataFrame, metrics: Sequence[str]) -> DataFrame:
    map_entries = ", ".join(f"'{metric}', {metric}" for metric in metrics)
    return totals.selectExpr(
        "*", f"explode(map({map_entries})) AS (metric, metric_value)"
    )
