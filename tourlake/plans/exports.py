"""Define the columns and sort order of each export. Each export returns the columns or datasets it wrote.

An export covers the tours and seasons that its ``analytics`` are scoped to. In the CSV exports, ``term`` filters
names by substring, and ``sort_by`` takes precedence over the default sort order within each tour, event or player.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake import schemas
from tourlake.functions.numbers import rounded_ratio
from tourlake.operators import events, schedules, standings
from tourlake.operators.dimensions import with_country
from tourlake.operators.ordering import By, Order, desc, sort_columns
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import (
    look_up,
    as_allowed_values,
    select_columns,
    search,
)
from tourlake.operators.results import IS_PLAYER
from tourlake.plans.analytics import Analytics
from tourlake.scratch import truncate_lineage
from tourlake.session import run_in_parallel
from tourlake.sources.exports import concat_cells, read_sheets, write_csv, write_json

# Exportable views, mapped to the key columns that partition their rows into sheets.
VIEW_PARTITION_KEYS = {
    "standings": schemas.TOUR_KEY,
    "leaderboard": schemas.EVENT_KEY,
    "history": schemas.PLAYER_KEY,
}

_LEADERBOARD_COLUMNS = {name: name for name in schemas.EVENT_KEY} | {
    "tournament": "tournament_name",
    "date": "event_end_date",
    "type": "entry_type",
    "name": "entry_name",
    "position": "finish_position",
    "score_to_par": "score_to_par",
    "score_text": "score_text",
    "country": f"IF({IS_PLAYER}, country, NULL)",
    "rounds_played": f"IF({IS_PLAYER}, rounds_played, NULL)",
    "status": f"IF({IS_PLAYER}, player_status, NULL)",
}
_HISTORY_COLUMNS = "org_id player_id tournament_name event_end_date player_name finish_position score_to_par rounds_played"


@dataclass(frozen=True)
class ExportedView:
    """The output folder and columns of an exported view."""

    view: str
    folder: str
    columns: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported rows as strings, with ``line_no`` giving each row's position within its sheet."""
        return read_sheets(
            spark, self.folder, self.columns, VIEW_PARTITION_KEYS[self.view]
        )


def export_view(
    analytics: Analytics,
    view: str,
    folder: str,
    *,
    seasons: Collection[str] | None = None,
    term: str = "",
    tour: str | None = None,
    sort_by: str | None = None,
    descending: bool | None = None,
) -> ExportedView:
    """Export a full view with the given scope, search term and sort order. Sheets may share or span files.

    Totals, names and season labels come from the selected seasons. Average and best finish are career metrics, so
    the standings include them only when there is no season filter. Histories cover the players in the standings
    that have a player id. They are always sorted newest first and do not support ``sort_by``.
    """
    if view not in VIEW_PARTITION_KEYS or (view == "history" and sort_by):
        raise ValueError(
            f"The views are {', '.join(VIEW_PARTITION_KEYS)}, of which a history cannot be sorted."
        )
    scoped = analytics.within(tours=as_allowed_values(tour), seasons=seasons)
    if view == "history":
        df = _build_history_rows(scoped, term, ()).filter("player_id IS NOT NULL")
    elif view == "leaderboard":
        df = _build_leaderboard_rows(
            scoped, term, [By.named(sort_by, bool(descending))] if sort_by else ()
        )
    else:
        df = _build_standings_rows(
            scoped,
            term,
            [standings.sort_by_column(sort_by, descending)] if sort_by else (),
        )
        df = df if seasons is None else df.drop("average_finish", "best_finish")
    return ExportedView(view, folder, _write_rows(df, folder))


def export_standings(
    analytics: Analytics, folder: str, term: str = "", sort_by: Order = ()
) -> list[str]:
    """Export each tour's standings in rank order."""
    return _write_rows(_build_standings_rows(analytics, term, sort_by), folder)


def export_leaderboards(
    analytics: Analytics, folder: str, term: str = "", sort_by: Order = ()
) -> list[str]:
    """Export each event's players and teams in finishing order. An event is never split across files."""
    return _write_rows(_build_leaderboard_rows(analytics, term, sort_by), folder)


def export_player_histories(
    analytics: Analytics, folder: str, term: str = "", sort_by: Order = ()
) -> list[str]:
    """Export each player's results, newest first. A long history may span multiple files.

    ``term`` matches a player's latest name; results recorded under their earlier names are also included.
    """
    return _write_rows(_build_history_rows(analytics, term, sort_by), folder)


def build_dashboard_datasets(analytics: Analytics) -> dict[str, DataFrame]:
    """Build the dashboard datasets from one snapshot, without lineage columns. Missing country tables read as empty."""
    return {
        "players": analytics.player_results().drop(*schemas.LINEAGE_COLUMNS),
        "teams": analytics.teams().drop(*schemas.LINEAGE_COLUMNS),
        "summaries": analytics.season_summary(),
        "countries": analytics.countries(),
        "freshness": schedules.schedule_freshness(
            analytics.read(schemas.RAW_SCHEDULES)
        ),
    }


def export_dashboard(analytics: Analytics, folder: str) -> list[str]:
    """Export each dashboard dataset to its own subfolder as compressed JSON."""
    with analytics.staged(Detail.ROUNDS_PLAYED | Detail.FLAGS) as staged:
        datasets = build_dashboard_datasets(staged)
        write_tasks = (
            partial(write_json, df, f"{folder}/{name}") for name, df in datasets.items()
        )
        run_in_parallel(analytics.snapshot.spark, *write_tasks)
    return list(datasets)


def _write_rows(df: DataFrame, folder: str) -> list[str]:
    write_csv(df, folder)
    return df.columns


def _build_standings_rows(analytics: Analytics, term: str, sort_by: Order) -> DataFrame:
    analytics = analytics.for_countries()
    matches = search(
        standings.player_totals(analytics.players()), ["player_name"], term
    )
    totals = with_country(matches, analytics.countries())
    return totals.orderBy(
        *sort_columns(("org_id", *sort_by, *standings.STANDINGS_ORDER))
    ).selectExpr(
        "org_id",
        "player_name",
        "country",
        "seasons",
        "events_played",
        "wins",
        "top_10s",
        "cuts",
        f"{rounded_ratio('100 * top_10s', 'events_played', 1)} AS top_10_percent",
        f"{rounded_ratio('rank_total', 'ranked_starts', 1)} AS average_finish",
        "best_finish",
    )


def _build_leaderboard_rows(
    analytics: Analytics, term: str, sort_by: Order
) -> DataFrame:
    analytics = analytics.for_countries(Detail.ROUNDS_PLAYED)
    # Teams have no country or player id. Use their entry id as the join key to avoid skew on null keys.
    entries = analytics.entries(Detail.ROUNDS_PLAYED).selectExpr(
        "* EXCEPT (player_id)",
        "entry_id AS player_id",
        f"{events.SEARCHABLE_NAMES} AS names",
    )
    columns = {name: F.expr(expr) for name, expr in _LEADERBOARD_COLUMNS.items()}
    df = with_country(
        search(entries, ["names"], term), analytics.countries()
    ).withColumns(columns)
    entry_order = (
        *(sort_by or ["finish_rank"]),
        *events.ENTRY_TIEBREAKERS,
        concat_cells(df.select(*columns)),
    )
    order = sort_columns((*schemas.EVENT_KEY, *entry_order))
    return (
        df.repartition(*schemas.EVENT_KEY).sortWithinPartitions(*order).select(*columns)
    )


def _build_history_rows(analytics: Analytics, term: str, sort_by: Order) -> DataFrame:
    player_results = analytics.players(Detail.ROUNDS_PLAYED)
    if term:
        player_results = truncate_lineage(player_results.drop("rounds"))
        matches = search(standings.player_totals(player_results), ["player_name"], term)
        player_results = look_up(
            player_results, matches, schemas.PLAYER_KEY, "left_semi"
        )
    order = sort_columns(
        (*schemas.PLAYER_KEY, *sort_by, desc("event_end_date"), *standings.CAREER_ORDER)
    )
    # A global sort samples its input first. Rebalance so both passes read shuffle output instead of the raw JSON.
    return select_columns(
        player_results.hint("rebalance").orderBy(*order), _HISTORY_COLUMNS
    )
