"""Build ledgers that reconcile warehouse checkpoints with the raw rows they actually make visible."""

from pyspark.sql import DataFrame

from tourlake import schemas
from tourlake.operators import records, results
from tourlake.operators.relational import summarise, union_all
from tourlake.schemas import EVENT_KEY, FEED_EVENT_KEY, LEAGUE_EVENT_KEY
from tourlake.sources.snapshot import Snapshot


def build_primary_ledger(snapshot: Snapshot) -> DataFrame:
    checkpoints = snapshot.read(schemas.RESULT_CHECKPOINTS)
    visible_df = records.visible(
        records.with_event_key(snapshot.read(schemas.RAW_RESULTS)), checkpoints
    )
    return _with_visible_row_count(checkpoints, visible_df, EVENT_KEY)


def build_league_ledger(snapshot: Snapshot) -> DataFrame:
    checkpoints = snapshot.read(schemas.LEAGUE_CHECKPOINTS)
    visible_df = results.league_results(
        snapshot.read(schemas.RAW_LEAGUE_EVENTS), checkpoints
    )
    renamed_df = visible_df.withColumnsRenamed(dict(zip(EVENT_KEY, LEAGUE_EVENT_KEY)))
    return _with_visible_row_count(checkpoints, renamed_df, LEAGUE_EVENT_KEY)


def build_combined_ledger(snapshot: Snapshot) -> DataFrame:
    """Return the union of the primary and league ledgers."""
    columns = ("status", "response_id", "row_count", "visible_rows")
    return union_feeds(
        build_primary_ledger(snapshot), build_league_ledger(snapshot), *columns
    )


def get_checkpoint_statuses(snapshot: Snapshot, column_name: str) -> DataFrame:
    """Return each checkpoint's status, aliased as ``column_name``."""
    primary = snapshot.read(schemas.RESULT_CHECKPOINTS)
    league = snapshot.read(schemas.LEAGUE_CHECKPOINTS)
    return union_feeds(primary, league, f"status AS {column_name}")


def with_feed_keys(
    primary: DataFrame, league: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the ``FEED_EVENT_KEY`` columns to both feeds' per-event rows, treating each league as a tour."""
    key_aliases = (
        f"{source} AS {target}"
        for source, target in zip(LEAGUE_EVENT_KEY, EVENT_KEY)
        if source != target
    )
    return primary.selectExpr("*", "'primary' AS feed"), league.selectExpr(
        "*", "'league' AS feed", *key_aliases
    )


def union_feeds(primary: DataFrame, league: DataFrame, *columns: str) -> DataFrame:
    """Union both feeds' per-event rows, selecting ``FEED_EVENT_KEY`` and ``columns``."""
    return union_all(
        *(
            df.selectExpr(*FEED_EVENT_KEY, *columns)
            for df in with_feed_keys(primary, league)
        )
    )


def join_feeds_to_events(
    primary: DataFrame, league: DataFrame, events: DataFrame
) -> list[DataFrame]:
    """Join each feed's per-event rows to ``events``, which has one row per ``FEED_EVENT_KEY``."""
    return [join_on_feed_key(df, events) for df in with_feed_keys(primary, league)]


def join_on_feed_key(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that are unique on ``FEED_EVENT_KEY``, without collecting either to the driver.

    Spark estimates size from the files, and would otherwise broadcast a ledger that is several times larger in memory.
    """
    return left.join(right.hint("merge"), list(FEED_EVENT_KEY), how)


def _with_visible_row_count(
    checkpoints: DataFrame, visible_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    joined_df = checkpoints.join(
        summarise(visible_df, key, "count(*) AS found"), list(key), "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (found)", "coalesce(found, 0) AS visible_rows"
    )
