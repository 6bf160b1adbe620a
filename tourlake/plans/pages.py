"""Precompute event and player pages for lookup by key.

Pages can be built from any ``Analytics``: published tables, or the raw layer even if it would fail the quality gate.
Reading a page requires only the output folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators import events, standings
from tourlake.operators.bloom import bloom_prefilter
from tourlake.operators.changes import stamps
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import union_all
from tourlake.operators.results import IS_PLAYER, IS_TEAM
from tourlake.plans.analytics import Analytics
from tourlake.schemas import EVENT_KEY, PLAYER_KEY
from tourlake.session import run_in_parallel
from tourlake.sources.keyed import ClusteredTable, DocumentBuckets


class EventPages:
    """One JSON document per event. Each holds a single leaderboard, so it is small enough to return in full."""

    NAME, KEY = "events", EVENT_KEY

    def __init__(self, spark: SparkSession, folder: str):
        self.documents = DocumentBuckets(spark, folder)

    @classmethod
    def write(
        cls, analytics: Analytics, folder: str, only: DataFrame | None = None
    ) -> "EventPages":
        """Write all event pages, or just those whose keys are in ``only``."""
        checkpoints = (
            analytics.read(table)
            for table in (schemas.RESULT_CHECKPOINTS, schemas.LEAGUE_CHECKPOINTS)
        )
        max_documents = (
            union_all(*checkpoints).filter("status = 'complete'")
            if only is None
            else only
        ).count()
        results = _filter_by_keys(
            analytics.results(Detail.SCORECARDS | Detail.EVENT_FACTS), only, EVENT_KEY
        )
        DocumentBuckets.write(
            events.event_documents(results), folder, EVENT_KEY, max_documents
        )
        return cls(analytics.snapshot.spark, folder)

    @staticmethod
    def stamps(analytics: Analytics) -> DataFrame:
        """Return each page's key and a fingerprint (``stamp``) of its source rows."""
        results = analytics.results(Detail.SCORECARDS | Detail.EVENT_FACTS)
        has_page = f"bool_or(({IS_PLAYER}) OR ({IS_TEAM})) AS has_page"
        return stamps(results, EVENT_KEY, has_page).filter("has_page").drop("has_page")

    def read(self) -> DataFrame:
        return self.documents.read()

    def open(self, tour: str, season: str, tournament_id: str) -> dict:
        """Return the event's ``header``, ``players`` and ``teams``. An unknown event has no header and empty lists."""
        key = (tour, season, tournament_id)
        empty_page = {
            **dict(zip(EVENT_KEY, key)),
            "header": None,
            "players": [],
            "teams": [],
        }
        document = self.documents.look_up(*key).first()
        return document.asDict(recursive=True) if document else empty_page


@dataclass(frozen=True)
class PlayerDetails:
    """A player's ``profile`` (``None`` if unknown) and date-ordered ``history``, which can be arbitrarily large."""

    profile: dict | None
    history: DataFrame


class PlayerPages:
    """Profiles (one per tour and player) and history (one row per start), as Parquet clustered by ``PLAYER_KEY``."""

    NAME, KEY = "players", PLAYER_KEY

    def __init__(self, spark: SparkSession, folder: str):
        self.profiles = ClusteredTable(spark, f"{folder}/profiles")
        self.starts = ClusteredTable(spark, f"{folder}/starts")

    @classmethod
    def write(
        cls, analytics: Analytics, folder: str, only: DataFrame | None = None
    ) -> "PlayerPages":
        """Write all player pages, or just those whose keys are in ``only``."""

        def write_table(name: str, df: DataFrame, *secondary_sort_columns: str) -> None:
            ClusteredTable.write(
                df, f"{folder}/{name}", PLAYER_KEY, secondary_sort_columns
            )

        with analytics.staged(Detail.SCORECARDS) as staged:
            players = _filter_by_keys(
                _identified_player_results(staged), only, PLAYER_KEY
            )
            run_in_parallel(
                analytics.snapshot.spark,
                lambda: write_table(
                    "profiles", standings.player_profiles(players, PLAYER_KEY)
                ),
                lambda: write_table(
                    "starts", standings.player_history(players), "start_no"
                ),
            )
        return cls(analytics.snapshot.spark, folder)

    @staticmethod
    def stamps(analytics: Analytics) -> DataFrame:
        """Return each page's key and a fingerprint (``stamp``) of its source rows."""
        return stamps(_identified_player_results(analytics), PLAYER_KEY)

    def read(self) -> DataFrame:
        """Join each start to its player's profile. Both sides are file scans, so Spark can split skewed partitions."""
        return self.starts.read().join(self.profiles.read(), list(PLAYER_KEY))

    def open(self, tour: str, player_id: str) -> PlayerDetails:
        profile = self.profiles.look_up(tour, player_id).first()
        return PlayerDetails(
            profile and profile.asDict(),
            self.starts.look_up(tour, player_id).orderBy("start_no"),
        )


def _identified_player_results(analytics: Analytics) -> DataFrame:
    """Return the results shown on player pages, excluding team results and rows without a player id."""
    return analytics.players(Detail.SCORECARDS).filter("player_id IS NOT NULL")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame | None, key_columns: Sequence[str]
) -> DataFrame:
    """Semi-join to ``keys_df``. A Bloom filter drops most other rows at the scan, even if keys can't be broadcast."""
    if keys_df is None:
        return df
    return bloom_prefilter(df, keys_df, key_columns, keys_df.count()).join(
        keys_df, list(key_columns), "left_semi"
    )
