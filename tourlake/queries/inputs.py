"""Table loading helpers and default parameters shared by the queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from tourlake.plans.analytics import Analytics, PublishedAnalytics
from tourlake.schemas import PLAYER_RESULTS
from tourlake.scratch import scratch_folder
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse, Writer

# Queries never read the system clock, so results are reproducible. Pass a date or season to override these defaults.
AS_OF = date(2026, 9, 9)
SEASON = "2026"
SOME_SEASONS = ("2023", "2025", "2026")
MAIN_TOUR = "1"


class NothingPublished(LookupError):
    """Raised when a warehouse has no published tables yet, as distinct from having no events."""


def load_analytics(
    spark: SparkSession, location: str, *, unpublished_ok: bool = False
) -> Analytics:
    """Load a warehouse's published analytics, or derive analytics from a directory of stored tables.

    Raises ``NothingPublished`` if the warehouse has never been published, unless ``unpublished_ok`` is set,
    in which case the analytics are empty.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.exists():
        return Analytics(Snapshot.of_folder(spark, location))
    snapshot = warehouse.snapshot()
    if not (unpublished_ok or snapshot.has(PLAYER_RESULTS)):
        raise NothingPublished(
            f"No rebuild of {location} has passed the quality gate yet."
        )
    return PublishedAnalytics(snapshot)


def load_snapshot(spark: SparkSession, location: str) -> Snapshot:
    return load_analytics(spark, location, unpublished_ok=True).snapshot


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


@contextmanager
def scratch_writer(tables: Snapshot) -> Iterator[Writer]:
    """Yield a writer for a new scratch warehouse initialized from ``tables``."""
    with create_scratch_warehouse(tables.spark).writing(adopt=tables) as writer:
        yield writer
