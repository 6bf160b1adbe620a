"""Incrementally refresh the stored pages, rebuilding only those whose results have changed.

A weekly load affects a small fraction of events and players. A refresh therefore fingerprints each page's results,
which shuffles one narrow row per page, and compares the fingerprints with the previous release. Changed pages are
written to a new layer, along with an index mapping each page to its layer. A final marker file rename commits the
release atomically, so event and player pages are always consistent with each other.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators.changes import diff_fingerprints
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import union_all
from tourlake.plans.analytics import Analytics
from tourlake.plans.pages import EventPages, PlayerDetails, PlayerPages
from tourlake.scratch import scratch_tables
from tourlake.session import run_in_parallel
from tourlake.sources.files import Folder
from tourlake.sources.keyed import ClusteredTable
from tourlake.sources.markers import add_marker, latest_marker

log = logging.getLogger(__name__)

PageType = type[EventPages] | type[PlayerPages]
PAGE_TYPES = (EventPages, PlayerPages)


@dataclass(frozen=True)
class Release:
    """An immutable snapshot of all pages. Its indexes are stored in the last of its ``layers``."""

    spark: SparkSession
    root: str
    version: int
    layers: Sequence[str]

    def open_event(self, tour: str, season: str, tournament_id: str) -> dict:
        return self._open(EventPages, tour, season, tournament_id)

    def open_player(self, tour: str, player_id: str) -> PlayerDetails:
        return self._open(PlayerPages, tour, player_id)

    def read(self, kind: PageType) -> DataFrame:
        """Read all pages of the given type with the schema of its ``read``, excluding superseded and deleted pages."""
        if len(self.layers) == 1:
            return self._pages(kind, self.layers[0]).read()
        pages = union_all(
            *(
                self._pages(kind, name).read().withColumn("layer", F.lit(name))
                for name in self.layers
            )
        )
        return pages.join(
            self.index(kind).read(), [*kind.KEY, "layer"], "left_semi"
        ).drop("layer")

    def index(self, kind: PageType) -> ClusteredTable:
        """Return the index that maps each page key to its fingerprint (``stamp``) and ``layer``."""
        return ClusteredTable(
            self.spark, f"{self.root}/{self.layers[-1]}/{kind.NAME}-index"
        )

    def changes_since(self, baseline: "Release", kind: PageType) -> DataFrame:
        """Return the ``change`` per page in either release. Cached ``kept`` pages stay valid for any ``baseline``."""
        diff_df = diff_fingerprints(
            baseline.index(kind).read(), self.index(kind).read(), kind.KEY
        )
        return diff_df.select(*kind.KEY, "change")

    def _open(self, kind: PageType, *key: str):
        """Fetch a page in at most two lookups. Unknown keys get an empty page, as the last layer has no stale pages."""
        index_entry = (
            self.index(kind).look_up(*key).first() if len(self.layers) > 1 else None
        )
        return self._pages(
            kind, index_entry.layer if index_entry else self.layers[-1]
        ).open(*key)

    def _pages(self, kind: PageType, layer: str) -> EventPages | PlayerPages:
        return kind(self.spark, f"{self.root}/{layer}/{kind.NAME}")


class PageReleases:
    """Versioned releases under one root folder. Superseded layers are retained for active readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, Folder(spark, root)

    def current(self) -> Release | None:
        marker = latest_marker(self.root)
        return marker and Release(self.spark, self.root.path, **marker)

    def refresh(self, analytics: Analytics, most_layers: int = 16) -> Release:
        """Publish a release with exactly the pages of ``analytics``, unless the current release is up to date.

        A page is rebuilt when any of its results is added, changed, reloaded or deleted. A release that would exceed
        ``most_layers`` is fully rebuilt as a single layer. An interrupted run leaves the current release unchanged.
        """
        previous = self.current()
        with analytics.staged(
            Detail.SCORECARDS | Detail.EVENT_FACTS
        ) as staged, scratch_tables(self.spark) as save:

            def compute_fingerprints(kind: PageType) -> DataFrame:
                new_df = kind.stamps(staged)
                return save(
                    diff_fingerprints(previous.index(kind).read(), new_df, kind.KEY)
                    if previous
                    else new_df
                )

            fingerprints = run_in_parallel(
                self.spark,
                *(partial(compute_fingerprints, kind) for kind in PAGE_TYPES),
            )
            if previous and all(
                df.filter("change != 'kept'").isEmpty() for df in fingerprints
            ):
                return previous
            reused_layers = (
                previous.layers
                if previous and len(previous.layers) < most_layers
                else []
            )
            layer = f"layer-{uuid.uuid4().hex}"
            write = partial(self._write_layer, staged, layer, whole=not reused_layers)
            run_in_parallel(
                self.spark,
                *(
                    partial(write, kind, df)
                    for kind, df in zip(PAGE_TYPES, fingerprints)
                ),
            )
        release = Release(
            self.spark,
            self.root.path,
            previous.version + 1 if previous else 1,
            [*reused_layers, layer],
        )
        add_marker(self.root, release.version, layers=release.layers)
        log.info(
            "Released version %d of the pages, in %d layers",
            release.version,
            len(release.layers),
        )
        return release

    def _write_layer(
        self,
        analytics: Analytics,
        layer: str,
        kind: PageType,
        pages: DataFrame,
        *,
        whole: bool,
    ) -> None:
        folder = f"{self.root.path}/{layer}/{kind.NAME}"
        active_df = pages.filter("stamp IS NOT NULL")
        kind.write(
            analytics,
            folder,
            only=None if whole else active_df.filter("change != 'kept'"),
        )
        layer_col = (
            F.lit(layer)
            if whole
            else F.when(F.col("change") == "kept", F.col("layer")).otherwise(layer)
        )
        ClusteredTable.write(
            active_df.select(*kind.KEY, "stamp", layer_col.alias("layer")),
            f"{folder}-index",
            kind.KEY,
        )
