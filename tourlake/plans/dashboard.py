"""Refresh the dashboard's JSON from the published tables, re-exporting only when they have changed.

Each export is written to its own immutable folder. A small versioned marker, renamed into place last, records the
folder name and the dataset signature. Readers therefore see either the old export or the new one, never a mix.
"""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.plans.analytics import PublishedAnalytics
from tourlake.plans.exports import export_dashboard
from tourlake.quality.health import dataset_signature
from tourlake.sources.exports import read_json
from tourlake.sources.files import Folder
from tourlake.sources.markers import add_marker, latest_marker
from tourlake.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

# Signature fields computed from the published results.
_RESULT_METRICS = ("player_rows", "team_rows", "latest_result_at")


@dataclass(frozen=True)
class Export:
    """A completed export: its folder ``name`` and the ``signature`` of the exported snapshot."""

    version: int
    name: str
    signature: Mapping[str, int | None]


class DashboardExports:
    """Versioned exports under one root folder. Superseded exports are retained for readers that still have them open."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, Folder(spark, root)
        self._counted: dict[tuple[str, ...], dict[str, int | None]] = {}

    def current(self) -> Export | None:
        marker = latest_marker(self.root)
        return marker and Export(**marker)

    def read(self, export: Export, dataset: str, fields: str) -> DataFrame:
        return read_json(
            self.spark, f"{self.root.path}/{export.name}/{dataset}", fields
        )

    def refresh(self, state: Snapshot) -> str:
        """Export the snapshot ``state`` if needed, and return ``not_ready``, ``unchanged`` or ``exported``.

        Results and the player directory come from the published tables, so unpublished loads neither appear in nor
        trigger an export. The warehouse is only read, and nothing is written unless an export is needed.
        """
        if not state.has(schemas.PLAYER_RESULTS):
            return "not_ready"
        published = PublishedAnalytics(state)
        previous = self.current()
        signature = self._signature(published)
        if previous and previous.signature == signature:
            return "unchanged"
        export = Export(
            previous.version + 1 if previous else 1,
            f"export-{uuid.uuid4().hex}",
            signature,
        )
        export_dashboard(published, f"{self.root.path}/{export.name}")
        add_marker(self.root, **asdict(export))
        log.info("Exported the dashboard as %s", export)
        return "exported"

    def _signature(self, published: PublishedAnalytics) -> dict[str, int | None]:
        """Compute the signature's counts and timestamps, using epoch microseconds to be time zone independent.

        Published folders are immutable, so result metrics cached by the previous refresh are reused without a rescan.
        """
        snapshot = published.snapshot
        folders = (
            *snapshot.folders_of(schemas.PLAYER_RESULTS),
            *snapshot.folders_of(schemas.TEAM_RESULTS),
        )
        cached_metrics = self._counted.get(folders, {})
        results = (
            published.results().limit(0) if cached_metrics else published.results()
        )
        signature_df = dataset_signature(
            results, published.read(schemas.RAW_SCHEDULES), published.directory()
        )
        numeric_exprs = (
            f"unix_micros({name}) AS {name}" if dtype == "timestamp" else name
            for name, dtype in signature_df.dtypes
        )
        signature = (
            signature_df.selectExpr(*numeric_exprs).first().asDict() | cached_metrics
        )
        self._counted = {folders: {name: signature[name] for name in _RESULT_METRICS}}
        return signature
