"""A warehouse of plain Parquet folders with atomic commits.

Data folders are immutable. A small versioned manifest lists the folders of every table, and a change
becomes visible when the next manifest is renamed into place. A job that fails before then leaves only
unreferenced files. The file system must support atomic renames, as HDFS, ABFS and GCS do.
"""

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tourlake.schemas import STORED_TABLES, Table
from tourlake.session import apply_defaults
from tourlake.sources.files import Folder
from tourlake.sources.snapshot import REVISION, Snapshot

# A writer that has not committed for this long is assumed to have failed, and its lease expires.
DEFAULT_LEASE = timedelta(hours=12)
# Upserts only write the changed rows. After this many, they are compacted into the table's base.
_UPSERTS_BEFORE_COMPACTION = 16


class WarehouseBusy(RuntimeError):
    """Another run holds, or has taken over, the write lock."""


@dataclass(frozen=True)
class StagedWrite:
    """Uncommitted rows, written to their own folder and not yet visible to readers."""

    table: Table
    folder: str
    replaces: bool


class Warehouse:
    """A single-writer warehouse with snapshot isolation for concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = Folder(spark, root)

    def exists(self) -> bool:
        return self.root.has("manifests")

    def create(self, adopt: Snapshot | None = None) -> "Warehouse":
        """Create the warehouse and any missing stored tables. See ``writing`` for details."""
        with self.writing(adopt=adopt):
            return self

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed state. Later commits do not affect it."""
        return Snapshot(self.spark, self._latest_manifest()["tables"])

    @contextmanager
    def writing(
        self, *, adopt: Snapshot | None = None, lease: timedelta = DEFAULT_LEASE
    ) -> Iterator["Writer"]:
        """Acquire the exclusive write lock and yield a writer, creating the warehouse if needed.

        Missing stored tables start empty or are initialized from ``adopt``, whose files are referenced in
        place and never modified. If the current writer has not committed within ``lease``, its lock is
        taken over and its next commit fails.
        """
        manifest = self._latest_manifest()
        if (
            manifest["writer"]
            and time.time() - manifest["committed_at"] < lease.total_seconds()
        ):
            raise WarehouseBusy(
                f"{self.root.path} is being written by {manifest['writer']}."
            )
        external_tables = {
            table.name: adopt.folders_of(table)
            for table in STORED_TABLES
            if adopt and adopt.has(table)
        }
        writer = Writer(
            self.root,
            Snapshot(self.spark, external_tables | manifest["tables"]),
            manifest["version"],
        )
        writer.commit()
        try:
            yield writer
        finally:
            writer.release()

    def _latest_manifest(self) -> dict:
        name = self.root.last_name("manifests/*.json")
        if name is None:
            return {"version": 0, "writer": None, "tables": {}}
        return json.loads(self.root.read_text(f"manifests/{name}"))


class Writer:
    """Stages rows and commits them. ``snapshot`` is the state as of its last commit."""

    def __init__(self, root: Folder, snapshot: Snapshot, version: int):
        self.spark = snapshot.spark
        self.snapshot = snapshot
        self._root = root
        self._version = version

    def read(self, table: Table) -> DataFrame:
        return self.snapshot.read(table)

    def stage(
        self, table: Table, rows: DataFrame, *, replace: bool = False
    ) -> StagedWrite:
        """Stage rows to commit as an append, an upsert if the table has a key, or an overwrite if ``replace`` is set."""
        folder = (
            f"{self._root.path}/{table.name}/{self._version:010d}-{uuid.uuid4().hex}"
        )
        revision_exprs = (
            [f"{len(self.snapshot.folders_of(table))}L AS {REVISION}"]
            if table.key
            else []
        )
        rows.selectExpr(*table.columns, *revision_exprs).write.parquet(
            folder, partitionBy=table.partition
        )
        return StagedWrite(table, folder, replace)

    def read_back(self, staged: StagedWrite) -> DataFrame:
        """Read only the staged rows from their files."""
        return self.snapshot.with_folders(staged.table, staged.folder).read(
            staged.table
        )

    def preview(self, changes: Iterable[StagedWrite]) -> Snapshot:
        """Return the snapshot that would result from committing ``changes``."""
        state = self.snapshot
        for change in changes:
            retained_folders = () if change.replaces else state.folders_of(change.table)
            state = state.with_folders(change.table, *retained_folders, change.folder)
        return state

    def commit(self, *changes: StagedWrite) -> None:
        """Commit all ``changes`` atomically."""
        state = self.preview(changes)
        for table in {change.table for change in changes if change.table.key}:
            if len(state.folders_of(table)) > _UPSERTS_BEFORE_COMPACTION:
                state = state.with_folders(
                    table, self.stage(table, state.read(table), replace=True).folder
                )
        self._write_manifest(state, self.spark.sparkContext.applicationId)

    def release(self) -> None:
        """Release the write lock, unless another run has already taken it over."""
        with suppress(WarehouseBusy):
            self._write_manifest(self.snapshot, writer=None)

    def _write_manifest(self, state: Snapshot, writer: str | None) -> None:
        version = self._version + 1
        manifest = {
            "version": version,
            "writer": writer,
            "committed_at": time.time(),
            "tables": state.folders,
        }
        temp_path = f"manifests/{uuid.uuid4().hex}.draft"
        self._root.write_text(temp_path, json.dumps(manifest, indent=1))
        if not self._root.move(temp_path, f"manifests/{version:010d}.json"):
            raise WarehouseBusy(f"Another run has taken over {self._root.path}.")
        self._version, self.snapshot = version, state
