"""Read-only snapshots of Parquet tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators.ordering import desc, top_k_per_group
from tourlake.schemas import RESPONSE_TABLES, STORED_TABLES, Table
from tourlake.session import apply_defaults
from tourlake.sources.files import Folder

REVISION = "revision"


@dataclass(frozen=True)
class Snapshot:
    """A consistent, point-in-time view of the Parquet folders that make up each table.

    A table without a key is the union of its folders. For a keyed table, the first folder is the base and
    the others hold upserts, which are merged on read by keeping the highest ``revision`` per key.
    """

    spark: SparkSession
    folders: Mapping[str, Sequence[str]]

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Create a snapshot of the stored tables and saved responses in a folder, each at ``<table>.parquet``."""
        root = Folder(spark, folder)
        names = (table.name for table in (*STORED_TABLES, *RESPONSE_TABLES))
        paths = {
            name: [f"{root.path}/{name}.parquet"]
            for name in names
            if root.has(f"{name}.parquet")
        }
        if not paths:
            raise FileNotFoundError(f"{root.path} holds none of the tables.")
        return cls(apply_defaults(spark), paths)

    def folders_of(self, table: Table) -> Sequence[str]:
        return self.folders.get(table.name, ())

    def has(self, table: Table) -> bool:
        return bool(self.folders_of(table))

    def with_folders(self, table: Table, *folders: str) -> "Snapshot":
        """Return a copy with the folders of ``table`` replaced. With no folders, the table is empty."""
        return Snapshot(self.spark, {**self.folders, table.name: list(folders)})

    def added_since(self, previous: "Snapshot", *tables: Table) -> "Snapshot | None":
        """Return a snapshot of appends and upserts to ``tables`` since ``previous``, or ``None`` if any was rewritten."""
        added_folders = {}
        for table in tables:
            previous_folders = list(previous.folders_of(table))
            current_folders = list(self.folders_of(table))
            if current_folders[: len(previous_folders)] != previous_folders:
                return None
            added_folders[table.name] = current_folders[len(previous_folders) :]
        return Snapshot(self.spark, added_folders)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. A table that does not exist yet reads as empty."""
        folders = self.folders_of(table)
        if table.key and len(folders) > 1:
            return self._merge(table, folders[0], folders[1:])
        return self.read_history(table)

    def read_history(self, table: Table) -> DataFrame:
        """Read all stored rows of the table, including those superseded by an upsert."""
        folders = self.folders_of(table)
        df = self.spark.read.schema(table.schema).parquet(*folders)
        if not folders:
            return df.limit(0)
        if table.partition:
            # Spark moves partition columns to the end and reads empty partition values as null; undo both.
            partition_expr = f"coalesce({table.partition}, '') AS {table.partition}"
            return df.selectExpr(
                *(
                    partition_expr if name == table.partition else name
                    for name in table.columns
                )
            )
        return df

    def _merge(
        self, table: Table, base_folder: str, upsert_folders: Sequence[str]
    ) -> DataFrame:
        changes_df = self.spark.read.schema(
            f"{table.schema}, {REVISION} bigint"
        ).parquet(*upsert_folders)
        base_df = self.spark.read.schema(table.schema).parquet(base_folder)
        join_condition = F.expr(
            " AND ".join(f"base.{name} <=> changes.{name}" for name in table.key)
        )
        unchanged_df = base_df.alias("base").join(
            changes_df.alias("changes"), join_condition, "left_anti"
        )
        latest_df = (
            top_k_per_group(changes_df, table.key, [desc(REVISION)], 1)
            if len(upsert_folders) > 1
            else changes_df
        )
        return unchanged_df.unionByName(latest_df.selectExpr(*table.columns))
