"""Two storage layouts that support point lookups by key without a full scan or file listing.

Both write to a new folder and create a small metadata file last, so any store that can be opened is complete.
"""

import json
import math
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tourlake.operators.relational import filter_by_values, summarise
from tourlake.sources.exports import read_json, write_json
from tourlake.sources.files import Folder

DOCUMENTS_PER_BUCKET = 1000
ROW_GROUP_BYTES = 1 << 20

_LAYOUT_FILE = "layout.json"
_MIN_BUCKETS = 16


class _KeyedStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Folder(spark, folder)
        if not self.root.has(_LAYOUT_FILE):
            raise FileNotFoundError(
                f"Nothing has been written to {self.root.path} yet."
            )
        self.layout = json.loads(self.root.read_text(_LAYOUT_FILE))
        self.schema = StructType.fromJson(self.layout["schema"])

    @classmethod
    def _described(cls, rows: DataFrame, folder: str, **layout):
        spark = rows.sparkSession
        Folder(spark, folder).write_text(
            _LAYOUT_FILE, json.dumps({**layout, "schema": rows.schema.jsonValue()})
        )
        return cls(spark, folder)

    def _wanted(self, values: Sequence[str]) -> dict[str, list[str]]:
        if len(values) != len(self.layout["key"]):
            raise ValueError(f"The key is {', '.join(self.layout['key'])}.")
        return {name: [value] for name, value in zip(self.layout["key"], values)}


class DocumentBuckets(_KeyedStore):
    """Nested documents stored as compressed JSON Lines, hash-bucketed by key.

    A document is in ``documents/bucket=<n>``, where n is the CRC-32 of its key values, joined by slashes, modulo the
    number of buckets. This lets clients locate a document without Spark.
    """

    @classmethod
    def write(
        cls, documents: DataFrame, folder: str, key: Sequence[str], expected: int
    ) -> "DocumentBuckets":
        """Write one file per bucket. The bucket count scales with the ``expected`` document count to limit bucket size."""
        num_buckets = max(math.ceil(expected / DOCUMENTS_PER_BUCKET), _MIN_BUCKETS)
        bucket_expr = (
            f"crc32(binary(concat_ws('/', {', '.join(key)}))) % {num_buckets} AS bucket"
        )
        write_json(
            documents.selectExpr("*", bucket_expr).repartition("bucket"),
            f"{folder}/documents",
            "bucket",
        )
        return cls._described(documents, folder, key=key, buckets=num_buckets)

    def read(self) -> DataFrame:
        return read_json(self.spark, f"{self.root.path}/documents", self.schema).drop(
            "bucket"
        )

    def look_up(self, *values: str) -> DataFrame:
        """Read the documents with this key from a single bucket. Non-matching lines are parsed only up to their key."""
        bucket_path = f"documents/bucket={zlib.crc32('/'.join(values).encode()) % self.layout['buckets']}"
        paths = (
            [f"{self.root.path}/{bucket_path}"] if self.root.has(bucket_path) else []
        )
        return filter_by_values(
            read_json(self.spark, paths, self.schema), **self._wanted(values)
        )


class ClusteredTable(_KeyedStore):
    """Parquet sorted by key across files, with small row groups and a min/max key index for file pruning."""

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        folder: str,
        key: Sequence[str],
        secondary_sort: Sequence[str] = (),
    ) -> "ClusteredTable":
        """Write rows range-partitioned by ``key`` and ``secondary_sort``, so that a skewed key is split across tasks."""
        sorted_df = rows.repartitionByRange(*key, *secondary_sort).sortWithinPartitions(
            *key, *secondary_sort
        )
        sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{folder}/rows"
        )
        written_df = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{folder}/rows"
        )
        keys = written_df.selectExpr(
            "_metadata.file_name", f"struct({', '.join(key)}) AS key"
        )
        summarise(
            keys, ["file_name"], "min(key) AS lowest", "max(key) AS highest"
        ).write.parquet(f"{folder}/ranges")
        return cls._described(rows, folder, key=key)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root.path}/rows")

    def look_up(self, *values: str) -> DataFrame:
        """Return the rows with this key, pruning files and row groups whose key range excludes it."""
        key_filter = self._wanted(values)
        key = F.struct(
            *(F.lit(value).alias(name) for name, [value] in key_filter.items())
        )
        ranges = self.spark.read.parquet(f"{self.root.path}/ranges")
        files = ranges.filter(key.between(F.col("lowest"), F.col("highest"))).collect()
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.root.path}/rows/{f.file_name}" for f in files)
        )
        return filter_by_values(df, **key_filter)
