"""DataFrame utilities shared across operators: checkpointing, row ids and prefix sums."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourlake.scratch import truncate_lineage, shared_folder
from tourlake.sources.files import Folder

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the Parquet writer must check its buffer size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SLICES_PER_TASK = 16
_MOST_SLICES = 100_000
_FEWEST_SLICE_ROWS = 8

# Per session: the number of checkpoint writes in progress and the original shuffle cleanup setting.
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_WRITERS_LOCK = threading.Lock()


@contextmanager
def saved_stages(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to the shared folder. Checkpoints last until the context exits.

    A checkpoint survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    with Folder(spark, shared_folder(spark)).temporary() as checkpoint_dir:

        def save(rows: DataFrame) -> DataFrame:
            path = f"{checkpoint_dir}/{uuid.uuid4().hex}"
            with _shuffle_cleanup_enabled(spark):
                rows.write.options(**_PARQUET_OPTIONS).parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield save


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_valid_utf8(text: str | Column) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def fingerprint(*columns: str | Column) -> Column:
    """Return a 128-bit hash of the columns, wide enough that collisions are negligible in any corpus."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def index_input_rows(rows: DataFrame, **derived: Column) -> DataFrame:
    """Checkpoint ``rows`` with a unique ``row`` id, the ``derived`` columns, and the input columns nested in ``given``.

    This distinguishes duplicate rows and avoids name collisions between the caller's and the operator's columns.
    """
    derived_columns = (column.alias(name) for name, column in derived.items())
    indexed = rows.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("given"),
        *derived_columns,
    )
    return truncate_lineage(indexed)


def join_results_to_input(indexed: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` back to the input on ``row``. Result columns replace input columns of the same name."""
    result_columns = [name for name in results.columns if name != "row"]
    joined = indexed.select("row", "given").join(truncate_lineage(results), "row")
    conflicts = [
        f"`{name}`"
        for name in indexed.schema["given"].dataType.names
        if name.lower() in result_columns
    ]
    return joined.selectExpr(
        f"given.* EXCEPT ({', '.join(conflicts)})" if conflicts else "given.*",
        *result_columns,
    )


def with_exclusive_prefix_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    save: CheckpointFn,
    **values: Column,
) -> DataFrame:
    """Add a column for each of ``values`` with its sum over the group's preceding rows in ascending ``order``.

    Groups may be of any size, but ``order`` must have no ties. Rows are split into range buckets and summed within
    each bucket, and a group that continues from earlier buckets is offset by its total there. At most one group per
    bucket needs an offset, which bounds the broadcast size. ``rows`` is shuffled once but scanned several times, so
    it should come from checkpointed data.
    """
    keys = {"_group": F.struct(*group or [F.lit(0)]), "_key": F.struct(*group, *order)}
    bucketed = with_range_buckets(rows.withColumns(keys), F.col("_key"), save)
    totals = bucketed.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    bucket_window = _preceding_rows(Window.partitionBy("_group").orderBy("_slice"))
    offsets = totals.select(
        "_group",
        "_slice",
        F.count("*").over(bucket_window).alias("_earlier"),
        F.struct(
            *(F.sum(name).over(bucket_window).alias(name) for name in values)
        ).alias("_carried"),
    ).filter("_earlier > 0")
    row_window = _preceding_rows(Window.partitionBy("_group", "_slice").orderBy("_key"))
    prefix_sums = {
        name: F.zeroifnull(F.sum(value).over(row_window))
        + F.zeroifnull(f"_carried.{name}")
        for name, value in values.items()
    }
    result = bucketed.join(
        F.broadcast(offsets), ["_group", "_slice"], "left"
    ).withColumns(prefix_sums)
    return result.drop(*keys, "_slice", "_earlier", "_carried")


def with_range_buckets(df: DataFrame, key: Column, save: CheckpointFn) -> DataFrame:
    """Add ``_key`` and its range bucket index, ``_slice``. Bucket boundaries are a bounded sample of the keys."""
    keyed = df.withColumn("_key", key)
    num_rows = keyed.count()
    num_buckets = min(
        _SLICES_PER_TASK * shuffle_partitions(keyed.sparkSession),
        _MOST_SLICES,
        num_rows // _FEWEST_SLICE_ROWS,
    )
    sample = (
        keyed.select("_key")
        .filter(F.xxhash64("_key") % (num_rows // (num_buckets + 1) + 1) == 0)
        .limit(2 * num_buckets + 1)
    )
    boundaries = save(sample.agg(F.sort_array(F.collect_list("_key")).alias("borders")))
    bucketed = keyed.withColumns({"_borders": boundaries.scalar(), "_slice": F.lit(0)})
    for bit in reversed(range((2 * num_buckets + 1).bit_length())):
        reaches_boundary = f"get(_borders, _slice + {2**bit - 1}) <= _key"
        bucketed = bucketed.withColumn(
            "_slice", F.expr(f"_slice + IF({reaches_boundary}, {2**bit}, 0)")
        )
    return bucketed.drop("_borders")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Spark only offers a session-wide setting. It does not affect results, and the last active writer restores it.
    """
    with _WRITERS_LOCK:
        num_writers, original_setting = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writers[spark] = num_writers + 1, original_setting
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            if remaining_writers := _active_writers.pop(spark)[0] - 1:
                _active_writers[spark] = remaining_writers, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def _preceding_rows(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
