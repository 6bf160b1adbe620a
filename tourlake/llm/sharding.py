"""Partition rows into byte-balanced shards, the leaves of a k-d tree over metadata. Uses only DataFrame functions.

A node that spans multiple shards is split along its widest dimension at the byte-weighted median (or the matching
quantile for an odd shard count). All nodes on a level are split at once using exact distributed prefix sums, so data
skew does not affect the cost of a level. Each level is checkpointed, without the caller's columns, so the query plan
does not grow with the depth of the tree.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tourlake.llm.frames import (
    CheckpointFn,
    join_results_to_input,
    index_input_rows,
    saved_stages,
    with_exclusive_prefix_sums,
)

# Keeping a group intact shifts a split by up to half the group's size. The allowed shift is this fraction of a shard
# or the size of the largest row, whichever is greater.
_BALANCE_TOLERANCE = 0.05
# A level has at most one node per shard. Broadcast the nodes up to this shard count; above it, use a shuffle join.
_MAX_BROADCAST_NODES = 500_000


def stored_bytes(text: str | Column) -> Column:
    """Return a text's stored size: its UTF-8 byte length (0 if null) plus one separator byte."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    size: Column,
    group: Column,
    id: str = "doc_id",
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard, ordered by ``id``). Both are zero-based and contiguous.

    Pass either the number of ``shards`` or ``target_bytes``, an upper bound on the mean shard size. Each dimension's
    width is normalized by its width over the whole table. Numbers, dates and timestamps keep their order; other types
    are hashed, which co-locates equal values. Null and non-finite values sort first and do not affect the width.

    Rows in the same ``group``, such as duplicate texts, all use the group's minimum metadata coordinates, so they are
    adjacent in every split. A group is split only if a median falls inside it and keeping it intact could unbalance a
    shard. Ties are broken by group and ID, and duplicate rows get distinct slots. A null or negative size is treated
    as 0. Small inputs may leave shards empty. Existing ``shard`` and ``slot`` columns are overwritten; all other
    columns are preserved.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive number of shards or target bytes."
        )
    point = F.array(*(_coordinate(docs, name) for name in dimensions))
    row_bytes = F.greatest(size.cast("long"), F.lit(0))
    indexed = index_input_rows(
        docs, id=F.col(id), bytes=row_bytes, group=F.struct(group), point=point
    )
    with saved_stages(docs.sparkSession) as checkpoint:
        rows = checkpoint(indexed.drop("given"))
        [(total_bytes, max_row_bytes)] = rows.selectExpr(
            "coalesce(sum(bytes), 0)", "coalesce(max(bytes), 0)"
        ).collect()
        shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
        rows = checkpoint(
            _with_assignment_units(
                rows,
                2 * max(max_row_bytes, _BALANCE_TOLERANCE * total_bytes / shards),
                checkpoint,
            )
        )
        units = rows.groupBy("unit").agg(
            F.sum("bytes").alias("bytes"), F.min("point").alias("point")
        )
        assigned = rows.select("row", "id", "unit").join(
            _assign_leaf_shards(units, len(dimensions), shards, checkpoint), "unit"
        )
        with_slots = with_exclusive_prefix_sums(
            checkpoint(assigned.drop("unit")),
            ["shard"],
            ["id", "row"],
            checkpoint,
            slot=F.lit(1),
        )
        return join_results_to_input(indexed, with_slots.select("row", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    data_type = docs.select(col_name).schema[0].dataType
    if isinstance(data_type, DateType):
        return F.unix_date(col_name).cast("double")
    if isinstance(data_type, (NumericType, BooleanType, TimestampType)):
        value = F.col(col_name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.when(F.isnotnull(col_name), F.xxhash64(col_name).cast("double"))


def _with_assignment_units(
    rows: DataFrame, max_group_bytes: float, checkpoint: CheckpointFn
) -> DataFrame:
    """Add the shard assignment key ``unit``: the row's group, or the row itself if that exceeds ``max_group_bytes``.

    Rows of an oversized group all use the group's minimum ``point``.
    """
    groups = rows.groupBy("group").agg(
        (F.sum("bytes") > max_group_bytes).alias("heavy"),
        F.min("point").alias("shared"),
    )
    unit_expr = "struct(`group`, IF(heavy, id, NULL) AS id, IF(heavy, row, NULL) AS row) AS unit"
    flagged = rows.join(checkpoint(groups.filter("heavy")), "group", "left")
    return flagged.selectExpr(
        "row", "id", "bytes", "coalesce(shared, point) AS point", unit_expr
    )


def _assign_leaf_shards(
    units: DataFrame, n_dimensions: int, shards: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Assign each unit to a shard. A tree node is identified by its first ``shard`` and spans ``leaves`` shards."""
    units = checkpoint(units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)}))
    if n_dimensions == 1:
        # Every split uses the same dimension, so a single prefix sum gives the medians for all levels.
        [(total_bytes,)] = units.selectExpr("greatest(sum(bytes), 1)").collect()
        offsets = with_exclusive_prefix_sums(
            units, [], ["point", "unit"], checkpoint, before=F.col("bytes")
        )
        return offsets.selectExpr(
            "unit",
            f"int(least((before + bytes / 2) / {total_bytes} * leaves, leaves - 1)) AS shard",
        )
    widths = [
        F.expr(f"coalesce(max(point[{d}]) / 2 - min(point[{d}]) / 2, 0)")
        for d in range(n_dimensions)
    ]
    relative_widths = F.array(
        *(
            width / (full_width or 1)
            for width, full_width in zip(widths, units.agg(*widths).first())
        )
    )
    widest_dim = F.array_position(relative_widths, F.array_max(relative_widths)).cast(
        "int"
    )
    maybe_broadcast = F.broadcast if shards <= _MAX_BROADCAST_NODES else lambda df: df
    for _ in range((shards - 1).bit_length()):
        nodes = checkpoint(
            units.groupBy("shard").agg(
                F.sum("bytes").alias("node_bytes"), widest_dim.alias("widest")
            )
        )
        sort_key = F.expr("struct(element_at(point, widest) AS value, unit)")
        offsets = with_exclusive_prefix_sums(
            units.join(maybe_broadcast(nodes), "shard"),
            ["shard"],
            [sort_key],
            checkpoint,
            before=F.col("bytes"),
        )
        left_units = offsets.filter(
            "before + bytes / 2 < node_bytes * (leaves div 2 / leaves)"
        )
        splits = checkpoint(
            nodes.join(
                left_units.groupBy("shard").agg(F.max(sort_key).alias("median")),
                "shard",
                "left",
            )
        )
        with_side = units.join(maybe_broadcast(splits), "shard").withColumn(
            "goes_left", sort_key <= F.col("median")
        )
        child_exprs = (
            "int(IF(goes_left, shard, shard + leaves div 2)) AS shard",
            "int(IF(goes_left, leaves div 2, leaves - leaves div 2)) AS leaves",
        )
        units = checkpoint(with_side.selectExpr("unit", "bytes", "point", *child_exprs))
    return units.select("unit", "shard")
