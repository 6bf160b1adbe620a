"""Build a prefix trie of conversations to find shared prefixes and count the tokens saved by deduplicating them.

A node's key is derived from running sums of hashes of its turns and their depths, so no conversation has to be
collected in one place, however long it is. Subtree totals are computed with a depth-band rollup:

1. Depths are split into bands of fixed height, and each node is exploded only to its ancestors in the same band.
2. The band roots, with their partial totals, form a shallower tree, which is rolled up recursively.
3. Each band root's final total is propagated to its ancestors in the band above.

Each node therefore produces at most ``band_height`` rows, and the number of rounds is logarithmic in the maximum depth.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import (
    CheckpointFn,
    saved_stages,
    with_exclusive_prefix_sums,
    with_range_buckets,
)
from tourlake.llm.mixing import word_count
from tourlake.scratch import truncate_lineage

# Four sums of 31-bit hashes give each prefix a 124-bit fingerprint, and no sum overflows before 2**32 turns.
_LANES, _DROPPED_BITS = ("a", "b", "c", "d"), 33
_NODES_PER_BATCH = 10_000


class Trie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    band_height: int = 8,
) -> Trie:
    """Build a trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    Each node has ``node`` and ``parent`` keys, a ``depth``, the ``turn_digest`` and ``words`` of its last turn,
    ``conv_id`` (the minimum member id), ``parent_conv_id``, ``n_convs`` (the member count) and ``n_children``. Two
    columns aggregate over its subtree, including the node itself: ``n_leaves`` counts leaf nodes, and
    ``saved_tokens`` sums the words saved by storing or computing each node once rather than once per member. The root
    has depth 0 and no turn. Ids in ``conversations`` that have no turns belong only to the root. If there are no
    conversations, there is no root. ``band_height`` does not affect the result.

    Turns are sorted by ``order`` ascending, nulls first, with ties broken by ``turn_digest``. Duplicate rows count as
    separate turns. A null role or text is treated as an empty string. Text is never truncated, and words are split on
    ASCII whitespace. Rows with a null id form one conversation, which is ignored when taking the minimum member id.
    Other input columns are not read.
    """
    if band_height < 2:
        raise ValueError("A band must be at least two levels high.")
    turn_metadata = turns.select(
        F.col(id).alias("conv_id"),
        F.col(order).alias("turn"),
        turn_digest(role, text).alias("turn_digest"),
        word_count(text).alias("words"),
        F.monotonically_increasing_id().alias("row"),
    )
    with saved_stages(turns.sparkSession) as checkpoint:
        turn_metadata = checkpoint(turn_metadata)
        ids = turn_metadata.select("conv_id")
        prefixes = checkpoint(
            _explode_prefixes(
                turn_metadata,
                ids if conversations is None else ids.union(conversations.select(id)),
                checkpoint,
            )
        )
        node_cols = ("node", "parent", "depth", "turn_digest", "words")
        nodes = checkpoint(
            prefixes.groupBy(*node_cols).agg(
                F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
            )
        )
        child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_children")
        )
        nodes = checkpoint(
            nodes.join(child_counts, "node", "left").withColumn(
                "n_children", F.zeroifnull("n_children")
            )
        )

        node_metrics = nodes.selectExpr(
            "node",
            "bigint(n_children = 0) AS n_leaves",
            "(n_convs - 1) * words AS saved_tokens",
        )
        [(max_depth,)] = nodes.selectExpr("coalesce(max(depth), 0)").collect()
        totals = subtree_totals(
            prefixes, node_metrics, max_depth, band_height, checkpoint
        )
        # Both join sides are checkpointed so AQE can split skewed partitions when a parent has many children.
        with_parents = nodes.join(
            nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
            "parent",
            "left",
        )
        terminal_nodes = prefixes.groupBy("conv_id").agg(
            F.max_by("node", "depth").alias("node")
        )
        return Trie(
            truncate_lineage(with_parents.join(totals, "node")),
            truncate_lineage(terminal_nodes),
        )


def turn_digest(role: str = "role", text: str = "text") -> Column:
    """Return the SHA-256 of a turn encoded as ``<length of role>:<role><text>``."""
    role_col, text_col = (F.coalesce(name, F.lit("")) for name in (role, text))
    return F.unhex(
        F.sha2(F.concat(F.length(role_col), F.lit(":"), role_col, text_col), 256)
    )


def with_turns(
    trie: Trie, turns: DataFrame, *, role: str = "role", text: str = "text"
) -> DataFrame:
    """Join each node to the ``role`` and full ``text`` of its last turn, from the ``turns`` used to build the trie.

    This deduplicates shared prefixes losslessly: to reconstruct a conversation, reverse the path from its terminal
    node to the root. Only the root has a null role and text. Duplicate turns are combined before their text is
    shuffled.
    """
    distinct_turns = (
        turns.select(*(F.coalesce(name, F.lit("")) for name in (role, text)))
        .toDF("role", "text")
        .distinct()
    )
    # Both join sides are checkpointed so AQE can split skewed partitions when many nodes end in the same turn.
    return trie.nodes.join(
        truncate_lineage(distinct_turns.withColumn("turn_digest", turn_digest())),
        "turn_digest",
        "left",
    )


def subtree_totals(
    paths: DataFrame,
    node_metrics: DataFrame,
    max_depth: int,
    band_height: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Sum the metric columns of ``node_metrics`` over the subtree of each ``node``.

    ``paths`` holds paths from the root that cover the tree: a ``node`` and its ``parent`` per ``conv_id`` and ``depth``.
    """
    metric_cols = [name for name in node_metrics.columns if name != "node"]

    def add_to_ancestors(descendants: DataFrame, base_totals: DataFrame) -> DataFrame:
        contributions = descendants.select(
            F.explode("ancestors").alias("node"), *metric_cols
        ).unionByName(base_totals)
        return contributions.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )

    # Collect each node's ancestors within its band. For a band root, collect those in the entire band above.
    band_window = Window.partitionBy(
        "conv_id", F.expr(f"(depth - 1) div {band_height:d}")
    ).orderBy("depth")
    paths_with_ancestors = paths.select(
        "conv_id",
        "depth",
        "node",
        F.collect_list("parent").over(band_window).alias("ancestors"),
    )
    is_band_root = F.col("depth") % band_height == 0
    node_ancestors = checkpoint(
        paths_with_ancestors.select(
            "node", "ancestors", is_band_root.alias("is_band_root")
        ).distinct()
    )
    band_totals = add_to_ancestors(
        node_metrics.join(node_ancestors.filter("NOT is_band_root"), "node"),
        node_metrics,
    )
    if max_depth < band_height:
        return band_totals

    band_totals = checkpoint(band_totals)
    band_roots = node_ancestors.filter("is_band_root")
    band_root_paths = paths_with_ancestors.filter(is_band_root).selectExpr(
        "conv_id",
        f"depth div {band_height:d} AS depth",
        "node",
        "get(ancestors, 0) AS parent",
    )
    partial_totals = checkpoint(band_totals.join(band_roots, "node", "left_semi"))
    band_root_totals = subtree_totals(
        checkpoint(band_root_paths),
        partial_totals,
        max_depth // band_height,
        band_height,
        checkpoint,
    )
    return add_to_ancestors(band_root_totals.join(band_roots, "node"), band_totals)


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the sorted, comma-separated ids of conversations ending there.

    Many conversations may be identical, so their ids are sorted and concatenated in parallel within range buckets.
    Hashing cannot be parallelised, so only the resulting chunks are streamed through it. Null ids are excluded.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_id_chunks(node: bytes, chunks: Iterator[dict]) -> dict:
            hasher = sha256()
            for i, chunk in enumerate(chunks):
                hasher.update(b"," + chunk["ids"] if i else chunk["ids"])
            return {"node": node, "ends_sha256": hasher.hexdigest()}

        rows = (row for batch in batches for row in batch.to_pylist())
        digest_rows = (
            hash_id_chunks(*node_group)
            for node_group in groupby(rows, lambda row: row["node"])
        )
        while output_rows := list(islice(digest_rows, _NODES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows)

    with saved_stages(trie.ends.sparkSession) as checkpoint:
        bucketed = with_range_buckets(
            trie.ends.filter("conv_id IS NOT NULL"),
            F.struct("node", "conv_id"),
            checkpoint,
        )
        ids_expr = F.expr(
            "binary(array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')) AS ids"
        )
        id_chunks = (
            bucketed.groupBy("node", "_slice")
            .agg(ids_expr)
            .repartition("node")
            .sortWithinPartitions("node", "_slice")
        )
        end_digests = truncate_lineage(
            id_chunks.select("node", "ids").mapInArrow(
                hash_partition, "node binary, ends_sha256 string"
            )
        )
    return trie.nodes.join(end_digests, "node", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _explode_prefixes(
    turn_metadata: DataFrame, ids: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return one row per conversation and depth, including the root, with that prefix's ``node`` and ``parent``."""
    indexed = with_exclusive_prefix_sums(
        turn_metadata,
        ["conv_id"],
        ["turn", "turn_digest", "row"],
        checkpoint,
        earlier=F.lit(1),
    )
    indexed = checkpoint(
        indexed.selectExpr("conv_id", "earlier + 1 AS depth", "turn_digest", "words")
    )
    lane_hashes = {
        lane: F.expr(f"xxhash64('{lane}', depth, turn_digest) >>> {_DROPPED_BITS}")
        for lane in _LANES
    }
    prefixes = with_exclusive_prefix_sums(
        indexed, ["conv_id"], ["depth"], checkpoint, **lane_hashes
    ).select(
        *indexed.columns,
        _node_key(
            F.col("depth"),
            *(F.col(lane) + lane_hash for lane, lane_hash in lane_hashes.items()),
        ).alias("node"),
        _node_key(F.col("depth") - 1, *_LANES).alias("parent"),
    )
    root_key = _node_key(*[F.lit(0)] * (len(_LANES) + 1))
    root_rows = ids.distinct().withColumns(
        {"depth": F.lit(0), "words": F.lit(0), "node": root_key}
    )
    return prefixes.unionByName(root_rows, allowMissingColumns=True)


def _node_key(*depth_and_sums: str | Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *depth_and_sums)))
