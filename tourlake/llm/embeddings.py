"""Find near-duplicate embeddings with a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each tree level has its own random direction. A node is split where few candidate pairs remain and few points lie
within linking distance of the split. This picks the median for smooth data and avoids splitting dense clusters.
The points nearest the split spill into both children, capped at 10% of the node. A node that no direction splits
cheaply, such as a cluster of near duplicates, becomes a leaf regardless of size. Pairs within a leaf are compared
exactly, in tiles of bounded size. All trees are built together, with one aggregation and join per level.

Recall is estimated with probes: synthetic neighbors at exactly the threshold, which are routed through the splits
without affecting them. Trees are added until enough probes share a leaf with their source point.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm import graph, words
from tourlake.llm.frames import CheckpointFn, fingerprint, saved_stages
from tourlake.operators.bloom import bloom_prefilter
from tourlake.scratch import truncate_lineage

_MIN_BAND_WIDTH = 0.01
# Projections are quantized to this many steps per half band. A band is the maximum distance of linked unit vectors.
_HALF_BAND = 4
# A split must leave less than this fraction of a node's pairs, even if the whole band around it spills.
_MAX_CHILD_FRACTION = 0.9
_MAX_SPILL_FRACTION = 0.1
_MAX_SPLIT_ATTEMPTS = 3
_NUM_PROBES = 2000


def embedding_duplicates(
    vectors: DataFrame,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    trees: int = 8,
    leaf_size: int = 128,
    recall: float = 0.93,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``threshold``, computed in double precision.

    Returns one row per input row: ``id``, ``n_links`` (number of directly linked rows), ``component_id`` (minimum ID
    in its connected component) and ``kept`` (whether its ID equals ``component_id``). Other columns are not read.

    Only rows with the same non-null ``within`` value and vector dimension are compared. Vectors that are null, empty
    or zero, or have a null or non-finite element, are never linked. Repeated rows are treated as ordinary duplicates.
    A null ID is never the minimum. There are no false positives. The forest starts with ``trees`` trees and grows
    until it reaches the target ``recall`` for pairs exactly at the threshold; recall is higher for closer pairs.
    """
    if not 0 < threshold <= 1 or not 0 <= recall < 1 or min(trees, leaf_size) < 1:
        raise ValueError(
            "The threshold must be in (0, 1], the recall in [0, 1), and trees and leaf size at least 1."
        )
    inputs = vectors.select(id, vector, within or F.lit(0)).toDF(
        "id", "vector", "scope"
    )
    is_valid = F.expr(
        "scope IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    with saved_stages(vectors.sparkSession) as save:
        fingerprinted = save(
            inputs.select(
                "id",
                F.when(is_valid, fingerprint("scope", "vector")).alias("fingerprint"),
                F.xxhash64("scope", F.size("vector")).alias("root"),
                "vector",
            )
        )
        members = fingerprinted.select("id", "fingerprint")
        nodes = graph.to_nodes(members, save)
        distinct_vectors = (
            fingerprinted.drop("id")
            .filter("fingerprint IS NOT NULL")
            .dropDuplicates(["fingerprint"])
        )
        points = save(
            distinct_vectors.join(nodes, "fingerprint").select(
                "node", "copies", "root", "vector"
            )
        )
        band_width = max(math.sqrt(2 - 2 * threshold), _MIN_BAND_WIDTH)
        leaves = build_forest_leaves(
            points, trees, leaf_size, band_width, seed, save, recall
        )
        links = save(_verify_candidate_pairs(points, leaves, threshold))
        labelled = graph.label_members(members, nodes, links, save)
        result = labelled.selectExpr(
            "id", "n_links", "component_id", "id <=> component_id"
        )
        return truncate_lineage(result.toDF(id, "n_links", "component_id", "kept"))


def build_forest_leaves(
    points: DataFrame,
    trees: int,
    leaf_size: int,
    band_width: float,
    seed: int,
    save: CheckpointFn,
    recall: float = 0,
) -> DataFrame:
    """Build the forest and return one row per ``node`` and leaf ``cell`` containing it, with the leaf's ``size``."""
    [(max_root_size, num_points)] = (
        points.groupBy("root")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .fillna(0)
        .collect()
    )
    # Spill, unbalanced splits and poor directions require more levels than a balanced tree.
    max_depth = (
        2 * math.ceil(math.log2(max(max_root_size / leaf_size, 1)))
        + _MAX_SPLIT_ATTEMPTS
    )
    flagged_points = points.selectExpr(
        "*",
        "xxhash64(vector) AS draw",
        f"draw % {num_points // _NUM_PROBES + 1} = 0 AS probed",
    )
    leaf_batches, trees_built = [], 0
    while trees > trees_built:
        roots = save(
            _project_points(
                flagged_points, range(trees_built, trees), max_depth, band_width, seed
            )
        )
        leaf_batches.append(save(_grow_trees(roots, max_depth, leaf_size, save)))
        leaves = reduce(DataFrame.unionByName, leaf_batches)
        trees_built = trees
        miss_rate = _probe_miss_rate(leaves)
        if miss_rate > 1 - recall:
            trees = math.ceil(
                trees_built * math.log(1 - recall) / math.log(min(miss_rate, 0.9))
            )
    return leaves.filter("node >= 0")


def _project_points(
    points: DataFrame, trees: range, max_depth: int, band_width: float, seed: int
) -> DataFrame:
    """Return the root cell and per-level quantized projections for each point and tree. Probe node IDs are negative."""
    cosine = 1 - band_width**2 / 2
    step_width = band_width / 2 / _HALF_BAND

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                nodes, unit_vectors = dim_batch["node"].to_numpy(), _normalise_rows(
                    dim_batch["vector"]
                )
                probe_indices = (
                    np.flatnonzero(dim_batch["probed"]) if dim > 1 else np.zeros(0, int)
                )
                probe_seeds = dim_batch["draw"].to_numpy().view(np.uint64)
                probe_vectors = [
                    _make_vector_at_cosine(unit_vectors[i], cosine, probe_seeds[i])
                    for i in probe_indices
                ]
                directions = np.random.default_rng([seed, trees.start]).standard_normal(
                    (dim, len(trees) * max_depth)
                )
                steps = np.floor(
                    np.vstack([unit_vectors, *probe_vectors]) @ directions / step_width
                ).astype(np.int16)
                step_lists = pa.ListArray.from_arrays(
                    np.arange(len(steps) + 1) * steps.shape[1], steps.ravel()
                )
                roots = dim_batch["root"].to_numpy()
                yield pa.record_batch(
                    {
                        "node": np.append(nodes, ~nodes[probe_indices]),
                        "root": np.append(roots, roots[probe_indices]),
                        "steps": step_lists,
                    }
                )

    projected = points.drop("copies").mapInArrow(
        project, "node long, root long, steps array<short>"
    )
    return projected.selectExpr(
        "*", f"explode(sequence(0, {len(trees) - 1})) AS tree"
    ).selectExpr(
        "node",
        f"xxhash64(root, tree + {trees.start}) AS cell",
        f"slice(steps, tree * {max_depth} + 1, {max_depth}) AS steps",
    )


def _make_vector_at_cosine(
    unit_vector: np.ndarray, cosine: float, seed: int
) -> np.ndarray:
    orthogonal = np.random.default_rng(seed).standard_normal(len(unit_vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def _grow_trees(
    frontier: DataFrame, max_depth: int, leaf_size: int, save: CheckpointFn
) -> DataFrame:
    """Split cells level by level. An oversized cell with no good split is retried with the next level's direction."""
    leaves, levels_without_split = [], 0
    for level in range(max_depth):
        best_splits = save(_find_best_splits(frontier.filter("node >= 0")))
        oversized_cells = best_splits.filter(f"size > {leaf_size:d}")
        [(any_splits,)] = oversized_cells.agg(F.bool_or("splits")).collect()
        levels_without_split = 0 if any_splits else levels_without_split + 1
        if (
            any_splits is None
            or levels_without_split == _MAX_SPLIT_ATTEMPTS
            or level == max_depth - 1
        ):
            leaves.append(frontier.join(best_splits, "cell"))
            break
        leaves.append(
            frontier.join(best_splits.filter(f"size <= {leaf_size:d}"), "cell")
        )
        sides_expr = "filter(array(0, 1), side -> IF(side = 0, steps[0] <= left_end, steps[0] >= right_start))"
        children = frontier.join(oversized_cells, "cell").selectExpr(
            "*", f"explode(IF(splits, {sides_expr}, array(0))) AS side"
        )
        next_frontier = children.selectExpr(
            "node",
            "xxhash64(cell, side) AS cell",
            f"slice(steps, 2, {max_depth}) AS steps",
        )
        frontier = save(next_frontier)
    return reduce(DataFrame.unionByName, leaves).select("node", "cell", "size")


def _find_best_splits(frontier: DataFrame) -> DataFrame:
    """Return each cell's size, whether to split it, and the steps where its left child ends and right child starts."""
    cell_window = Window.partitionBy("cell")
    step_window = Window.partitionBy("cell").orderBy("step")

    def cumulative_count(step_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("count").over(
                step_window.rangeBetween(Window.unboundedPreceding, step_offset)
            )
        )

    histogram = frontier.groupBy("cell", F.expr("int(steps[0]) AS step")).count()
    with_cell_size = histogram.withColumn("size", F.sum("count").over(cell_window))
    pair_fraction = (cumulative_count(_HALF_BAND) / F.col("size")) ** 2 + (
        1 - cumulative_count(-_HALF_BAND) / F.col("size")
    ) ** 2
    candidate_splits = with_cell_size.withColumns(
        {"rank": cumulative_count(0), "share": pair_fraction}
    )
    with_best_split = candidate_splits.withColumn(
        "cut", F.min(F.struct("share", "step", "rank")).over(cell_window)
    )
    left_condition = f"step <= cut.step + {_HALF_BAND} AND rank <= cut.rank + {_MAX_SPILL_FRACTION / 2}D * size"
    right_condition = f"step > cut.step - {_HALF_BAND} AND rank - count >= cut.rank - {_MAX_SPILL_FRACTION / 2}D * size"
    return with_best_split.groupBy("cell", "size").agg(
        F.expr(f"min(share) < {_MAX_CHILD_FRACTION} AS splits"),
        F.expr(f"max(step) FILTER (WHERE {left_condition}) AS left_end"),
        F.expr(f"min(step) FILTER (WHERE {right_condition}) AS right_start"),
    )


def _probe_miss_rate(leaves: DataFrame) -> float:
    """Return the fraction of probes that share no leaf with their source point."""
    probes = leaves.filter("node < 0").selectExpr("~node AS node", "cell")
    probe_matches = probes.join(
        bloom_prefilter(leaves, probes, ["node"], _NUM_PROBES), ["node", "cell"], "left"
    )
    [(miss_rate,)] = (
        probe_matches.groupBy("node")
        .agg(F.expr("int(count(size) = 0) AS missed"))
        .agg(F.avg("missed"))
        .collect()
    )
    return miss_rate or 0


def _verify_candidate_pairs(
    points: DataFrame, leaves: DataFrame, threshold: float
) -> DataFrame:
    """Verify the candidate pairs in each leaf. A pair that shares several leaves counts only in the lowest-ID one."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        leaf_id, low_block, high_block = (scalar.as_py() for scalar in key)
        tile = tile.sort_by("node")
        left, right = graph.tile_block_indices(tile["block"].to_numpy())
        if low_block != high_block and left[0] == right[0]:
            return graph.tile_links(tile, left, right, np.zeros((0, 0), bool))
        unit_vectors = _normalise_rows(tile["vector"].combine_chunks())
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        cells = tile["cells"].combine_chunks()
        is_earlier = cells.flatten().to_numpy() < leaf_id
        earlier_leaves, leaf_indices = np.unique(
            cells.flatten().to_numpy()[is_earlier], return_inverse=True
        )
        membership = np.zeros((len(unit_vectors), len(earlier_leaves)), np.float32)
        membership[
            words.owners(cells.value_lengths().to_numpy())[is_earlier], leaf_indices
        ] = 1
        return graph.tile_links(
            tile,
            left,
            right,
            is_similar & (membership[left] @ membership[right].T == 0),
        )

    num_blocks = graph.choose_block_count(points.sparkSession, F.col("size")).alias(
        "blocks"
    )
    leaves_by_node = (
        leaves.filter("size > 1")
        .groupBy("node")
        .agg(F.collect_list(F.struct("cell", num_blocks)).alias("homes"))
    )
    leaf_points = points.join(leaves_by_node, "node").selectExpr(
        "node", "copies", "vector", "homes.cell AS cells", "inline(homes)"
    )
    tiles = leaf_points.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    keyed_tiles = tiles.selectExpr(
        "* EXCEPT (blocks, other)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    return keyed_tiles.groupBy("cell", "low", "high").applyInArrow(
        compare_tile, graph.TILE_LINKS_SCHEMA
    )


def _normalise_rows(vectors: pa.ListArray) -> np.ndarray:
    """Return equal-length vectors as unit-norm rows. Max-abs scaling first prevents overflow and underflow."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
