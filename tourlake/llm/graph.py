"""Compute each row's degree and connected component from the links (edges) found in tiles.

Exact duplicates share one node. A tile compares two size-bounded blocks of nodes and emits one row per linked node
rather than per pair: the number of rows the node links to within the tile, and the root of its tile-local component.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.frames import CheckpointFn, shuffle_partitions

TILE_LINKS_SCHEMA = "node long, root long, links long"

_MIN_BLOCK_NODES, _MAX_BLOCK_NODES = 128, 2048


def choose_block_count(spark: SparkSession, nodes: Column) -> Column:
    """Return a block count that bounds block size and, if the group is large enough, gives each task a block pair."""
    blocks_for_parallelism = F.ceil(F.sqrt(F.lit(2 * shuffle_partitions(spark))))
    return F.greatest(
        F.ceil(nodes / _MAX_BLOCK_NODES),
        F.least(F.ceil(nodes / _MIN_BLOCK_NODES), blocks_for_parallelism),
    )


def to_nodes(members: DataFrame, save: CheckpointFn) -> DataFrame:
    """Create one ``node`` per non-null ``fingerprint``, with its row count (``copies``) and smallest ``id``."""
    grouped = members.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    aggregated = grouped.agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    return save(aggregated.withColumn("node", F.monotonically_increasing_id()))


def tile_block_indices(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical when a block is compared with itself."""
    return np.flatnonzero(blocks == blocks.min()), np.flatnonzero(
        blocks == blocks.max()
    )


def tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> pa.Table:
    """Reduce a tile's ``left`` by ``right`` adjacency matrix to the local root and degree of each linked node."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = np.nonzero(np.triu(linked, 1) if left[0] == right[0] else linked)
    src, dst = left[src], right[dst]
    degrees = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    has_links = degrees > 0
    roots = nodes[_local_roots(len(nodes), src, dst)]
    return pa.table(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "links": degrees[has_links].astype(np.int64),
        }
    )


def label_members(
    members: DataFrame, nodes: DataFrame, links: DataFrame, save: CheckpointFn
) -> DataFrame:
    """Add ``n_links`` (degree, including exact duplicates) and ``component_id`` (the component's smallest ``id``)."""
    labels = connected_components(links.selectExpr("node AS a", "root AS b"), save)
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = save(nodes.join(degrees, "node").join(labels, "node"))
    component_ids = save(
        linked_nodes.groupBy("label").agg(F.min("first_id").alias("smallest_id"))
    )
    link_stats = linked_nodes.join(component_ids, "label").select(
        "fingerprint", "links", "smallest_id"
    )
    node_stats = nodes.join(link_stats, "fingerprint", "left").selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(smallest_id, first_id) AS component_id",
    )
    # Both sides are checkpointed, so adaptive query execution can split skewed fingerprints.
    labelled = members.join(
        save(node_stats.filter("n_links > 0")), "fingerprint", "left"
    )
    return labelled.withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": F.coalesce("component_id", "id"),
        }
    )


def connected_components(edges: DataFrame, save: CheckpointFn) -> DataFrame:
    """Assign each ``node`` in the edge list (``a``, ``b``) a ``label`` unique to its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its lowest-hash neighbour,
    with a new hash per iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    for iteration in count():
        neighbours = edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        candidates = neighbours.select(
            "node", F.explode(F.array("node", "other")).alias("option")
        )
        representative = F.min_by("option", F.xxhash64(F.lit(iteration), "option"))
        mappings.append(
            mapping := save(
                candidates.groupBy("node").agg(representative.alias("label"))
            )
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "label"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = save(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        propagated = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = save(propagated.selectExpr("node", "coalesce(final, label) AS label"))
    return labels


def _local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's tile-local component, using vectorised union-find."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
