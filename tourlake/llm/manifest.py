"""Build a Merkle manifest of a dataset: one root digest and a short inclusion proof for every row.

Each row is a leaf. The leaves of each partition (``part``) are sorted by key and hashed in sibling groups, level by
level, into the partition's subroot. The subroots are hashed into the root in the same way. The tree is split into
superblocks, complete subtrees of bounded size, so work is distributed evenly even when partitions are skewed.

1. Bottom-up, each superblock is reduced to its root node. These nodes form the superblocks of the next tier.
2. Top-down, each superblock is cogrouped with its outer path: the siblings between its own root and the global root.
   A single task then completes the local reduction, concatenates each proof's local and outer paths, and recomputes
   the root from the proof.

Only the leaves and one outer path per superblock are stored or shuffled, never the much larger full proofs.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.frames import CheckpointFn, saved_stages, with_exclusive_prefix_sums
from tourlake.scratch import truncate_lineage
from tourlake.sources.files import Folder

# `position` is a node's index within its tier of a `tree`. `name` is a leaf's key or a subroot's partition value.
# `tree` and `name` are passed to Python as bytes so that nullable 64-bit keys do not lose precision.
_NODES_SCHEMA = "tree binary, position long, name binary, digest string"
_PATHS_SCHEMA = f"{_NODES_SCHEMA}, subroot string, root string, lefts array<string>, rights array<string>, folded_root string"


@dataclass(frozen=True)
class MerkleLayout:
    """The tree's shape and the ``fields`` hashed into each leaf. Without ``part``, all rows form one partition.

    A superblock has ``arity ** block_height`` leaves. Its height affects how work is distributed, but not the digests.
    """

    fields: Sequence[str]
    key: str = "doc_id"
    part: str | None = None
    arity: int = 2
    block_height: int = 10

    def __post_init__(self):
        if not self.fields or self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "A leaf needs a field, a run at least two nodes, and a superblock at least one level."
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height

    def leaves_of(self, df: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``part`` and ``leaf`` digest.

        The digest is the SHA-256 of the row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null.
        """
        string_cols = (F.col(name).cast("string") for name in self.fields)
        encoded_cols = (
            F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        )
        part_col = F.col(self.part) if self.part else F.lit(None).cast("string")
        return df.select(self.key, part_col, F.sha2(F.concat(*encoded_cols), 256)).toDF(
            "key", "part", "leaf"
        )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as its indexed ``leaves`` and the ``outer`` path from each leaf superblock to the root."""

    layout: MerkleLayout
    leaves: DataFrame
    outer: DataFrame

    def root(self) -> str | None:
        """Return the dataset's root digest, or ``None`` if the dataset is empty."""
        first_row = self.outer.select("root").first()
        return first_row and first_row.root

    def proofs(self) -> DataFrame:
        """Return ``key``, ``part``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        A proof has one step per level, holding the ``left`` and ``right`` sibling digests. See ``folded``.
        """
        return self._finished(
            self.leaves.withColumn("presented", F.lit(None).cast("string"))
        ).drop("folded_root")

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row against the proof for its key, returning ``proofs`` plus ``folded_root`` and ``verified``.

        A modified row produces a different root. Each leaf is paired with its matching row or, failing that, with the
        unmatched row that has the same key and the smallest digest. An unpaired leaf has a null ``folded_root``, and
        an unpaired row is reported with only its key; neither is verified. Proofs only check membership; use
        ``differences`` to compare row counts.
        """
        counts = truncate_lineage(
            self._counts(df).selectExpr("struct(key) AS id", "* EXCEPT (key)")
        )
        unmatched = counts.where("n_listed = 0 OR n_presented = 0").groupBy("id")
        fallback_digest = F.expr(
            "IF(max(n_listed) > 0, min(leaf) FILTER (WHERE n_listed = 0), NULL) AS other"
        )
        changed = truncate_lineage(
            unmatched.agg(fallback_digest).where("other IS NOT NULL")
        )
        leaves_with_counts = self.leaves.withColumn("id", F.struct("key")).join(
            counts, ["id", "leaf"]
        )
        paired = leaves_with_counts.join(changed, "id", "left").withColumn(
            "presented", F.expr("IF(n_presented > 0, leaf, other)")
        )
        unexpected = counts.where("n_listed = 0").join(
            changed.toDF("id", "leaf"), ["id", "leaf"], "left_anti"
        )
        results = self._finished(paired).unionByName(
            unexpected.select("id.key"), allowMissingColumns=True
        )
        return results.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))

    def differences(self, df: DataFrame) -> DataFrame:
        """Return each ``key`` and ``leaf`` whose manifest (``n_listed``) and input (``n_presented``) counts differ.

        The result is empty if and only if ``df`` matches the dataset, ignoring row order, so this also detects
        duplicates such as a file that was copied twice.
        """
        return self._counts(df).where("n_listed != n_presented")

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. The layout is written last, so any readable manifest is complete."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.outer.write.parquet(f"{folder}/outer")
        Folder(self.leaves.sparkSession, folder).write_text(
            "layout.json", json.dumps(asdict(self.layout))
        )

    def _counts(self, df: DataFrame) -> DataFrame:
        expected = self.leaves.selectExpr("key", "leaf", "true AS listed")
        grouped = expected.union(
            self.layout.leaves_of(df).selectExpr("key", "leaf", "false")
        ).groupBy("key", "leaf")
        return grouped.agg(
            F.expr("count_if(listed) AS n_listed"),
            F.expr("count_if(NOT listed) AS n_presented"),
        )

    def _finished(self, leaves: DataFrame) -> DataFrame:
        return _attach_proof_paths(
            _as_nodes(leaves, "presented"), self.outer, self.layout
        ).selectExpr(
            _decode_column("name", leaves, "key"),
            _decode_column("tree", leaves, "part"),
            "position",
            "digest AS leaf",
            "subroot",
            "root",
            "CAST(arrays_zip(lefts, rights) AS array<struct<left: string, right: string>>) AS proof",
            "folded_root",
        )


def build_manifest(df: DataFrame, layout: MerkleLayout) -> Manifest:
    """Build a manifest with one leaf per row. Fields are hashed in full; columns outside the layout are not read.

    Digests are lowercase hex and are concatenated as text. The last sibling group of a level is hashed even if it is
    incomplete or has only one node. A partition's only leaf is its subroot, and a dataset's only subroot is its root.
    Keys and partitions sort ascending, with nulls first and strings compared by UTF-8 bytes. Ties on key are broken
    by leaf digest, and duplicate rows become separate leaves. Empty input yields a manifest with no leaves.
    """
    with saved_stages(df.sparkSession) as checkpoint:
        hashed = checkpoint(
            layout.leaves_of(df).withColumn("row", F.monotonically_increasing_id())
        )
        indexed = with_exclusive_prefix_sums(
            hashed, ["part"], ["key", "leaf", "row"], checkpoint, position=F.lit(1)
        )
        leaves = truncate_lineage(indexed.drop("row"))
        *partition_tiers, subroots = _build_upper_tiers(
            _as_nodes(leaves), layout, checkpoint
        )

        partitions = subroots.selectExpr(
            "tree AS name", "digest", _decode_column("tree", leaves, "part")
        )
        ranked = with_exclusive_prefix_sums(
            partitions, [], ["part"], checkpoint, position=F.lit(1)
        )
        subroot_nodes = checkpoint(
            ranked.selectExpr("binary(NULL) AS tree", "position", "name", "digest")
        )
        *global_tiers, root = _build_upper_tiers(subroot_nodes, layout, checkpoint)

        empty_path_exprs = (
            f"CAST(array() AS array<string>) AS {side}" for side in ("lefts", "rights")
        )
        root_path = root.selectExpr(
            "tree",
            "position AS block",
            "digest AS subroot",
            "digest AS root",
            *empty_path_exprs,
        )
        subroot_paths = _attach_proof_paths(
            subroot_nodes, _propagate_paths(global_tiers, root_path, layout), layout
        ).selectExpr(
            "name AS tree",
            "0L AS block",
            "digest AS subroot",
            "root",
            "lefts",
            "rights",
        )
        return Manifest(
            layout,
            leaves,
            truncate_lineage(_propagate_paths(partition_tiers, subroot_paths, layout)),
        )


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read a manifest written by ``Manifest.write``."""
    layout = MerkleLayout(**json.loads(Folder(spark, folder).read_text("layout.json")))
    return Manifest(
        layout,
        spark.read.parquet(f"{folder}/leaves"),
        spark.read.parquet(f"{folder}/outer"),
    )


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """Recompute the root from a ``leaf`` digest and its ``proof``. Checking the result needs only a trusted root."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def proof_digest(proof: str | Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated from leaf to root and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _as_nodes(leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
    node_exprs = (
        "binary(string(part)) AS tree",
        "position",
        "binary(string(key)) AS name",
        "leaf AS digest",
    )
    return leaves.selectExpr(*node_exprs, *passthrough_cols)


def _decode_column(binary_col: str, leaves: DataFrame, target_col: str) -> str:
    return f"CAST(string({binary_col}) AS {dict(leaves.dtypes)[target_col]}) AS {target_col}"


def _group_by_superblock(nodes: DataFrame, layout: MerkleLayout) -> GroupedData:
    return nodes.withColumn(
        "block", F.expr(f"position div {layout.block_size:d}")
    ).groupBy("tree", "block")


def _build_upper_tiers(
    nodes: DataFrame, layout: MerkleLayout, checkpoint: CheckpointFn
) -> list[DataFrame]:
    """Repeatedly reduce superblocks to their roots until each tree has one node. Return the tiers bottom-up."""

    def compute_block_root(group_key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        tree, block_index = group_key
        [block_root] = _build_levels(
            block.sort_values("position")["digest"].tolist(), block_index, layout
        )[-1]
        return pd.DataFrame(
            {
                "tree": [tree],
                "position": [block_index],
                "name": [None],
                "digest": [block_root],
            }
        )

    [(max_position,)] = nodes.selectExpr("coalesce(max(position), 0)").collect()
    tiers = []
    while max_position or not tiers:
        nodes = checkpoint(
            _group_by_superblock(
                nodes.select("tree", "position", "digest"), layout
            ).applyInPandas(compute_block_root, _NODES_SCHEMA)
        )
        tiers.append(nodes)
        max_position //= layout.block_size
    return tiers


def _propagate_paths(
    tiers: Sequence[DataFrame], outer_paths: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Propagate proof paths down ``tiers``. Each node's path becomes the outer path of the superblock rooted at it."""
    for tier in reversed(tiers):
        paths = _attach_proof_paths(tier, outer_paths, layout)
        outer_paths = paths.selectExpr(
            "tree", "position AS block", "subroot", "root", "lefts", "rights"
        )
    return outer_paths


def _attach_proof_paths(
    nodes: DataFrame, outer_paths: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Add each node's full proof path, and recompute the root from its ``presented`` digest if it has one."""

    def build_block_proofs(
        group_key: tuple, block: pd.DataFrame, outer_path_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        block, [outer_path] = block.sort_values("position"), outer_path_pdf.itertuples()
        levels = _build_levels(block["digest"].tolist(), group_key[1], layout)
        lefts, rights = [list(outer_path.lefts)], [list(outer_path.rights)]
        for level in reversed(levels[:-1]):
            indices = [
                (i // layout.arity, i - i % layout.arity, i) for i in range(len(level))
            ]
            lefts = [
                ["".join(level[start:i]), *lefts[parent]]
                for parent, start, i in indices
            ]
            rights = [
                ["".join(level[i + 1 : start + layout.arity]), *rights[parent]]
                for parent, start, i in indices
            ]
        input_digests = block.get("presented", [None] * len(block))
        return block[["tree", "position", "name", "digest"]].assign(
            subroot=outer_path.subroot,
            root=outer_path.root,
            lefts=lefts,
            rights=rights,
            folded_root=[
                digest and _fold_path(digest, *proof)
                for digest, *proof in zip(input_digests, lefts, rights)
            ],
        )

    return (
        _group_by_superblock(nodes, layout)
        .cogroup(outer_paths.groupBy("tree", "block"))
        .applyInPandas(build_block_proofs, _PATHS_SCHEMA)
    )


def _build_levels(
    digests: list[str], block_index: int, layout: MerkleLayout
) -> list[list[str]]:
    """Compute the digests at each level of a superblock, from its input nodes up to its root.

    If the first superblock is not full, it is the only one in its tier, so hashing stops when one node remains. All
    other superblocks are hashed to the full height to stay level with the superblocks to their left.
    """
    levels = [digests]
    while len(levels) <= layout.block_height and (block_index or len(digests) > 1):
        starts = range(0, len(digests), layout.arity)
        levels.append(
            digests := [
                _hash("".join(digests[start : start + layout.arity]))
                for start in starts
            ]
        )
    return levels


def _fold_path(digest: str, lefts: list[str], rights: list[str]) -> str:
    for left, right in zip(lefts, rights):
        digest = _hash(left + digest + right)
    return digest


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()
