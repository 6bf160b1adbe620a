"""Exact Jaccard self-join on word shingles, using a size-aware heavy-light join (Deng, Tao and Li, 2018).

1. Prefix filtering: shingles are counted across the corpus, and each distinct set is sorted by ascending frequency.
   Matching sets share two shingles within a short prefix in that order. Shingles unique to one set are dropped from
   the prefix, and sets with too few remaining shingles are pruned.
2. Candidate generation: sets with a small prefix enumerate its 2-subsets and join on them. Sets with a large prefix
   probe the posting lists of its shingles and count their hits. The size boundary minimises the total cost.
3. Verification: candidate sets are compared in full.

Posting lists hold size-bounded blocks of similar sets rather than individual sets. Thousands of near duplicates thus
produce only a few block pairs, each verified in its own task, and document pairs are never materialised as rows.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tourlake.llm import graph, words
from tourlake.llm.chunks import (
    Chunk,
    count_keys,
    save_chunks,
    to_chunks,
    map_with_counts,
)
from tourlake.llm.frames import CheckpointFn, fingerprint, saved_stages
from tourlake.scratch import truncate_lineage

# Largest prefix size considered for the boundary. At this size, one set already has half a million 2-subsets.
_MAX_BOUNDARY = 1000
_SHINGLES_PER_BLOCK = 1 << 19
# Posting lists with more blocks than this are joined in tiles of roughly this many blocks per side.
_TILE_BLOCKS = 256
_MAX_MATRIX_CELLS = 1 << 22
_COMPARISON_COLUMNS = ("block", "node", "copies", "size", "shingles")


def jaccard_join(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: its ``id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component, including its own) and ``n_links`` (the number of other rows linked directly). Other input columns are
    not read.

    A-Z is lower-cased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    one shingle. A text that is null or has no words has no shingles and matches nothing. Repeated rows are treated as
    ordinary duplicates. Null ids are ignored when choosing the smallest. Texts are never truncated, and their length
    is limited only by task memory. Shingles are compared by 64-bit hash. ``boundary`` overrides the cost-based prefix
    size boundary and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    with saved_stages(docs.sparkSession) as save:
        profiles = save(
            _build_shingle_profiles(docs, id, text, shingle_words, similarity, save)
        )
        members = profiles.select("id", "size", "fingerprint")
        nodes = graph.to_nodes(members, save)
        sets = save(
            _assign_blocks(_select_candidate_sets(profiles, nodes, similarity), save)
        )
        if boundary is None:
            boundary = choose_prefix_boundary(sets)
        inverted_index = save(build_inverted_index(sets, boundary, similarity))
        links = save(
            _verify_candidate_pairs(
                _find_candidate_blocks(generate_block_pairs(inverted_index, save)),
                sets,
                similarity,
            )
        )
        labelled = graph.label_members(members, nodes, links, save)
        result = labelled.select("id", "size", "component_id", "n_links")
        return truncate_lineage(
            result.toDF(id, "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", **join_options
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Rows with the same id and text are deduplicated. Rows that only share an id, even a null one, are treated as
    distinct documents.
    """
    key = F.struct(
        F.isnull(id).alias("unnamed"),
        F.col(id).alias("id"),
        fingerprint(text).alias("text"),
    )
    keyed = docs.select(
        key.alias("key"), F.col(text).alias("text"), F.struct("*").alias("given")
    )
    keys_to_keep = (
        jaccard_join(keyed, id="key", **join_options)
        .filter("key = component_id")
        .select("key")
        .distinct()
    )
    return (
        keyed.drop("text")
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("given.*")
    )


def choose_prefix_boundary(sets: DataFrame) -> int:
    """Return the largest ``prefix`` size that should enumerate subsets, minimising the rows the join generates.

    A block pair in a shingle's posting list costs one row as long as either block has a probing set. Enumeration costs
    one row per subset, plus one per block pair that shares it. Those pairs are counted only up to the size that would
    be optimal if they were free. The chosen boundary therefore never costs more than probing alone, which suits near
    duplicates: they occupy only a few blocks, however many there are.
    """
    prefixes = sets.select(
        "block",
        "prefix",
        F.least(F.size("prefix"), F.lit(_MAX_BOUNDARY + 1)).alias("width"),
    )
    entries = prefixes.selectExpr("*", "posexplode(prefix) AS (position, signature)")
    shingle_postings = entries.groupBy("signature", "block").agg(
        F.max("width").alias("width")
    )
    enumeration_costs = prefixes.selectExpr(
        "width", "-width * (width - 1) / 2 AS amount"
    )
    savings = _cumulative_sum_by_width(
        _count_pairs_by_width(shingle_postings).union(enumeration_costs)
    )
    upper_bound = int(np.argmax(savings))
    if upper_bound < 2:
        return upper_bound
    subsets = entries.filter(f"width <= {upper_bound}").selectExpr(
        "*", "explode(slice(prefix, 1, position)) AS earlier"
    )
    subset_groups = subsets.groupBy(
        F.xxhash64("earlier", "signature").alias("signature"), "block"
    )
    pair_costs = _cumulative_sum_by_width(
        _count_pairs_by_width(subset_groups.agg(F.min("width").alias("width")))
    )
    return int(np.argmax((savings - pair_costs)[: upper_bound + 1]))


def build_inverted_index(
    sets: DataFrame, boundary: int, similarity: Fraction
) -> DataFrame:
    """Return one posting per block and signature (a shingle or a 2-subset), with the sets that contain it.

    A set needs two ``votes`` (signature hits) from a block to become a candidate. A subset hit counts as two, as does
    a shingle hit for a set that can match on one shingle. ``reach`` is the positional filter bound: the size of the
    largest set it can match if their second common shingle is at or after this position.
    """
    max_overlap = "CAST(size(shingles) - greatest(position - 1, 0) AS long)"
    entries = sets.selectExpr(
        "*", "posexplode(prefix) AS (position, shingle)"
    ).selectExpr(
        "*",
        f"size(prefix) > {boundary:d} OR least_overlap < 2 AS large",
        f"{max_overlap} * {similarity.numerator + similarity.denominator} div {similarity.numerator} - size AS reach",
    )
    member_columns = ("block", "node", "size", "reach")
    votes_expr = "IF(least_overlap < 2, 2, 1) AS votes"
    shingle_entries = entries.selectExpr(
        *member_columns, "shingle AS signature", "large AS seeks", votes_expr
    )
    subset_entries = (
        entries.filter("NOT large")
        .selectExpr("*", "explode(slice(prefix, 1, position)) AS earlier")
        .selectExpr(
            *member_columns,
            "xxhash64(earlier, shingle) AS signature",
            "true AS seeks",
            "2 AS votes",
        )
    )
    return (
        shingle_entries.unionByName(subset_entries)
        .groupBy("signature", "block")
        .agg(
            F.expr("collect_list(struct(node, size, reach, seeks, votes)) AS members"),
            F.expr(
                "struct(min(size) AS size, max(reach) AS reach, bool_or(seeks) AS seeks) AS best"
            ),
        )
    )


def generate_block_pairs(inverted_index: DataFrame, save: CheckpointFn) -> DataFrame:
    """Self-join each posting list into unique pairs (``one``, ``other``) where at least one side probes (``seeks``).

    Small sets appear in shingle posting lists only as probe targets, so two of them never form a pair there. Long
    lists are split into buckets on both sides, and each bucket pair gets its own join key.
    """
    grid_sizes = inverted_index.groupBy("signature").agg(
        F.ceil(F.count_if("best.seeks") / _TILE_BLOCKS).alias("rows"),
        F.ceil(F.count("*") / _TILE_BLOCKS).alias("columns"),
    )
    postings = inverted_index.join(
        save(grid_sizes.filter("columns > 1")), "signature", "left"
    ).fillna(1, ["rows", "columns"])

    def build_join_side(
        alias: str, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        return postings.filter("rows > 0").selectExpr(
            "signature",
            f"pmod(block, {partition_axis}s) AS {partition_axis}",
            f"explode(sequence(0, {replication_axis}s - 1)) AS {replication_axis}",
            f"struct(block, members, best) AS {alias}",
        )

    probe_side = build_join_side("one", "row", "column").filter("one.best.seeks")
    is_canonical_pair = "IF(one.block = other.block, size(one.members) > 1, one.block < other.block OR NOT other.best.seeks)"
    return probe_side.join(
        build_join_side("other", "column", "row"), ["signature", "row", "column"]
    ).filter(is_canonical_pair)


def _count_pairs_by_width(postings: DataFrame) -> DataFrame:
    """Count each posting list's block pairs as ``amount``, attributing each pair to its larger ``width``."""
    num_narrower = F.sum("count").over(
        Window.partitionBy("signature").orderBy("width")
    ) - F.col("count")
    num_pairs = F.col("count") * (num_narrower + (F.col("count") - 1) / 2)
    return (
        postings.groupBy("signature", "width")
        .count()
        .select("width", num_pairs.alias("amount"))
    )


def _cumulative_sum_by_width(amounts: DataFrame) -> np.ndarray:
    by_width = np.zeros(_MAX_BOUNDARY + 2)
    for width, amount in amounts.groupBy("width").sum("amount").collect():
        by_width[width] = amount
    return np.cumsum(by_width[:-1])


def _build_shingle_profiles(
    docs: DataFrame,
    id: str,
    text: str,
    shingle_words: int,
    similarity: Fraction,
    save: CheckpointFn,
) -> DataFrame:
    """Return each row's shingle set size and fingerprint and, if it could match, the shingles other rows share."""

    def count_document_frequencies(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        shingles, shingle_indices, _ = _build_shingle_sets(chunk, shingle_words)
        return shingles, np.bincount(shingle_indices)

    def profile_chunk(chunk: Chunk, corpus_counts: list[np.ndarray]) -> pa.Table:
        shingles, shingle_indices, sizes = _build_shingle_sets(chunk, shingle_words)
        all_shingles = shingles[shingle_indices].view(np.int64)
        all_counts = corpus_counts[0][shingle_indices]
        seen, rows = set(), []
        for start, end in pairwise(words.offsets(sizes).tolist()):
            doc_shingles = all_shingles[start:end]
            counts = all_counts[start:end]
            digest = (
                xxh3_128_digest(doc_shingles.tobytes()) if len(doc_shingles) else None
            )
            num_shared = np.count_nonzero(counts > 1)
            if (
                digest is None
                or digest in seen
                or num_shared * similarity.denominator
                < len(doc_shingles) * similarity.numerator
            ):
                rows.append((digest, None, None, None))
                continue
            seen.add(digest)
            order = np.argsort(counts, kind="stable")[-num_shared:]
            rows.append(
                (
                    digest,
                    doc_shingles[order],
                    counts[order],
                    _choose_anchor_shingle(doc_shingles[order], counts[order]),
                )
            )
        digests, shared_shingles, shared_counts, anchors = zip(*rows)
        return pa.table(
            {
                "size": sizes,
                "fingerprint": pa.array(digests, pa.binary()),
                "shingles": pa.array(shared_shingles, pa.list_(pa.int64())),
                "counts": pa.array(shared_counts, pa.list_(pa.int64())),
                "anchor": pa.array(anchors, pa.int64()),
                "id": chunk.rows.field("id"),
            }
        )

    chunks = save_chunks(to_chunks(docs, text, id=F.col(id)), save)
    schema = StructType.fromDDL(
        "size long, fingerprint binary, shingles array<long>, counts array<long>, anchor long"
    )
    schema.add(chunks.schema["rows"].dataType.elementType["id"])
    return map_with_counts(
        chunks,
        [count_keys(chunks, count_document_frequencies, save)],
        profile_chunk,
        schema,
    )


def _build_shingle_sets(
    chunk: Chunk, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct shingles, each document's set as sorted indices into them, and the set sizes."""
    doc_indices = words.owners(chunk.lengths)
    first_shingle_ends = (
        words.offsets(chunk.lengths)[:-1] + np.minimum(chunk.lengths, shingle_words) - 1
    )
    is_complete = np.arange(len(doc_indices)) >= first_shingle_ends[doc_indices]
    ngrams = words.hash_ngrams(chunk.tokens, chunk.lengths, shingle_words)
    shingles, shingle_indices = np.unique(ngrams[is_complete], return_inverse=True)
    packed_pairs = np.sort(doc_indices[is_complete] << 32 | shingle_indices)
    packed_pairs = packed_pairs[words.run_bounds(packed_pairs)[:-1]]
    return (
        shingles,
        packed_pairs & 0xFFFFFFFF,
        np.bincount(packed_pairs >> 32, minlength=len(chunk.lengths)),
    )


def _choose_anchor_shingle(shingles: np.ndarray, counts: np.ndarray) -> int:
    """Choose a blocking key that near duplicates tend to share: the minimum shingle hash of near-median frequency.

    Rarer shingles come from document-specific edits, and more frequent ones from boilerplate in unrelated documents.
    """
    median = counts[len(counts) // 2]
    return int(shingles[(2 * counts >= median) & (counts <= 2 * median)].min())


def _select_candidate_sets(
    profiles: DataFrame, nodes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the distinct sets that share enough shingles with non-identical sets, along with their prefixes."""
    distinct_sets = (
        profiles.filter("anchor IS NOT NULL").drop("id").dropDuplicates(["fingerprint"])
    )
    pruned = distinct_sets.join(nodes, "fingerprint").selectExpr(
        "node",
        "copies",
        "size",
        "anchor",
        "filter(shingles, (shingle, i) -> counts[i] > copies) AS shingles",
        f"CAST((size * {similarity.numerator} - 1) div {similarity.denominator} + 1 AS int) AS least_overlap",
    )
    candidates = pruned.filter("size(shingles) >= least_overlap")
    return candidates.withColumn(
        "prefix", F.expr("slice(shingles, 1, size(shingles) - least_overlap + 2)")
    )


def _assign_blocks(sets: DataFrame, save: CheckpointFn) -> DataFrame:
    """Assign sets to blocks by anchor, splitting anchors with many sets or shingles across multiple blocks."""
    sets = save(sets)
    blocks_by_set_count = graph.choose_block_count(sets.sparkSession, F.count("*"))
    num_blocks = F.greatest(
        blocks_by_set_count, F.ceil(F.sum("size") / _SHINGLES_PER_BLOCK)
    ).alias("blocks")
    skewed_anchors = save(sets.groupBy("anchor").agg(num_blocks).filter("blocks > 1"))
    block_id = F.expr("xxhash64(anchor, pmod(xxhash64(node), coalesce(blocks, 1)))")
    return (
        sets.join(skewed_anchors, "anchor", "left")
        .withColumn("block", block_id)
        .drop("anchor", "blocks")
    )


def _find_candidate_blocks(block_pairs: DataFrame) -> DataFrame:
    """Pair each set with every block, including its own, in which it has at least two hits (``votes``)."""

    def build_hits_expr(side: str, other: str) -> str:
        can_match = f"(m.seeks OR {other}.best.seeks) AND m.reach >= {other}.best.size AND {other}.best.reach >= m.size"
        votes_expr = f"flatten(transform(filter({side}.members, m -> {can_match}), m -> array_repeat(m.node, m.votes)))"
        return (
            f"struct({side}.block, {other}.block AS other_block, {votes_expr} AS votes)"
        )

    both_directions = (
        f"array({build_hits_expr('one', 'other')}, {build_hits_expr('other', 'one')})"
    )
    hits = block_pairs.selectExpr(
        f"inline_outer(array_distinct({both_directions}))"
    ).filter("size(votes) > 0")
    hits_by_pair = hits.groupBy("block", "other_block").agg(
        F.expr("sort_array(flatten(collect_list(votes))) AS votes")
    )
    repeated_nodes = (
        "array_distinct(filter(votes, (node, i) -> node = get(votes, i + 1)))"
    )
    return hits_by_pair.selectExpr(f"explode({repeated_nodes}) AS node", "other_block")


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Verify each block pair in one tile. Two sets are compared in at most one tile, so each link is counted once."""

    def verify_tile(block_pair: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right = graph.tile_block_indices(tile["block"].to_numpy())
        if block_pair[0] != block_pair[1] and left[0] == right[0]:
            return graph.tile_links(tile, left, right, np.zeros((0, 0), bool))
        sizes = tile["size"].to_numpy()
        overlap = _intersection_sizes(tile["shingles"].combine_chunks(), left, right)
        union = sizes[left, None] + sizes[right] - overlap
        return graph.tile_links(
            tile,
            left,
            right,
            overlap * similarity.denominator >= union * similarity.numerator,
        )

    tiles = candidates.join(sets, "node").selectExpr(
        "least(block, other_block) AS low",
        "greatest(block, other_block) AS high",
        *_COMPARISON_COLUMNS,
    )
    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, graph.TILE_LINKS_SCHEMA
    )


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``left`` by ``right`` intersection sizes as incidence matrix products, batched to bound memory."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    frequencies = np.diff(words.run_bounds(shingles[order]))
    set_indices = words.owners(sets.value_lengths().to_numpy())[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    offsets = words.offsets(frequencies)
    batch_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(frequencies), batch_size):
        batch = frequencies[start : start + batch_size]
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(batch)]],
            words.owners(batch),
        ] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlap
