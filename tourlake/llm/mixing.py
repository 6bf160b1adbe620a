"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks. DataFrame functions only.

1. Each source gets a token target: its weighted share of the budget, capped at a maximum number of epochs.
2. Each block is a seat in the apportionment, allocated to the highest of the quotients target/1, target/3,
   target/5, ... Shards take consecutive seats, so each has a whole number of blocks from every source, in
   approximately the overall proportions.
3. Each source's documents form a ring (a cyclic sequence) in seeded random order, and blocks are read from it
   consecutively. The seed therefore determines the sample, and nothing repeats until the source is exhausted.
4. Blocks have the requested size. One block per source may be partial, so that even a very small target is met.

Per-source data is never collected or broadcast, because sources may be as numerous as documents or heavily skewed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import (
    CheckpointFn,
    join_results_to_input,
    index_input_rows,
    saved_stages,
    with_exclusive_prefix_sums,
)
from tourlake.llm.words import WORD_PATTERN
from tourlake.scratch import truncate_lineage


class Mix(NamedTuple):
    """Documents with their sampling results, and quotas of ``blocks`` and ``tokens`` per ``source`` and ``shard``."""

    documents: DataFrame
    quotas: DataFrame


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    with saved_stages(docs.sparkSession) as checkpoint:
        sources = checkpoint(docs.select(F.col(source).alias("source")).distinct())
        ranked = with_exclusive_prefix_sums(
            sources, [], [F.isnull("source"), "source"], checkpoint, place=F.lit(1)
        )
        weight = F.lit([float(value) for value in cycle])[F.col("place") % len(cycle)]
        return truncate_lineage(ranked.select("source", weight.alias("weight")))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 8,
    block_tokens: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the total tokens in ``docs``, split by the ``weight`` per ``source`` in ``weights``.

    Adds ``source_size`` and ``target`` (both per source), ``taken`` (the row's tokens in the selected blocks,
    including repeats, up to ``max_epochs`` times its size) and ``mix_shards`` (the shard containing the row's
    midpoint, for each epoch in which at least half of the row is sampled). Existing columns with those names are
    replaced; all other columns are preserved.

    Any budget that a source cannot fill is redistributed by weight. Null is treated as a regular source. Sources
    without a positive weight contribute nothing, and multiple weights for a source are summed. A null or negative
    size counts as 0, and such rows are never sampled. Rows are ordered by a hash of ``seed`` and ``keys``, so results
    are deterministic. Duplicate rows count as separate documents. Ties between quotients go to the source that sorts
    first.
    """
    if share < 0 or min(max_epochs, shards, block_tokens) < 1:
        raise ValueError(
            "The share must not be negative; epochs, shards and block tokens must be at least 1."
        )
    indexed = index_input_rows(docs, **ring_columns(size, source, keys, seed))
    with saved_stages(docs.sparkSession) as checkpoint:
        doc_metadata = checkpoint(indexed.drop("given"))
        source_sizes = doc_metadata.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
        source_weights = valid_weights.groupBy(
            _source_key("source").alias("source")
        ).agg(F.expr("sum(double(weight)) AS weight"))
        sources = checkpoint(
            source_sizes.join(source_weights, "source", "left").withColumn(
                "cap", F.col("source_size") * max_epochs
            )
        )
        sources = checkpoint(_with_targets(sources, share, checkpoint))
        quotas = truncate_lineage(
            _compute_shard_quotas(
                _apportion_blocks(sources, block_tokens, shards, checkpoint),
                block_tokens,
                shards,
                seed,
            )
        )
        shard_ends = quotas.groupBy("source").agg(
            F.sort_array(F.collect_list("shard_end")).alias("shard_ends")
        )
        doc_offsets = with_exclusive_prefix_sums(
            doc_metadata,
            ["source"],
            ["draw", "size", "row"],
            checkpoint,
            start=F.col("size"),
        )
        coverage = _compute_row_coverage(
            doc_offsets.join(
                checkpoint(sources.join(shard_ends, "source", "left")), "source"
            )
        )
        shard_quotas = quotas.selectExpr(
            "source.name AS source", "shard", "blocks", "tokens"
        )
        return Mix(join_results_to_input(indexed, coverage), shard_quotas)


def mixed_rows(mix: Mix) -> DataFrame:
    """Return one row per sampled copy of each document, with that copy's ``mix_shard``."""
    return mix.documents.withColumn("mix_shard", F.explode("mix_shards")).drop(
        "mix_shards"
    )


def ring_columns(
    size: Column,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> dict[str, Column]:
    """Return the columns that determine a row's offset in its source's ring. Arguments are as in ``mix_sources``."""
    token_count = F.greatest(size.cast("long"), F.lit(0))
    return {
        "source": _source_key(source),
        "size": token_count,
        "draw": F.xxhash64(F.lit(seed), *keys),
    }


def with_mix_position(mixed_docs: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Reconstruct a mix's order from its rows, which must be checkpointed with ``ring_columns`` and a unique ``row``.

    Each copy of a document belongs to a separate epoch (``lap``). ``mix_position`` is the fraction of the source's
    sampled tokens that precede the row's midpoint. The apportionment allocates blocks in this order, so any range of
    positions has the same source proportions as the mix.
    """
    with_epochs = checkpoint(
        with_exclusive_prefix_sums(
            mixed_docs, ["source", "draw"], ["row"], checkpoint, lap=F.lit(1)
        )
    )
    totals = checkpoint(
        with_epochs.groupBy("source").agg(
            F.greatest(F.sum("size"), F.lit(1)).alias("total")
        )
    )
    with_totals = checkpoint(with_epochs.join(totals, "source"))
    doc_offsets = with_exclusive_prefix_sums(
        with_totals, ["source"], ["lap", "draw", "row"], checkpoint, start=F.col("size")
    )
    return doc_offsets.select(
        *mixed_docs.columns, F.expr("(start + size / 2) / total AS mix_position")
    )


def _source_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source).alias("name"))


def _with_targets(
    sources: DataFrame, share: float, checkpoint: CheckpointFn
) -> DataFrame:
    """Add each source's ``target``: a common rate times its weight, limited to its ``cap``.

    Sources reach their caps in order of cap-to-weight ratio. Assuming the first k are capped gives a candidate rate
    at which the others share the remaining budget. The actual rate is the maximum over all k.
    """
    [(total_tokens,)] = sources.agg(F.zeroifnull(F.sum("source_size"))).collect()
    weighted = sources.filter("weight IS NOT NULL")
    [(total_cap,)] = weighted.agg(F.zeroifnull(F.sum("cap"))).collect()
    cap_ratio_desc = [F.expr("-cap / weight"), "source"]
    ranked = with_exclusive_prefix_sums(
        weighted,
        [],
        cap_ratio_desc,
        checkpoint,
        caps=F.col("cap"),
        weights=F.col("weight"),
    )
    remaining_budget = F.lit(float(share * total_tokens)) - (
        total_cap - F.col("caps") - F.col("cap")
    )
    [(rate,)] = ranked.agg(
        F.zeroifnull(F.max(remaining_budget / (F.col("weights") + F.col("weight"))))
    ).collect()
    return sources.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.zeroifnull("weight") * rate)
    )


def _apportion_blocks(
    sources: DataFrame, block_tokens: int, shards: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Compute each source's cumulative block count (``seats``) up to and including each ``shard``.

    With ``house`` blocks to allocate among n sources, a source's rounded share of ``house - n`` is a lower bound on
    its allocation, and its rounded share of ``house + n`` is an upper bound. Only the quotients between these bounds,
    about two per source, are ranked. The total block count is chosen so that each source ends up within half a block
    of its target.
    """
    active_sources = sources.filter("target > 0").selectExpr(
        "source", "target", f"target / {block_tokens:d} AS votes"
    )
    [(n_sources, total_votes, total_seats)] = active_sources.selectExpr(
        "count(*)", "sum(votes)", "sum(floor(votes + 0.5))"
    ).collect()

    def build_share_expr(seats_expr: str) -> str:
        return f"floor(votes * greatest({seats_expr}, 0) / double({total_votes or 1}) + 0.5)"

    bounds = (
        active_sources.selectExpr("*", f"explode(sequence(0, {shards - 1:d})) AS shard")
        .selectExpr("*", f"{total_seats or 0}L * (shard + 1) div {shards:d} AS house")
        .selectExpr(
            "*",
            f"{build_share_expr(f'house - {n_sources}')} AS sure",
            f"{build_share_expr(f'house + {n_sources}')} AS possible",
        )
    )
    remaining_seats = checkpoint(
        bounds.groupBy("shard").agg(F.expr("max(house) - sum(sure) AS open"))
    )
    candidates = bounds.filter("possible > sure").selectExpr(
        "*", "explode(sequence(sure, possible - 1)) AS held"
    )
    group_cols = ("source", "target", "shard")
    quotients = candidates.selectExpr(
        *group_cols, "round(votes / (2 * held + 1), 12) AS quotient", "held"
    )
    ranked = with_exclusive_prefix_sums(
        quotients,
        ["shard"],
        [-F.col("quotient"), "source", "held"],
        checkpoint,
        place=F.lit(1),
    )
    extra_seats = (
        ranked.join(remaining_seats, "shard")
        .filter("place < open")
        .selectExpr(*group_cols, "1L AS seats")
    )
    allocations = bounds.selectExpr(*group_cols, "sure AS seats").unionByName(
        extra_seats
    )
    return allocations.groupBy(*group_cols).agg(F.sum("seats").alias("seats"))


def _compute_shard_quotas(
    allocations: DataFrame, block_tokens: int, shards: int, seed: int
) -> DataFrame:
    """Compute ``blocks``, ``tokens`` and the cumulative token offset ``shard_end`` for each source and shard.

    If the allocation exceeds the target, the last block is truncated. If it falls short, a partial block is assigned
    to a shard by seeded hash, so that sources too small to be allocated a block are spread across all shards.
    """
    source_window = Window.partitionBy("source").orderBy("shard")
    shortfall_expr = f"greatest(floor(target) - max(seats) OVER (PARTITION BY source) * {block_tokens:d}, 0)"
    partial_block_expr = f"IF(shard >= pmod(xxhash64({seed:d}, source), {shards:d}), {shortfall_expr}, 0)"
    with_shard_end = allocations.withColumn(
        "shard_end",
        F.expr(f"least(seats * {block_tokens:d} + {partial_block_expr}, ceil(target))"),
    )
    cumulative_cols = {"blocks": "seats", "tokens": "shard_end"}
    return with_shard_end.withColumns(
        {
            name: F.col(total) - F.lag(total, 1, 0).over(source_window)
            for name, total in cumulative_cols.items()
        }
    )


def _compute_row_coverage(doc_offsets: DataFrame) -> DataFrame:
    """Compute each row's sampled token count and shards from its ``start`` offset in the source's ring."""
    with_bounds = doc_offsets.selectExpr(
        "*",
        "coalesce(array_max(shard_ends), 0) AS length",
        "greatest(source_size, 1) AS ring",
        "start + (size - 1) div 2 AS middle",
    )
    midpoints_expr = (
        "transform(sequence(0, length div ring), lap -> lap * ring + middle)"
    )
    sampled_midpoints_expr = f"filter({midpoints_expr}, at -> size > 0 AND at < length)"
    return with_bounds.selectExpr(
        "row",
        "source_size",
        "target",
        "length div ring * size + least(size, greatest(length % ring - start, 0)) AS taken",
        f"transform({sampled_midpoints_expr}, at -> size(filter(shard_ends, shard_end -> shard_end <= at))) AS mix_shards",
    )
