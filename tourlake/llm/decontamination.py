"""Detect benchmark contamination with spaced seeds (Ma, Tromp and Li, 2002), using only DataFrame functions.

A document overlaps a benchmark item when enough words match within an aligned window of the two texts. Each fixed
mask hashes a few words of a short span and ignores the rest. A hash shared by an item and a document is a hit, and
the windows around each hit are then verified word by word. The masks are validated to be lossless: for any placement
of the substitutions, at least one mask avoids them all, so no overlap is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import CheckpointFn, fingerprint, saved_stages
from tourlake.operators.bloom import bloom_prefilter
from tourlake.scratch import truncate_lineage

# Words are lowercased runs of letters, marks and digits. Each Chinese or Japanese character is a separate word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
# Broadcast threshold in benchmark words, at about 200 bytes each including seeds. Larger benchmarks use a shuffle
# join, with the corpus seeds and texts prefiltered by a Bloom filter.
MAX_BROADCAST_WORDS = 500_000


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap needs ``matches`` equal words in an aligned ``window``; mask 0s skip words."""

    window: int = 13
    matches: int = 10
    masks: tuple[str, ...] = ("110111", "1110011", "1101000011")

    def __post_init__(self):
        if not 1 <= self.matches <= self.window <= 31:
            raise ValueError(
                "A window has up to 31 words, of which at least one must match."
            )
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask is a string of 0 and 1 that starts and ends with 1."
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(
            range(self.window), self.window - self.matches
        ):
            mismatch_bits = sum(1 << position for position in mismatch_positions)
            if all(shifted_mask & mismatch_bits for shifted_mask in shifted_masks):
                raise ValueError(
                    "These masks would miss some overlaps. Add masks, or ask for more matches."
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    seeds: SeedConfig = SeedConfig(),
    min_words: int = 1,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return one row per overlapping document ``id`` and ``item_id``. Texts of any length are searched in full.

    ``start`` (inclusive) and ``end`` (exclusive) are zero-based word offsets in the document, spanning the equal words
    of all matching windows. ``matches`` counts the equal words in the best window. Case and punctuation are ignored.

    An item with fewer words than an overlap requires must match in full, however short it is. Raise ``min_words`` to
    exclude items that are just common phrases. Null texts and texts without words never match, on either side. Items
    with identical words are searched once and reported separately. Rows that share an ID are aggregated. Other input
    columns are not read.
    """
    tokenized_docs = docs.select(
        F.col(id).alias("id"),
        fingerprint(id, text).alias("row"),
        _hash_words(text).alias("words"),
    )
    tokenized_items = benchmark.select(
        F.col(item_id).alias("item_id"), _hash_words(item_text).alias("item_words")
    )
    with saved_stages(docs.sparkSession) as save:
        eligible_items = tokenized_items.filter(
            F.size("item_words") >= max(min_words, 1)
        )
        keyed_items = save(eligible_items.withColumn("item", F.xxhash64("item_words")))
        distinct_items = save(keyed_items.select("item", "item_words").distinct())
        hits = _verify_hits(
            _find_seed_hits(
                tokenized_docs, distinct_items, seeds, broadcast_words, save
            ),
            seeds,
        )
        span_aggs = (
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("matches").alias("matches"),
        )
        overlaps = (
            hits.groupBy("id", "item")
            .agg(*span_aggs)
            .join(keyed_items.select("item", "item_id").distinct(), "item")
        )
        overlaps_by_id = overlaps.groupBy("id", "item_id").agg(*span_aggs)
        return truncate_lineage(
            overlaps_by_id.select(
                F.col("id").alias(id), "item_id", "start", "end", "matches"
            )
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Return each input row's ``id``, ``contaminated`` flag and ``overlaps`` from ``find_overlaps``, sorted by item.

    Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    keyed_docs = docs.select(_row_key(id, text), F.col(text).alias("text"))
    overlaps_agg = F.sort_array(
        F.collect_list(F.struct("item_id", "start", "end", "matches"))
    ).alias("overlaps")
    overlaps = (
        find_overlaps(keyed_docs, benchmark, id="key", **options)
        .groupBy("key")
        .agg(overlaps_agg)
    )
    return keyed_docs.join(truncate_lineage(overlaps), "key", "left").select(
        F.col("key.id").alias(id),
        F.isnotnull("overlaps").alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item, preserving all input columns."""
    keyed_docs = docs.select(
        _row_key(id, text), F.col(text).alias("text"), F.struct("*").alias("given")
    )
    overlaps = find_overlaps(keyed_docs, benchmark, id="key", **options)
    return keyed_docs.join(overlaps, "key", "left_anti").select("given.*")


def _row_key(id: str, text: str) -> Column:
    return F.struct(F.col(id).alias("id"), fingerprint(text).alias("text")).alias("key")


def _hash_words(text: str) -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _explode_seeds(
    df: DataFrame, words_col: str, position_col: str, masks: Sequence[str]
) -> DataFrame:
    """Explode to one row per position and mask that fits there, with a ``seed`` hash of the words the mask selects."""
    hash_exprs = (
        f"IF({position_col} + {len(mask)} <= size({words_col}), xxhash64({int(mask, 2)}, "
        + ", ".join(
            f"{words_col}[{position_col} + {offset}]"
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        + "), NULL)"
        for mask in masks
    )
    # posexplode_outer stops the optimizer from inferring a non-empty filter, which would tokenize each text twice.
    positions = df.selectExpr(
        "*", f"posexplode_outer({words_col}) AS ({position_col}, word)"
    ).drop("word")
    return positions.selectExpr(
        "*", f"explode_outer(array({', '.join(hash_exprs)})) AS seed"
    ).filter("seed IS NOT NULL")


def _find_seed_hits(
    docs: DataFrame,
    items: DataFrame,
    seeds: SeedConfig,
    broadcast_words: int,
    save: CheckpointFn,
) -> DataFrame:
    """Join documents to items on seed, returning both word arrays and the aligned positions ``at`` and ``item_at``."""
    # Deduplicate an item's seeds by context, since repeated passages would only find the same overlaps again.
    context_hash = f"xxhash64(slice(item_words, greatest(item_at - {seeds.window}, 0) + 1, {2 * seeds.window}))"
    spaced_seeds = (
        _explode_seeds(items, "item_words", "item_at", seeds.masks)
        .groupBy(
            "seed",
            "item",
            F.expr(context_hash),
            F.expr(f"least(item_at, {seeds.window})"),
        )
        .agg(F.min("item_at").alias("item_at"))
    )
    # An item shorter than every mask gets one contiguous seed covering all its words.
    short_lengths_expr = f"collect_set(size(item_words)) FILTER (WHERE size(item_words) < {min(map(len, seeds.masks))})"
    [(benchmark_size, short_lengths)] = items.selectExpr(
        "coalesce(sum(size(item_words) + 1), 0)", short_lengths_expr
    ).collect()
    contiguous_masks = ["1" * length for length in sorted(short_lengths)]
    short_item_seeds = (
        _explode_seeds(
            items.filter(F.size("item_words") == len(mask)),
            "item_words",
            "item_at",
            [mask],
        )
        for mask in contiguous_masks
    )
    seed_index = save(
        reduce(
            DataFrame.union,
            (
                df.select("seed", "item", "item_at")
                for df in (spaced_seeds, *short_item_seeds)
            ),
        )
    )
    masks = [*seeds.masks, *contiguous_masks]
    if benchmark_size <= broadcast_words:
        return (
            _explode_seeds(docs, "words", "at", masks)
            .join(F.broadcast(seed_index), "seed")
            .join(F.broadcast(items), "item")
        )
    candidate_seeds = bloom_prefilter(
        _explode_seeds(docs, "words", "at", masks),
        seed_index,
        ["seed"],
        expected=benchmark_size * len(seeds.masks),
    )
    hits = save(
        candidate_seeds.select("row", "at", "seed")
        .join(seed_index, "seed")
        .drop("seed")
        .distinct()
    )
    return hits.join(items, "item").join(
        bloom_prefilter(docs, hits, ["row"]).distinct(), "row"
    )


def _verify_hits(hits: DataFrame, seeds: SeedConfig) -> DataFrame:
    """Return one row per hit and surrounding window that has enough matching words."""
    min_mask_length = min(map(len, seeds.masks))
    max_lookback = seeds.window - min_mask_length
    lookback = f"least(at, item_at, {max_lookback})"
    doc_slice, item_slice = (
        f"slice({words_col}, {position_col} - {lookback} + 1, {lookback} + {seeds.window})"
        for words_col, position_col in (("words", "at"), ("item_words", "item_at"))
    )
    # inline_outer ends the per-position loop here, keeping it small enough to compile, and emits only the slices.
    hit_contexts = hits.selectExpr(
        "id",
        "item",
        f"at - {lookback} AS origin",
        f"least(size(item_words), {seeds.matches}) AS needed",
        f"inline_outer(array(struct({doc_slice} AS ours, {item_slice} AS theirs)))",
    )
    # Bit i is set if the words at offset i from the origin match.
    match_bits = (
        "transform(ours, (word, i) -> IF(word = get(theirs, i), shiftleft(1L, i), 0L))"
    )
    aligned = hit_contexts.selectExpr(
        "* EXCEPT (ours, theirs)",
        f"aggregate({match_bits}, 0L, (all, bit) -> all | bit) AS equal",
    )
    window_masks = ", ".join(
        f"{((1 << seeds.window) - 1) << shift}L" for shift in range(max_lookback + 1)
    )
    windowed = aligned.selectExpr(
        "*", f"explode(array({window_masks})) AS window"
    ).selectExpr("*", "equal & window AS bits")
    return windowed.filter("bit_count(bits) >= needed").selectExpr(
        "id",
        "item",
        "origin + bit_count((bits & -bits) - 1) AS start",
        "origin + length(bin(bits)) AS end",
        "bit_count(bits) AS matches",
    )
