"""Prefilter rows with a bounded-size Bloom filter as they are read, before parsing or shuffling.

This is a blocked Bloom filter stored as a table. Each key hashes to one block and sets one bit in each of its eight
words (Putze, Sanders and Singler, 2007). The filter is built with an aggregation and probed with a broadcast semi
join. It has at most one row per block, regardless of the number of keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.operators.relational import summarise

# A full-size filter is a 50 MB broadcast and has a 1% false positive rate at 25 million keys.
MOST_BLOCKS = 1 << 19
_KEYS_PER_BLOCK = 16
_WORDS = range(8)


def bloom_prefilter(
    rows: DataFrame,
    build_side: DataFrame,
    key: Sequence[str],
    expected: int | None = None,
) -> DataFrame:
    """Return all ``rows`` whose ``key`` is in ``build_side``, plus false positives that an exact join must remove.

    Key columns must have the same names and types on both sides. ``expected`` is the estimated key count, used to size
    the filter. Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    n_blocks = (
        MOST_BLOCKS
        if expected is None
        else min(expected // _KEYS_PER_BLOCK + 1, MOST_BLOCKS)
    )
    block_id = f"pmod(xxhash64(0, {', '.join(key)}), {n_blocks:d})"
    bit_masks = [
        f"shiftleft(1L, int((xxhash64({', '.join(key)}) >>> {6 * word}) & 63))"
        for word in _WORDS
    ]
    hashed = build_side.selectExpr(*key, f"{block_id} AS _block")
    bloom_filter = summarise(
        hashed,
        ["_block"],
        *(f"bit_or({bit_masks[word]}) AS _word{word}" for word in _WORDS),
    )
    all_bits_set = " AND ".join(
        f"(_word{word} & {bit_masks[word]}) != 0" for word in _WORDS
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_block = {block_id} AND {all_bits_set}"),
        "left_semi",
    )
