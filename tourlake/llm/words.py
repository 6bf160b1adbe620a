"""Words and hashed n-grams of a batch of texts, as flat arrays, for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Marks for the ends of a text. They are hashes of white space, which no word holds.
START = np.uint64(xxh3_64_intdigest(b"\t"))
END = np.uint64(xxh3_64_intdigest(b"\n"))

_SLICE_BYTES = 4 << 20
_ROW_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts, one text after the other, as positions in their common ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch between texts into even parts of a few megabytes, which bounds a task's working memory."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    total = max(sizes.sum(), 1)
    parts = (np.cumsum(sizes) - sizes) * -(-total // _SLICE_BYTES) // total
    return (slice(*bounds) for bounds in pairwise(run_bounds(parts).tolist()))


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(pieces).to_numpy()[is_word], minlength=len(texts)
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], lengths)


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.cast(pa.large_binary()).to_pylist()),
        np.uint64,
        len(words),
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes in a way that depends on their order."""
    return (first ^ (first >> np.uint64(29))) * _ODD_MULTIPLIER + second


def hash_ngrams(tokens: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n-gram that ends at each token. Near the start of a text it is padded with ``START``."""
    ngrams = tokens
    for _ in range(n - 1):
        ngrams = hash_pairs(previous(ngrams, lengths, START), tokens)
    return ngrams


def previous(values: np.ndarray, lengths: np.ndarray, at_start) -> np.ndarray:
    """For each token the value of the token before it in the same text."""
    shifted = np.roll(values, 1)
    shifted[offsets(lengths)[:-1][lengths > 0]] = at_start
    return shifted


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each token the number of its text."""
    return np.repeat(np.arange(len(lengths)), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each text starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)
