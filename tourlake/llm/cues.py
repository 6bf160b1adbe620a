"""Executor-side feature extraction for the toxicity classifier: hashed word forms, windows and duplicate weights."""

from functools import reduce
from operator import or_
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tourlake.llm import words

STEM_LENGTHS = (3, 4, 5, 6, 7)
# A window spans two strides, so any passage of up to one stride fits in one. Cue counts are capped per window.
STRIDE_WORDS, MOST_REPEATS = 75, 3
# The low bits of a form's hash select its `FormBloomFilter` slot; the six bits at each shift select a bit to set there.
SLOT_BITS = 18
BIT_SHIFTS = range(SLOT_BITS, 60, 6)
NUM_SIGNATURES = 7

_SHINGLE_WORDS = 5
_NO_FORM = 0
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class TokenizedTexts(NamedTuple):
    """The concatenated tokens of a batch of texts. ``ids`` index the rows of ``forms``, from ``hash_word_forms``."""

    forms: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray


class FormBloomFilter(NamedTuple):
    """A Bloom filter of word forms, stored as its occupied ``slots`` in ascending order and their ``bits``.

    It holds any number of forms in at most ``2 ** SLOT_BITS`` slots, each of which is also a feature column.
    """

    slots: np.ndarray
    bits: np.ndarray

    def columns(self, forms: np.ndarray) -> np.ndarray:
        """Return the feature column of each hashed form, or -1 if it is not in the filter."""
        slot_to_column = np.full(1 << SLOT_BITS, -1, np.int32)
        slot_to_column[self.slots] = np.arange(len(self.slots))
        columns = slot_to_column[forms & (1 << SLOT_BITS) - 1]
        is_match = (columns >= 0) & (forms != _NO_FORM)
        candidates = forms[is_match]
        unset_bits = ~self.bits[columns[is_match]]
        is_absent = (
            reduce(
                or_, (unset_bits >> (candidates >> shift & 63) for shift in BIT_SHIFTS)
            )
            & 1
        )
        is_match[is_match] = is_absent == 0
        return np.where(is_match, columns, -1)


class DuplicateWeights(NamedTuple):
    """Ascending ``signatures`` of duplicate groups that exceed the weight cap, and ``weights`` to downweight them."""

    signatures: np.ndarray
    weights: np.ndarray

    def weigh(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return each text's median signature weight, so that one shared passage does not mark it as a duplicate."""
        indices = (
            pc.index_in(
                signatures(tokenized).ravel(), pa.array(self.signatures, pa.int64())
            )
            .fill_null(-1)
            .to_numpy()
        )
        return np.median(
            np.append(self.weights, 1)[indices].reshape(-1, NUM_SIGNATURES), axis=1
        )


class WindowCueMatrix(NamedTuple):
    """A sparse COO matrix of windows that contain a cue: window ``rows[i]`` has ``counts[i]`` of cue ``columns[i]``."""

    owners: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def worst(
        self, weights: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window score and a mask of that window's entries. Ties go to the first window."""
        window_scores = np.bincount(
            self.rows, self.counts * weights[self.columns], len(self.owners)
        )
        top_windows = np.lexsort((-window_scores, self.owners))[
            words.run_bounds(self.owners)[:-1]
        ]
        return np.bincount(
            self.owners[top_windows], window_scores[top_windows], num_texts
        ), np.isin(self.rows, top_windows)


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    tokenized = words.split_words(texts)
    return TokenizedTexts(
        hash_word_forms(tokenized.vocabulary), tokenized.ids, tokenized.lengths
    )


def hash_word_forms(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of hashes per word: the lowercased word without punctuation, then its stem of each length.

    Each hash sums over (position, byte) pairs, so one prefix sum gives every stem without slicing strings.
    """
    normalized = pc.ascii_trim(pc.utf8_lower(vocabulary.cast(pa.string())), punctuation)
    is_non_alnum = pc.invert(pc.utf8_is_alnum(normalized))
    normalized = pc.replace_with_mask(
        normalized,
        is_non_alnum,
        pc.replace_substring_regex(
            normalized.filter(is_non_alnum), r"[^\pL\pM\pN]+", ""
        ),
    )
    byte_lengths, char_lengths = (
        length_fn(normalized).to_numpy()
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    byte_offsets = words.offsets(byte_lengths)
    data = np.frombuffer(normalized.buffers()[2] or b"", np.uint8, byte_lengths.sum())
    indexed_bytes = (
        np.arange(len(data)) - np.repeat(byte_offsets[:-1], byte_lengths) << 8 | data
    ).view(np.uint64)
    prefix_sums = np.append(np.uint64(0), np.cumsum(_mix_bits(indexed_bytes)))[
        np.append(data & 0xC0 != 0x80, True)
    ].view(np.int64)
    char_offsets = words.offsets(char_lengths)[:-1]
    forms = np.full((len(normalized), len(STEM_LENGTHS) + 1), _NO_FORM)
    # Negate the hash to distinguish a whole word from an identical stem.
    forms[:, 0] = prefix_sums[char_offsets] - prefix_sums[char_offsets + char_lengths]
    for column, stem_length in enumerate(STEM_LENGTHS, start=1):
        forms[:, column] = (
            prefix_sums[char_offsets + stem_length * (char_lengths >= stem_length)]
            - prefix_sums[char_offsets]
        )
    return forms


def weighted_document_frequencies(
    tokenized: TokenizedTexts, weights: np.ndarray, form_filter: FormBloomFilter | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct forms and their weighted document frequencies, restricted to ``form_filter`` if given."""
    encoded = pa.array(tokenized.forms.ravel()).dictionary_encode()
    forms = encoded.dictionary.to_numpy()
    form_ids = encoded.indices.to_numpy().reshape(tokenized.forms.shape)
    is_selected = (
        forms != _NO_FORM if form_filter is None else form_filter.columns(forms) >= 0
    )
    text_word_pairs = _distinct(words.owners(tokenized.lengths) << 32 | tokenized.ids)
    frequencies = np.zeros(len(forms))
    text_bits = text_word_pairs >> 32 << 32
    word_ids = text_word_pairs & 0xFFFFFFFF
    for word_to_form in form_ids.T:
        pair_form_ids = word_to_form[word_ids]
        text_form_pairs = _distinct(
            (text_bits | pair_form_ids)[is_selected[pair_form_ids]]
        )
        frequencies += np.bincount(
            text_form_pairs & 0xFFFFFFFF, weights[text_form_pairs >> 32], len(forms)
        )
    return forms[is_selected], frequencies[is_selected]


def build_window_matrix(
    tokenized: TokenizedTexts, cues: FormBloomFilter
) -> WindowCueMatrix:
    word_columns = cues.columns(tokenized.forms)
    token_indices = np.flatnonzero((word_columns >= 0).any(axis=1)[tokenized.ids])
    token_columns = word_columns[tokenized.ids[token_indices]]
    token_indices = token_indices[np.nonzero(token_columns >= 0)[0]]
    columns = token_columns[token_columns >= 0]
    text_indices = words.owners(tokenized.lengths)[token_indices]
    windows_per_text = tokenized.lengths // STRIDE_WORDS + 1
    stride_indices = (
        token_indices - words.offsets(tokenized.lengths)[text_indices]
    ) // STRIDE_WORDS
    entries = (
        words.offsets(windows_per_text)[text_indices] + stride_indices << 32 | columns
    )
    entries, counts = np.unique(
        np.append(entries, entries[stride_indices > 0] - (1 << 32)), return_counts=True
    )
    window_ids, rows = np.unique(entries >> 32, return_inverse=True)
    return WindowCueMatrix(
        words.owners(windows_per_text)[window_ids],
        rows,
        entries & 0xFFFFFFFF,
        np.minimum(counts, MOST_REPEATS),
    )


def signatures(tokenized: TokenizedTexts) -> np.ndarray:
    """Compute each text's MinHash signatures over word shingles. Exact and near duplicates share most of them."""
    text_offsets = words.offsets(tokenized.lengths)[:-1]
    has_words = tokenized.lengths > 0
    token_hashes = tokenized.forms[:, 0].astype(np.uint64)[tokenized.ids]
    shingles = np.append(
        words.hash_ngrams(token_hashes, tokenized.lengths, _SHINGLE_WORDS), words.END
    )
    shingle_bounds = np.column_stack(
        [
            text_offsets + np.minimum(tokenized.lengths, _SHINGLE_WORDS) - 1,
            text_offsets + tokenized.lengths,
        ]
    )
    minhashes = np.tile(np.arange(NUM_SIGNATURES), (len(text_offsets), 1))
    for i in range(NUM_SIGNATURES):
        shingles *= _ODD_MULTIPLIER
        minhashes[has_words, i] = np.minimum.reduceat(
            shingles.view(np.int64), shingle_bounds[has_words].ravel()
        )[::2]
    return minhashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values *= _ODD_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[words.run_bounds(values)[:-1]]
