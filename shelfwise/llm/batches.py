"""Helpers for converting a Spark task's Arrow batches into arrays of words and hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays take roughly 20x the memory of the input text.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    n_bytes: int = SLICE_BYTES,
    n_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``n_rows`` rows and about ``n_bytes`` of ``text``. Oversized texts are not split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            max_stop = np.searchsorted(
                end_offsets, (end_offsets[start - 1] if start else 0) + n_bytes, "right"
            )
            stop = min(max(int(max_stop), start + 1), start + n_rows)
            yield batch.slice(start, stop - start)
            start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros((len(counts), *values.shape[1:]), dtype)
    is_nonempty = counts > 0
    sums[is_nonempty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][is_nonempty], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values whose output bits appear independent."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order: ``codes`` index into ``distinct``; ``counts`` is words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def where(self, dictionary_mask: np.ndarray) -> EncodedWords:
        """Filter the words using a boolean mask over ``distinct``."""
        word_mask = dictionary_mask[self.codes]
        return EncodedWords(
            self.distinct,
            self.codes[word_mask],
            segment_sums(word_mask, self.counts, np.int64),
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts have no words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(tokens).fill_null(0).to_numpy(),
    )
    return words.where(pc.binary_length(words.distinct).to_numpy() > 0)
