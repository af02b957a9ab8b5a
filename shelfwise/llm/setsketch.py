"""Shingle sets and their SetSketch registers (Ertl, "SetSketch", VLDB 2021).

Each set element generates an exponentially distributed value for each register. A register stores the
minimum, quantized to a power of ``BASE``. The sketch of a union is therefore the element-wise maximum
of the sketches, and two sketches match in a register with a probability of at least the Jaccard
similarity of their sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.batches import (
    GOLDEN_RATIO_64,
    hash_strings,
    counts_to_offsets,
    mix_hash64,
    split_words,
    expand_ranges,
)

# With these parameters, 16-bit registers cover cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 2**16 - 1

SIMILARITY_STEPS = 100


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer words produces a single shingle, and a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad after each text so that a short text's shingle does not include words from the next one.
    offsets = counts_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[expand_ranges(offsets[:-1], words.counts)] = hash_strings(words.distinct)[
        words.codes
    ]
    shingles = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        shingles = (
            mix_hash64(shingles + GOLDEN_RATIO_64)
            + padded[shift : shift - shingle_size]
        )
    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    return [
        _sorted_unique(shingles[start : start + n])
        for start, n in zip(offsets.tolist(), n_shingles.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def compute_registers(sets: list[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of registers per set. An empty set gets all zeros.

    Each element generates the arrival times of a Poisson process and assigns each to a pseudorandom register.
    It stops once its time exceeds the largest per-register minimum of its set, so most elements of a large
    set stop after their first draw.
    """
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    minima = np.full((len(sets), n_registers), np.inf)
    last_times = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
        bits = mix_hash64(elements[:, None] + draws * GOLDEN_RATIO_64).view(np.int64)
        intervals = -np.log(((bits & (2**44 - 1)) + 0.5) / 2**44)
        times = last_times[:, None] + np.cumsum(intervals, axis=1)
        register_indices = set_indices[:, None] * n_registers + (
            ((bits >> 44) & (2**20 - 1)) * n_registers >> 20
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), times.reshape(-1)
        )
        is_active = times[:, -1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_times = times[is_active, -1]
        n_drawn += len(draws)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / math.log(BASE))
    return np.clip(levels, 0, MAX_REGISTER_VALUE).astype(np.uint16)


def compute_band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of consecutive registers. Bands are seeded differently and only collide by chance."""
    bands = registers.reshape(len(registers), n_bands, registers.shape[1] // n_bands)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for i in range(bands.shape[2]):
        keys = mix_hash64(keys + bands[:, :, i])
    return keys.view(np.int64)


def estimate_similarity(
    sketch: np.ndarray,
    set_size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood similarity of one set to each other set, and the evidence against ``threshold``.

    The likelihood is based on how many registers are higher, lower and equal, given both set sizes. The evidence
    is the log-likelihood ratio between the estimate and the most likely similarity at or above the threshold.
    """
    n_higher = (sketch > other_sketches).sum(axis=1)[:, None]
    n_lower = (sketch < other_sketches).sum(axis=1)[:, None]
    own_share = (set_size / (set_size + other_sizes))[:, None]
    other_share = 1 - own_share
    similarities = np.union1d(np.linspace(0, 1, SIMILARITY_STEPS + 1), [threshold])

    def prob_register_higher(exclusive_share: np.ndarray) -> np.ndarray:
        return -np.log1p(
            -np.maximum(exclusive_share, 1e-12) * (1 - 1 / BASE)
        ) / math.log(BASE)

    own_exclusive = own_share - other_share * similarities
    other_exclusive = other_share - own_share * similarities
    p_higher = prob_register_higher(own_exclusive)
    p_lower = prob_register_higher(other_exclusive)
    log_likelihood = (
        n_higher * np.log(p_higher)
        + n_lower * np.log(p_lower)
        + (len(sketch) - n_higher - n_lower) * np.log1p(-p_higher - p_lower)
    )
    log_likelihood[np.minimum(own_exclusive, other_exclusive) < -1e-9] = -np.inf
    log_likelihood_ratio = log_likelihood.max(axis=1) - log_likelihood[
        :, similarities >= threshold
    ].max(axis=1)
    return similarities[log_likelihood.argmax(axis=1)], log_likelihood_ratio
