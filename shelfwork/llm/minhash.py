"""Shingle sets and MinHash half-band keys for a batch of texts."""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from shelfwork.llm.words import ngram_hashes, mix64, offsets, split_words

HASHES_PER_HALF_BAND = 3


def required_half_bands(threshold: float, miss_rate: float) -> int:
    """Return how many half bands sets at ``threshold`` need for two to match with probability ``1 - miss_rate``."""
    match_prob = threshold**HASHES_PER_HALF_BAND
    return next(
        n
        for n in count(2)
        if (1 - match_prob) ** n + n * match_prob * (1 - match_prob) ** (n - 1)
        <= miss_rate
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words has a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(ngrams[start : end - shingle_size + 1])
            sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
    return sets


def half_band_keys(sets: list[np.ndarray], n_half_bands: int) -> np.ndarray:
    """Hash each half band's index and MinHash values into one key per set and half band. Empty sets get 0."""
    set_offsets = offsets([len(shingles) for shingles in sets])
    is_nonempty = np.diff(set_offsets) > 0
    starts = set_offsets[:-1][is_nonempty]
    values = np.concatenate(sets).astype(np.uint32)
    seeds = np.arange(1, n_half_bands * HASHES_PER_HALF_BAND + 1, dtype=np.uint64)
    multipliers = (mix64(seeds).astype(np.uint32) | 1).reshape(n_half_bands, -1)

    keys = np.zeros((len(sets), n_half_bands), np.uint64)
    permuted = np.empty_like(values)
    for half_band, half_band_multipliers in enumerate(multipliers):
        key = np.full(len(starts), half_band << 32, np.uint64)
        for multiplier in half_band_multipliers:
            key = mix64(
                key
                ^ np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
            )
        keys[is_nonempty, half_band] = key
    return keys.view(np.int64)
