"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Bit masks that select the low 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                ^ (remaining.view(np.uint64) * _GOLDEN_GAMMA)
            )

        hashes = hash_blocks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_word_ids), n_extra_blocks)
        np.add.at(
            hashes,
            word_ids,
            hash_blocks(
                self.starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
            ),
        )
        return hashes

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as a binary array."""
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, byte_offsets).take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> WordSpans:
    """Split texts into words on ``separators``, which must include the space. ``lower`` lowercases ASCII only."""
    raw_texts = texts.to_pylist()
    data = b" ".join([b"", *raw_texts, b" " * 8])
    in_word = np.frombuffer(data.translate(_word_byte_mask(separators)), np.bool_)
    byte_offsets = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = byte_offsets[::2].copy()
    ends = byte_offsets[1::2].copy()
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in raw_texts]))
    return WordSpans(data.lower() if lower else data, starts, ends, bounds)


def to_binary_array(data: bytes | np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive ``byte_offsets``."""
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def flatten_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of a binary array that has no nulls. Inverse of ``to_binary_array``."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes. Many times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def ngram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return a hash of each window of ``k`` consecutive word hashes, indexed by start position."""
    ngrams = np.full(max(len(hashes) - k + 1, 0), k, np.uint64)
    for shift in range(k):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[shift : shift + len(ngrams)]
    return mix64(ngrams)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, np.bool_)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``bounds``, which must span the whole array. Empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1)
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.float64
    )
    return totals


@cache
def _word_byte_mask(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))
