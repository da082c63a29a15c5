"""A fixed-size hash table that caches the token ids of words and supports vectorized batch lookups."""

import numpy as np

from shelfwork.llm.words import LOW_BYTE_MASKS, mix64, concat_ranges

# Number of 64-byte slots (32 MB total). On a collision, the word goes in the next slot and evicts any entry there.
N_SLOTS = 1 << 19

# Words with more bytes or more token ids than these limits are not cached.
WORD_BYTES, WORD_IDS = 23, 9

_SLOT = np.dtype([("word", "<u8", 3), ("n_ids", "<i4"), ("ids", "<u4", WORD_IDS)])


class WordCache:
    """Token id cache. Lookups compare a word's full bytes and length, so hash collisions never cause false hits."""

    def __init__(self):
        self._slots = np.zeros((N_SLOTS + 1, _SLOT.itemsize), np.uint8)

    def recall(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up ``pack_words`` output. Return a hit mask, plus id counts and padded id rows valid only for hits."""
        slot_indices = self._places(words)
        rows = self._slots.take(slot_indices, axis=0)
        misses = np.flatnonzero(~_matches_cached_words(rows, words))
        rows[misses] = self._slots.take(slot_indices[misses] + 1, axis=0)
        entries = rows.view(_SLOT)[:, 0]
        return (
            _matches_cached_words(rows, words),
            entries["n_ids"].astype(np.int64),
            entries["ids"],
        )

    def remember(
        self, words: np.ndarray, ids: np.ndarray, id_offsets: np.ndarray
    ) -> None:
        """Cache ``pack_words`` output, with each word's ``ids`` delimited by consecutive ``id_offsets``."""
        cacheable = np.flatnonzero(
            (words[-1] >> np.uint64(56) <= WORD_BYTES)
            & (np.diff(id_offsets) <= WORD_IDS)
        )
        entries = np.zeros(len(cacheable), _SLOT)
        entries["word"], entries["n_ids"] = (
            words[:, cacheable].T,
            np.diff(id_offsets)[cacheable],
        )
        entries["ids"][np.arange(WORD_IDS) < entries["n_ids"][:, None]] = ids[
            concat_ranges(id_offsets[cacheable], entries["n_ids"])
        ]
        slot_indices = self._places(words[:, cacheable])
        is_occupied = self._slots.view(_SLOT)["n_ids"][slot_indices, 0] > 0
        self._slots[slot_indices + is_occupied] = entries.view(np.uint8).reshape(
            -1, _SLOT.itemsize
        )

    def _places(self, words: np.ndarray) -> np.ndarray:
        return (
            mix64(words[0] + mix64(words[1] + mix64(words[2])))
            % np.uint64(len(self._slots) - 1)
        ).view(np.int64)


def pack_words(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Pack each word delimited by ``byte_offsets`` into a column of three uint64 values.

    A column holds the word's leading bytes, with its length (capped at ``WORD_BYTES + 1``) in the last byte.
    """
    padded = np.append(data, np.zeros(24, np.uint8))
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    prefix_lengths = np.minimum(lengths, WORD_BYTES)
    words = np.stack(
        [
            windows[starts + offset]
            & LOW_BYTE_MASKS.take(prefix_lengths - offset, mode="clip")
            for offset in (0, 8, 16)
        ]
    )
    words[-1] |= np.minimum(lengths, WORD_BYTES + 1).view(np.uint64) << np.uint64(56)
    return words


def _matches_cached_words(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [
            cached == query
            for cached, query in zip(rows.view(_SLOT)["word"][:, 0].T, words)
        ]
    )
