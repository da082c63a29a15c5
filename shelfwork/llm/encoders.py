"""Tokenizers that encode full texts, caching token ids per word to avoid repeated work."""

import os
from abc import ABC, abstractmethod
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwork.llm.tasks import release_memory
from shelfwork.llm.word_memory import WordCache, pack_words
from shelfwork.llm.words import (
    to_bytes_list,
    to_binary_array,
    flatten_binary_array,
    offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 500

# The last byte of every Unicode whitespace character in UTF-8.
_WHITE_SPACE_ENDS = [
    *range(0x09, 0x0E),
    0x20,
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, falling back to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {default_name}"
        )
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into one array and return it with the list offsets."""
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), offsets(
        list(map(len, id_lists))
    )


class WordEncoder(ABC):
    """Base encoder that splits texts into words at byte pairs set in ``split_table`` and caches their token ids."""

    def __init__(self, split_table: np.ndarray):
        self._cuts = split_table
        self._memory = WordCache()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Invalid UTF-8 becomes replacement characters."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        # Keep the last byte with the preceding word, because some tokenizers treat a single space as empty input.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        is_cached, n_ids, cached_ids = self._memory.recall(
            pack_words(data, word_offsets)
        )
        cache_misses = np.flatnonzero(~is_cached)
        new_words = (
            to_binary_array(data, word_offsets).take(cache_misses).dictionary_encode()
        )
        new_ids, new_offsets = self._encode_words(new_words.dictionary)
        self._memory.remember(
            pack_words(*flatten_binary_array(new_words.dictionary)),
            new_ids,
            new_offsets,
        )

        id_starts = np.arange(0, cached_ids.size, cached_ids.shape[1])
        dict_indices = new_words.indices.to_numpy()
        id_starts[cache_misses], n_ids[cache_misses] = (
            cached_ids.size + new_offsets[dict_indices],
            np.diff(new_offsets)[dict_indices],
        )
        return (
            np.append(cached_ids, new_ids).take(concat_ranges(id_starts, n_ids)),
            offsets(n_ids)[word_offsets.searchsorted(text_offsets)],
        )

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-word offsets."""


class Encoder(WordEncoder):
    """Encoder backed by the ``tokenizers`` library, loaded from a JSON ``definition``.

    A plain byte-level tokenizer never merges whitespace with a preceding non-whitespace character, or punctuation with
    a preceding letter, so texts can safely be split there. All other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_lengths = np.array([len(token) for token in self._entries()])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        super().__init__(_byte_level_cuts(added_tokens) & self._can_cut())
        # Disable the library's cache: it would see each word only once, and its per-thread data outlives the tokenizer.
        if self._can_cut() and hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        release_memory()

    def _entries(self) -> list[str]:
        return [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        ]

    def _can_cut(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and all(token.content.isascii() for token in added_tokens)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in chunks joined only at split points, then recover word offsets from token byte lengths."""
        if not self._can_cut():
            return flatten_ids(list(map(self._ids, to_bytes_list(words))))
        data, word_offsets = flatten_binary_array(words)
        starts = word_offsets[:-1]
        is_chunk_start = ~self._cuts[data[starts - 1], data[starts]]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = to_binary_array(data, np.append(starts[is_chunk_start], len(data)))
        ids, _ = flatten_ids(list(map(self._ids, to_bytes_list(chunks))))
        return ids, np.searchsorted(offsets(self._token_lengths[ids]), word_offsets)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _byte_level_cuts(added_tokens: list[str]) -> np.ndarray:
    split_table = np.zeros((256, 256), np.bool_)
    split_table[:, list(b" \n")] = True
    split_table[_WHITE_SPACE_ENDS] = False
    split_table[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    for token in added_tokens:
        for byte_pair in pairwise(token.encode()):
            split_table[byte_pair] = False
    return split_table
