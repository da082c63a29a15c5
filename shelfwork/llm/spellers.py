"""Encoders that also expose the byte sequence of each token."""

from itertools import count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfwork.llm.encoders import Encoder, WordEncoder, flatten_ids
from shelfwork.llm.words import to_bytes_list

# The character that SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class ByteLevelEncoder(Encoder):
    """A byte-level tokenizer that encodes special token strings as plain text."""

    def __init__(self, definition: bytes):
        super().__init__(definition.decode())
        self._tokenizer.encode_special_tokens = True
        # Visible Latin-1 characters map to their own byte; code points from 256 up map to the remaining bytes.
        extra_codes = count(256)
        byte_map = {
            (
                code if chr(code).isprintable() and code != 0x20 else next(extra_codes)
            ): code
            for code in range(256)
        }
        token_bytes = [
            token.translate(byte_map).encode("latin-1", "replace")
            for token in self._entries()
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())


class SentencePieceEncoder(WordEncoder):
    """An encoder for a SentencePiece model that adds a dummy prefix space. Input texts must include that space.

    Texts can be split before every run of spaces, unless some piece contains a space after a non-space character.
    """

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        token_bytes = [
            self._spelling(token_id) for token_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        can_split = np.zeros((256, 256), np.bool_)
        can_split[np.arange(256) != 0x20, 0x20] = not any(
            b" " in token.lstrip(b" ") for token in token_bytes
        )
        super().__init__(can_split)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_ids(
            self._model.encode(
                [word[1:].decode() for word in to_bytes_list(words)], num_threads=1
            )
        )
