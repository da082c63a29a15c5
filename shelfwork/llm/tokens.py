"""Tokenize documents and split them into chunks that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwork.llm.encoders import Encoder, read_tokenizer
from shelfwork.llm.tasks import (
    Columns,
    map_partitions,
    text_bytes,
    slice_batches_by_bytes,
)
from shelfwork.llm.words import to_bytes_list, to_binary_array, offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Encoding a slice allocates arrays totaling about 70 times its size.
_SLICE_BYTES = 1 << 17


def tokenize_into_chunks(
    docs: DataFrame, max_len: int, tokenizer_path: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``eos_id`` to each and split into chunks of at most ``max_len`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` as little-endian 32-bit
    integers. Only a document's first chunk can be partial. The tokenizer file is read on the driver only; it defaults
    to ``DEFAULT_TOKENIZER`` in the directory given by ``TOKENIZER_DIR``.

    A null or empty text gives one chunk containing only ``eos_id``. Rows are processed independently, so null ids and
    duplicates pass through, and empty input gives empty output. Texts are never truncated.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path, DEFAULT_TOKENIZER)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(definition.value.decode())
            ids, bounds = encoder.encode(to_bytes_list(batch["text"]))
            ids = np.insert(ids, bounds[1:], eos_id)
            n_tokens = np.diff(bounds) + 1
            n_chunks = -(-n_tokens // max_len)
            row_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            ends = n_tokens[row_idx] - (n_chunks[row_idx] - 1 - chunk_idx) * max_len
            lengths = np.minimum(ends, max_len)
            yield batch["doc_id"].take(
                row_idx
            ), chunk_idx, ends - lengths, lengths, to_binary_array(
                ids, 4 * offsets(lengths)
            )

    texts = docs.select("doc_id", text_bytes())
    return map_partitions(
        texts,
        encode,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )
