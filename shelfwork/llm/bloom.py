"""A blocked Bloom filter built and probed using only DataFrame functions."""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16

# 64 MiB, enough for 33 million keys. Additional keys only raise the false positive rate.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Each key sets one bit in each of the eight words of one 512-bit block, so a probe reads a single block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, *key_columns: str, bits_per_key: float = BITS_PER_KEY
    ) -> "BlockedBloomFilter":
        """Build a filter over the ``key_columns`` of ``df``. Scans ``df`` twice."""
        n_blocks = min(
            max(ceil(df.count() * bits_per_key / (64 * WORDS_PER_BLOCK)), 1), MAX_BLOCKS
        )
        words = [
            bit_or(_bit_mask(key_columns, word_index))
            for word_index in range(WORDS_PER_BLOCK)
        ]
        return cls(
            df.groupBy(_block(key_columns, n_blocks).alias("_block")).agg(
                array(*words).alias("_words")
            ),
            n_blocks,
        )

    def screen(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Return the rows whose key is in the filter, plus any false positives, without shuffling ``df``."""
        all_bits_set = reduce(
            and_,
            (
                col("_words")[i].bitwiseAND(_bit_mask(key_columns, i)) != 0
                for i in range(WORDS_PER_BLOCK)
            ),
        )
        return df.join(
            broadcast(self.blocks),
            (col("_block") == _block(key_columns, self.n_blocks)) & all_bits_set,
            "semi",
        )


def _block(key_columns: tuple[str, ...], n_blocks: int) -> Column:
    return pmod(xxhash64(*key_columns), lit(n_blocks))


def _bit_mask(key_columns: tuple[str, ...], word_index: int) -> Column:
    position = shiftright(
        xxhash64(lit("bits"), *key_columns), 6 * word_index
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
