"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame of blocks."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyglass import settings
from tallyglass.functions.columns import all_of, as_column
from tallyglass.llm.corpus import temp_column_name
from tallyglass.workspace import materialize

# A block is one cache line of eight 64-bit words. Each key sets one bit per word.
_WORDS_PER_BLOCK = 8
_BROADCAST_BYTES_PER_BLOCK = 128


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that reads one block per lookup. False positives are possible; false negatives are not."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, keys: DataFrame, key_col: str, bits_per_key: int = 16
    ) -> "BlockedBloomFilter":
        """Build the filter with a single aggregation. Scans ``keys`` twice.

        16 bits per key gives a false positive rate of about 0.1%. The filter size is capped at the broadcast
        limit; beyond that, additional keys only increase the false positive rate.
        """
        max_blocks = (
            settings.broadcast_byte_limit(keys.sparkSession)
            // _BROADCAST_BYTES_PER_BLOCK
        )
        block_count = max(
            1,
            min(
                math.ceil(keys.count() * bits_per_key / (64 * _WORDS_PER_BLOCK)),
                max_blocks,
            ),
        )
        block, masks = _block_and_bits(as_column(key_col), block_count)
        return cls(
            materialize(
                keys.groupBy(block.alias("block")).agg(
                    array(*map(bit_or, masks)).alias("words")
                )
            ),
            block_count,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false for null or definitely absent keys. Does not shuffle ``df``."""
        block_col = temp_column_name(df, "block")
        words_col = temp_column_name(df, "words")
        block, masks = _block_and_bits(as_column(key_col), self.block_count)
        joined_df = df.join(
            broadcast(self.blocks.toDF(block_col, words_col)),
            block == col(block_col),
            "left",
        )
        all_bits_set = all_of(
            col(words_col)[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(masks)
        )
        might_contain = as_column(key_col).isNotNull() & coalesce(
            all_bits_set, lit(False)
        )
        return joined_df.withColumn(output_col, might_contain).drop(
            block_col, words_col
        )


def _block_and_bits(key: Column, block_count: int) -> tuple[Column, list[Column]]:
    """Compute a key's block index and per-word bit masks from two independent hashes."""
    bit_hash = xxhash64(key, lit("bits"))
    one = lit(1).cast("long")
    shifts = [
        shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]
    return pmod(xxhash64(key), lit(block_count)), [
        call_function("shiftleft", one, shift) for shift in shifts
    ]
