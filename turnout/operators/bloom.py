"""A Bloom filter stored as a table, so that it can exceed a single machine's memory.

It is a blocked filter (Putze, Sanders and Singler, 2007): all bits of a key are in one row, so building takes
one aggregation and probing takes one join. Each row uses 40 bytes for 16 keys, which gives 2.5 bytes per
key and a false positive rate of about 1 in 700.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from turnout.operators.lookups import skew_aware_join
from turnout.sources.tables import materialize

KEYS_PER_BLOCK = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class BloomTable:
    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "BloomTable":
        block_count = df.count() // KEYS_PER_BLOCK + 1
        words = (
            bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
        )
        return cls(
            materialize(
                _with_hash_and_block(df, key, block_count).groupBy("_block").agg(*words)
            ),
            block_count,
        )

    def probe(
        self, df: DataFrame, key: str, flag_col: str, spread_by: str
    ) -> DataFrame:
        """Add the boolean column ``flag_col``, which is false if the key is definitely not in the filter."""
        joined = skew_aware_join(
            _with_hash_and_block(df, key, self.block_count),
            self.blocks,
            ["_block"],
            spread_by,
        )
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(_bit_mask(i)) == _bit_mask(i)
                for i, word in enumerate(_WORD_COLUMNS)
            ),
        )
        return joined.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(flag_col)
        )


def _with_hash_and_block(df: DataFrame, key: str, block_count: int) -> DataFrame:
    hashed = df.withColumn("_hash", xxhash64(key))
    return hashed.withColumn("_block", pmod(xxhash64("_hash"), lit(block_count)))


def _bit_mask(word_index: int) -> Column:
    """Return the mask for a key's two bits in one word. Each bit position comes from six bits of the hash."""
    first, second = (
        f"shiftleft(1L, int(shiftright(_hash, {12 * word_index + offset}) & 63))"
        for offset in (0, 6)
    )
    return expr(f"{first} | {second}")
