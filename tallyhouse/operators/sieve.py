"""Bloom filter for pre-filtering a table by any number of keys, without shuffling the table."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import MAX_BROADCAST_KEYS

_WORD_COLUMNS = tuple(f"_word_{number}" for number in range(4))
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the rows of ``keys``, sized for up to about ``n_keys`` entries.

    Matching is null-safe, with no false negatives and a false positive rate of about 1%. Rows with
    the same key always get the same result. The filter's size is capped so that it can always be
    broadcast; beyond about 16 million keys, the false positive rate rises.
    """

    keys: DataFrame
    n_keys: int

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(df, True)

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(df, False)

    def _sift(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        # Cast to the input's types, since equal values of different types can hash differently.
        dtypes = dict(df.dtypes)
        key_hash = F.xxhash64(
            *[F.col(name).cast(dtypes[name]) for name in self.keys.columns]
        )
        n_blocks = min(self.n_keys // _KEYS_PER_BLOCK + 1, MAX_BROADCAST_KEYS)
        block_id = F.pmod(key_hash, F.lit(n_blocks))
        masks = {
            word: _bit_mask(key_hash, 58 - 6 * i)
            for i, word in enumerate(_WORD_COLUMNS)
        }
        blocks_df = self.keys.groupBy(block_id.alias("_block")).agg(
            *[F.bit_or(mask).alias(word) for word, mask in masks.items()]
        )
        all_bits_set = reduce(
            and_, [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
        )
        return (
            df.withColumn("_own_block", block_id)
            .join(
                F.broadcast(blocks_df), F.col("_own_block") == F.col("_block"), "left"
            )
            .where(F.coalesce(all_bits_set, F.lit(False)) == keep_matches)
            .select(df.columns)
        )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the six hash bits from ``offset`` up."""
    bit_index = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
