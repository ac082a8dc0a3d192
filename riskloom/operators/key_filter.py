"""Bloom filtering to avoid shuffling rows whose join key cannot match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from riskloom.operators.skew import fits_broadcast, key_hash

_WORD_NO_BITS = 19
_N_HASH_FUNCTIONS = 3


@dataclass(frozen=True)
class BloomKeyFilter:
    """A Bloom filter on the ``keys`` of ``sought``, stored as a broadcast table of 64-bit words.

    Its size is bounded regardless of the number of keys. There are no false negatives. The false
    positive rate is about 0.1% at a million keys and rises as the filter fills. Rows with the same
    key, including null, always get the same result.
    """

    sought: DataFrame
    keys: Sequence[str]

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in ``sought``."""
        return self._tested(df).filter("_passes").drop("_passes")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the filter, whose key is definitely not in ``sought``."""
        return self._tested(df).filter("NOT _passes").drop("_passes")

    def unsought(self, df: DataFrame, false_positives: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in ``sought``, given distinct false-positive keys.

        ``df`` is scanned once, unless ``false_positives`` is too large to broadcast.
        """
        keys = list(self.keys)
        if fits_broadcast(false_positives):
            flagged_keys_df = broadcast(
                false_positives.withColumn("_mistaken", lit(True))
            )
            probed_df = self._tested(df).join(flagged_keys_df, keys, "left")
            return probed_df.filter("NOT _passes OR _mistaken").select(*df.columns)
        candidates_df = BloomKeyFilter(false_positives, keys).passing(self.passing(df))
        return self.rejected(df).unionByName(
            candidates_df.join(self.sought, keys, "left_anti")
        )

    def _tested(self, df: DataFrame) -> DataFrame:
        word_index, bitmask = self._address()
        words_df = self.sought.groupBy(word_index.alias("_word_no")).agg(
            bit_or(bitmask).alias("_word")
        )
        joined_df = df.join(broadcast(words_df), word_index == col("_word_no"), "left")
        might_contain = col("_word").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined_df.select(*df.columns, might_contain.alias("_passes"))

    def _address(self) -> tuple[Column, Column]:
        """Return a key's word index and its bitmask within that word."""
        hash_value = key_hash(self.keys)
        bitmask = lit(0)
        for i in range(_N_HASH_FUNCTIONS):
            bit_position = shiftright(hash_value, 6 * i).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_position)
            )
        return shiftrightunsigned(hash_value, 64 - _WORD_NO_BITS), bitmask


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` so its inner join with ``other_df`` shuffles less for the same result."""
    return (
        df
        if fits_broadcast(other_df.select(*keys))
        else BloomKeyFilter(other_df, keys).passing(df)
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other_df``, shuffling only possible matches."""
    other_df = other_df.select(*keys)
    if fits_broadcast(other_df):
        return df.join(other_df, list(keys), "left_anti")
    bloom_filter = BloomKeyFilter(other_df, keys)
    unmatched_df = bloom_filter.passing(df).join(other_df, list(keys), "left_anti")
    return bloom_filter.rejected(df).unionByName(unmatched_df)
