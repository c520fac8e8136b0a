"""Pre-filter a large table by a small set of keys before it is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.storage import materialize

_MAX_WORDS = 1 << 21


class KeyBloomFilter:
    """A blocked Bloom filter over a DataFrame's keys: each key sets three bits in one 64-bit word.

    Only non-zero words are stored, up to about two million, so the filter is safe to broadcast regardless of the
    number of keys. Beyond a few tens of millions of keys, only the false positive rate grows.
    """

    def __init__(self, keys_df: DataFrame, *keys: str):
        self._word = F.pmod(F.xxhash64(*keys), F.lit(_MAX_WORDS))
        first_mask, second_mask, third_mask = (
            _bit_mask(F.hash(*keys, F.lit(seed))) for seed in range(3)
        )
        self._bits = first_mask.bitwiseOR(second_mask).bitwiseOR(third_mask)
        self._words = materialize(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives, without a shuffle."""
        might_contain = (F.col("_word") == self._word) & (
            F.col("_bits").bitwiseAND(self._bits) == self._bits
        )
        return df.join(F.broadcast(self._words), might_contain, "semi")


def _bit_mask(hash_value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hash_value, F.lit(64))
    )
