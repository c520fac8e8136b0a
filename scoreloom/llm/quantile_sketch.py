"""DDSketch (Masson, Rim and Lee, VLDB 2019) stored as a table of key columns, a logarithmic `bin` and its `count`.

Merging sums the counts, so it is lossless and order-independent. Sketches from separate crawls can be stored and
merged later, and task retries produce the same quantiles. A sketch has at most a few thousand bins.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
MIN_POSITIVE_VALUE = 1e-9

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BIN = math.floor(math.log(MIN_POSITIVE_VALUE, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per key from the non-null values. Values below `MIN_POSITIVE_VALUE` are treated as 0."""
    bins = F.when(value >= MIN_POSITIVE_VALUE, F.ceil(F.log(_GAMMA, value))).otherwise(
        _ZERO_BIN
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bins.alias("bin")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by `keys`."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the total `count` per key, and one approximate quantile column per entry in `probabilities`.

    Each quantile is the smallest bin value whose cumulative fraction is at least the given probability.
    """
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bin")) / F.sum("count").over(
        key_window
    )
    bin_value = F.when(
        F.col("bin") > _ZERO_BIN, 2 * F.pow(F.lit(_GAMMA), "bin") / (_GAMMA + 1)
    ).otherwise(0.0)
    quantile_cols = (
        F.min(F.when(F.col("reached") >= p, bin_value)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
