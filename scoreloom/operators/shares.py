"""Size shuffle partitions by row count, so that task memory does not grow with the table.

Spark sizes tasks by compressed bytes. Monthly rows compress so well that a task would get many millions of them to
sort or aggregate. Results never depend on the partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1 << 20
_MAX_TASK_LOAD_FACTOR = 4


def estimate_partition_count(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> int | None:
    """Estimate the partition count for repartitioning by `keys`, counting each row as `weight` narrow rows.

    Return None to leave partitioning to Spark if the rows fit in one partition or a hot key would overload one. Spark
    can split a skewed key in a join and partially aggregate it before a shuffle. The rows are counted twice, so `df`
    should be a plain scan.
    """
    min_partitions = math.ceil(df.count() * weight / ROWS_PER_TASK)
    if min_partitions <= 1:
        return None
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    (max_partition_rows,) = (
        df.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions)))
        .count()
        .agg(F.max("count"))
        .first()
    )
    return (
        num_partitions
        if max_partition_rows * weight <= _MAX_TASK_LOAD_FACTOR * ROWS_PER_TASK
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions (see `estimate_partition_count`). No-op if `tasks` is None."""
    return df.repartition(tasks, *keys) if tasks else df


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame:
    """Repartition by `keys`, estimating the partition count from the row count."""
    return repartition_by_keys(df, keys, estimate_partition_count(df, keys, weight))
