"""Skew-tolerant window aggregates over each key's preceding rows.

A window partitioned by the key alone would send all rows of a hot key to one task. Instead, the rows are
range-partitioned by `(key, order)` into partitions of similar size, which spreads a hot key over many of them.
Each partition is aggregated independently, then combined with the carryover from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.arithmetic import null_to_zero
from scoreloom.functions.columns import alias_columns
from scoreloom.storage import materialize

_RANGE_PARTITION_COLUMN = "_slice"


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    latest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows with the same key that strictly precede each row.

    Each entry of `latest` gives the last non-null value among them, and each entry of `totals` their
    sum, or 0. Keys must be non-null, and `order_by` must be unique within a key. Spark samples `df` to find
    the range boundaries, so materialize it first if it is expensive to compute.
    """
    latest, totals = latest or {}, totals or {}
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_PARTITION_COLUMN, F.spark_partition_id()
        )
    )

    preceding_rows = (
        Window.partitionBy(_RANGE_PARTITION_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {
        name: F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_rows),
            F.col("_carried")[name],
        )
        for name, value in latest.items()
    } | {
        name: null_to_zero(F.sum(value).over(preceding_rows))
        + null_to_zero(F.col("_carried")[name])
        for name, value in totals.items()
    }
    carryover = F.broadcast(
        _compute_partition_carryover(partitioned, keys, order_by, latest, totals)
    )
    return partitioned.join(carryover, [_RANGE_PARTITION_COLUMN, *keys], "left").select(
        *df.columns, *alias_columns(columns)
    )


def _compute_partition_carryover(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    latest: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute the aggregates that each key carries over from preceding range partitions.

    Only the first and last key of a partition can span multiple partitions. The result therefore has at
    most two rows per shuffle partition, regardless of data size, and is safe to broadcast.
    """
    key = F.struct(*keys)
    boundary_keys = partitioned.groupBy(_RANGE_PARTITION_COLUMN).agg(
        F.array(F.min(key), F.max(key)).alias("_ends")
    )
    boundary_rows = partitioned.join(
        F.broadcast(boundary_keys), _RANGE_PARTITION_COLUMN
    ).filter(F.array_contains("_ends", key))
    summaries = boundary_rows.groupBy(_RANGE_PARTITION_COLUMN, *keys).agg(
        *(
            F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(name)
            for name, value in latest.items()
        ),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_PARTITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.struct(
        *(
            F.last(name, ignorenulls=True).over(preceding_partitions).alias(name)
            for name in latest
        ),
        *(F.sum(name).over(preceding_partitions).alias(name) for name in totals),
    )
    return summaries.select(_RANGE_PARTITION_COLUMN, *keys, carryover.alias("_carried"))
