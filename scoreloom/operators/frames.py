"""Generic DataFrame helpers for adding columns, flattening, combining, deduplicating and batching."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from scoreloom.functions.columns import exact_column, alias_columns
from scoreloom.storage import materialize


def add_missing_columns(
    df: DataFrame, required_columns: Mapping[str, str], default: object = None
) -> DataFrame:
    """Add any missing `required_columns` (name to type), filled with `default`. Existing columns are unchanged."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: F.lit(default).cast(data_type)
        for name, data_type in required_columns.items()
        if name not in existing_columns
    }
    return df.select("*", *alias_columns(missing_columns))


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into one column per leaf field, named by its path. Arrays are left intact."""

    def iter_leaf_columns(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from iter_leaf_columns(
                column[field.name], name + separator + field.name, field.dataType
            )

    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in iter_leaf_columns(
                exact_column(field.name), field.name, field.dataType
            )
        ]
    )


def explode_children(
    df: DataFrame, array_column: str, keys: Sequence[str]
) -> DataFrame:
    """Explode `array_column` into one row per struct, keeping the parent row's keys.

    Uses `explode_outer` because a plain explode makes Spark filter on the array's size first, evaluating it twice.
    """
    exploded = df.select(*keys, F.explode_outer(array_column).alias("child"))
    return exploded.filter(F.col("child").isNotNull()).select(*keys, "child.*")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters do not re-evaluate them."""
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames into one row per key found in any of them, with all their non-key columns.

    Each input must have at most one row per key and share no non-key columns with the others. The result is
    equivalent to a chain of null-safe full outer joins, but needs only one shuffle.
    """
    unioned = union_by_name(*dfs)
    aggregates = {
        name: F.first(exact_column(name), ignorenulls=True)
        for name in unioned.columns
        if name not in keys
    }
    return unioned.groupBy(*keys).agg(*alias_columns(aggregates))


def left_join_by_report(reports: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Left join each DataFrame to `reports` on `report_id`. Each must have at most one row per report."""
    return reduce(lambda acc, df: acc.join(df, "report_id", "left"), dfs, reports)


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values for each key. Nulls sort lowest.

    Implemented as an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("greatest")
    )
    return max_rows.select(*keys, "greatest.*").select(df.columns)


def split_by_time(
    df: DataFrame,
    time_column: str,
    num_batches: int,
    bounds_df: DataFrame | None = None,
) -> list[DataFrame]:
    """Split `df` into consecutive batches that each cover the same number of days of the non-null `time_column`.

    The rows are materialized once, partitioned by batch. If given, `bounds_df` is a cheaper source for the date range
    and must contain every time value in `df`.
    """
    epoch_day = F.unix_date(F.col(time_column).cast("date"))
    min_day, max_day = (
        (df if bounds_df is None else bounds_df)
        .agg(F.min(epoch_day), F.max(epoch_day))
        .first()
    )
    if min_day is None:
        return [df]
    days_per_batch = math.ceil((max_day - min_day + 1) / num_batches)
    staged = materialize(
        df.withColumn("time_batch", F.floor((epoch_day - min_day) / days_per_batch)),
        "time_batch",
    )
    return [
        staged.filter(F.col("time_batch") == n).drop("time_batch")
        for n in range((max_day - min_day) // days_per_batch + 1)
    ]
