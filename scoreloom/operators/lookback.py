"""Grouped statistics and lookback-window aggregations."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.arithmetic import nan_to_null, null_to_zero
from scoreloom.functions.columns import alias_columns
from scoreloom.functions.periods import in_window, max_month_lag

# 'mean' is the mean of the non-null values, while 'avg' is their sum divided by a fixed number of months.
STATISTICS = ("mean", "min", "max", "sum", "count", "avg")
DEFAULT_HORIZONS = (3, 6, 9)


def total(value: Column, condition: Column) -> Column:
    """Sum `value` over the rows matching `condition`. Return null if no rows match, or 0 if all their values are null."""
    return nan_to_null(F.sum(F.when(condition, null_to_zero(value))))


def conditional_statistic(
    name: str, value: Column, condition: Column, months: int | None = None
) -> Column:
    """Compute one of `STATISTICS` over the rows matching `condition`. If no rows match, even the count is null."""
    match name:
        case "mean":
            return nan_to_null(F.avg(F.when(condition, value)))
        case "min":
            return F.min(F.when(condition, value))
        case "max":
            return F.max(F.when(condition, value))
        case "sum":
            return total(value, condition)
        case "count":
            return F.sum(F.when(condition, value.isNotNull().cast("bigint")))
        case "avg":
            return F.try_divide(total(value, condition), F.lit(months))
    raise ValueError(f"unknown statistic {name!r}; choose from {', '.join(STATISTICS)}")


def compute_grouped_stats(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    statistics: Sequence[str] = STATISTICS,
    months: int | None = None,
) -> DataFrame:
    """Compute statistics of one column per group, named `<column>_<statistic>`. 'avg' is null unless `months` is set."""
    aggregates = {
        f"{column}_{name}": conditional_statistic(
            name, F.col(column), F.lit(True), months
        )
        for name in statistics
    }
    return df.groupBy(*keys).agg(*alias_columns(aggregates))


def filter_by_lookback(df: DataFrame, horizon: int) -> DataFrame:
    """Keep the rows whose `lag` is within `horizon`. Rows with a null lag are dropped."""
    return df.filter(in_window(F.col("lag"), horizon))


def lookback_aggregates(
    measures: Sequence[str],
    statistics: Sequence[str],
    horizons: Sequence[int],
    only_if: Sequence[str] = (),
) -> dict[str, Column]:
    """Build an aggregate named `<measure>_<statistic>_l<width>m` for each combination. Requires a `lag` column.

    A row is included in a window only if all the boolean columns named in `only_if` are true.
    """
    conditions = [F.col(name) for name in only_if]
    window_filters = {
        max_month_lag(horizon): reduce(
            and_, conditions, in_window(F.col("lag"), horizon)
        )
        for horizon in horizons
    }
    return {
        f"{measure}_{name}_l{width}m": conditional_statistic(
            name, F.col(measure), window_filter, width
        )
        for measure in measures
        for width, window_filter in window_filters.items()
        for name in statistics
    }


def compute_lookback_features(
    panel: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Sequence[str] = STATISTICS,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Compute each statistic for every measure and horizon, for groups with at least one row in the widest window.

    All features are computed in a single aggregation.
    """
    aggregates = lookback_aggregates(measures, statistics, horizons)
    return (
        filter_by_lookback(panel, max(horizons))
        .groupBy(*keys)
        .agg(*alias_columns(aggregates))
    )
