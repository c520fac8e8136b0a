"""Helpers for lags, lookback windows and calendar periods, all independent of the session time zone."""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month length used to convert ages from days to months.
DAYS_PER_MONTH = 30.5


def month_lag(start: Column, end: Column) -> Column:
    """Return the number of 30.5-day months from `start` to `end`, based on whole days and rounded up.

    Because of the rounding, a start up to 30 days after the end still has lag 0.
    """
    return F.ceil(F.datediff(end, start) / DAYS_PER_MONTH)


def max_month_lag(horizon: int) -> int:
    """Return the maximum lag within a horizon. One month is added because the bureau reports a month behind."""
    return horizon + 1


def max_age_days(horizon: int) -> int:
    """Return the maximum age in days within a horizon."""
    return math.floor(max_month_lag(horizon) * DAYS_PER_MONTH)


def in_window(lag: Column, horizon: int) -> Column:
    return lag.between(0, max_month_lag(horizon))


def starts_within(start: Column, end: Column, horizon: int) -> Column:
    """Check `in_window(month_lag(start, end), horizon)` directly from the difference in days."""
    return F.datediff(end, start).between(
        -math.floor(DAYS_PER_MONTH), max_age_days(horizon)
    )


def window_month_range(as_of: Column, horizon: int) -> tuple[Column, Column]:
    """Return the `month_index` of the first and last months that start within a horizon."""
    day_before_window = F.date_sub(as_of, max_age_days(horizon) + 1)
    last_day = F.date_add(as_of, math.floor(DAYS_PER_MONTH))
    return month_index(day_before_window) + 1, month_index(last_day)


def month_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def quarter_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "quarter")


def format_quarter(timestamp: Column) -> Column:
    """Format a timestamp as a quarter label, such as '2024-Q3'."""
    return F.format_string("%04d-Q%d", F.year(timestamp), F.quarter(timestamp))


def date_array(dates: Iterable[date]) -> Column:
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def format_time(timestamp: Column, pattern: str) -> Column:
    """Format a `timestamp_ntz` with a Spark datetime pattern.

    Uses `to_json` because `date_format` converts through the session time zone, which shifts
    timestamps that fall in a daylight-saving gap.
    """
    json_str = F.to_json(
        F.struct(timestamp.alias("time")), {"timestampNTZFormat": pattern}
    )
    return F.get_json_object(json_str, "$.time")
