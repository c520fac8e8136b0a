"""Arithmetic helpers that distinguish null, zero and infinity, because each falls into a different bin.

These helpers never return NaN: Spark sorts NaN above infinity, so it would dominate any max aggregation.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def null_to_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null when the denominator is zero."""
    return nan_to_null(F.try_divide(numerator, denominator))


def unbounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning signed infinity when only the denominator is zero, and null for 0 / 0."""
    quotient = F.when(denominator == 0, numerator * math.inf).otherwise(
        F.try_divide(numerator, denominator)
    )
    return nan_to_null(quotient)


def array_total(values: Column) -> Column:
    """Sum an array. Return 0 if all elements are null, and null if it is empty or has infinities of both signs."""
    total = F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, value: null_to_zero(acc) + null_to_zero(value),
    )
    return nan_to_null(total)
