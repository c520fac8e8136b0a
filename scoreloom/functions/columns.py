"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize the expressions returned by `build`, keyed by its arguments and the active SparkContext.

    Each expression node takes several JVM calls to construct. For the feature expressions this adds up to seconds,
    which would otherwise be repeated for every job and micro-batch.
    """

    @lru_cache(maxsize=256)
    def cached_build(_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `build_expr` references it.

    Spark does no subexpression elimination inside higher-order functions and would recompute it for every element.
    """
    return F.transform(F.array(value), lambda bound_value: build_expr(bound_value))[0]
