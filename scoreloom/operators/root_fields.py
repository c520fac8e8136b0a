"""Pivot the history fields outside of lists into one wide row per report, with a column per path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import (
    CARDS,
    INSTALMENTS,
    NON_INSTALMENTS,
    RENOUNCED_CARDS_PATH,
    TERMINATED_COUNTER,
    summary_path,
)
from scoreloom.functions.columns import exact_column
from scoreloom.functions.documents import json_kind, json_scalar
from scoreloom.functions.values import read_number
from scoreloom.operators.frames import add_missing_columns
from scoreloom.operators.history import history_fields
from scoreloom.storage import materialize

# Paths required by the model, keyed by their output column names.
REQUIRED_PATHS = {
    "instalments_terminated": summary_path(INSTALMENTS, TERMINATED_COUNTER),
    "noninstalments_terminated": summary_path(NON_INSTALMENTS, TERMINATED_COUNTER),
    "cards_terminated": summary_path(CARDS, TERMINATED_COUNTER),
    "cards_renounced": RENOUNCED_CARDS_PATH,
}
_KEYS = ("report_id", "customer_id")
# Far more columns than Spark can plan. Reaching this limit means the bureau is encoding data in its JSON keys.
_MAX_PIVOT_COLUMNS = 1_000_000


def pivot_root_fields(reports: DataFrame) -> DataFrame:
    """Return one row per accepted request, with each path's value in a string column named after the path.

    The result has a column for every observed path and every required path.
    """

    def to_map_entry(field: Column) -> Column:
        return F.struct(field["path"], json_scalar(field["value"]))

    scalars = F.filter(
        history_fields(), lambda field: json_kind(field["value"]) != "list"
    )
    fields_df = materialize(
        reports.select(
            *_KEYS,
            F.map_from_entries(F.transform(scalars, to_map_entry)).alias("fields"),
        )
    )

    paths_df = fields_df.select(
        F.explode(F.map_keys("fields")).alias("path")
    ).distinct()
    paths = sorted(row.path for row in paths_df.take(_MAX_PIVOT_COLUMNS))
    if len(paths) == _MAX_PIVOT_COLUMNS:
        raise ValueError(
            "the histories have too many paths for a wide table; flatten_history gives them as rows"
        )

    columns = [
        F.col("fields")[path].alias(name)
        for path, name in _unique_column_names(paths).items()
    ]
    return add_missing_columns(
        fields_df.select(*_KEYS, *columns),
        dict.fromkeys(REQUIRED_PATHS.values(), "string"),
    )


def summarize_root_fields(wide_df: DataFrame) -> DataFrame:
    """Parse the required paths in `pivot_root_fields` output as numbers, and count non-null values at other paths."""
    required_columns = [
        read_number(exact_column(path)).alias(name)
        for name, path in REQUIRED_PATHS.items()
    ]
    other_columns = [
        name
        for name in wide_df.columns
        if name not in (*_KEYS, *REQUIRED_PATHS.values())
    ]
    values = F.array(*map(exact_column, other_columns))
    return wide_df.select(
        *_KEYS,
        *required_columns,
        F.size(F.array_compact(values)).cast("bigint").alias("other_fields"),
    )


def _unique_column_names(paths: Sequence[str]) -> dict[str, str]:
    """Map paths to column names, appending `~` on collision: paths are case-sensitive but Spark columns are not."""
    required_paths = REQUIRED_PATHS.values()
    used_names = {name.casefold() for name in ("", *_KEYS, *required_paths)}
    names = {}
    for path in paths:
        name = path
        while path not in required_paths and name.casefold() in used_names:
            name += "~"
        used_names.add(name.casefold())
        names[path] = name
    return names
