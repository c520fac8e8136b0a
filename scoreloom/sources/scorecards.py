"""Scorecard storage. Scorecards are small configuration tables, inlined as literals in the scoring plan."""

from collections import defaultdict
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import FEATURES
from scoreloom.scorecard import (
    Binning,
    ScoreScaling,
    Scorecard,
    InvalidScorecardError,
    find_binning_errors,
)
from scoreloom.sources.tables import SCHEMAS, read_table, table_path

_MAX_ROWS = 10_000


def read_scorecard(spark: SparkSession, data_dir: str, model_name: str) -> Scorecard:
    """Read a scorecard by name. Raise `InvalidScorecardError` if it is missing or invalid."""
    scorecards = read_scorecards(spark, data_dir, model_name)
    errors = (
        scorecards[0].faults()
        if len(scorecards) == 1
        else [f"{len(scorecards)} models have this name"]
    )
    if errors:
        raise InvalidScorecardError(model_name, errors)
    return scorecards[0]


def read_scorecards(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> list[Scorecard]:
    """Read scorecards without validation, optionally filtered by name. Bins of unknown models are ignored."""
    binnings = _read_binnings_by_model(spark, data_dir, model_name)
    return [
        Scorecard(
            model.model_name,
            model.intercept,
            binnings[model.model_name],
            model.valid_from,
        )
        for model in _collect_model_rows(
            read_table(spark, data_dir, "scorecard_models"), model_name
        )
    ]


def read_binnings(spark: SparkSession, data_dir: str, model_name: str) -> list[Binning]:
    """Read a model's binnings, for jobs that need no intercept. Raise `InvalidScorecardError` if they are invalid."""
    binnings = _read_binnings_by_model(spark, data_dir, model_name)[model_name]
    if errors := find_binning_errors(binnings):
        raise InvalidScorecardError(model_name, errors)
    return binnings


def write_scorecard(spark: SparkSession, scorecard: Scorecard, output_dir: str) -> None:
    """Write a scorecard as two new tables readable by `read_scorecard`. Existing models are never overwritten.

    The schemas have no scaling columns, so a scorecard with custom scaling is rejected rather than silently altered.
    """
    if scorecard.scaling != ScoreScaling():
        raise ValueError(
            f"scorecard {scorecard.name!r} has its own scaling, which cannot be stored"
        )
    model_key = {"model_name": scorecard.name}
    rows_by_table = {
        "scorecard_models": [
            model_key
            | {"valid_from": scorecard.valid_from, "intercept": scorecard.intercept}
        ],
        "scorecard_bins": [
            model_key | asdict(binning) for binning in scorecard.binnings
        ],
    }
    for table_name, rows in rows_by_table.items():
        df = spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMAS[table_name])
        df.coalesce(1).write.parquet(table_path(output_dir, table_name))


def _read_binnings_by_model(
    spark: SparkSession, data_dir: str, model_name: str | None
) -> dict[str, list[Binning]]:
    """Read each model's binnings in `FEATURES` order, so sums do not depend on the stored row order."""
    feature_order = {feature: index for index, feature in enumerate(FEATURES)}
    bins_df = read_table(spark, data_dir, "scorecard_bins")
    if model_name is None:
        bins_df = bins_df.join(
            read_table(spark, data_dir, "scorecard_models"), "model_name", "semi"
        )
    rows = _collect_model_rows(bins_df, model_name)
    binnings = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (feature_order.get(row.feature, len(FEATURES)), row.feature),
    ):
        fields = row.asDict()
        binnings[fields.pop("model_name")].append(Binning(**fields))
    return binnings


def _collect_model_rows(df: DataFrame, model_name: str | None) -> list[Row]:
    filtered_df = (
        df if model_name is None else df.filter(F.col("model_name") == model_name)
    )
    rows = filtered_df.take(_MAX_ROWS + 1)
    if len(rows) > _MAX_ROWS:
        raise ValueError(
            f"a scorecard table of more than {_MAX_ROWS} rows is too large to load at once"
        )
    return rows
