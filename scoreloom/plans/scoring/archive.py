"""Score the archive with one or more stored scorecards."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.definitions import CHALLENGER, CHAMPION
from scoreloom.operators import scoring
from scoreloom.plans.inputs import InputTables
from scoreloom.sources.scorecards import read_binnings, read_scorecards
from scoreloom.storage import new_temp_path, write_table


def score_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHAMPION,
) -> DataFrame:
    """Write the probability, score, features and points of every valid report to the `scores` table.

    Headers missing a customer or an as-of time are written to `unusable_headers` with the rejection reason.
    """
    inputs = InputTables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "score_archive")
    responses = scoring.responses(
        inputs.features,
        inputs.scorecard(model_name),
        ["report_id", "customer_id", "as_of"],
    )
    write_table(inputs.unusable_headers, output_dir, "unusable_headers")
    return scoring.flatten_responses(write_table(responses, output_dir, "scores"))


def woe_transform(
    spark: SparkSession, data_dir: str, model_name: str = CHALLENGER
) -> DataFrame:
    """Return the bin and weight of evidence that a scorecard assigns to each feature of each report."""
    binnings = read_binnings(spark, data_dir, model_name)
    return scoring.bin_features(
        InputTables(spark, data_dir).features, binnings, ["report_id"]
    )


def score_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the archive with every valid scorecard, computing the features only once.

    Invalid scorecards are listed in the `refused_models` table with their validation errors.
    """
    scorecards = read_scorecards(spark, data_dir)
    errors = [
        {"model_name": model.name, "fault": error}
        for model in scorecards
        for error in model.faults()
    ]
    error_table = pa.Table.from_pylist(
        errors, pa.schema({"model_name": pa.string(), "fault": pa.string()})
    )
    write_table(
        spark.createDataFrame(error_table),
        output_dir or new_temp_path(spark, "score_all_models"),
        "refused_models",
    )
    valid_scorecards = [model for model in scorecards if not model.faults()]
    scores = scoring.score_with_each_model(
        InputTables(spark, data_dir).features, valid_scorecards
    )
    return scores.select("report_id", "model_name", "probability", "score")


def score_by_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce past decisions by scoring each report with the valid model in effect at its as-of time."""
    valid_scorecards = [
        model for model in read_scorecards(spark, data_dir) if not model.faults()
    ]
    scores = scoring.score_with_effective_model(
        InputTables(spark, data_dir).features, valid_scorecards
    )
    return scores.select("report_id", "as_of", "model_name", "probability", "score")
