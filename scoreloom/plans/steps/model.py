"""The individual model stages that convert features to score points."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.definitions import CHAMPION, FEATURES
from scoreloom.operators import scoring
from scoreloom.plans.inputs import InputTables


def predict_probability(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Return each archived report's nine WoE values and the resulting log-odds and default probability."""
    inputs = InputTables(spark, data_dir)
    scores = inputs.archive_scores(inputs.scorecard(model_name))
    return scores.select(
        "report_id", *map(scoring.woe_name, FEATURES), "log_odds", "probability"
    )


def scale_score(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Convert each archived report's default probability to a scaled score."""
    probabilities = predict_probability(spark, data_dir, model_name).select(
        "report_id", "probability"
    )
    return scoring.probability_to_score(probabilities)


def feature_points(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Decompose each archived report's score into the points contributed by its nine features."""
    inputs = InputTables(spark, data_dir)
    scorecard = inputs.scorecard(model_name)
    points = scoring.with_feature_points(
        scoring.woe_transform(inputs.features, scorecard.binnings), scorecard
    )
    return points.select("report_id", *map(scoring.points_name, FEATURES))
