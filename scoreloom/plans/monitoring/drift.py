"""Monitor score and feature distributions, which are available long before loan outcomes are known."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CHAMPION
from scoreloom.operators import drift
from scoreloom.operators.scoring import woe_transform
from scoreloom.plans.inputs import InputTables
from scoreloom.sources.scorecards import read_binnings

_CUT_PERCENTILES = list(range(5, 100, 5))


def score_stability(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compute the population stability index (PSI) of each month's request scores against the archive scores."""
    inputs = InputTables(spark, data_dir)
    scorecard = inputs.scorecard(model_name)
    return drift.score_stability(
        inputs.request_scores(scorecard), inputs.archive_scores(scorecard)
    )


def feature_stability(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Measure feature drift by comparing each quarter's bin distribution and mean points with the full archive."""
    inputs = InputTables(spark, data_dir)
    return drift.feature_stability(inputs.features, inputs.scorecard(model_name))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by month: its range and the frequency of missing, zero and infinite values."""
    return drift.feature_coverage(InputTables(spark, data_dir).features)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature's finite values as candidate cut points for new bins."""
    values = drift.unpivot_features(InputTables(spark, data_dir).features)
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(_CUT_PERCENTILES), "quantiles")
    ).alias("percentile", "value")
    quantiles_df = drift.quantiles(
        values, ["feature"], "value", _CUT_PERCENTILES, accuracy=5000
    ).select("*", by_percentile)
    return quantiles_df.select("feature", "percentile", "value_count", "value")


def woe_correlations(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compute pairwise weight-of-evidence (WoE) correlations to detect redundant scorecard features."""
    binnings = read_binnings(spark, data_dir, model_name)
    return drift.woe_correlations(
        woe_transform(InputTables(spark, data_dir).features, binnings)
    )
