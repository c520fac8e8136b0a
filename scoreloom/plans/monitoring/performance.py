"""Evaluate models against the loan outcomes of archived reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CHALLENGER, CHAMPION
from scoreloom.functions.credit import score_band
from scoreloom.functions.periods import format_quarter, quarter_start
from scoreloom.operators import performance, scoring
from scoreloom.operators.performance import count_labels
from scoreloom.plans.inputs import InputTables
from scoreloom.sources.scorecards import read_binnings


def score_band_performance(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compare predicted and observed default rates per score band and quarter."""
    inputs = InputTables(spark, data_dir)
    scores = inputs.archive_scores(inputs.scorecard(model_name))
    return performance.score_band_performance(
        performance.with_label(scores, inputs.outcomes)
    )


def cutoff_table(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compute the approval rate and the default rate of approved loans at every possible score cutoff."""
    inputs = InputTables(spark, data_dir)
    scores = inputs.archive_scores(inputs.scorecard(model_name))
    return performance.cutoff_table(performance.with_label(scores, inputs.outcomes))


def vintage_curves(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compute the cumulative default rate by loan age for each disbursement quarter and score band."""
    inputs = InputTables(spark, data_dir)
    return performance.vintage_curves(
        inputs.archive_scores(inputs.scorecard(model_name)), inputs.outcomes
    )


def bin_performance(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compute each bin's observed weight of evidence (WoE) and information value, alongside the scorecard's WoE."""
    binnings = read_binnings(spark, data_dir, model_name)
    binned = scoring.bin_features(
        InputTables(spark, data_dir).labelled_features, binnings, ["label"]
    )
    counts = count_labels(binned, "feature", "bin", F.col("woe").alias("model_woe"))
    return performance.with_information_value(
        counts.select("feature", "bin", "goods", "bads", "model_woe")
    )


def ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, Gini and KS for the champion and challenger models, per quarter and overall."""
    inputs = InputTables(spark, data_dir)
    scorecards = [inputs.scorecard(CHAMPION), inputs.scorecard(CHALLENGER)]
    scores = scoring.score_with_each_model(inputs.labelled_features, scorecards)
    quarterly_counts = count_labels(
        scores, "model_name", quarter_start(F.col("as_of")).alias("quarter"), "score"
    )
    counts = (
        quarterly_counts.withColumn(
            "period", F.explode(F.array(format_quarter(F.col("quarter")), F.lit("all")))
        )
        .groupBy("model_name", "period", "score")
        .agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads"))
    )
    return performance.compute_discrimination_metrics(counts, ["model_name", "period"])


def feature_ablation(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Measure the loss of discriminatory power if the bureau stopped sending the data for any one feature."""
    inputs = InputTables(spark, data_dir)
    scorecard = inputs.scorecard(model_name)
    scores = scoring.with_score(inputs.labelled_features, scorecard)
    return performance.feature_ablation(
        scoring.score_feature_ablations(scores, scorecard)
    )


def challenger_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report counts and default rates for each pair of champion and challenger score bands."""
    inputs = InputTables(spark, data_dir)
    band_columns = [
        score_band(scoring.scorecard_score(scorecard)).alias(f"{scorecard.name}_band")
        for scorecard in map(inputs.scorecard, (CHAMPION, CHALLENGER))
    ]
    labelled_bands = performance.with_label(
        inputs.features.select("report_id", *band_columns), inputs.outcomes
    )
    return performance.compute_default_rates(
        labelled_bands, ["champion_band", "challenger_band"]
    )
