"""What-if scoring under stricter data rules. Baseline and scenario scores share one pass over the profiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CHAMPION, LONG_HORIZON_MONTHS
from scoreloom.functions.arithmetic import null_to_zero, ratio
from scoreloom.functions.columns import alias_columns
from scoreloom.functions.credit import is_card
from scoreloom.operators.features import (
    assemble_features,
    aggregate_monthly_measures,
    model_aggregates,
    aggregate_by_report,
)
from scoreloom.operators.lookback import lookback_aggregates, filter_by_lookback, total
from scoreloom.operators.profiles import flag_stale, null_if_stale
from scoreloom.operators.scoring import with_score
from scoreloom.plans.inputs import InputTables


def rescore_without_stale(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Rescore each report with the limits and balances of its stale cards set to null."""
    inputs = InputTables(spark, data_dir)
    balance, limit = (
        total(null_if_stale(name), is_card())
        for name in ("residual_amount", "credit_limit")
    )
    extra_aggs = {
        "fresh_cc_os_rate": ratio(balance, limit),
        "affected": F.count_if(is_card() & F.col("stale")),
    }
    monthly_df = aggregate_monthly_measures(
        flag_stale(inputs.model_profiles), extra_aggs
    )
    fresh_aggs = lookback_aggregates(
        ["fresh_cc_os_rate"], ["max", "avg"], [LONG_HORIZON_MONTHS], ["has_cards"]
    )
    overrides = {
        name.removeprefix("fresh_"): feature for name, feature in fresh_aggs.items()
    }
    return _rescore(inputs, model_name, monthly_df, overrides).select(
        "report_id",
        F.col("affected").alias("stale_profiles"),
        *overrides,
        F.col("usual_score").alias("score"),
        F.col("score").alias("fresh_score"),
    )


def rescore_without_future(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Rescore each report, excluding months that start after its as-of date.

    Lookback windows include months up to 30 days ahead, which leaks future data into reports that were pulled late.
    """
    inputs = InputTables(spark, data_dir)
    is_future = F.col("month") > F.col("as_of_date")
    extra_aggs = {"is_past": ~F.bool_or(is_future), "affected": F.count_if(is_future)}
    monthly_df = aggregate_monthly_measures(
        filter_by_lookback(inputs.model_profiles, LONG_HORIZON_MONTHS), extra_aggs
    )
    return _rescore(inputs, model_name, monthly_df, model_aggregates("is_past")).select(
        "report_id",
        F.col("affected").alias("leaked_profiles"),
        F.col("usual_score").alias("score"),
        F.col("probability").alias("strict_probability"),
        F.col("score").alias("strict_score"),
    )


def _rescore(
    inputs: InputTables,
    model_name: str,
    monthly_df: DataFrame,
    overrides: Mapping[str, Column],
) -> DataFrame:
    """Rescore reports with feature `overrides`, keeping the baseline `usual_score` and the `affected` profile count."""
    scorecard = inputs.scorecard(model_name)
    extra_aggs = {
        "changed": F.struct(*alias_columns(overrides)),
        "affected": F.sum("affected"),
    }
    aggregated_df = aggregate_by_report(monthly_df, model_aggregates() | extra_aggs)
    baseline_df = with_score(
        assemble_features(
            inputs.reports, inputs.counters, inputs.contracts, aggregated_df
        ),
        scorecard,
    )
    replacements = {name: F.col("changed")[name] for name in overrides} | {
        "affected": null_to_zero(F.col("affected"))
    }
    return with_score(
        baseline_df.withColumnRenamed("score", "usual_score").withColumns(replacements),
        scorecard,
    )
