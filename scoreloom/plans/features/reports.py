"""Features for valid reports. Missing features are null; 0 and infinity are valid values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import LONG_HORIZON_MONTHS, SHORT_HORIZON_MONTHS
from scoreloom.functions.credit import is_card, is_overdraft, is_paying_loan
from scoreloom.operators import features, lookback
from scoreloom.operators.features import aggregate_by_report
from scoreloom.operators.frames import left_join_by_report, merge_on_keys
from scoreloom.operators.panels import (
    card_panel,
    build_monthly_panel,
    build_status_panel,
)
from scoreloom.plans.inputs import InputTables
from scoreloom.storage import new_temp_path, write_table


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine model features for every valid report to the `features` table.

    Headers without a customer or an as-of time are written to `unusable_headers` with the rejection reason.
    """
    inputs = InputTables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "build_features")
    write_table(inputs.unusable_headers, output_dir, "unusable_headers")
    return write_table(inputs.features, output_dir, "features")


def summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two model features derived from summary counters: terminated contracts and renounced cards."""
    inputs = InputTables(spark, data_dir)
    return _left_join_to_reports(
        inputs, features.compute_summary_features(inputs.counters)
    )


def living_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total amounts, terms and the remaining-term ratio for each report's active instalment loans."""
    inputs = InputTables(spark, data_dir)
    return _left_join_to_reports(
        inputs, features.compute_active_loan_totals(inputs.contracts)
    )


def card_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and average card balance-to-limit ratio over the long window."""
    inputs = InputTables(spark, data_dir)
    return _left_join_to_reports(
        inputs,
        aggregate_by_report(
            _aggregate_recent_months(inputs, is_card()), features.card_aggregates()
        ),
    )


def overdraft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak overdraft utilization, and peak, total and average limit and drawn amount, over the long window."""
    inputs = InputTables(spark, data_dir)
    monthly_df = _aggregate_recent_months(inputs, is_overdraft())
    return _left_join_to_reports(
        inputs, aggregate_by_report(monthly_df, features.overdraft_aggregates())
    )


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repayment burden of cash loans and consumer loans over the short and long windows."""
    inputs = InputTables(spark, data_dir)
    monthly_df = _aggregate_recent_months(inputs, is_paying_loan())
    return _left_join_to_reports(
        inputs, aggregate_by_report(monthly_df, features.payment_aggregates())
    )


def status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst status of each contract family over the short window."""
    inputs = InputTables(spark, data_dir)
    monthly_df = lookback.filter_by_lookback(
        build_status_panel(inputs.profiles, inputs.reports), SHORT_HORIZON_MONTHS
    )
    return _left_join_to_reports(
        inputs, aggregate_by_report(monthly_df, features.status_aggregates())
    )


def consolidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the columns of all six feature tables into one row per report, in a single pass over the profiles."""
    inputs = InputTables(spark, data_dir)
    windowed_features = aggregate_by_report(
        _aggregate_recent_months(inputs, F.lit(True)), features.windowed_aggregates()
    )
    tables = [
        features.compute_summary_features(inputs.counters),
        features.compute_active_loan_totals(inputs.contracts),
        windowed_features,
    ]
    return _left_join_to_reports(inputs, merge_on_keys(tables, ["report_id"]))


def lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate features: all card spending and utilization statistics over 3-, 6- and 9-month windows."""
    monthly_df = build_monthly_panel(
        InputTables(spark, data_dir).enriched_profiles, [card_panel]
    )
    return lookback.compute_lookback_features(
        monthly_df, ["report_id"], ["cc_utl", "cc_os_rate"]
    )


def backdated_features(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Compute the history of each report's six windowed features over the months before its as-of date."""
    inputs = InputTables(spark, data_dir)
    return features.compute_backdated_features(
        inputs.reports, inputs.model_profiles, months
    )


def grouped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reported balance statistics per customer, family and year. The average is over twelve months."""
    profiles = InputTables(spark, data_dir).profiles.withColumn(
        "ref_year", F.year("month")
    )
    return lookback.compute_grouped_stats(
        profiles, ["customer_id", "family", "ref_year"], "residual_amount", months=12
    )


def _aggregate_recent_months(inputs: InputTables, profile_filter: Column) -> DataFrame:
    return features.aggregate_monthly_measures(
        lookback.filter_by_lookback(
            inputs.enriched_profiles.filter(profile_filter), LONG_HORIZON_MONTHS
        )
    )


def _left_join_to_reports(inputs: InputTables, df: DataFrame) -> DataFrame:
    return left_join_by_report(inputs.reports.select("report_id"), df)
