"""Monthly panels for valid reports. Gaps are not filled, and no lookback window is applied."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.panels import (
    card_panel,
    build_monthly_panel,
    overdraft_panel,
    payment_panel,
    build_status_panel,
)
from scoreloom.plans.inputs import InputTables


def card_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card balance, limit, spending and balance-to-limit ratio per report and month."""
    return build_monthly_panel(
        InputTables(spark, data_dir).enriched_profiles, [card_panel]
    )


def overdraft_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overdraft limit, drawn amount and utilization rate per report and month."""
    return build_monthly_panel(
        InputTables(spark, data_dir).enriched_profiles, [overdraft_panel]
    )


def instalment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instalment payments per report and month: in total, for cash loans and for consumer loans."""
    return build_monthly_panel(
        InputTables(spark, data_dir).enriched_profiles, [payment_panel]
    )


def status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst loan status per report, month and contract family."""
    inputs = InputTables(spark, data_dir)
    return build_status_panel(inputs.profiles, inputs.reports)


def align_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the card, overdraft, payment and status measures into one row per report and month."""
    return build_monthly_panel(InputTables(spark, data_dir).enriched_profiles).drop(
        "cc_os_rate", "od_utl_rate"
    )
