"""The contract and profile rows used to compute features, before aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import (
    CASH_LOAN,
    CONSUMER_LOAN,
    CONTRACT_KEY_COLUMNS,
    SHORT_HORIZON_MONTHS,
)
from scoreloom.functions.arithmetic import ratio, unbounded_ratio
from scoreloom.functions.credit import is_overdraft, is_paying_loan, monthly_payment
from scoreloom.functions.values import contract_key
from scoreloom.operators import features, lookback
from scoreloom.operators.profiles import attach_contracts
from scoreloom.plans.inputs import InputTables


def clean_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed archive contracts with a cross-report contract key. Blank and invalid values become null."""
    key = contract_key(F.col("customer_id"), F.col("contract_code"))
    return InputTables(spark, data_dir).contracts.withColumn("contract_key", key)


def living_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active instalment loans with their total and remaining amount and term."""
    active_loans = features.filter_active_instalments(
        InputTables(spark, data_dir).contracts
    )
    return active_loans.select(
        *CONTRACT_KEY_COLUMNS,
        "total_amount",
        "total_instalments",
        "remaining_amount",
        "remaining_instalments",
    )


def loan_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat payment and remaining amount and term ratios of each instalment loan with a contract code.

    Use this to trace an infinite feature value to its loan: a zero term makes the payment and term ratio infinite.
    """
    loans = InputTables(spark, data_dir).contracts.filter(is_paying_loan())
    return loans.select(
        *CONTRACT_KEY_COLUMNS,
        monthly_payment().alias("payment"),
        ratio(F.col("remaining_amount"), F.col("total_amount")).alias(
            "remaining_amount_share"
        ),
        unbounded_ratio(
            F.col("remaining_instalments"), F.col("total_instalments")
        ).alias("remaining_term_share"),
    )


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the profiles classified as an overdraft, a cash loan or a consumer loan."""
    inputs = InputTables(spark, data_dir)
    financing_type = F.col("financing_type")
    product = (
        F.when(is_overdraft(), "overdraft")
        .when(is_paying_loan() & (financing_type == CASH_LOAN), "cash_loan")
        .when(is_paying_loan() & (financing_type == CONSUMER_LOAN), "consumer_loan")
    )
    profiles = attach_contracts(
        inputs.profiles, inputs.contracts.filter(product.isNotNull()), "inner"
    )
    return profiles.select(
        *CONTRACT_KEY_COLUMNS,
        "month",
        product.alias("product"),
        "granted",
        "utilization",
        "payment",
    )


def recent_profiles(
    spark: SparkSession, data_dir: str, horizon: int = SHORT_HORIZON_MONTHS
) -> DataFrame:
    """List the profiles within the lookback window of their report's as-of time, with their lag."""
    profiles = lookback.filter_by_lookback(
        InputTables(spark, data_dir).dated_profiles, horizon
    )
    return profiles.select(
        *CONTRACT_KEY_COLUMNS, "as_of", "month", "lag", "status", "residual_amount"
    )
