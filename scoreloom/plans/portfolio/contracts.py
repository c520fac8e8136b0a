"""Contract-level analysis across months and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CONTRACT_KEY_COLUMNS
from scoreloom.operators import contracts
from scoreloom.operators.drift import quantiles
from scoreloom.operators.envelope import accepted, filter_rejected
from scoreloom.operators.frames import split_by_time, union_by_name
from scoreloom.operators.profiles import attach_contracts
from scoreloom.operators.shares import repartition_by_size
from scoreloom.plans.inputs import InputTables
from scoreloom.sources.merge_table import MergeTable
from scoreloom.storage import new_temp_path, write_table

_BALANCE_PERCENTILES = (50, 90, 99)


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month loan transitions between status groups, per contract family."""
    inputs = InputTables(spark, data_dir)
    return contracts.roll_rates(
        attach_contracts(
            repartition_by_size(inputs.profiles, CONTRACT_KEY_COLUMNS),
            inputs.contracts,
            "inner",
        )
    )


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of consecutive months in arrears for each reported contract, and how it ended."""
    return contracts.arrears_spells(InputTables(spark, data_dir).profiles)


def contract_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each customer's contracts from successive reports, with validity periods."""
    inputs = InputTables(spark, data_dir)
    return contracts.contract_versions(inputs.contracts, inputs.reports)


def balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of reported balances per contract family and month."""
    profiles = InputTables(spark, data_dir).profiles.dropna(subset="month")
    quantiles_df = quantiles(
        profiles,
        ["family", "month"],
        "residual_amount",
        _BALANCE_PERCENTILES,
        accuracy=1000,
    )
    columns = {
        f"p{percentile}": F.col("quantiles")[index]
        for index, percentile in enumerate(_BALANCE_PERCENTILES)
    }
    return quantiles_df.withColumns(columns).drop("quantiles")


def contract_history_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table that keeps the latest report's row per customer, contract and month, breaking ties by value."""
    precedence = [
        "process_date",
        "report_id",
        "status",
        "residual_amount",
        "utilization",
    ]
    contract_keys = ["customer_id", "contract_code"]
    return MergeTable(
        spark,
        f"{output_dir}/contract_history",
        [*contract_keys, "month"],
        precedence,
        cluster_by=contract_keys,
    )


def merge_contract_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the overlapping histories of successive reports into one stored history per customer contract.

    Profiles missing a contract, contract code or month are written to `unmatched_profiles` with the rejection reason.
    """
    output_dir = output_dir or new_temp_path(spark, "merge_contract_history")
    table = contract_history_table(spark, output_dir)
    columns = [*table.keys, *table.precedence]
    error = (
        F.when(~F.col("has_contract"), "no_contract")
        .when(F.col("contract_code").isNull(), "no_code")
        .when(F.col("month").isNull(), "no_month")
    )
    inputs = InputTables(spark, data_dir)
    profiles = inputs.enriched_profiles.select(
        *dict.fromkeys([*CONTRACT_KEY_COLUMNS, *columns]), error.alias("error")
    )
    profile_batches = split_by_time(
        profiles, "process_date", batches, inputs.raw("report_headers")
    )

    write_table(
        filter_rejected(union_by_name(*profile_batches)),
        output_dir,
        "unmatched_profiles",
    )
    for batch in profile_batches:
        table.merge(accepted(batch).select(columns))
    return table.read()
