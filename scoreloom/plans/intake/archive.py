"""Jobs that parse the archive's raw strings into typed columns and join its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CONTRACT_KEY_COLUMNS
from scoreloom.functions.values import contract_key, read_number
from scoreloom.operators import cleaning, profiles
from scoreloom.operators.history import PROFILE_FIELDS
from scoreloom.plans.inputs import InputTables


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived monthly profiles into typed columns and count the unparseable numeric values per row."""
    unparseable_flags = (
        cleaning.is_unparseable(F.col(name), read_number).cast("int")
        for name in cleaning.PROFILE_NUMERIC_COLUMNS
    )
    raw_profiles = (
        InputTables(spark, data_dir)
        .raw("report_profiles")
        .withColumn("unreadable", sum(unparseable_flags))
    )
    return cleaning.clean_profiles(raw_profiles).select(
        *CONTRACT_KEY_COLUMNS, *PROFILE_FIELDS, "unreadable"
    )


def enrich_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each profile with its contract attributes, flat monthly payment and month lag."""
    key = contract_key(F.col("customer_id"), F.col("contract_code")).alias(
        "contract_key"
    )
    enriched = InputTables(spark, data_dir).enriched_profiles
    return enriched.select(
        *CONTRACT_KEY_COLUMNS,
        "month",
        key,
        "financing_type",
        "credit_limit",
        "payment",
        "lag"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and parse the contracts' day-month-year dates, which often lose their leading zero."""
    dates = (
        InputTables(spark, data_dir)
        .raw("report_contracts")
        .select(*CONTRACT_KEY_COLUMNS, *cleaning.CONTRACT_DATE_COLUMNS)
    )
    return cleaning.normalize_dates(dates, cleaning.CONTRACT_DATE_COLUMNS)


def normalize_timestamps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse disbursement timestamps in the expected format, derive a day key and flag non-conforming values.

    With `strict`, a non-conforming value fails the job instead.
    """
    headers = InputTables(spark, data_dir).raw("report_headers")
    normalized = cleaning.normalize_timestamps(
        headers, "disbursed_time", into="disbursed_at", strict=strict
    )
    return normalized.select("report_id", "disbursed_at", "day_key", "rejected")


def mask_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out a profile's limit and balance if its contract had no update in the six months before `process_date`."""
    inputs = InputTables(spark, data_dir)
    with_process_date = inputs.profiles.join(
        inputs.headers.select("report_id", "process_date"), "report_id", "left"
    )
    amount_columns = ["credit_limit", "residual_amount"]
    masked = profiles.mask_stale(
        profiles.attach_contracts(with_process_date, inputs.contracts), amount_columns
    )
    return masked.select(
        *CONTRACT_KEY_COLUMNS, "month", "update_lag", "stale", *amount_columns
    )
