"""Detect data quality issues in the feed and the archive that would silently change feature values."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.values import read_day, read_number
from scoreloom.operators import contracts, quality
from scoreloom.operators.cleaning import CONTRACT_DATE_COLUMNS, PROFILE_NUMERIC_COLUMNS
from scoreloom.operators.frames import union_by_name
from scoreloom.operators.profiles import attach_contracts
from scoreloom.plans.inputs import InputTables


def payload_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in bureau payloads, including when each was first and last seen."""
    return quality.profile_json_schema(InputTables(spark, data_dir).requests)


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and unparseable values in each raw date and numeric field of the archive, per contract family."""
    inputs = InputTables(spark, data_dir)
    contract_parsers = dict.fromkeys(CONTRACT_DATE_COLUMNS, read_day) | {
        "credit_limit": read_number
    }
    return union_by_name(
        quality.field_quality(inputs.raw("report_contracts"), contract_parsers),
        quality.field_quality(
            inputs.raw("report_profiles"),
            dict.fromkeys(PROFILE_NUMERIC_COLUMNS, read_number),
        ),
    )


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reports with orphaned, duplicate or invalid rows, which would drop or double-count amounts."""
    inputs = InputTables(spark, data_dir)
    return quality.archive_integrity(
        inputs.headers, inputs.counters, inputs.contracts, inputs.profiles
    )


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose summary counters do not match their contract rows."""
    inputs = InputTables(spark, data_dir)
    return quality.reconcile_summary(inputs.reports, inputs.counters, inputs.contracts)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months within each contract's history, which lower the windowed sums and averages."""
    inputs = InputTables(spark, data_dir)
    return contracts.history_gaps(inputs.profiles, inputs.reports)


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract months whose status differs between bureau reports."""
    inputs = InputTables(spark, data_dir)
    profiles = inputs.profiles.join(
        inputs.headers.select("report_id", "process_date"), "report_id"
    )
    return contracts.history_restatements(
        attach_contracts(profiles, inputs.contracts, "inner")
    )
