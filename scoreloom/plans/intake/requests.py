"""Parse JSON scoring requests into flat tables."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import history
from scoreloom.operators.envelope import accepted
from scoreloom.operators.root_fields import summarize_root_fields, pivot_root_fields
from scoreloom.plans.inputs import InputTables
from scoreloom.storage import materialize, new_temp_path, write_table


def extract_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its customer, its as-of time and whether it includes a credit history."""
    return InputTables(spark, data_dir).requests.select(
        "report_id", "customer_id", "as_of", "has_history", "error"
    )


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all history fields outside arrays into path-value rows, including undeclared fields."""
    reports = accepted(InputTables(spark, data_dir).requests)
    return history.counter_rows(reports.withColumn("counters", history.counter_list()))


def contracts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per granted contract across the three contract families."""
    reports = accepted(InputTables(spark, data_dir).requests)
    return history.contract_rows(
        reports.withColumn("contracts", history.contract_list(profile_columns=()))
    )


def profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per monthly profile, with its contract keys."""
    reports = accepted(InputTables(spark, data_dir).requests)
    return history.profile_rows(
        reports.withColumn(
            "contracts", history.contract_list(columns=("contract_code",))
        )
    )


def root_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the fields outside arrays into one wide row per report and write the `root` table.

    Returns the four counters required by the model and the number of other fields in each report.
    """
    wide_df = pivot_root_fields(accepted(InputTables(spark, data_dir).requests))
    return summarize_root_fields(
        write_table(wide_df, output_dir or new_temp_path(spark, "root_table"), "root")
    )


def ingest_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each request once into the `reports`, `counters`, `contracts` and `profiles` tables.

    Writes invalid requests to `quarantine` with their payload. Returns each request's error and stored row counts.
    """
    output_dir = output_dir or new_temp_path(spark, "ingest_reports")
    nested_df = materialize(
        history.build_nested_reports(InputTables(spark, data_dir).requests)
    )
    tables = {
        name: write_table(df, output_dir, name)
        for name, df in history.split_report_tables(nested_df).items()
    }
    return history.count_stored_rows(tables).select(
        "report_id", "error", *history.CHILD_COUNT_COLUMNS.values()
    )
