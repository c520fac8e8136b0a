"""Input table schemas and readers. Each table is stored in the data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# Session config key for the partition count used to repartition tables that are expensive to parse.
REPARTITION_CONFIG_KEY = "spark.scoreloom.spreadPartitions"

SCHEMAS = {
    "score_requests": "report_id bigint, received_at timestamp_ntz, payload string",
    "report_headers": "report_id bigint, customer_id string, disbursed_time string, process_date date",
    "report_counters": "report_id bigint, path string, value string",
    "report_contracts": (
        "report_id bigint, customer_id string, family string, contract_pos int, contract_code string, "
        "financing_type string, phase string, start_date string, last_update string, credit_limit string, "
        "total_amount double, total_instalments double, remaining_amount double, remaining_instalments double"
    ),
    "report_profiles": (
        "report_id bigint, customer_id string, family string, contract_pos int, ref_year string, "
        "ref_month string, status string, default_flag string, residual_amount string, utilization string, "
        "granted string, guaranteed_amount string"
    ),
    "loan_outcomes": "report_id bigint, observed_at timestamp_ntz, defaulted int",
    "scorecard_models": "model_name string, valid_from timestamp_ntz, intercept double",
    "scorecard_bins": (
        "model_name string, feature string, splits array<double>, woe array<double>, beta double, "
        "missing_woe double, special_values array<double>, special_woe double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, leaving raw string values unparsed."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning by `report_id` if `REPARTITION_CONFIG_KEY` is set.

    The extra shuffle is only worthwhile when the table has fewer row groups than there are cores.
    """
    df = read_table(spark, data_dir, name)
    num_partitions = spark.conf.get(REPARTITION_CONFIG_KEY, None)
    return df.repartition(int(num_partitions), "report_id") if num_partitions else df
