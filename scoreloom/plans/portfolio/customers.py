"""Customer-level analysis across reports. The shared walk-in ID is treated as a regular customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CHAMPION
from scoreloom.operators import customers
from scoreloom.operators.history import contract_list
from scoreloom.operators.scoring import with_feature_points
from scoreloom.plans.inputs import InputTables


def customer_lookback(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """For each report, count the customer's prior reports and summarize their scores."""
    inputs = InputTables(spark, data_dir)
    return customers.customer_lookback(
        inputs.archive_scores(inputs.scorecard(model_name))
    )


def score_change_attribution(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compute each customer's score change between consecutive reports and identify the top contributing feature."""
    inputs = InputTables(spark, data_dir)
    scorecard = inputs.scorecard(model_name)
    return customers.compute_score_changes(
        with_feature_points(inputs.archive_scores(scorecard), scorecard)
    )


def request_vs_last_report(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Compare each request with the customer's last archived report, returning the previous score and new contracts."""
    inputs = InputTables(spark, data_dir)
    scorecard = inputs.scorecard(model_name)
    codes = contract_list(columns=("contract_code",), profile_columns=())[
        "contract_code"
    ]
    requests = inputs.request_scores(scorecard).withColumn(
        "codes", F.array_distinct(F.array_compact(codes))
    )
    return customers.compare_with_last_report(
        requests, inputs.archive_scores(scorecard), inputs.contracts
    )


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers' current bureau-reported card limits and loan balances by product, with subtotals."""
    inputs = InputTables(spark, data_dir)
    return customers.portfolio_exposure(inputs.reports, inputs.contracts)


def linked_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components, linked directly or transitively by joint contracts."""
    return customers.group_linked_borrowers(InputTables(spark, data_dir).contracts)


def distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers with credit and of those in arrears, per month and trailing year."""
    return customers.estimate_distinct_borrowers(InputTables(spark, data_dir).profiles)
