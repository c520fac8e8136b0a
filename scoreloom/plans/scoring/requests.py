"""Score JSON reports from the request table or from files."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.definitions import CHAMPION, FRESHNESS_MONTHS
from scoreloom.operators import scoring
from scoreloom.operators.envelope import (
    accepted,
    flag_duplicates,
    parse_requests,
    filter_rejected,
)
from scoreloom.operators.frames import union_by_name
from scoreloom.plans.inputs import InputTables
from scoreloom.sources.report_files import read_report_files
from scoreloom.sources.scorecards import read_scorecard
from scoreloom.storage import materialize, new_temp_path, write_json, write_table


def score_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHAMPION,
    time_pattern: str | None = None,
    fresh_months: int | None = None,
) -> DataFrame:
    """Compute the default probability, scaled score, nine features and feature points for every request.

    The `scores` table stores features and points as two structs, which are flattened in the result. Invalid
    requests have an error and no results. Scoring is row-wise, so no grouping is needed.

    `time_pattern` is an additional format for the as-of time. If `fresh_months` is set, a card's limit and balances
    are ignored unless the lender updated it within that many months before the request was received.
    """
    inputs = InputTables(spark, data_dir, time_pattern)
    responses = scoring.build_request_responses(
        inputs.requests, inputs.scorecard(model_name), fresh_months=fresh_months
    )
    return scoring.flatten_responses(
        write_table(
            responses, output_dir or new_temp_path(spark, "score_reports"), "scores"
        )
    )


def score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHAMPION,
) -> DataFrame:
    """Score a feed that may use day-first dates, applying a six-month freshness rule to cards.

    Writes the same `scores` table as `score_reports`. Returns the envelope and the columns affected by the rule.
    """
    scores = score_reports(
        spark, data_dir, output_dir, model_name, "dd/MM/yyyy", FRESHNESS_MONTHS
    )
    card_columns = "stale_cards", "cc_os_rate_max_l25m", "cc_os_rate_avg_l25m"
    return scores.select(
        "report_id",
        "customer_id",
        "as_of",
        "error",
        *card_columns,
        "probability",
        "score"
    )


def score_report_files(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    output_dir: str,
    model_name: str = CHAMPION,
    time_pattern: str | None = None,
) -> DataFrame:
    """Score a directory of JSON reports, writing JSON results to `responses` and rejected documents to `quarantine`.

    Files have no request ID, so documents with the same customer and as-of time are all rejected as
    duplicates. `data_dir` contains the scorecard tables. Returns each document's envelope, error and score.
    """
    scorecard = read_scorecard(spark, data_dir, model_name)
    documents = parse_requests(read_report_files(spark, input_dir), time_pattern)
    scored = flag_duplicates(
        materialize(
            scoring.build_request_responses(
                documents, scorecard, ["source_file", "payload"]
            )
        )
    )
    responses = write_json(
        accepted(scored).drop("source_file", "payload"), output_dir, "responses"
    )
    envelope_columns = ["customer_id", "as_of", "error"]
    quarantine = write_json(
        filter_rejected(scored).select(*envelope_columns, "source_file", "payload"),
        output_dir,
        "quarantine",
    )
    return union_by_name(responses, quarantine).select(
        *envelope_columns, "probability", "score"
    )


def reason_codes(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Return the three features with the largest point loss for each applicant, to explain the decision."""
    inputs = InputTables(spark, data_dir)
    scorecard = inputs.scorecard(model_name)
    return scoring.compute_reason_codes(
        scoring.with_feature_points(inputs.request_scores(scorecard), scorecard),
        scorecard,
    )


def export_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHAMPION,
) -> DataFrame:
    """Write each accepted request's response to `responses` as JSON Lines, for systems that cannot read Parquet."""
    inputs = InputTables(spark, data_dir)
    responses = accepted(
        scoring.build_request_responses(inputs.requests, inputs.scorecard(model_name))
    )
    output_dir = output_dir or new_temp_path(spark, "export_responses")
    return scoring.flatten_responses(write_json(responses, output_dir, "responses"))
