"""Parsing and validation of scoring requests. Invalid requests get an error code instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.columns import built_once
from scoreloom.functions.documents import (
    is_non_empty_object,
    is_single_object,
    json_characters,
    json_text,
    parse_document,
    get_value,
)
from scoreloom.functions.values import read_time
from scoreloom.operators.frames import with_columns_evaluated_once
from scoreloom.storage import materialize

# JSON paths of the customer id, the as-of time and the credit history in a request.
CUSTOMER_PATH = "contract_info.customer_id"
TIME_PATH = "contract_info.disbursed_time"
HISTORY_PATH = "pcb_info.pcb_output.CI_Req_Output.CreditHistory"

BAD_JSON = "bad_json"
MISSING_CUSTOMER = "no_customer"
BAD_TIME = "bad_time"
DUPLICATE = "duplicate"


def parse_requests(requests: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Parse each `payload` once and add `document`, `customer_id`, `as_of`, `has_history` and `error`.

    The error is the first of 'bad_json', 'no_customer' and 'bad_time' that applies. Non-ISO timestamps are
    parsed with `time_pattern`, if given. There is no shuffle, so this also works on streaming DataFrames.
    """
    document, is_valid_json = _parse_payload_columns()
    parsed = with_columns_evaluated_once(requests, {"document": document}).withColumn(
        "readable", is_valid_json
    )
    error = F.when(F.col("readable"), envelope_error()).otherwise(BAD_JSON)
    return (
        with_columns_evaluated_once(parsed, _envelope_columns(time_pattern))
        .withColumn("error", error)
        .drop("readable")
    )


@built_once
def _parse_payload_columns() -> tuple[Column, Column]:
    payload = F.col("payload")
    return parse_document(payload), is_single_object(F.col("document"), payload)


@built_once
def _envelope_columns(time_pattern: str | None) -> dict[str, Column]:
    document = F.col("document")
    raw_time = json_characters(get_value(document, TIME_PATH))
    fields = {
        "customer_id": json_text(get_value(document, CUSTOMER_PATH)),
        "as_of": (
            F.coalesce(read_time(raw_time), read_time(raw_time, time_pattern))
            if time_pattern
            else read_time(raw_time)
        ),
        "has_history": is_non_empty_object(document, HISTORY_PATH),
    }
    return {name: F.when(F.col("readable"), value) for name, value in fields.items()}


def envelope_error() -> Column:
    """Return the error code for a missing `customer_id` or `as_of`, or null if both are present."""
    return F.when(F.col("customer_id").isNull(), MISSING_CUSTOMER).when(
        F.col("as_of").isNull(), BAD_TIME
    )


def accepted(reports: DataFrame) -> DataFrame:
    return reports.filter(F.col("error").isNull()).drop("error")


def filter_rejected(reports: DataFrame) -> DataFrame:
    return reports.filter(F.col("error").isNotNull())


def flag_duplicates(reports: DataFrame) -> DataFrame:
    """Set `error` to 'duplicate' on all accepted reports that share the same `customer_id` and `as_of`."""
    keys = ["customer_id", "as_of"]
    key_counts = accepted(reports).groupBy(*keys).agg(F.count("*").alias("copies"))
    flagged = reports.join(
        materialize(key_counts.filter(F.col("copies") > 1)), keys, "left"
    )
    error = F.when(F.col("copies").isNotNull(), DUPLICATE).otherwise(F.col("error"))
    return flagged.withColumn("error", error).select(reports.columns)
