"""Parse the raw credit bureau strings in the flat archive tables into typed columns. No rows are dropped."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.arithmetic import finite
from scoreloom.functions.columns import built_once
from scoreloom.functions.periods import format_time
from scoreloom.functions.values import (
    read_day,
    read_month,
    read_number,
    read_text,
    read_time,
)
from scoreloom.operators.envelope import envelope_error

ColumnParser = Callable[[Column], Column]

CONTRACT_DATE_COLUMNS = ("start_date", "last_update")
PROFILE_NUMERIC_COLUMNS = (
    "status",
    "residual_amount",
    "utilization",
    "granted",
    "guaranteed_amount",
)

_CONTRACT_PARSERS = {
    **dict.fromkeys(
        ("customer_id", "contract_code", "financing_type", "phase"), read_text
    ),
    **dict.fromkeys(CONTRACT_DATE_COLUMNS, read_day),
    "credit_limit": read_number,
    **dict.fromkeys(
        (
            "total_amount",
            "total_instalments",
            "remaining_amount",
            "remaining_instalments",
        ),
        finite,
    ),
}
_PROFILE_PARSERS = {
    **dict.fromkeys(("customer_id", "default_flag"), read_text),
    **dict.fromkeys(PROFILE_NUMERIC_COLUMNS, read_number),
}


def clean_values(df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Replace each column named in `parsers` with its parsed value."""
    return df.withColumns(
        {name: _apply_parser(parser, name) for name, parser in parsers.items()}
    )


def clean_headers(headers: DataFrame) -> DataFrame:
    """Parse `customer_id` and `as_of`, and set `error` where either is missing."""
    parsed_columns = {
        "customer_id": _apply_parser(read_text, "customer_id"),
        "as_of": _apply_parser(read_time, "disbursed_time"),
    }
    return headers.withColumns(parsed_columns).withColumn("error", envelope_error())


def clean_counters(counters: DataFrame) -> DataFrame:
    return clean_values(counters, {"value": read_number})


def clean_contracts(contracts: DataFrame) -> DataFrame:
    return clean_values(contracts, _CONTRACT_PARSERS)


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Parse the profile columns, replacing the `ref_year` and `ref_month` strings with a single `month`."""
    with_month = profiles.withColumn(
        "month", _apply_parser(read_month, "ref_year", "ref_month")
    )
    return clean_values(with_month.drop("ref_year", "ref_month"), _PROFILE_PARSERS)


def is_unparseable(raw_value: Column, reader: ColumnParser) -> Column:
    """Return true where a value is not blank but fails to parse."""
    return read_text(raw_value).isNotNull() & reader(raw_value).isNull()


def normalize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ddMMyyyy string columns to dates."""
    return clean_values(df, dict.fromkeys(columns, read_day))


def normalize_timestamps(
    df: DataFrame,
    column: str,
    into: str,
    pattern: str = "yyyy-MM-dd HH:mm:ss",
    key_pattern: str = "yyyyMMdd",
    strict: bool = False,
) -> DataFrame:
    """Parse a string column that must match `pattern` exactly, and add `day_key` and a `rejected` flag.

    With `strict`, the first invalid value fails the job and is included in the error message.
    """
    timestamp = read_time(F.col(column), pattern)
    if strict:
        error_message = F.concat(
            F.lit(f"{column} is not {pattern}: "),
            F.coalesce(F.col(column), F.lit("null")),
        )
        timestamp = F.coalesce(timestamp, F.raise_error(error_message))
    derived_columns = {
        "day_key": format_time(F.col(into), key_pattern),
        "rejected": F.col(into).isNull(),
    }
    return df.withColumn(into, timestamp).withColumns(derived_columns)


@built_once
def _apply_parser(reader: Callable[..., Column], *names: str) -> Column:
    return reader(*map(F.col, names))
