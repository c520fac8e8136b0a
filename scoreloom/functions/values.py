"""Parsers that convert raw bureau strings to typed values. Invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.arithmetic import finite
from scoreloom.functions.periods import format_time

# Placeholder strings that the bureau sends for missing values.
BLANK_VALUES = ("", "null")

_INTEGER_PATTERN = r"\A\d{1,18}\z"
_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_YEAR_PATTERN = r"\A(?!0000)\d{4}\z"
_DAY_MONTH_YEAR_PATTERN = r"\A(\d\d?)(\d\d)((?!0000)\d{4})\z"
_ISO_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?))(?:Z|[+-]\d\d:\d\d)?\z"
_MONTH_STRINGS = sorted(
    {month_str for month in range(1, 13) for month_str in (f"{month}", f"{month:02d}")}
)
# Fast path only: a lookup is much cheaper than matching against `_YEAR_PATTERN`.
_COMMON_YEARS = [str(year) for year in range(2000, 2040)]


def read_text(raw: Column) -> Column:
    """Return an id, code or flag unchanged, or null if it is blank."""
    return F.when(~raw.isin(*BLANK_VALUES), raw)


def read_number(raw: Column) -> Column:
    """Parse a finite double from an ASCII decimal with optional sign, fraction, exponent and surrounding spaces.

    A plain cast would also accept 'NaN', '1d' and hexadecimal. Most values contain only digits
    and use the much cheaper integer cast as a fast path.
    """
    integer_case = F.when(
        raw.rlike(_INTEGER_PATTERN), raw.try_cast("bigint").cast("double")
    )
    return integer_case.when(
        raw.rlike(_DECIMAL_PATTERN), finite(raw.try_cast("double"))
    )


def read_month(year: Column, month: Column) -> Column:
    """Parse a four-digit year and a one- or two-digit month into the first day of that month."""
    first_day = F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1))
    return F.when(
        (year.isin(_COMMON_YEARS) | year.rlike(_YEAR_PATTERN))
        & month.isin(_MONTH_STRINGS),
        first_day,
    )


def read_day(raw: Column) -> Column:
    """Parse a ddMMyyyy date. The leading zero may be missing if the date was sent as a number."""
    iso_date = F.regexp_replace(raw, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return F.when(raw.rlike(_DAY_MONTH_YEAR_PATTERN), iso_date.try_cast("date"))


def read_time(raw: Column, pattern: str | None = None) -> Column:
    """Parse a `timestamp_ntz`, independent of the session time zone.

    Without a `pattern`, accept an ISO date or timestamp and ignore any trailing zone offset.
    With a Spark datetime pattern, the input must round-trip exactly through that pattern.
    """
    if pattern is None:
        return F.regexp_extract(raw, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
            "timestamp_ntz"
        )
    parseable = F.when(F.try_to_timestamp(raw, F.lit(pattern)).isNotNull(), raw)
    timestamp = F.to_timestamp_ntz(parseable, F.lit(pattern))
    return F.when(
        F.year(timestamp).between(1, 9999) & (format_time(timestamp, pattern) == raw),
        timestamp,
    )


def contract_key(customer_id: Column, contract_code: Column) -> Column:
    """Build the key that identifies a customer's contract across reports, or null if the contract has no code."""
    return F.concat(customer_id, F.lit("_"), contract_code)
