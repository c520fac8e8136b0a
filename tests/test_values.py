"""Test raw string parsing and the ratio and lag calculations."""

import math
import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from scoreloom.functions.arithmetic import array_total, ratio, unbounded_ratio
from scoreloom.functions.credit import score_band
from scoreloom.functions.periods import month_lag
from scoreloom.functions.values import (
    read_day,
    read_month,
    read_number,
    read_text,
    read_time,
)
from scoreloom.operators.cleaning import normalize_timestamps
from tests.builders import make_df
from tests.support import collect_sorted, session_settings


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    """Check `column_fn` against `cases`, which maps an argument or tuple of arguments to the expected result."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    df = make_df(
        spark,
        ", ".join(f"argument{index} {data_type}" for index in range(len(rows[0]))),
        rows,
    )
    results = [
        row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_read_text_preserves_values_except_null_markers(spark):
    preserved = ["007", " LV", "Null", "null ", " "]
    assert_column_results(
        spark,
        read_text,
        dict(zip(preserved, preserved)) | dict.fromkeys([None, "", "null"]),
    )


def test_read_number_parses_only_valid_numbers(spark):
    valid_cases = {
        "01": 1.0,
        " 7.50 ": 7.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1.2E+03": -1200.0,
        "+3": 3.0,
        "9" * 25: 1e25,
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "1,200",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        "٥",
        ".",
        "1 2",
    ]
    assert_column_results(
        spark, read_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789.eE+- ", max_size=22), min_size=50))
def test_read_number_matches_python_float(spark, texts):
    def parse_finite_float(text: str) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert_column_results(
        spark, read_number, {text: parse_finite_float(text) for text in texts}
    )


def test_read_month_parses_only_valid_year_month_pairs(spark):
    valid_cases = {
        ("2024", "3"): date(2024, 3, 1),
        ("2024", "03"): date(2024, 3, 1),
        ("0001", "12"): date(1, 12, 1),
    }
    invalid_inputs = [
        ("24", "3"),
        ("0000", "3"),
        ("2024", "13"),
        ("2024", "00"),
        ("2024", "003"),
        ("2024 ", "3"),
        ("2024", None),
    ]
    assert_column_results(
        spark, read_month, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_read_day_pads_missing_leading_zero(spark):
    valid_cases = {
        "1122024": date(2024, 12, 1),
        "29022024": date(2024, 2, 29),
        "10101582": date(1582, 10, 10),
    }
    invalid_inputs = [
        None,
        "112024",
        "011220245",
        "29022023",
        "00000000",
        "01010000",
        " 1122024",
        "2024-12-01",
        "01132024",
    ]
    assert_column_results(spark, read_day, valid_cases | dict.fromkeys(invalid_inputs))


def test_read_time_preserves_wall_clock_time(spark):
    valid_cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.25+09:30": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "2024-03-10T23:59:59Z": datetime(2024, 3, 10, 23, 59, 59),
    }
    invalid_inputs = [
        "2024-3-10",
        "2024-03-10Z",
        "2024-03-10 02:30",
        "2024-03-10 23:59:60",
        "2024-03-10 01:00:00.1234567",
    ]
    assert_column_results(
        spark,
        read_time,
        valid_cases
        | dict.fromkeys([*invalid_inputs, "2024-03-10\n", "0000-01-01", None]),
    )


def test_read_time_supports_custom_format(spark):
    cases = {
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10": None,
        "31/02/2024 01:00": None,
    }
    assert_column_results(spark, lambda raw: read_time(raw, "dd/MM/yyyy HH:mm"), cases)


@pytest.mark.parametrize("zone", ["UTC", "America/Nuuk", "Pacific/Apia"])
def test_normalize_timestamps_ignores_session_time_zone(spark, zone):
    time_zone_gap_inputs = ["2011-12-30 12:00:00", "2024-03-30 23:30:00"]
    invalid_inputs = [
        "2024-03-30T23:30:00",
        "2024-03-30",
        "2024-03-30 23:30:00 ",
        "2024-3-30 23:30:00",
        "2024-03-30 24:00:00",
    ]
    invalid_inputs += ["+02024-01-02 03:04:05", None]
    raw_df = make_df(
        spark,
        "raw string",
        [(raw,) for raw in [*time_zone_gap_inputs, *invalid_inputs]],
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        normalized = collect_sorted(
            normalize_timestamps(raw_df, "raw", "time").drop("raw")
        )
    assert normalized == [(None, None, True)] * 7 + [
        (datetime(2011, 12, 30, 12), "20111230", False),
        (datetime(2024, 3, 30, 23, 30), "20240330", False),
    ]


def test_strict_mode_raises_on_malformed_timestamp(spark):
    valid_df, invalid_df = (
        make_df(spark, "raw string", [(raw,)])
        for raw in ("2024-03-30 23:30:00", "pending")
    )
    assert collect_sorted(
        normalize_timestamps(valid_df, "raw", "time", strict=True), "day_key"
    ) == [("20240330",)]
    with pytest.raises(
        SparkRuntimeException,
        match=re.escape("raw is not yyyy-MM-dd HH:mm:ss: pending"),
    ):
        normalize_timestamps(invalid_df, "raw", "time", strict=True).collect()


def test_month_lag_boundaries(spark):
    end_date = date(2025, 3, 17)
    lag_by_days = {
        -31: -1,
        -30: 0,
        0: 0,
        1: 1,
        122: 4,
        123: 5,
        183: 6,
        184: 7,
        762: 25,
        763: 26,
    }
    assert_column_results(
        spark,
        month_lag,
        {
            (end_date - timedelta(days), end_date): lag
            for days, lag in lag_by_days.items()
        },
        "date",
    )


def test_ratios_never_return_nan(spark):
    common_cases = {
        (1.0, 4.0): 0.25,
        (0.0, 0.0): None,
        (None, 0.0): None,
        (1.0, None): None,
        (math.inf, math.inf): None,
    }
    assert_column_results(spark, ratio, common_cases | {(3.0, 0.0): None}, "double")
    assert_column_results(
        spark,
        unbounded_ratio,
        common_cases | {(3.0, -0.0): math.inf, (-3.0, 0.0): -math.inf},
        "double",
    )


def test_array_total_distinguishes_missing_from_zero(spark):
    cases = {
        ((),): None,
        ((None,),): 0.0,
        ((1.0, None, 2.0),): 3.0,
        ((math.inf, -math.inf, 1.0),): None,
    }
    assert_column_results(spark, array_total, cases, "array<double>")


def test_score_band_rounds_down_including_negative_scores(spark):
    assert_column_results(spark, score_band, {539: 520, 540: 540, -1: -20}, "bigint")
