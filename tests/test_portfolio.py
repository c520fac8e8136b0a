"""Tests comparing portfolio jobs that have no SQL definition with brute-force reference implementations."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from scoreloom.operators import customers
from scoreloom.plans.monitoring.drift import feature_quantiles
from scoreloom.plans.portfolio.contracts import balance_percentiles
from scoreloom.plans.portfolio.customers import distinct_borrowers, linked_borrowers
from scoreloom.plans.sql_definitions import SqlDefinitions
from tests.builders import make_df
from tests.support import (
    LARGE_DATA_CONFIG,
    sample_data_dir,
    connect_duckdb,
    collect_sorted,
    session_settings,
)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_data_dir("sf0.01")


def fetch_reference_rows(data_dir, name, columns, condition="true"):
    return (
        connect_duckdb(data_dir)
        .sql(SqlDefinitions().statement(name))
        .filter(condition)
        .select(columns)
        .fetchall()
    )


def reference_linked_borrowers(customer_contracts):
    groups = []
    for customer, code in customer_contracts:
        if customer is not None:
            members, codes = {customer}, {code} - {None}
            for group in [
                group for group in groups if group[0] & members or group[1] & codes
            ]:
                groups.remove(group)
                members, codes = members | group[0], codes | group[1]
            groups.append((members, codes))
    return sorted(
        (member, min(members), len(members), len(codes))
        for members, codes in groups
        for member in members
    )


def assert_is_quantile(value, sorted_values, quantile, tolerance):
    assert value in sorted_values
    assert bisect_right(sorted_values, value) >= (quantile - tolerance) * len(
        sorted_values
    )
    assert bisect_left(sorted_values, value) <= (quantile + tolerance) * len(
        sorted_values
    )


def test_linked_borrowers_match_reference(spark, data_dir):
    customer_contracts = set(
        fetch_reference_rows(data_dir, "typed_contracts", "customer_id, contract_code")
    )
    assert collect_sorted(
        linked_borrowers(spark, data_dir)
    ) == reference_linked_borrowers(customer_contracts)


def test_linked_borrowers_handle_skewed_contract_code_and_nulls(spark):
    rng = random.Random(3)
    customer_contracts = [
        (f"c{rng.randrange(400)}", f"k{rng.randrange(400)}") for _ in range(420)
    ]
    customer_contracts += [
        *((f"h{index}", "hot") for index in range(200)),
        ("alone", None),
        (None, "k1"),
        ("k1", "c1"),
    ]
    with session_settings(spark, LARGE_DATA_CONFIG):
        linked_df = customers.group_linked_borrowers(
            make_df(
                spark,
                "customer_id string, contract_code string",
                customer_contracts * 2,
            )
        )
        assert collect_sorted(linked_df) == reference_linked_borrowers(
            customer_contracts
        )


def test_distinct_borrower_estimates_are_close_to_exact_counts(spark, data_dir):
    columns = "year(month) * 12 + month(month), customer_id, status"
    condition = "month NOTNULL AND customer_id NOTNULL"
    rows = set(fetch_reference_rows(data_dir, "typed_profiles", columns, condition))
    estimates = {
        day.year * 12 + day.month: counts
        for day, *counts in distinct_borrowers(spark, data_dir).collect()
    }
    assert estimates.keys() == {month for month, _, _ in rows}
    for month, counts in estimates.items():
        expected_sets = (
            {customer for profile_month, customer, _ in rows if profile_month == month},
            {
                customer
                for profile_month, customer, status in rows
                if profile_month == month and (status or 0) >= 2
            },
            {
                customer
                for profile_month, customer, _ in rows
                if month - 12 < profile_month <= month
            },
        )
        assert counts == pytest.approx(
            [len(borrowers) for borrowers in expected_sets], rel=0.03
        )


def test_balance_percentiles_are_within_rank_error(spark, data_dir):
    balances = defaultdict(list)
    columns = "family, month, residual_amount"
    condition = "month NOTNULL AND residual_amount NOTNULL"
    for family, month, balance in sorted(
        fetch_reference_rows(data_dir, "typed_profiles", columns, condition)
    ):
        balances[family, month].append(balance)
    rows = balance_percentiles(spark, data_dir).collect()
    assert len(rows) == len(balances)
    for row in rows:
        assert row.value_count == len(balances[row.family, row.month])
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}"],
                balances[row.family, row.month],
                percentile / 100,
                0.005,
            )


def test_feature_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    condition = "origin = 'archive' AND model_name = 'champion' AND isfinite(value)"
    for feature, value in sorted(
        fetch_reference_rows(data_dir, "weighed_features", "feature, value", condition)
    ):
        values[feature].append(round(value, 7))
    rows = feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 19 * len(values)
    for row in rows:
        assert row.value_count == len(values[row.feature])
        assert_is_quantile(
            round(row.value, 7), values[row.feature], row.percentile / 100, 0.001
        )
