"""Row-wise computation of the nine model features from parsed requests.

Each request contains its full report, so scoring needs no shuffle, is unaffected by key skew, and runs unchanged
on a stream. `operators.features` computes the same values for reports stored as flat tables.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import (
    CARDS,
    CASH_LOAN,
    CONSUMER_LOAN,
    INSTALMENTS,
    LONG_HORIZON_MONTHS,
    NON_INSTALMENTS,
    RENOUNCED_CARDS_PATH,
    SHORT_HORIZON_MONTHS,
    TERMINATED_KEYWORD,
)
from scoreloom.functions.arithmetic import array_total, ratio, unbounded_ratio
from scoreloom.functions.columns import built_once, bind_once
from scoreloom.functions.credit import (
    is_living_loan,
    is_overdraft,
    is_paying_loan,
    is_stale,
    monthly_payment,
    peak_overdraft_usage,
)
from scoreloom.functions.documents import (
    json_scalar,
    get_leaf_values_by_keyword,
    get_value,
)
from scoreloom.functions.periods import starts_within, max_month_lag
from scoreloom.functions.values import read_number
from scoreloom.operators.envelope import HISTORY_PATH
from scoreloom.operators.history import contract_list

_LOAN_COLUMNS = (
    "contract_code",
    "financing_type",
    "phase",
    "total_amount",
    "total_instalments",
    "remaining_instalments",
)


def with_document_features(
    parsed_requests: DataFrame, fresh_months: int | None = None
) -> DataFrame:
    """Add the nine feature columns to the output of `parse_requests`. Missing features are null.

    If `fresh_months` is set, the limit and balances of a card are nulled out when it was not updated within that
    many months before `received_at`.
    """
    loans = contract_list(_LOAN_COLUMNS, ("month", "status"), (INSTALMENTS,))
    temp_columns = {"loans": loans, "card_rates": _card_utilization_rates(fresh_months)}
    with_date = parsed_requests.withColumn("as_of_date", F.col("as_of").cast("date"))
    return (
        with_date.withColumns(temp_columns)
        .withColumns(_features())
        .drop("as_of_date", *temp_columns)
    )


def count_stale_cards(fresh_months: int) -> Column:
    """Count the cards in a parsed request that `with_document_features` treats as stale."""
    cards = contract_list(("last_update",), (), (CARDS,))
    return F.size(F.filter(cards, lambda card: _is_stale(card, fresh_months))).cast(
        "bigint"
    )


@built_once
def _features() -> dict[str, Column]:
    loans = F.col("loans")
    card_rates = F.col("card_rates")
    renounced_cards = get_value(
        F.col("document"), f"{HISTORY_PATH}.{RENOUNCED_CARDS_PATH}", "string"
    )
    return {
        "cc_os_rate_avg_l25m": array_total(card_rates)
        / max_month_lag(LONG_HORIZON_MONTHS),
        "card_summary_renounces": read_number(renounced_cards),
        "contracts_summary_terminates": _count_terminated_contracts(),
        "in_ln_grp_max_l4m": F.array_max(
            _filter_to_horizon(F.flatten(loans["profiles"]), SHORT_HORIZON_MONTHS)[
                "status"
            ]
        ),
        "cashL_mth_pmt_sum_l4m": _sum_payments(loans, CASH_LOAN, SHORT_HORIZON_MONTHS),
        "cc_os_rate_max_l25m": F.array_max(card_rates),
        "od_utl_rate_max_l25m": bind_once(
            F.array_max(_overdraft_utilization_rates()), peak_overdraft_usage
        ),
        "pct_rm_term_lv": bind_once(
            F.filter(loans, is_living_loan), _remaining_instalment_ratio
        ),
        "consumerL_mth_pmt_sum_l25m": _sum_payments(
            loans, CONSUMER_LOAN, LONG_HORIZON_MONTHS
        ),
    }


def _count_terminated_contracts() -> Column:
    summary_depth = len(RENOUNCED_CARDS_PATH.split("."))
    counters = get_leaf_values_by_keyword(
        F.col("document"), HISTORY_PATH, TERMINATED_KEYWORD, summary_depth
    )
    return array_total(
        F.array_compact(
            F.transform(counters, lambda value: read_number(json_scalar(value)))
        )
    )


def _remaining_instalment_ratio(living: Column) -> Column:
    return unbounded_ratio(
        array_total(living["remaining_instalments"]),
        array_total(living["total_instalments"]),
    )


def _sum_payments(loans: Column, financing_type: str, horizon: int) -> Column:
    """Sum the payments on loans of `financing_type`, counting one payment per profile within the horizon.

    The result is 0 rather than null if only paying loans of other types have profiles within the horizon.
    """

    def get_payments(loan: Column) -> Column:
        months = _filter_to_horizon(loan["profiles"], horizon)["month"]
        payment = monthly_payment(loan)
        return F.transform(
            months,
            lambda month: F.struct(month.alias("month"), payment.alias("payment")),
        )

    def compute_total(paying_loans: Column) -> Column:
        matching_loans = F.filter(
            paying_loans, lambda loan: loan["financing_type"] == financing_type
        )
        monthly_totals = _aggregate_by_month(
            F.flatten(F.transform(matching_loans, get_payments)),
            lambda rows: array_total(rows["payment"]),
        )
        has_recent_profiles = F.exists(
            F.flatten(paying_loans["profiles"]),
            lambda row: _is_within_horizon(row, horizon),
        )
        return F.when(
            has_recent_profiles, array_total(F.array_append(monthly_totals, 0.0))
        )

    return bind_once(F.filter(loans, is_paying_loan), compute_total)


@built_once
def _card_utilization_rates(fresh_months: int | None) -> Column:
    def get_usage(card: Column) -> Column:
        def null_if_stale(value: Column) -> Column:
            return (
                value
                if fresh_months is None
                else F.when(~_is_stale(card, fresh_months), value)
            )

        limit = null_if_stale(card["credit_limit"])
        return F.transform(
            card["profiles"],
            lambda row: _usage_struct(
                row, null_if_stale(row["residual_amount"]), limit
            ),
        )

    columns = (
        ("credit_limit",) if fresh_months is None else ("credit_limit", "last_update")
    )
    cards = contract_list(columns, ("month", "residual_amount"), (CARDS,))
    return _monthly_usage_rates(F.flatten(F.transform(cards, get_usage)), ratio)


def _is_stale(card: Column, fresh_months: int) -> Column:
    return is_stale(
        card["last_update"], F.col("received_at").cast("date"), fresh_months
    )


def _overdraft_utilization_rates() -> Column:
    profile_columns = ("month", "utilization", "granted")
    contracts = contract_list(
        ("contract_code", "financing_type"), profile_columns, (NON_INSTALMENTS,)
    )
    profiles = F.flatten(F.filter(contracts, is_overdraft)["profiles"])
    usage = F.transform(
        profiles, lambda row: _usage_struct(row, row["utilization"], row["granted"])
    )
    return _monthly_usage_rates(usage, unbounded_ratio)


def _usage_struct(profile: Column, used: Column, limit: Column) -> Column:
    return F.struct(
        profile["month"].alias("month"), used.alias("used"), limit.alias("limit")
    )


def _monthly_usage_rates(
    usage: Column, divide: Callable[[Column, Column], Column]
) -> Column:
    """Divide the total used amount by the total limit for each month of the long horizon that has usage data."""

    def compute_rate(rows: Column) -> Column:
        return divide(array_total(rows["used"]), array_total(rows["limit"]))

    return _aggregate_by_month(
        _filter_to_horizon(usage, LONG_HORIZON_MONTHS), compute_rate
    )


def _aggregate_by_month(rows: Column, aggregate: Callable[[Column], Column]) -> Column:
    """Group an array of structs by `month` and apply `aggregate` to each group."""

    def group_by_month(all_rows: Column) -> Column:
        months = F.array_distinct(all_rows["month"])
        return F.transform(
            months, lambda month: F.filter(all_rows, lambda row: row["month"] == month)
        )

    return F.transform(bind_once(rows, group_by_month), aggregate)


def _filter_to_horizon(profiles: Column, horizon: int) -> Column:
    return F.filter(profiles, lambda row: _is_within_horizon(row, horizon))


def _is_within_horizon(profile: Column, horizon: int) -> Column:
    return starts_within(profile["month"], F.col("as_of_date"), horizon)
