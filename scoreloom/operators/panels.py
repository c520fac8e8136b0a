"""Monthly panels: profiles aggregated to one row per report and month.

Every measure is a conditional aggregate, so any combination of panels needs only one aggregation. A measure
is null in a month with no matching profiles, and a sum is 0 if profiles match but all their values are null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import (
    CARDS,
    CASH_LOAN,
    CONSUMER_LOAN,
    FAMILIES,
    INSTALMENTS,
    NON_INSTALMENTS,
)
from scoreloom.functions.arithmetic import ratio, unbounded_ratio
from scoreloom.functions.columns import built_once, alias_columns
from scoreloom.functions.credit import is_card, is_overdraft, is_paying_loan
from scoreloom.operators.lookback import total
from scoreloom.operators.profiles import attach_as_of

STATUS_MEASURES = {
    CARDS: "cc_ln_grp",
    INSTALMENTS: "in_ln_grp",
    NON_INSTALMENTS: "nonin_ln_group",
}


@dataclass(frozen=True)
class Panel:
    """A panel definition: the predicate that selects its profiles, and its monthly aggregates."""

    covers: Column
    measures: Mapping[str, Column]


@built_once
def card_panel() -> Panel:
    """Define the card balance, limit, spending and balance-to-limit measures. A card's limit counts once per profile."""
    card_filter = is_card()
    balance = total(F.col("residual_amount"), card_filter)
    limit = total(F.col("credit_limit"), card_filter)
    spending = total(F.col("utilization"), card_filter)
    return Panel(
        card_filter,
        {
            "cc_os": balance,
            "cc_lmt": limit,
            "cc_utl": spending,
            "cc_os_rate": ratio(balance, limit),
        },
    )


@built_once
def overdraft_panel() -> Panel:
    """Define the overdraft limit, drawn amount and utilization rate measures."""
    overdraft_filter = is_overdraft()
    limit = total(F.col("granted"), overdraft_filter)
    drawn = total(F.col("utilization"), overdraft_filter)
    return Panel(
        overdraft_filter,
        {
            "od_lmt": limit,
            "od_utl": drawn,
            "od_utl_rate": unbounded_ratio(drawn, limit),
        },
    )


@built_once
def payment_panel() -> Panel:
    """Define the instalment payment totals for all loans, cash loans and consumer loans."""
    loan_filter = is_paying_loan()
    payment = F.col("payment")
    financing_type = F.col("financing_type")
    measures = {
        "ins_mthly_pmt": total(payment, loan_filter),
        "cashL_mth_pmt": total(payment, loan_filter & (financing_type == CASH_LOAN)),
        "consumerL_mth_pmt": total(
            payment, loan_filter & (financing_type == CONSUMER_LOAN)
        ),
    }
    return Panel(loan_filter, measures)


@built_once
def status_panel() -> Panel:
    """Define the worst-status measure for each family. This panel does not require a join to contracts."""
    family = F.col("family")
    worst_statuses = {
        name: F.max(F.when(family == family_name, F.col("status")))
        for family_name, name in STATUS_MEASURES.items()
    }
    return Panel(family.isin(*FAMILIES), worst_statuses)


ALL_PANELS = (card_panel, overdraft_panel, payment_panel, status_panel)


def build_monthly_panel(
    profiles: DataFrame, panels: Sequence[Callable[[], Panel]] = ALL_PANELS
) -> DataFrame:
    """Compute the panels' measures, with one row per report and month covered by any of them.

    `profiles` must come from `attach_contracts` unless only the status panel is requested.
    """
    selected_panels = [panel() for panel in panels]
    matching_profiles = profiles.filter(
        F.col("month").isNotNull()
        & reduce(or_, (panel.covers for panel in selected_panels))
    )
    return aggregate_by_report_month(
        matching_profiles,
        {
            name: value
            for panel in selected_panels
            for name, value in panel.measures.items()
        },
    )


def aggregate_by_report_month(
    profiles: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate profiles by report and month, keeping the `lag` column if present."""
    lag_columns = ["lag"] if "lag" in profiles.columns else []
    return profiles.groupBy("report_id", "month", *lag_columns).agg(
        *alias_columns(measures)
    )


def build_status_panel(profiles: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the status panel for the given reports. It needs no contracts, so it is aggregated before any join."""
    monthly = attach_as_of(build_monthly_panel(profiles, [status_panel]), reports)
    return monthly.select("report_id", "month", "lag", *STATUS_MEASURES.values())
