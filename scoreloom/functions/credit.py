"""Business rules for contracts and rates, shared by the flat-table and nested-document features.

Rules read top-level columns of the current row by default. Pass a struct as `contract` to read its fields instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.definitions import (
    CARDS,
    INSTALMENTS,
    ACTIVE_PHASE,
    NON_INSTALMENTS,
    OVERDRAFT,
)
from scoreloom.functions.arithmetic import unbounded_ratio
from scoreloom.functions.periods import month_lag

# Width of the bands used to compare scores, in points. The odds of default halve with each band.
BAND_POINTS = 20


class _CurrentRow:
    def __getitem__(self, name: str) -> Column:
        return F.col(name)


Contract = Column | _CurrentRow
_ROW = _CurrentRow()


def is_card(contract: Contract = _ROW) -> Column:
    return contract["family"] == CARDS


def is_overdraft(contract: Contract = _ROW) -> Column:
    """Check whether the contract is an overdraft with a bureau-assigned contract code."""
    is_overdraft_type = (contract["family"] == NON_INSTALMENTS) & (
        contract["financing_type"] == OVERDRAFT
    )
    return is_overdraft_type & contract["contract_code"].isNotNull()


def is_paying_loan(contract: Contract = _ROW) -> Column:
    """Check whether the contract's payments count: an instalment loan, in any phase, with a bureau-assigned code."""
    return (contract["family"] == INSTALMENTS) & contract["contract_code"].isNotNull()


def is_living_loan(contract: Contract = _ROW) -> Column:
    return (contract["family"] == INSTALMENTS) & (contract["phase"] == ACTIVE_PHASE)


def is_stale(last_update: Column, as_of: Column, fresh_months: int) -> Column:
    """Check whether the lender's last update is null or older than `fresh_months`. Future dates count as fresh."""
    return F.coalesce(month_lag(last_update, as_of) > fresh_months, F.lit(True))


def monthly_payment(contract: Contract = _ROW) -> Column:
    """Return an instalment loan's total amount divided by its number of instalments, or null for other families."""
    payment = unbounded_ratio(contract["total_amount"], contract["total_instalments"])
    return F.when(contract["family"] == INSTALMENTS, payment)


def peak_overdraft_usage(highest_rate: Column) -> Column:
    """Map an infinite peak (a drawdown on a zero limit) to full utilization, 1.0, even if a finite rate was above 1."""
    return F.when(highest_rate == math.inf, 1.0).otherwise(highest_rate)


def score_band(score: Column) -> Column:
    """Return the lower bound of the band containing `score`."""
    return score - F.pmod(score, F.lit(BAND_POINTS))
