"""Compute report features from the flat, typed tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import (
    CARDS,
    FEATURES,
    INSTALMENTS,
    LONG_HORIZON_MONTHS,
    NON_INSTALMENTS,
    RENOUNCED_CARDS_PATH,
    SHORT_HORIZON_MONTHS,
    TERMINATED_KEYWORD,
)
from scoreloom.functions.arithmetic import null_to_zero, unbounded_ratio
from scoreloom.functions.columns import built_once, alias_columns
from scoreloom.functions.credit import (
    is_card,
    is_living_loan,
    is_overdraft,
    is_paying_loan,
    peak_overdraft_usage,
)
from scoreloom.functions.periods import month_lag
from scoreloom.operators.frames import left_join_by_report
from scoreloom.operators.lookback import lookback_aggregates, filter_by_lookback
from scoreloom.operators.panels import ALL_PANELS, aggregate_by_report_month
from scoreloom.operators.profiles import join_profiles
from scoreloom.operators.shares import estimate_partition_count

# Model features derived from monthly profiles, which therefore depend on the as-of date.
WINDOWED_FEATURES = tuple(name for name in FEATURES if name.endswith(("_l4m", "_l25m")))

# Maps each profile column to the only contract family for which the model reads it.
_FAMILY_BY_PROFILE_COLUMN = {
    "status": INSTALMENTS,
    "residual_amount": CARDS,
    "utilization": NON_INSTALMENTS,
    "granted": NON_INSTALMENTS,
}
_ACTIVE_LOAN_TOTALS = {
    "remain_amt": "remaining_amount",
    "remain_term": "remaining_instalments",
    "total_amt": "total_amount",
    "total_term": "total_instalments",
}


def compute_report_features(
    reports: DataFrame, counters: DataFrame, contracts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per report with `customer_id`, `as_of` and the nine model features, null where missing."""
    monthly = aggregate_monthly_measures(
        filter_by_lookback(
            model_profiles(profiles, reports, contracts), LONG_HORIZON_MONTHS
        )
    )
    return assemble_features(
        reports, counters, contracts, aggregate_by_report(monthly, model_aggregates())
    )


def assemble_features(
    reports: DataFrame,
    counters: DataFrame,
    contracts: DataFrame,
    windowed_features: DataFrame,
) -> DataFrame:
    """Return one row per report with all nine model features, followed by any extra columns of `windowed_features`."""
    joined = left_join_by_report(
        reports,
        windowed_features,
        compute_summary_features(counters),
        compute_active_loan_totals(contracts),
    )
    extra_columns = [
        name
        for name in windowed_features.columns
        if name not in ("report_id", *FEATURES)
    ]
    return joined.select("report_id", "customer_id", "as_of", *FEATURES, *extra_columns)


def compute_summary_features(counters: DataFrame) -> DataFrame:
    """Compute the sum of all terminated-contract counters and the renounced-card count per report."""
    is_terminated = F.col("path").contains(TERMINATED_KEYWORD)
    is_renounced = F.col("path") == RENOUNCED_CARDS_PATH
    return (
        counters.filter(is_terminated | is_renounced)
        .groupBy("report_id")
        .agg(
            F.sum(F.when(is_terminated, F.col("value"))).alias(
                "contracts_summary_terminates"
            ),
            F.max(F.when(is_renounced, F.col("value"))).alias("card_summary_renounces"),
        )
    )


def filter_active_instalments(contracts: DataFrame) -> DataFrame:
    return contracts.filter(is_living_loan())


def compute_active_loan_totals(contracts: DataFrame) -> DataFrame:
    """Sum the amounts and terms of active instalment loans per report, and add the remaining-term ratio."""
    sums = {
        name: null_to_zero(F.sum(column))
        for name, column in _ACTIVE_LOAN_TOTALS.items()
    }
    totals = aggregate_by_report(filter_active_instalments(contracts), sums)
    return totals.withColumn(
        "pct_rm_term_lv", unbounded_ratio(F.col("remain_term"), F.col("total_term"))
    )


def model_profiles(
    profiles: DataFrame,
    reports: DataFrame,
    contracts: DataFrame,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join profiles to their report and contract, keeping only the values that the model reads for their family.

    The other values are set to null first, so they are neither parsed nor shuffled. `also_on` lists extra join keys
    by which the caller distributes the profiles. If it is empty, they are split by report into bounded partitions.
    """
    masked_columns = {
        name: F.when(F.col("family") == family, F.col(name))
        for name, family in _FAMILY_BY_PROFILE_COLUMN.items()
    }
    num_partitions = (
        None if also_on else estimate_partition_count(profiles, ["report_id"])
    )
    return join_profiles(
        profiles.withColumns(masked_columns),
        reports,
        contracts,
        num_partitions,
        also_on,
    )


def aggregate_monthly_measures(
    profiles: DataFrame, extra_aggregates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate joined profiles into all monthly measures plus any `extra_aggregates`. Spark prunes unused ones.

    The `has_` flags preserve nulls downstream: for example, a card-only month must not turn a null payment sum into 0.
    """
    return aggregate_by_report_month(
        profiles, {**_monthly_measures(), **(extra_aggregates or {})}
    )


@built_once
def _monthly_measures() -> dict[str, Column]:
    conditions = {
        "has_cards": is_card(),
        "has_overdrafts": is_overdraft(),
        "has_loans": is_paying_loan(),
    }
    flags = {name: F.bool_or(condition) for name, condition in conditions.items()}
    return flags | {
        name: measure
        for panel in ALL_PANELS
        for name, measure in panel().measures.items()
    }


def aggregate_by_report(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return df.groupBy("report_id").agg(*alias_columns(aggregates))


# Windowed features, defined as aggregates over the output of `aggregate_monthly_measures`. `only_if` names extra
# boolean columns; a month is excluded if any of them is false.


@built_once
def card_aggregates(*only_if: str) -> dict[str, Column]:
    return lookback_aggregates(
        ["cc_os_rate"], ["max", "avg"], [LONG_HORIZON_MONTHS], ["has_cards", *only_if]
    )


@built_once
def overdraft_aggregates(*only_if: str) -> dict[str, Column]:
    required_flags = ["has_overdrafts", *only_if]
    peaks = lookback_aggregates(
        ["od_utl_rate"], ["max"], [LONG_HORIZON_MONTHS], required_flags
    )
    amounts = lookback_aggregates(
        ["od_lmt", "od_utl"],
        ["max", "sum", "avg"],
        [LONG_HORIZON_MONTHS],
        required_flags,
    )
    return {name: peak_overdraft_usage(peak) for name, peak in peaks.items()} | amounts


@built_once
def payment_aggregates(*only_if: str) -> dict[str, Column]:
    payment_columns = ["cashL_mth_pmt", "consumerL_mth_pmt"]
    return lookback_aggregates(
        payment_columns,
        ["sum"],
        [SHORT_HORIZON_MONTHS, LONG_HORIZON_MONTHS],
        ["has_loans", *only_if],
    )


@built_once
def status_aggregates(*only_if: str) -> dict[str, Column]:
    return lookback_aggregates(
        ["in_ln_grp", "cc_ln_grp", "nonin_ln_group"],
        ["max"],
        [SHORT_HORIZON_MONTHS],
        only_if,
    )


def windowed_aggregates(*only_if: str) -> dict[str, Column]:
    builders = (
        card_aggregates,
        overdraft_aggregates,
        payment_aggregates,
        status_aggregates,
    )
    return {
        name: aggregate
        for builder in builders
        for name, aggregate in builder(*only_if).items()
    }


def model_aggregates(*only_if: str) -> dict[str, Column]:
    aggregates = windowed_aggregates(*only_if)
    return {name: aggregates[name] for name in WINDOWED_FEATURES}


def compute_backdated_features(
    reports: DataFrame, profiles: DataFrame, max_months_back: int = 12
) -> DataFrame:
    """Compute each report's windowed model features as of 0 to `max_months_back` calendar months before its as-of date.

    The output of `model_profiles` is aggregated once. Only the monthly rows are exploded per date, after their last shuffle.
    """
    dates = [
        F.add_months("as_of_date", -months_back)
        for months_back in range(max_months_back + 1)
    ]
    keys = ["report_id", "months_back"]
    # Pad the horizon because a calendar month averages up to half a day longer than a month of lag.
    extended_horizon = LONG_HORIZON_MONTHS + max_months_back + max_months_back // 60 + 1
    monthly = aggregate_monthly_measures(
        filter_by_lookback(profiles, extended_horizon),
        {"as_of_date": F.max("as_of_date")},
    ).drop("lag")
    lags = F.posexplode(
        F.array(*(month_lag(F.col("month"), day) for day in dates))
    ).alias("months_back", "lag")
    exploded = (
        monthly.repartition("report_id")
        .sortWithinPartitions("report_id")
        .select("*", lags)
    )
    features = (
        filter_by_lookback(exploded, LONG_HORIZON_MONTHS)
        .groupBy(*keys)
        .agg(*alias_columns(model_aggregates()))
    )

    dated_reports = reports.withColumn("as_of_date", F.col("as_of").cast("date"))
    date_spine = dated_reports.select(
        "report_id", F.posexplode(F.array(*dates)).alias("months_back", "as_of_date")
    )
    return date_spine.join(features, keys, "left")
