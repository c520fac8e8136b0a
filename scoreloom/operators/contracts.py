"""Contract history analysis across months and successive reports.

Monthly window functions run after aggregating to one row per month, so the number of months bounds partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.definitions import (
    ARREARS_STATUS,
    CONTRACT_KEY_COLUMNS,
    LONG_HORIZON_MONTHS,
)
from scoreloom.functions.periods import month_index, window_month_range
from scoreloom.operators.frames import union_by_name
from scoreloom.operators.sequences import with_preceding_aggregates
from scoreloom.operators.shares import repartition_by_size
from scoreloom.storage import materialize

_CONTRACT_TERM_COLUMNS = ("phase", "credit_limit", "total_amount")


def worst_monthly_status(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum `status` per `keys` and `month`, ignoring rows with a null in any of these columns."""
    valid_profiles = profiles.select(*keys, "month", "status").dropna()
    return valid_profiles.groupBy(*keys, "month").agg(F.max("status").alias("status"))


def roll_rates(profiles: DataFrame) -> DataFrame:
    """Compute status transition rates between consecutive months for loans keyed by `family` and `contract_code`."""
    keys = ["family", "contract_code"]
    statuses = materialize(profiles.select(*keys, "month", "status").dropna())
    loan_window = Window.partitionBy(*keys).orderBy("month")
    is_consecutive = F.lead("month").over(loan_window) == F.add_months("month", 1)
    transitions = worst_monthly_status(
        repartition_by_size(statuses, keys), keys
    ).select(
        "family",
        F.col("status").alias("from_status"),
        F.when(is_consecutive, F.lead("status").over(loan_window)).alias("to_status"),
    )
    counts = (
        transitions.dropna()
        .groupBy("family", "from_status", "to_status")
        .agg(F.count("*").alias("moves"))
    )
    from_status_total = F.sum("moves").over(Window.partitionBy("family", "from_status"))
    return counts.withColumn("roll_rate", F.col("moves") / from_status_total)


def arrears_spells(profiles: DataFrame) -> DataFrame:
    """Return each run of consecutive months in arrears on a reported contract, and how it ended."""
    contract_window = Window.partitionBy(*CONTRACT_KEY_COLUMNS).orderBy("month")
    in_arrears = F.col("status") >= ARREARS_STATUS
    next_month = F.lead("month").over(contract_window)
    monthly_statuses = worst_monthly_status(
        repartition_by_size(profiles, CONTRACT_KEY_COLUMNS), CONTRACT_KEY_COLUMNS
    ).withColumns(
        {
            # Gaps and islands: the month index minus the running count of months in arrears is constant within a run.
            "run": month_index(F.col("month"))
            - F.count_if(in_arrears).over(contract_window),
            "next_month": next_month,
        }
    )
    month_after_run = F.max_by("next_month", "month")
    outcome = F.when(month_after_run.isNull(), "open").when(
        month_after_run == F.add_months(F.max("month"), 1), "cured"
    )
    return (
        monthly_statuses.filter(in_arrears)
        .groupBy(*CONTRACT_KEY_COLUMNS, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("months"),
            F.max("status").alias("worst_status"),
            outcome.otherwise("gap").alias("ending"),
        )
        .drop("run")
    )


def history_gaps(profiles: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each run of missing months in a contract's history, and how many fall in the long lookback window.

    Each contract's distinct months are partially aggregated before the shuffle, and only gaps are joined to `reports`.
    """
    months = F.col("months")
    observed_months = profiles.groupBy(*CONTRACT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("month")).alias("months")
    )
    candidate_gaps = F.transform(
        months,
        lambda month, index: F.struct(
            F.add_months(month, 1).alias("first_month"),
            F.add_months(F.get(months, index + 1), -1).alias("last_month"),
        ),
    )
    gaps = observed_months.select(
        *CONTRACT_KEY_COLUMNS, F.inline(candidate_gaps)
    ).filter(F.col("first_month") <= F.col("last_month"))
    gap_start = month_index(F.col("first_month"))
    gap_end = month_index(F.col("last_month"))
    window_start, window_end = window_month_range(F.col("as_of"), LONG_HORIZON_MONTHS)
    overlap = F.least(gap_end, window_end) - F.greatest(gap_start, window_start) + 1
    return gaps.join(reports, "report_id").select(
        *gaps.columns,
        (gap_end - gap_start + 1).cast("bigint").alias("months"),
        F.greatest(overlap, F.lit(0)).cast("bigint").alias("months_in_window"),
    )


def contract_versions(contracts: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's contracts: one row per version, with its validity period."""
    keys = ["customer_id", "contract_code"]
    order_by = ["as_of", *CONTRACT_KEY_COLUMNS]
    contracts_with_code = contracts.drop("customer_id").dropna(subset="contract_code")
    snapshots = contracts_with_code.join(reports, "report_id").select(
        *keys, *order_by, F.struct(*_CONTRACT_TERM_COLUMNS).alias("terms")
    )

    # A sentinel row after each contract's last snapshot closes its final version, just as a change closes earlier ones.
    sentinels = snapshots.select(*keys).distinct().withColumn("closes", F.lit(True))
    with_sentinels = union_by_name(
        snapshots.withColumn("closes", F.lit(False)), sentinels
    )
    order_by = ["closes", *order_by]
    numbered = with_preceding_aggregates(
        with_sentinels,
        keys,
        order_by,
        {"terms_before": F.col("terms")},
        {"position": F.lit(1)},
    )
    changes = numbered.filter(~F.col("terms").eqNullSafe(F.col("terms_before"))).drop(
        "terms_before"
    )

    version_start = {"start": F.struct("as_of", "position", "terms")}
    version_ends = with_preceding_aggregates(
        changes, keys, ["position"], version_start, {"version_no": F.lit(1)}
    )
    return version_ends.filter(F.col("version_no") > 0).select(
        *keys,
        "version_no",
        "start.terms.*",
        F.col("start.as_of").alias("valid_from"),
        F.col("as_of").alias("valid_to"),
        (F.col("position") - F.col("start.position")).alias("sightings"),
    )


def history_restatements(profiles: DataFrame) -> DataFrame:
    """Return the contract months whose status changes between reports, with reports ordered by `process_date`.

    Few months have more than one status, so an aggregation finds them first and only those rows are sorted.
    """
    keys = ["family", "contract_code", "month"]
    order_by = ["process_date", "report_id"]
    statuses = materialize(profiles.select(*keys, *order_by, "status").dropna())
    conflict_flags = statuses.groupBy(*keys).agg(
        (F.min("status") < F.max("status")).alias("varies")
    )
    conflicting_statuses = statuses.join(
        materialize(conflict_flags.filter("varies")), keys, "semi"
    )
    report_statuses = worst_monthly_status(
        conflicting_statuses, ["family", "contract_code", *order_by]
    )
    return (
        with_preceding_aggregates(
            report_statuses, keys, order_by, latest={"status_before": F.col("status")}
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("reports"),
            F.min_by("status", F.struct(*order_by)).alias("first_status"),
            F.max_by("status", F.struct(*order_by)).alias("last_status"),
            F.count_if(F.col("status") != F.col("status_before")).alias("changes"),
        )
        .filter(F.col("changes") > 0)
    )
