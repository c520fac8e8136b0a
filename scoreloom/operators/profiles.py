"""Join monthly profiles to their reports and contracts.

These are plain equi-joins to tables with one row per key. Spark broadcasts such a table only while it
is small, and otherwise splits the skewed partitions of reports or contracts with very many profiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import CONTRACT_KEY_COLUMNS, FRESHNESS_MONTHS
from scoreloom.functions.credit import is_stale, monthly_payment
from scoreloom.functions.periods import month_lag
from scoreloom.operators.frames import union_by_name
from scoreloom.operators.shares import repartition_by_keys, estimate_partition_count

_CONTRACT_ATTRIBUTES = (
    "contract_code",
    "financing_type",
    "last_update",
    "credit_limit",
)
_CO_PARTITION_CONFIG_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def attach_as_of(
    df: DataFrame, reports: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its report, adding `as_of_date` and the `lag` from the row's month to that date.

    Rows without a report are dropped. For shared columns, such as `customer_id`, the report's value takes precedence.
    """
    dated_reports = reports.withColumn("as_of_date", F.col("as_of").cast("date"))
    join_keys = ["report_id", *also_on]
    joined = df.drop(
        *(name for name in dated_reports.columns if name not in join_keys)
    ).join(dated_reports, join_keys)
    return joined.withColumn("lag", month_lag(F.col("month"), F.col("as_of_date")))


def attach_contracts(
    profiles: DataFrame,
    contracts: DataFrame,
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join each profile to its contract, adding `has_contract`, the contract attributes and the flat monthly `payment`.

    The join key is the contract position rather than the code, because codes may be missing or duplicated.
    """
    derived_columns = monthly_payment().alias("payment"), F.lit(True).alias(
        "has_contract"
    )
    attributes = contracts.select(
        *CONTRACT_KEY_COLUMNS, *also_on, *_CONTRACT_ATTRIBUTES, *derived_columns
    )
    joined = profiles.join(attributes, [*CONTRACT_KEY_COLUMNS, *also_on], how)
    return joined.withColumn("has_contract", F.col("has_contract").isNotNull())


def join_profiles(
    profiles: DataFrame,
    reports: DataFrame,
    contracts: DataFrame,
    tasks: int | None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Apply `attach_as_of` and `attach_contracts` in `tasks` partitions, from `estimate_partition_count` by report.

    If `tasks` is set, the result is partitioned by report, so aggregating a report's months needs no further shuffle.
    If the session requires co-partitioning on all join keys, contracts are joined first so that the last shuffle is
    still by report.
    """
    if (
        tasks
        and profiles.sparkSession.conf.get(_CO_PARTITION_CONFIG_KEY).lower() == "true"
    ):
        with_contracts = attach_contracts(
            repartition_by_keys(profiles, CONTRACT_KEY_COLUMNS, tasks),
            contracts,
            also_on=also_on,
        )
        return attach_as_of(
            repartition_by_keys(with_contracts, ["report_id"], tasks), reports, also_on
        )
    with_reports = attach_as_of(
        repartition_by_keys(profiles, ["report_id"], tasks), reports, also_on
    )
    return attach_contracts(with_reports, contracts, also_on=also_on)


def repartition_for_stream_join(
    reports: DataFrame, contracts: DataFrame, also_on: Sequence[str], weight: int
) -> tuple[DataFrame, DataFrame]:
    """Repartition reports and contracts to bound the task size of a stream-static join in `join_profiles`.

    A stream cannot be counted and keeps its initial partition count, but Spark shuffles it to match these tables.
    Each of their rows counts as `weight` narrow rows. Each contract partition is then small enough for a shuffle hash
    join, which avoids sorting the profiles. Small tables and tables with a hot key are returned unchanged.
    """
    conf = contracts.sparkSession.conf
    report_keys = ["report_id", *also_on]
    contract_keys = (
        [*CONTRACT_KEY_COLUMNS, *also_on]
        if conf.get(_CO_PARTITION_CONFIG_KEY).lower() == "true"
        else report_keys
    )
    num_partitions = estimate_partition_count(
        union_by_name(reports.select(report_keys), contracts.select(contract_keys)),
        contract_keys,
        weight,
    )
    if not num_partitions:
        return reports, contracts
    num_partitions = max(num_partitions, int(conf.get("spark.sql.shuffle.partitions")))
    return repartition_by_keys(
        reports, report_keys, num_partitions
    ), repartition_by_keys(contracts, contract_keys, num_partitions).hint(
        "shuffle_hash"
    )


def flag_stale(df: DataFrame, fresh_months: int = FRESHNESS_MONTHS) -> DataFrame:
    """Add `update_lag` (months from `last_update` to `process_date`) and flag unknown or excessive lags as `stale`."""
    dates = F.col("last_update"), F.col("process_date")
    return df.withColumns(
        {"update_lag": month_lag(*dates), "stale": is_stale(*dates, fresh_months)}
    )


def null_if_stale(name: str) -> Column:
    """Return the named column, or null for rows that `flag_stale` marked as stale."""
    return F.when(~F.col("stale"), F.col(name))


def mask_stale(
    df: DataFrame, columns: Sequence[str], fresh_months: int = FRESHNESS_MONTHS
) -> DataFrame:
    """Set the given columns to null where the lender has not updated the contract recently. No rows are dropped."""
    return flag_stale(df, fresh_months).withColumns(
        {name: null_if_stale(name) for name in columns}
    )
