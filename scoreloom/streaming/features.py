"""Incremental feature updates from a stream of monthly profiles."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.definitions import (
    CASH_LOAN,
    CONSUMER_LOAN,
    INSTALMENTS,
    LONG_HORIZON_MONTHS,
    SHORT_HORIZON_MONTHS,
)
from scoreloom.functions.arithmetic import (
    nan_to_null,
    null_to_zero,
    ratio,
    unbounded_ratio,
)
from scoreloom.functions.columns import built_once, alias_columns
from scoreloom.functions.credit import is_card, is_overdraft, is_paying_loan
from scoreloom.functions.periods import month_index, month_lag, max_month_lag
from scoreloom.operators.cleaning import clean_profiles
from scoreloom.operators.features import (
    model_aggregates,
    model_profiles,
    aggregate_by_report,
)
from scoreloom.operators.profiles import repartition_for_stream_join
from scoreloom.streaming.job import BATCH_ID, StreamJob, replicate_with_salt, salt

# A window extends 30 days ahead, so it can end up to two calendar months later.
_MONTHS_AHEAD = 2
# A join task holds partial aggregation state for each report it sees. Its 156 values are the size of 20 narrow rows.
_STATE_ROW_WEIGHT = 20


class ProfileFeatureStream(StreamJob):
    """Maintains the six windowed features for every report that has a profile.

    A monthly rate needs all profiles for that month, which may arrive in different micro-batches. Each report's state
    is therefore a fixed set of sums and maxima, one per measure and window month. A micro-batch reads and updates state
    only for the reports it contains, and each profile is read once. If a batch is skewed towards one report, `salts`
    distributes that report's profiles across that many join tasks.
    """

    reads = ("report_profiles",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        reports: DataFrame,
        contracts: DataFrame,
        salts: int = 1,
    ):
        super().__init__(spark, output_dir)
        self.reports = replicate_with_salt(reports.select("report_id", "as_of"), salts)
        self.contracts = replicate_with_salt(contracts, salts)
        self.salts = salts
        self._features = self._keyed_table("features", "report_id")

    @cached_property
    def _dealt_tables(self) -> tuple[DataFrame, DataFrame]:
        return repartition_for_stream_join(
            self.reports, self.contracts, ["salt"], _STATE_ROW_WEIGHT
        )

    def _writer(self, profiles: DataFrame) -> DataStreamWriter:
        cleaned_df = clean_profiles(
            profiles.withColumn("salt", salt(self.salts, *profiles.columns))
        )
        joined_df = model_profiles(cleaned_df, *self._dealt_tables, also_on=["salt"])
        slot = (
            month_index(F.col("as_of_date"))
            - month_index(F.col("month"))
            + _MONTHS_AHEAD
        )
        state_df = aggregate_by_report(
            joined_df.select(
                "report_id", "as_of_date", slot.alias("slot"), *alias_columns(_terms())
            ),
            _state_aggregates(),
        )
        return state_df.writeStream.outputMode("update").foreachBatch(self._refresh)

    def _refresh(self, updated_state_df: DataFrame, batch_id: int) -> None:
        monthly_df = updated_state_df.select(
            "report_id",
            "profile_rows",
            F.inline(F.transform("cc_os", lambda _, slot: _month_from_state(slot))),
        )
        features_df = aggregate_by_report(
            monthly_df, {"profile_rows": F.max("profile_rows")} | model_aggregates()
        )
        self._features.merge(
            features_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        )

    def result(self) -> DataFrame:
        return self._features.read().drop(BATCH_ID)


def _terms() -> dict[str, Column]:
    """Return a profile's contribution to each monthly measure: null if not applicable, 0 if the amount is missing."""

    def payment_for(financing_type: str) -> Column:
        return F.when(
            is_paying_loan(),
            null_to_zero(
                F.when(F.col("financing_type") == financing_type, F.col("payment"))
            ),
        )

    return {
        "cc_os": F.when(is_card(), null_to_zero(F.col("residual_amount"))),
        "cc_lmt": F.when(is_card(), null_to_zero(F.col("credit_limit"))),
        "od_utl": F.when(is_overdraft(), null_to_zero(F.col("utilization"))),
        "od_lmt": F.when(is_overdraft(), null_to_zero(F.col("granted"))),
        "consumerL_mth_pmt": payment_for(CONSUMER_LOAN),
        "cashL_mth_pmt": payment_for(CASH_LOAN),
        "in_ln_grp": F.when(F.col("family") == INSTALMENTS, F.col("status")),
    }


@built_once
def _state_aggregates() -> dict[str, Column]:
    """Build the state aggregates: an array per measure, with one element per window month, newest first."""

    def aggregate_by_month(name: str) -> Column:
        horizon = (
            SHORT_HORIZON_MONTHS
            if name in ("cashL_mth_pmt", "in_ln_grp")
            else LONG_HORIZON_MONTHS
        )
        agg_func = F.max if name == "in_ln_grp" else F.sum
        slots = range(_MONTHS_AHEAD + max_month_lag(horizon) + 1)
        return F.array(
            *(agg_func(F.when(F.col("slot") == slot, F.col(name))) for slot in slots)
        )

    report_aggs = {"profile_rows": F.count("*"), "as_of_date": F.max("as_of_date")}
    return report_aggs | {name: aggregate_by_month(name) for name in _terms()}


def _month_from_state(slot: Column) -> Column:
    """Extract one month of a report's state as a struct of the columns the batch feature aggregations expect."""
    month = F.add_months(F.trunc("as_of_date", "month"), _MONTHS_AHEAD - slot)
    measures = {name: F.get(name, slot) for name in _terms()}
    columns = {
        "lag": month_lag(month, F.col("as_of_date")),
        "has_cards": measures["cc_os"].isNotNull(),
        "has_overdrafts": measures["od_utl"].isNotNull(),
        "has_loans": measures["consumerL_mth_pmt"].isNotNull(),
        "cc_os_rate": ratio(measures["cc_os"], measures["cc_lmt"]),
        "od_utl_rate": unbounded_ratio(measures["od_utl"], measures["od_lmt"]),
        **{name: nan_to_null(value) for name, value in measures.items()},
    }
    return F.struct(*alias_columns(columns))
