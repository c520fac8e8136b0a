"""Evaluate scores and bins against observed loan outcomes.

Each metric first counts reports per score or bin. A scorecard has only a few hundred distinct scores, so the
window functions that follow run on few rows regardless of report volume, and reports are never compared pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.arithmetic import null_to_zero
from scoreloom.functions.credit import score_band
from scoreloom.functions.periods import quarter_start

VINTAGE_HORIZON_DAYS = (90, 180, 270, 360)


def filter_known_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("defaulted").isin(0, 1))


def with_label(reports: DataFrame, outcomes: DataFrame, how: str = "left") -> DataFrame:
    """Add `label`: 1 if any outcome is a default, else 0 if any is known. An inner join drops unlabelled reports."""
    labels = (
        filter_known_outcomes(outcomes)
        .groupBy("report_id")
        .agg(F.max("defaulted").alias("label"))
    )
    return reports.join(labels, "report_id", how)


def count_labels(labelled_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the `goods` and `bads` per group."""
    label = F.col("label")
    return labelled_df.groupBy(*keys).agg(
        F.count_if(label == 0).alias("goods"), F.count_if(label == 1).alias("bads")
    )


def compute_default_rates(
    reports: DataFrame, keys: Sequence[str | Column], *extra_aggregates: Column
) -> DataFrame:
    """Compute the `reports`, `labelled` and `bads` counts, the `bad_rate` and any extra aggregates per group."""
    labelled_count = F.count("label")
    bad_count = F.count_if(F.col("label") == 1)
    return reports.groupBy(*keys).agg(
        F.count("*").alias("reports"),
        labelled_count.alias("labelled"),
        bad_count.alias("bads"),
        F.try_divide(bad_count, labelled_count).alias("bad_rate"),
        *extra_aggregates,
    )


def score_band_performance(scores: DataFrame) -> DataFrame:
    """Compute observed and predicted default rates per as-of quarter and score band."""
    predicted_rate = F.avg(F.when(F.col("label").isNotNull(), F.col("probability")))
    return compute_default_rates(
        scores, _quarter_and_band(), predicted_rate.alias("mean_probability")
    )


def cutoff_table(scores: DataFrame) -> DataFrame:
    """Compute approval and default metrics for each score cutoff, approving reports that score at or above it."""
    score_window = Window.orderBy(F.col("score").desc())
    cumulative_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    approved, approved_labelled, approved_bads = (
        F.sum(name).over(cumulative_window) for name in ("reports", "labelled", "bads")
    )
    total_bads = F.sum("bads").over(total_window)
    return compute_default_rates(scores, ["score"]).select(
        F.col("score").alias("cutoff"),
        approved.alias("approved"),
        (approved / F.sum("reports").over(total_window)).alias("approval_rate"),
        approved_labelled.alias("approved_labelled"),
        approved_bads.alias("approved_bads"),
        F.try_divide(approved_bads, approved_labelled).alias("bad_rate"),
        F.try_divide(total_bads - approved_bads, total_bads).alias("bads_avoided"),
    )


def compute_discrimination_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact AUC, Gini and KS per group from `count_labels` output by `keys` and `score`. Higher scores mean lower risk."""
    score_window = Window.partitionBy(*keys).orderBy("score")
    cumulative_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def fraction_of_total(count: Column, count_column: str) -> Column:
        return F.try_divide(count, F.sum(count_column).over(total_window))

    cumulative_goods = F.sum("goods").over(cumulative_window)
    cumulative_bads = F.sum("bads").over(cumulative_window)
    score_metrics = counts.withColumns(
        {
            "pairs_won": fraction_of_total(F.col("goods"), "goods")
            * fraction_of_total(cumulative_bads - F.col("bads") / 2, "bads"),
            "gap": F.abs(
                fraction_of_total(cumulative_bads, "bads")
                - fraction_of_total(cumulative_goods, "goods")
            ),
        }
    )
    return score_metrics.groupBy(*keys).agg(
        F.sum("goods").alias("goods"),
        F.sum("bads").alias("bads"),
        F.sum("pairs_won").alias("auc"),
        (2 * F.sum("pairs_won") - 1).alias("gini"),
        F.max("gap").alias("ks"),
    )


def feature_ablation(scores: DataFrame) -> DataFrame:
    """Compute the AUC with and without each feature, and the difference, from labelled `score_feature_ablations` rows."""
    variants = scores.unpivot(
        ["feature", "label"], ["score", "score_without"], "variant", "value"
    )
    counts = count_labels(variants, "feature", "variant", F.col("value").alias("score"))
    auc, auc_without = (
        F.max(F.when(F.col("variant") == name, F.col("auc")))
        for name in ("score", "score_without")
    )
    return (
        compute_discrimination_metrics(counts, ["feature", "variant"])
        .groupBy("feature")
        .agg(
            auc.alias("auc"),
            auc_without.alias("auc_without"),
            (auc - auc_without).alias("auc_lost"),
        )
    )


def with_information_value(
    counts: DataFrame, keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Add `observed_woe`, `bin_iv` and the group's total `feature_iv` to per-bin `count_labels` output.

    A bin with no goods or no bads has a null weight of evidence and does not contribute to the total.
    """
    group_window = Window.partitionBy(*keys)
    good_share, bad_share = (
        F.try_divide(F.col(name), F.sum(name).over(group_window))
        for name in ("goods", "bads")
    )
    woe = F.log(F.try_divide(good_share, bad_share))
    bin_metrics = counts.withColumns(
        {"observed_woe": woe, "bin_iv": (good_share - bad_share) * woe}
    )
    return bin_metrics.withColumn(
        "feature_iv", null_to_zero(F.sum("bin_iv").over(group_window))
    )


def vintage_curves(
    scores: DataFrame,
    outcomes: DataFrame,
    horizon_days: Sequence[int] = VINTAGE_HORIZON_DAYS,
) -> DataFrame:
    """Compute the cumulative default rate within each horizon, per as-of quarter and score band."""
    default_date = F.when(F.col("defaulted") == 1, F.col("observed_at").cast("date"))
    # The collected set stays small because it holds at most one entry per calendar day for each loan.
    defaults = (
        filter_known_outcomes(outcomes)
        .groupBy("report_id")
        .agg(F.collect_set(default_date).alias("default_days"))
    )
    default_ages = F.transform("default_days", lambda day: F.datediff(day, "as_of"))
    loans = scores.join(defaults, "report_id").select(
        *_quarter_and_band(),
        F.array_min(F.filter(default_ages, lambda age: age >= 0)).alias("default_age"),
    )
    default_count = F.count_if(F.col("default_age") <= F.col("horizon_days"))
    return (
        loans.withColumn("horizon_days", F.explode(F.lit(list(horizon_days))))
        .groupBy("quarter_start", "band", "horizon_days")
        .agg(
            F.count("*").alias("loans"),
            default_count.alias("defaults"),
            (default_count / F.count("*")).alias("default_rate"),
        )
    )


def _quarter_and_band() -> list[Column]:
    return [
        quarter_start(F.col("as_of")).alias("quarter_start"),
        score_band(F.col("score")).alias("band"),
    ]
