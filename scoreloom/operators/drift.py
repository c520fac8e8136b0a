"""Distribution statistics and drift metrics for scores and features."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.definitions import FEATURES
from scoreloom.functions.arithmetic import (
    array_total,
    finite,
    nan_to_null,
    null_to_zero,
)
from scoreloom.functions.columns import alias_columns, bind_once
from scoreloom.functions.credit import score_band
from scoreloom.functions.periods import month_start, quarter_start
from scoreloom.operators.scoring import bin_of, woe_to_points, woe_name, woe_of
from scoreloom.scorecard import Binning, Scorecard

# Added to every bucket count so that the PSI stays finite when a bucket is empty in one of the distributions.
_SMOOTHING = 0.5


def histogram(bucket_column: str, count_column: str) -> Column:
    """Aggregate one row per bucket into a map from bucket to count."""
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct(bucket_column, count_column)))
    )


def population_stability_index(observed: Column, expected: Column) -> Column:
    """Compute the population stability index (PSI) of two histograms over the union of their buckets."""

    def smooth_counts(
        _bucket: Column, observed_count: Column, expected_count: Column
    ) -> Column:
        return F.struct(
            (null_to_zero(observed_count) + _SMOOTHING).alias("seen"),
            (null_to_zero(expected_count) + _SMOOTHING).alias("usual"),
        )

    def compute_psi(buckets: Column) -> Column:
        def compute_term(bucket: Column) -> Column:
            observed_share, expected_share = (
                bucket[field] / array_total(buckets[field])
                for field in ("seen", "usual")
            )
            return (observed_share - expected_share) * F.log(
                observed_share / expected_share
            )

        return array_total(F.transform(buckets, compute_term))

    return bind_once(
        F.map_values(F.map_zip_with(observed, expected, smooth_counts)), compute_psi
    )


def score_stability(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the PSI of the requests' score bands against a baseline for each month of `received_at`."""
    band = score_band(F.col("score")).alias("band")
    baseline_histogram = (
        baseline.groupBy(band).count().agg(histogram("band", "count")).scalar()
    )
    band_stats = requests.groupBy(
        month_start(F.col("received_at")).alias("month"), band
    ).agg(F.count("*").alias("count"), F.sum("score").alias("points"))
    monthly_stats = band_stats.groupBy("month").agg(
        F.sum("count").alias("requests"),
        (F.sum("points") / F.sum("count")).alias("mean_score"),
        histogram("band", "count").alias("seen"),
    )
    psi = F.when(
        F.size("usual") > 0, population_stability_index(F.col("seen"), F.col("usual"))
    )
    return monthly_stats.withColumn("usual", baseline_histogram).select(
        "month", "requests", "mean_score", psi.alias("psi")
    )


def feature_stability(features: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute the PSI and mean points per feature and as-of quarter, using all quarters combined as the baseline."""

    def build_bin_struct(binning: Binning) -> Column:
        points = woe_to_points(scorecard, binning, woe_of(binning))
        return F.struct(
            *alias_columns(
                {
                    "feature": F.lit(binning.feature),
                    "bin": bin_of(binning),
                    "points": points,
                }
            )
        )

    quarter = quarter_start(F.col("as_of")).alias("quarter_start")
    binned = features.select(
        quarter, F.inline(F.array(*map(build_bin_struct, scorecard.binnings)))
    )
    bin_counts = binned.groupBy("feature", "quarter_start", "bin", "points").count()

    feature_window = Window.partitionBy("feature")
    weighted_points = F.col("count") * F.col("points")
    with_overall_counts = bin_counts.withColumn(
        "overall", F.sum("count").over(Window.partitionBy("feature", "bin"))
    )
    with_baseline = with_overall_counts.withColumns(
        {
            "usual": F.map_from_entries(
                F.sort_array(
                    F.collect_set(F.struct("bin", "overall")).over(feature_window)
                )
            ),
            "baseline_points": F.sum(weighted_points).over(feature_window)
            / F.sum("count").over(feature_window),
        }
    )
    return with_baseline.groupBy("feature", "quarter_start").agg(
        F.sum("count").alias("reports"),
        population_stability_index(histogram("bin", "count"), F.first("usual")).alias(
            "psi"
        ),
        (F.sum(weighted_points) / F.sum("count")).alias("mean_points"),
        F.first("baseline_points").alias("baseline_points"),
    )


def unpivot_features(
    features: DataFrame, id_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to one row per report and feature, with `id_columns`, `feature` and `value`. NaN becomes null."""
    unpivoted = features.unpivot(list(id_columns), list(FEATURES), "feature", "value")
    return unpivoted.withColumn("value", nan_to_null(F.col("value")))


def feature_coverage(features: DataFrame) -> DataFrame:
    """Count missing, zero and infinite values, and summarize the finite ones, per feature and as-of month."""
    value = F.col("value")
    return (
        unpivot_features(features, [month_start(F.col("as_of")).alias("month")])
        .groupBy("feature", "month")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(value.isNull()).alias("missing"),
            F.count_if(value == 0).alias("zeros"),
            F.count_if(F.abs(value) == math.inf).alias("infinite"),
            F.min(finite(value)).alias("min_value"),
            F.max(finite(value)).alias("max_value"),
            F.avg(finite(value)).alias("mean_value"),
        )
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Return `value_count` and approximate `quantiles` of each group's finite values, omitting groups with none.

    The quantiles come from a mergeable sketch with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    approx_quantiles = F.percentile_approx(value_column, probabilities, accuracy)
    return (
        df.withColumn(value_column, finite(F.col(value_column)))
        .groupBy(*keys)
        .agg(
            F.count(value_column).alias("value_count"),
            approx_quantiles.alias("quantiles"),
        )
        .filter(F.col("value_count") > 0)
    )


def woe_correlations(woe_features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of WoE columns from `woe_transform` in a single pass."""
    woe_columns = {feature: F.col(woe_name(feature)) for feature in sorted(FEATURES)}
    pairs = list(combinations(woe_columns, 2))
    # Rounding error can give a constant column a tiny standard deviation, so compare min and max to detect variation.
    stddevs = {
        name: F.when(F.min(woe) < F.max(woe), F.stddev_pop(woe))
        for name, woe in woe_columns.items()
    }
    covariances = F.array(
        *(
            F.covar_pop(woe_columns[feature_a], woe_columns[feature_b])
            for feature_a, feature_b in pairs
        )
    )
    moments = woe_features.agg(
        F.count("*").alias("reports"),
        covariances.alias("covariances"),
        *alias_columns(stddevs)
    )

    def build_correlation_struct(index: int, feature_a: str, feature_b: str) -> Column:
        correlation = F.try_divide(
            F.col("covariances")[index], F.col(feature_a) * F.col(feature_b)
        )
        fields = {
            "feature_a": F.lit(feature_a),
            "feature_b": F.lit(feature_b),
            "correlation": correlation,
        }
        return F.struct(*alias_columns(fields))

    correlations = F.inline(
        F.array(
            *(
                build_correlation_struct(index, *pair)
                for index, pair in enumerate(pairs)
            )
        )
    )
    return moments.select("reports", correlations).select(
        "feature_a", "feature_b", "reports", "correlation"
    )
