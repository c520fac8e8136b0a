"""Monotone binning of features by information value (IV).

Spark computes exact cumulative good and bad counts below every distinct value and keeps a few candidate cuts per
feature: a quantile grid plus the best single cut. The optimal bin search considers only these candidates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import FEATURES
from scoreloom.functions.arithmetic import finite, null_to_zero
from scoreloom.functions.columns import alias_columns
from scoreloom.operators.drift import unpivot_features
from scoreloom.operators.frames import union_by_name
from scoreloom.operators.performance import count_labels, with_information_value
from scoreloom.operators.scoring import MISSING_BIN
from scoreloom.operators.sequences import with_preceding_aggregates
from scoreloom.storage import materialize

# Values within this relative tolerance differ only by rounding error, so no cut is placed between them.
_ROUNDING_TOLERANCE = 1e-9
_LABEL_COUNT_COLUMNS = ("goods", "bads")


@dataclass(frozen=True)
class BinningConstraints:
    """Constraints on a feature's bins. `cut_penalty` is the minimum gain per cut, on a chi-squared scale."""

    max_bins: int = 6
    min_percent: int = 5
    grid_steps: int = 20
    cut_penalty: float = 3.0


class CutPoint(NamedTuple):
    """A cut point with the cumulative good and bad counts below it."""

    point: float
    goods: int
    bads: int


def fit_bins(
    labelled: DataFrame, constraints: BinningConstraints = BinningConstraints()
) -> DataFrame:
    """Return one row per feature and fitted bin, with its bounds, counts, weight of evidence and information value.

    Bad rates are monotonic across a feature's intervals. Missing values go in bin -1.
    """
    value_counts = materialize(
        count_labels(unpivot_features(labelled, ["label"]), "feature", "value")
    )
    splits = dict.fromkeys(FEATURES, ())
    for row in _compute_candidate_cuts(value_counts, constraints).collect():
        cuts = [
            CutPoint(-math.inf, 0, 0),
            *sorted({CutPoint(*cut) for cut in row.cuts}),
            CutPoint(math.inf, *row.present),
        ]
        splits[row.feature] = find_best_monotone_splits(
            cuts, *row.everyone, constraints
        )

    value = F.col("value")
    split_points = F.col("splits")
    bin_index = F.col("bin")
    bin_expr = F.when(value.isNull(), MISSING_BIN).otherwise(
        F.size(F.filter(split_points, lambda point: point <= value))
    )
    split_cases = [
        F.when(F.col("feature") == name, F.lit(list(points)))
        for name, points in splits.items()
    ]
    # A zero-count placeholder row ensures every feature has a first interval, even if all its values are missing.
    placeholder_columns = F.explode(F.lit(list(FEATURES))).alias("feature"), F.lit(
        -math.inf
    ).alias("value")
    bin_counts = (
        union_by_name(
            value_counts, labelled.sparkSession.range(1).select(*placeholder_columns)
        )
        .withColumn("splits", F.coalesce(*split_cases).cast("array<double>"))
        .groupBy("feature", "splits", bin_expr.alias("bin"))
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in _LABEL_COUNT_COLUMNS))
    )
    return with_information_value(bin_counts).select(
        "feature",
        "bin",
        F.get(split_points, bin_index - 1).alias("lower_bound"),
        F.get(split_points, bin_index).alias("upper_bound"),
        "goods",
        "bads",
        F.coalesce("observed_woe", F.lit(0.0)).alias("woe"),
        F.coalesce("bin_iv", F.lit(0.0)).alias("iv"),
    )


def find_best_monotone_splits(
    cuts: Sequence[CutPoint],
    total_goods: int,
    total_bads: int,
    constraints: BinningConstraints,
) -> tuple[float, ...]:
    """Find the interior cut points that maximise penalised information value, using dynamic programming.

    The first and last elements of `cuts` are the unbounded endpoints.
    """
    last = len(cuts) - 1

    def counts_between(start: int, end: int) -> tuple[int, int]:
        return cuts[end].goods - cuts[start].goods, cuts[end].bads - cuts[start].bads

    if not all(counts_between(0, last)):
        return ()
    penalty = constraints.cut_penalty * (1 / total_goods + 1 / total_bads)

    @cache
    def search(
        prev_start: int, start: int, bins_left: int, direction: int
    ) -> tuple[float, tuple[int, ...]]:
        """Return the best penalised IV and bin end indices from `start`, given the previous bin `[prev_start, start)`."""
        if start == last:
            return 0.0, ()
        prev_goods, prev_bads = counts_between(prev_start, start)
        candidates = [(-math.inf, ())]
        for end in range(start + 1 if bins_left > 1 else last, last + 1):
            goods, bads = counts_between(start, end)
            meets_min_size = 100 * (goods + bads) >= constraints.min_percent * sum(
                counts_between(0, last)
            )
            if (
                goods
                and bads
                and meets_min_size
                and direction * (bads * prev_goods - prev_bads * goods) >= 0
            ):
                good_share = goods / total_goods
                bad_share = bads / total_bads
                remaining_gain, ends = search(start, end, bins_left - 1, direction)
                gain = (good_share - bad_share) * math.log(
                    good_share / bad_share
                ) - penalty
                candidates.append((gain + remaining_gain, (end, *ends)))
        return max(candidates)

    _, ends = max(
        search(0, 0, constraints.max_bins, direction) for direction in (1, -1)
    )
    return tuple(cuts[end].point for end in ends[:-1])


def _compute_candidate_cuts(
    value_counts: DataFrame, constraints: BinningConstraints
) -> DataFrame:
    """Return up to `grid_steps + 1` cuts per feature, with non-null (`present`) and total (`everyone`) label counts."""
    value = F.col("value")
    totals = value_counts.groupBy("feature").agg(
        F.struct(
            *(
                F.sum(F.when(value.isNotNull(), F.col(name))).alias(name)
                for name in _LABEL_COUNT_COLUMNS
            )
        ).alias("present"),
        F.struct(*(F.sum(name).alias(name) for name in _LABEL_COUNT_COLUMNS)).alias(
            "everyone"
        ),
    )
    cumulative_columns = {f"{name}_below": F.col(name) for name in _LABEL_COUNT_COLUMNS}
    ranked = with_preceding_aggregates(
        value_counts.dropna(subset="value"),
        ["feature"],
        ["value"],
        {"neighbour": value},
        cumulative_columns,
    )
    # The totals have one row per feature, so they are small enough to broadcast.
    cuts = (
        ranked.withColumn("point", _split_point_between(F.col("neighbour"), value))
        .dropna()
        .join(F.broadcast(totals), "feature")
    )

    non_null_count = F.col("present.goods") + F.col("present.bads")
    left_counts = F.col("goods_below"), F.col("bads_below")
    right_counts = (
        F.col("present.goods") - left_counts[0],
        F.col("present.bads") - left_counts[1],
    )

    def compute_iv(goods: Column, bads: Column) -> Column:
        good_share = F.try_divide(goods, "everyone.goods")
        bad_share = F.try_divide(bads, "everyone.bads")
        meets_min_size = (
            100 * (goods + bads) >= constraints.min_percent * non_null_count
        )
        return F.when(
            meets_min_size,
            (good_share - bad_share) * F.log(F.try_divide(good_share, bad_share)),
        )

    cut = F.struct("point", *cumulative_columns)
    scored_cut = F.struct(
        *alias_columns(
            {
                "information": compute_iv(*left_counts) + compute_iv(*right_counts),
                "cut": cut,
            }
        )
    )
    quantile_bucket = F.floor(
        constraints.grid_steps * (left_counts[0] + left_counts[1]) / non_null_count
    )
    bucket_cuts = cuts.groupBy(*totals.columns, quantile_bucket).agg(
        F.min(cut).alias("cut"), F.max(scored_cut).alias("alone")
    )
    candidate_cuts = F.array_append(F.collect_list("cut"), F.max("alone")["cut"])
    return bucket_cuts.groupBy(*totals.columns).agg(candidate_cuts.alias("cuts"))


def _split_point_between(lower: Column, upper: Column) -> Column:
    """Return a finite split point between two adjacent values, or null if they are equal within tolerance."""
    low, high = finite(lower), finite(upper)
    exceeds_tolerance = high - low > _ROUNDING_TOLERANCE * F.greatest(
        F.abs(low), F.abs(high), F.lit(1.0)
    )
    infinity_fallback = F.coalesce(
        low + F.abs(low) + 1, high - F.abs(high) - 1, F.lit(0.0)
    )
    return F.when(exceeds_tolerance, low / 2 + high / 2).when(
        exceeds_tolerance.isNull(), finite(infinity_fallback)
    )
