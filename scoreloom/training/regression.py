"""Logistic regression on weight of evidence (WoE) features, and end-to-end scorecard fitting."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import FEATURES
from scoreloom.operators.scoring import (
    MISSING_BIN,
    predict_probability,
    woe_name,
    woe_transform,
)
from scoreloom.scorecard import Binning, Scorecard
from scoreloom.storage import materialize
from scoreloom.training.binning import BinningConstraints, fit_bins

INTERCEPT_TERM = "const"


def count_woe_patterns(labelled: DataFrame, binnings: Sequence[Binning]) -> DataFrame:
    """Return the `count` of reports per combination of WoE values and label.

    Binning bounds the number of combinations, so fitting on these counts is exact and scans the reports only once.
    """
    woe_columns = [woe_name(binning.feature) for binning in binnings]
    return materialize(
        woe_transform(labelled, binnings).groupBy(*woe_columns, "label").count()
    )


def fit_logistic(
    patterns: DataFrame, binnings: Sequence[Binning], name: str, ridge: float = 0.0
) -> Scorecard:
    """Fit a logistic regression to the output of `count_woe_patterns` and return a scorecard with the given bins.

    `ridge` adds an L2 penalty of `ridge / 2 * sum(beta ** 2)` to the summed log-loss. Constant WoE columns
    get coefficient 0. If either class is absent, only a smoothed base rate is fitted.
    """
    woe_columns = {binning.feature: woe_name(binning.feature) for binning in binnings}
    goods, bads, *variance_flags = patterns.agg(
        *(
            F.coalesce(F.sum(F.when(F.col("label") == label, F.col("count"))), F.lit(0))
            for label in (0, 1)
        ),
        *(F.min(column) < F.max(column) for column in woe_columns.values()),
    ).first()
    input_features = [
        feature
        for feature, has_variance in zip(woe_columns, variance_flags)
        if has_variance
    ]

    if not (goods and bads):
        intercept = math.log((bads + 0.5) / (goods + 0.5))
        betas = {}
    elif not input_features:
        intercept = math.log(bads / goods)
        betas = {}
    else:
        estimator = LogisticRegression(weightCol="count", maxIter=500, tol=1e-10)
        if ridge:
            estimator = estimator.setRegParam(
                ridge / (goods + bads)
            ).setStandardization(False)
        model = estimator.fit(
            patterns.withColumn(
                "features",
                array_to_vector(F.array(*map(woe_columns.get, input_features))),
            )
        )
        intercept = model.intercept
        betas = dict(zip(input_features, model.coefficients.toArray().tolist()))
    return Scorecard(
        name,
        intercept,
        [
            replace(binning, beta=betas.get(binning.feature, 0.0))
            for binning in binnings
        ],
    )


def build_coefficient_table(patterns: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return each term's coefficient with the sample size and mean log-loss, or no rows if either class is absent."""
    count, label = F.col("count"), F.col("label")
    negative_margin = F.when(label == 1, -F.col("log_odds")).otherwise(
        F.col("log_odds")
    )
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    fit_stats = predict_probability(patterns, scorecard).agg(
        F.sum(count).alias("labelled"),
        F.sum(count * label).alias("bads"),
        (F.sum(count * loss) / F.sum(count)).alias("log_loss"),
    )
    terms = {INTERCEPT_TERM: scorecard.intercept} | {
        binning.feature: binning.beta for binning in scorecard.binnings
    }
    coefficient_map = F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
    has_both_classes = F.col("bads").between(1, F.col("labelled") - 1)
    return fit_stats.filter(has_both_classes).select(
        F.explode(coefficient_map).alias("term", "coefficient"), *fit_stats.columns
    )


def fit_scorecard(
    labelled: DataFrame,
    name: str,
    constraints: BinningConstraints = BinningConstraints(),
    ridge: float = 1.0,
) -> Scorecard:
    """Fit a valid scorecard: first the monotone bins and their WoE values, then the coefficients."""
    bins = sorted(fit_bins(labelled, constraints).collect(), key=lambda row: row.bin)

    def build_binning(feature: str) -> Binning:
        intervals = [
            row for row in bins if row.feature == feature and row.bin != MISSING_BIN
        ]
        missing_woes = [
            row.woe for row in bins if row.feature == feature and row.bin == MISSING_BIN
        ]
        splits = [row.lower_bound for row in intervals[1:]]
        woes = [row.woe for row in intervals]
        return Binning(
            feature,
            splits,
            woes,
            beta=0.0,
            missing_woe=missing_woes[0] if missing_woes else 0.0,
        )

    binnings = [build_binning(feature) for feature in FEATURES]
    return fit_logistic(count_woe_patterns(labelled, binnings), binnings, name, ridge)
