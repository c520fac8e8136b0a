"""Default probability calibration and Gini confidence intervals from observed outcomes.

Both take the per-score output of `count_labels`; a scorecard has only a few hundred distinct scores.
"""

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.arithmetic import null_to_zero
from scoreloom.operators.performance import compute_discrimination_metrics
from scoreloom.storage import materialize


def calibrate_scores(counts: DataFrame) -> DataFrame:
    """Estimate each score's default probability by isotonic regression, non-increasing in the score."""
    scores = materialize(counts).select(
        "score", (F.col("goods") + F.col("bads")).alias("labelled"), "bads"
    )
    if scores.isEmpty():
        return scores.withColumn("calibrated_probability", F.lit(None).cast("double"))
    train_df = scores.withColumns(
        {
            "features": F.col("score").cast("double"),
            "label": F.col("bads") / F.col("labelled"),
        }
    )
    estimator = IsotonicRegression(
        isotonic=False, weightCol="labelled", predictionCol="calibrated_probability"
    )
    return estimator.fit(train_df).transform(train_df).drop("features", "label")


def bootstrap_gini_interval(
    counts: DataFrame, confidence: float = 0.95, resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Return one row with the Gini coefficient and its stratified bootstrap confidence interval.

    The Gini depends only on the counts per score, and resampling reports with replacement makes those
    counts multinomial. Sampling the counts directly is equivalent and avoids another pass over the reports.
    """
    counts = materialize(counts)
    sorted_counts = sorted(counts.select("score", "goods", "bads").collect())
    goods, bads = (
        np.array([row[label] for row in sorted_counts]) for label in ("goods", "bads")
    )

    bounds = [None, None]
    if goods.any() and bads.any():
        rng = np.random.default_rng(seed)
        good_shares, bad_shares = (
            rng.multinomial(stratum.sum(), stratum / stratum.sum(), resamples)
            / stratum.sum()
            for stratum in (goods, bads)
        )
        aucs = (good_shares * (bad_shares.cumsum(axis=1) - bad_shares / 2)).sum(axis=1)
        tail_probability = (1 - confidence) / 2
        bounds = (
            np.quantile(2 * aucs - 1, [tail_probability, 1 - tail_probability])
            .clip(-1, 1)
            .tolist()
        )

    return compute_discrimination_metrics(counts, keys=[]).select(
        *(null_to_zero(F.col(label)).alias(label) for label in ("goods", "bads")),
        "gini",
        *(
            F.lit(bound).cast("double").alias(name)
            for name, bound in zip(("gini_low", "gini_high"), bounds)
        ),
    )
