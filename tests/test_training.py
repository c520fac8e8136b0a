"""Test the training jobs against brute-force references and on held-out rows, using synthetic labelled reports."""

import math
from dataclasses import replace
from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from scoreloom.definitions import FEATURES
from scoreloom.operators.scoring import woe_name, woe_transform
from scoreloom.plans.features.reports import card_usage_features
from scoreloom.training import benchmark, calibration, regression
from scoreloom.training.binning import (
    BinningConstraints,
    CutPoint,
    find_best_monotone_splits,
    fit_bins,
)
from tests.builders import (
    CHAMPION_SCORECARD,
    make_archive_tables,
    make_contract,
    make_df,
    make_history,
    make_profile,
    write_tables,
)
from tests.support import LARGE_DATA_CONFIG, collect_sorted, session_settings

RISING, FALLING, STEP, NOISE, CONSTANT, ALL_MISSING, INFINITE, LEFT, RIGHT = FEATURES


def auc(labels, risk_scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(risk_scores)).rank().to_numpy()
    bads = labels.sum()
    return (
        (ranks[labels == 1].sum() - bads * (bads + 1) / 2) / bads / (len(labels) - bads)
    )


def information(goods, bads, total_goods, total_bads) -> float:
    return (goods / total_goods - bads / total_bads) * math.log(
        goods / total_goods / (bads / total_bads)
    )


@pytest.fixture(scope="module")
def reports() -> pd.DataFrame:
    """Generate reports where each feature follows the pattern its alias names. LEFT and RIGHT enter only as an interaction."""
    rng, size = np.random.default_rng(5), 4000
    pdf = pd.DataFrame({feature: rng.normal(size=size) for feature in FEATURES})
    pdf[INFINITE] = rng.choice([-math.inf, 0.0, math.inf], size)
    log_odds = (
        pdf[RISING]
        - 0.7 * pdf[FALLING]
        + 1.5 * (pdf[STEP] > 1.42)
        + 0.5 * np.sign(pdf[INFINITE])
        - 1.2
    )
    log_odds += 1.5 * ((pdf[LEFT] > 0) & (pdf[RIGHT] > 0))
    pdf["label"] = (rng.random(size) < 1 / (1 + np.exp(-log_odds))).astype("int32")
    pdf[CONSTANT], pdf[ALL_MISSING] = 1.0, np.nan
    pdf.loc[::9, RISING] = np.nan
    return pdf.assign(
        risk=log_odds,
        report_id=range(size),
        customer_id=[f"c{index // 3}" for index in range(size)],
    )


@pytest.fixture(scope="module")
def bins(spark, reports) -> pd.DataFrame:
    with session_settings(spark, LARGE_DATA_CONFIG):
        return fit_bins(spark.createDataFrame(reports)).toPandas().sort_values("bin")


@pytest.mark.parametrize("feature", FEATURES)
def test_fitted_bins_cover_all_values_and_satisfy_constraints(reports, bins, feature):
    feature_bins = bins[bins.feature == feature]
    non_null_reports = reports.dropna(subset=feature)
    intervals = feature_bins[feature_bins.bin >= 0]
    assert (feature_bins.goods + feature_bins.bads).sum() == len(reports)
    assert (
        list(intervals.bin) == list(range(len(intervals))) and 1 <= len(intervals) <= 6
    )

    splits = intervals.upper_bound.to_numpy()[:-1]
    assert np.isfinite(splits).all() and list(splits) == list(intervals.lower_bound[1:])
    bin_indices = np.searchsorted(splits, non_null_reports[feature], side="right")
    goods, bads = (
        np.bincount(
            bin_indices[non_null_reports.label == label], minlength=len(intervals)
        )
        for label in (0, 1)
    )
    assert (list(goods), list(bads)) == (list(intervals.goods), list(intervals.bads))
    assert (goods + bads >= 0.05 * len(non_null_reports)).all()
    if len(intervals) > 1:
        bad_rate_diffs = np.diff(bads / (goods + bads))
        assert (
            goods.all()
            and bads.all()
            and ((bad_rate_diffs >= 0).all() or (bad_rate_diffs <= 0).all())
        )


@pytest.mark.parametrize("feature", [RISING, FALLING, STEP, INFINITE])
def test_fitted_bins_iv_is_at_least_best_single_split_iv(reports, bins, feature):
    totals = (reports.label == 0).sum(), reports.label.sum()
    cumulative_counts = pd.crosstab(reports[feature], reports.label).cumsum().to_numpy()
    candidate_splits = [
        (lower, cumulative_counts[-1] - lower) for lower in cumulative_counts[:-1]
    ]
    valid_splits = [
        split
        for split in candidate_splits
        if all(
            counts.all() and counts.sum() >= 0.05 * cumulative_counts[-1].sum()
            for counts in split
        )
    ]
    best_iv = max(
        sum(information(*counts, *totals) for counts in split) for split in valid_splits
    )
    assert bins[(bins.feature == feature) & (bins.bin >= 0)].iv.sum() >= best_iv - 1e-12


@pytest.mark.parametrize("seed", range(10))
def test_monotone_split_search_matches_brute_force(seed):
    cumulative_counts = (
        np.random.default_rng(seed)
        .integers(0, [60, 12], size=(9, 2))
        .cumsum(axis=0)
        .tolist()
    )
    cut_points = [
        CutPoint(point, *counts)
        for point, counts in enumerate([(0, 0), *cumulative_counts])
    ]
    constraints = BinningConstraints(max_bins=4, min_percent=10, cut_penalty=0.0)

    def compute_constrained_iv(splits) -> float:
        edges = [
            cut_points[0],
            *(cut_points[point] for point in splits),
            cut_points[-1],
        ]
        bin_counts = [
            (upper.goods - lower.goods, upper.bads - lower.bads)
            for lower, upper in pairwise(edges)
        ]
        if not all(
            goods and bads and 10 * (goods + bads) >= sum(cumulative_counts[-1])
            for goods, bads in bin_counts
        ):
            return -math.inf
        odds = [bads / goods for goods, bads in bin_counts]
        is_monotone = odds in (sorted(odds), sorted(odds, reverse=True))
        return (
            sum(information(*counts, *cumulative_counts[-1]) for counts in bin_counts)
            if is_monotone
            else -math.inf
        )

    best_iv = max(
        compute_constrained_iv(splits)
        for num_splits in range(4)
        for splits in combinations(range(1, 9), num_splits)
    )
    assert compute_constrained_iv(
        find_best_monotone_splits(cut_points, *cumulative_counts[-1], constraints)
    ) == pytest.approx(best_iv)


@pytest.mark.parametrize("size", [25, 4000])
def test_coefficients_minimize_log_loss_even_with_separable_labels(
    spark, reports, size
):
    labelled_df = spark.createDataFrame(reports[:size])
    binnings = CHAMPION_SCORECARD.binnings
    patterns = regression.count_woe_patterns(labelled_df, binnings)
    coefficient_rows = regression.build_coefficient_table(
        patterns, regression.fit_logistic(patterns, binnings, "refit")
    ).collect()

    woe_pdf = woe_transform(labelled_df, binnings).toPandas()
    design_matrix = np.c_[np.ones(size), woe_pdf[list(map(woe_name, FEATURES))]]
    labels = woe_pdf.label.to_numpy()

    def log_loss(coefficients) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ coefficients)).mean()

    newton_coefficients = np.zeros(10)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design_matrix @ newton_coefficients))
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        )
        newton_coefficients += np.linalg.lstsq(
            hessian, design_matrix.T @ (labels - probabilities)
        )[0]

    coefficients = {row.term: row.coefficient for row in coefficient_rows}
    assert (coefficient_rows[0].labelled, coefficient_rows[0].bads) == (
        size,
        labels.sum(),
    )
    assert coefficient_rows[0].log_loss == pytest.approx(
        log_loss([coefficients[term] for term in ("const", *FEATURES)])
    )
    assert coefficient_rows[0].log_loss <= log_loss(newton_coefficients) + 1e-6


def test_single_class_yields_no_coefficients_but_a_valid_scorecard(spark, reports):
    goods_df = spark.createDataFrame(reports[reports.label == 0][:50])
    binnings = CHAMPION_SCORECARD.binnings
    patterns = regression.count_woe_patterns(goods_df, binnings)
    assert regression.build_coefficient_table(
        patterns, regression.fit_logistic(patterns, binnings, "refit")
    ).isEmpty()
    assert regression.fit_scorecard(goods_df, "flat").faults() == []


def test_calibration_matches_closed_form_isotonic_regression(spark):
    rng = np.random.default_rng(2)
    totals = rng.integers(1, 30, 40)
    bads = rng.binomial(totals, np.linspace(0.6, 0.0, 40))
    counts_df = make_df(
        spark,
        "score bigint, goods bigint, bads bigint",
        list(zip(range(480, 600, 3), totals - bads, bads)),
    )
    expected = [
        min(
            max(
                bads[start:end].sum() / totals[start:end].sum()
                for end in range(index + 1, 41)
            )
            for start in range(index + 1)
        )
        for index in range(40)
    ]
    calibrated = collect_sorted(
        calibration.calibrate_scores(counts_df), "score", "calibrated_probability"
    )
    assert [probability for _, probability in calibrated] == pytest.approx(expected)


def test_gini_interval_matches_row_level_bootstrap(spark):
    rng = np.random.default_rng(4)
    good_scores = rng.integers(520, 560, 300)
    bad_scores = rng.integers(505, 550, 60)
    labels = np.repeat([0, 1], [300, 60])
    bootstrap_ginis = [
        2
        * auc(labels, -np.r_[rng.choice(good_scores, 300), rng.choice(bad_scores, 60)])
        - 1
        for _ in range(3000)
    ]
    rows = [
        (score, (good_scores == score).sum(), (bad_scores == score).sum())
        for score in np.union1d(good_scores, bad_scores)
    ]

    result, reversed_result = (
        calibration.bootstrap_gini_interval(
            make_df(spark, "score bigint, goods bigint, bads bigint", ordered_rows)
        ).first()
        for ordered_rows in (rows, rows[::-1])
    )
    assert result == reversed_result
    assert result.gini == pytest.approx(
        2 * auc(labels, -np.r_[good_scores, bad_scores]) - 1
    )
    assert [result.gini_low, result.gini_high] == pytest.approx(
        np.percentile(bootstrap_ginis, [2.5, 97.5]), abs=np.std(bootstrap_ginis) / 4
    )


def test_benchmark_ranks_held_out_reports_without_label_leakage(spark, reports):
    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        predictions_df = benchmark.predict_out_of_fold(
            spark.createDataFrame(pdf), trees=30
        )
        return predictions_df.toPandas().set_index("report_id").sort_index()

    predictions = predict(reports)
    assert (predictions.groupby("customer_id").fold.nunique() == 1).all()
    assert predictions.fold.value_counts(normalize=True).between(0.1, 0.3).all()
    assert (
        auc(predictions.label, predictions.probability)
        >= auc(reports.label, reports.risk) - 0.05
    )
    assert predictions.probability.mean() == pytest.approx(
        reports.label.mean(), abs=0.01
    )

    holdout_mask = predictions.fold == 0
    flipped_predictions = predict(
        reports.assign(label=reports.label.mask(holdout_mask, 1 - reports.label))
    )
    assert list(flipped_predictions.probability[holdout_mask]) == list(
        predictions.probability[holdout_mask]
    )


def write_training_archive(output_dir, flip_july_labels: bool = False) -> str:
    """Write an archive where card usage drives defaults. In July, the spending effect reverses and overdraft limits shift up."""
    rng = np.random.default_rng(8)
    histories = []
    headers = []
    outcomes = []
    for report_id in range(2400):
        is_july, usage = report_id % 2 == 1, rng.random()
        is_bad = rng.random() < 0.05 + 0.5 * usage
        spending = 100 * rng.random() + 60 * (is_bad != is_july)
        month = "2024-07" if is_july else "2024-03"
        card = make_contract(
            [make_profile(month, residual_amount=1000 * usage, utilization=spending)],
            credit_limit=1000,
        )
        overdraft_limit = 100 * rng.random() + 40 * is_bad + 35 * is_july
        histories.append(
            make_history(
                cards=card,
                overdrafts=make_contract(
                    [make_profile(month, granted=overdraft_limit)], financing_type="41"
                ),
            )
        )
        headers.append((report_id, f"c{report_id}", f"{month}-15", date(2024, 12, 1)))
        outcomes.append(
            (report_id, None, int(is_bad != (flip_july_labels and is_july)))
        )
    return write_tables(
        output_dir, loan_outcomes=outcomes, **make_archive_tables(histories, headers)
    )
