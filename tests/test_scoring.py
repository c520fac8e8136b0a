"""Tests for scorecard validation, persistence, and score and points calculation."""

import math
import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scoreloom.definitions import FEATURES
from scoreloom.operators import scoring
from scoreloom.operators.envelope import parse_requests
from scoreloom.plans.scoring.archive import score_all_models, score_archive
from scoreloom.plans.scoring.requests import reason_codes, score_reports
from scoreloom.scorecard import Binning, ScoreScaling, InvalidScorecardError
from scoreloom.sources.scorecards import read_binnings, read_scorecard, write_scorecard
from tests.builders import (
    CHALLENGER_SCORECARD,
    CHAMPION_SCORECARD,
    make_df,
    payload,
    make_request_rows,
    make_scorecard_tables,
    make_reference_history,
    write_tables,
)
from tests.messy_tables import generate_messy_history
from tests.support import assert_same_table, collect_sorted

POINTS_COLUMNS = [scoring.points_name(feature) for feature in FEATURES]


def card_with_modified_first_binning(**changes):
    first, *others = CHAMPION_SCORECARD.binnings
    return replace(CHAMPION_SCORECARD, binnings=[replace(first, **changes), *others])


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    history = make_reference_history()
    payloads = [
        payload(history),
        payload(None),
        payload(history, as_of="soon"),
        payload(history, sort_keys=True),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"), score_requests=make_request_rows(*payloads)
    )


@pytest.fixture(scope="module")
def scored(spark, worked_dir):
    return (
        score_reports(spark, worked_dir, f"{worked_dir}/out")
        .orderBy("report_id")
        .collect()
    )


def test_reference_report_has_expected_score_and_points(scored):
    assert (scored[0].score, scored[0].probability) == (
        530,
        pytest.approx(0.183547, abs=1e-6),
    )
    assert [scored[0][name] for name in POINTS_COLUMNS] == [
        66.05,
        55.09,
        65.76,
        32.58,
        61.58,
        55.66,
        60.57,
        66.56,
        66.34,
    ]


def test_missing_features_use_missing_woe_and_are_reported_as_minus_one(scored):
    assert scored[1].score == 574
    assert [scored[1][name] for name in (*FEATURES, *POINTS_COLUMNS)] == [-1] * 9 + [
        63.74
    ] * 9


def test_invalid_request_returns_error_and_null_results(scored):
    assert scored[2].error == "bad_time"
    assert {
        scored[2][name] for name in ("probability", "score", *FEATURES, *POINTS_COLUMNS)
    } == {None}


def test_score_is_independent_of_json_key_order(scored):
    assert scored[3][1:] == scored[0][1:]


def make_equivalent_report(value: object, key: str = "") -> object:
    """Return an equivalent report with a different JSON representation.

    Reverse key and list order, convert contracts and profiles between single objects and
    one-element lists, and convert integers to strings.
    """
    if isinstance(value, dict):
        members = {
            name: make_equivalent_report(member, name)
            for name, member in reversed(value.items())
        }
        return [members] if key in ("GrantedContract", "Profiles") else members
    if isinstance(value, list):
        items = [make_equivalent_report(item) for item in reversed(value)]
        return (
            items[0]
            if len(items) == 1 and key in ("GrantedContract", "Profiles")
            else items
        )
    return str(value) if type(value) is int else value


def test_equivalent_json_representations_produce_same_response(spark):
    rng = random.Random(11)
    histories = [generate_messy_history(rng) for _ in range(60)]

    def score_payloads(*payloads: str):
        requests = parse_requests(
            make_df(spark, "score_requests", make_request_rows(*payloads))
        )
        return scoring.flatten_responses(
            scoring.build_request_responses(requests, CHAMPION_SCORECARD)
        ).toArrow()

    expected = score_payloads(*map(payload, histories))
    assert_same_table(
        score_payloads(
            *(
                payload(make_equivalent_report(history), indent="\t")
                for history in histories
            )
        ),
        expected,
    )


def test_stored_scores_nest_features_and_points_in_structs(spark, worked_dir, scored):
    schema = spark.read.parquet(f"{worked_dir}/out/scores").schema
    assert (
        schema["features"].dataType.names
        == schema["points"].dataType.names
        == list(FEATURES)
    )


def test_reason_codes_rank_features_by_points_below_max(spark, worked_dir):
    assert collect_sorted(
        reason_codes(spark, worked_dir).filter("report_id = 0").drop("report_id")
    ) == [
        (1, "in_ln_grp_max_l4m", 32.58, 71.53, 38.95),
        (2, "cc_os_rate_max_l25m", 55.66, 69.51, 13.85),
        (3, "card_summary_renounces", 55.09, 67.21, 12.12),
    ]


def test_points_sum_to_score_and_invalid_headers_are_quarantined(
    spark, messy_dir, tmp_path
):
    scores = score_archive(spark, messy_dir, str(tmp_path), "challenger").collect()
    assert all(
        abs(sum(row[name] for name in POINTS_COLUMNS) - row.score) <= 0.55
        for row in scores
    )
    quarantined = collect_sorted(
        spark.read.parquet(str(tmp_path / "unusable_headers")), "error"
    )
    assert set(quarantined) == {("no_customer",), ("bad_time",)}
    assert (
        len(scores) + len(quarantined)
        == spark.read.parquet(f"{messy_dir}/report_headers.parquet").count()
    )


def test_bins_are_left_closed_and_special_values_have_separate_bin(spark):
    binning = Binning(
        "x",
        [1.0, 2.0],
        [0.1, 0.2, 0.3],
        1.0,
        missing_woe=0.4,
        special_values=[1.5],
        special_woe=0.5,
    )
    values = make_df(
        spark, "x double", [(None,), (-math.inf,), (1.0,), (1.5,), (2.0,), (math.inf,)]
    )
    assert [
        row[1:]
        for row in collect_sorted(
            scoring.bin_features(values, [binning], []), "value", "bin", "woe"
        )
    ] == [
        (-1, 0.4),
        (0, 0.1),
        (1, 0.2),
        (-2, 0.5),
        (2, 0.3),
        (2, 0.3),
    ]


def test_rounding_is_half_to_even_on_binary_float_value(spark):
    scores = [
        scoring.log_odds_to_score(F.lit(-raw), ScoreScaling(offset=0.0, factor=1.0))
        for raw in (530.5, 531.5)
    ]
    assert collect_sorted(
        spark.range(1).select(*scores, scoring.to_hundredths(F.lit(1.015)))
    ) == [(530, 532, 101)]


def test_fifty_to_one_odds_score_600_and_probabilities_zero_and_one_score_null(spark):
    probabilities = make_df(
        spark, "probability double", [(0.0,), (1 / 101,), (1 / 51,), (1.0,)]
    )
    assert [
        score
        for _, score in collect_sorted(scoring.probability_to_score(probabilities))
    ] == [None, 620, 600, None]


def test_empty_scorecard_list_produces_no_scores(spark):
    reports = make_df(spark, "as_of timestamp_ntz", [(datetime(2024, 1, 1),)])
    assert scoring.score_with_each_model(reports, []).count() == 0
    assert collect_sorted(
        scoring.score_with_effective_model(reports, []), "model_name", "score"
    ) == [(None, None)]


@pytest.mark.parametrize(
    ("scorecard", "fault"),
    [
        (card_with_modified_first_binning(feature="CC_os_rate_avg_l25m"), "is unknown"),
        (
            replace(CHAMPION_SCORECARD, binnings=CHAMPION_SCORECARD.binnings[1:]),
            "is absent",
        ),
        (card_with_modified_first_binning(splits=[0.1, 0.1]), "do not rise"),
        (card_with_modified_first_binning(woe=[0.1, 0.2]), "2 weights for 2 splits"),
        (card_with_modified_first_binning(splits=[0.1, None]), "not finite"),
        (card_with_modified_first_binning(special_values=[math.inf]), "not finite"),
        (replace(CHAMPION_SCORECARD, intercept=math.nan), "intercept"),
        (replace(CHAMPION_SCORECARD, name="another"), "0 models"),
    ],
)
def test_invalid_scorecard_is_rejected_before_writing_output(
    spark, tmp_path, scorecard, fault
):
    data_dir = write_tables(tmp_path, **make_scorecard_tables(scorecard))
    with pytest.raises(InvalidScorecardError, match=fault):
        score_archive(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_feature_without_splits_is_valid():
    assert card_with_modified_first_binning(splits=[], woe=[0.0]).faults() == []


def test_rejected_models_are_reported_without_blocking_valid_models(
    spark, messy_dir, tmp_path
):
    scored_models = set(
        collect_sorted(score_all_models(spark, messy_dir, str(tmp_path)), "model_name")
    )
    assert scored_models == {("champion",), ("challenger",), ("late",), ("Late",)}
    assert collect_sorted(spark.read.parquet(str(tmp_path / "refused_models"))) == [
        ("draft", "cc_os_rate_avg_l25m is absent")
    ]
    with pytest.raises(InvalidScorecardError):
        read_binnings(spark, messy_dir, "draft")


@pytest.mark.parametrize("scorecard", [CHAMPION_SCORECARD, CHALLENGER_SCORECARD])
def test_stored_scorecard_round_trips_and_cannot_be_overwritten(
    spark, tmp_path, scorecard
):
    write_scorecard(spark, scorecard, str(tmp_path))
    assert read_scorecard(spark, str(tmp_path), scorecard.name) == scorecard
    with pytest.raises(AnalysisException, match="already exists"):
        write_scorecard(spark, scorecard, str(tmp_path))
