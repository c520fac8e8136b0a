"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from scoreloom.operators.envelope import accepted
from scoreloom.operators.lookback import compute_lookback_features
from scoreloom.operators.panels import build_monthly_panel
from scoreloom.operators.scoring import build_request_responses
from scoreloom.plans.features.monthly import card_monthly
from scoreloom.plans.inputs import InputTables
from scoreloom.plans.intake.requests import (
    contracts_table,
    flatten_history,
    profiles_table,
)
from tests.builders import CHAMPION_SCORECARD
from tests.support import LARGE_DATA_CONFIG, session_settings


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with session_settings(
        spark, LARGE_DATA_CONFIG | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield capture_plan


def test_request_scoring_parses_once_without_shuffles_or_python_udfs(
    spark, messy_dir, plan_of
):
    plan = plan_of(
        accepted(
            build_request_responses(
                InputTables(spark, messy_dir).requests, CHAMPION_SCORECARD
            )
        )
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("job", [flatten_history, contracts_table, profiles_table])
def test_unnesting_parses_once_without_repeating_extraction_in_filters(
    spark, messy_dir, plan_of, job
):
    plan = plan_of(job(spark, messy_dir))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan
    assert not re.search(r"- Filter .*variant_get", plan)


def test_archive_features_shuffle_each_scan_once_and_only_by_report(
    spark, messy_dir, plan_of
):
    plan = plan_of(InputTables(spark, messy_dir).features)
    assert len(
        re.findall(r"Exchange hashpartitioning\(report_id#\d+L, 8\)", plan)
    ) == plan.count("Exchange")
    assert plan.count("Exchange") == plan.count("FileScan")
    assert plan.count("report_profiles.parquet") == 1
    assert "guaranteed_amount" not in plan and "Python" not in plan


def test_panel_pushes_down_family_filter_to_both_scans(spark, messy_dir, plan_of):
    assert plan_of(card_monthly(spark, messy_dir)).count("EqualTo(family,Cards)") == 2


def test_additional_lookback_features_add_no_shuffles(spark, messy_dir, plan_of):
    panel_df = build_monthly_panel(InputTables(spark, messy_dir).enriched_profiles)
    single_feature_df = compute_lookback_features(
        panel_df, ["report_id"], ["cc_os"], ["max"], [3]
    )
    multi_feature_df = compute_lookback_features(
        panel_df,
        ["report_id"],
        ["cc_os", "od_utl", "in_ln_grp"],
        horizons=[3, 6, 12, 24],
    )
    assert plan_of(multi_feature_df).count("Exchange") == plan_of(
        single_feature_df
    ).count("Exchange")
