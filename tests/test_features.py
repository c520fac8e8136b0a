"""The nine features on hand-worked reports, each given both as a JSON request and as flat archive rows."""

import math

import pytest

from scoreloom.definitions import FEATURES
from scoreloom.operators.document_features import with_document_features
from scoreloom.operators.envelope import accepted, parse_requests
from scoreloom.operators.features import WINDOWED_FEATURES, compute_report_features
from scoreloom.plans.features.reports import backdated_features
from scoreloom.plans.inputs import InputTables
from scoreloom.plans.intake.requests import ingest_reports
from tests.builders import (
    make_archive_tables,
    make_contract,
    make_df,
    make_history,
    payload,
    make_profile,
    make_request_rows,
    make_reference_history,
    write_tables,
)
from tests.support import assert_same_table

(
    CARD_AVG,
    RENOUNCED,
    TERMINATED,
    STATUS,
    CASH,
    CARD_MAX,
    OVERDRAFT,
    TERM_LEFT,
    CONSUMER,
) = FEATURES


def make_card(limit, *balances, month="2025-02", **fields):
    return make_contract(
        [make_profile(month, residual_amount=balance) for balance in balances],
        credit_limit=limit,
        **fields,
    )


def make_loan(kind, *months, amount=1200, term=12, **fields):
    profiles = [make_profile(month) for month in months]
    return make_contract(
        profiles,
        financing_type=kind,
        total_amount=amount,
        total_instalments=term,
        **fields,
    )


def overdraft(*utilization_limit_pairs, kind="41", **fields):
    profiles = [
        make_profile(f"2024-{index + 1}", utilization=utilization, granted=limit)
        for index, (utilization, limit) in enumerate(utilization_limit_pairs)
    ]
    return make_history(
        overdrafts=[make_contract(profiles, financing_type=kind, **fields)]
    )


# Each case pairs a credit history as of 17 March 2025 with its expected non-null features.
CASES = {
    "worked report": (
        make_reference_history(),
        dict(zip(FEATURES, [0.066, 2, 3, 3, 300, 0.9, 1, 0.25, 450])),
    ),
    "no history": ({}, {}),
    "the average is spread over 25 months": (
        make_history(cards=[make_card(1000, 500)]),
        {CARD_MAX: 0.5, CARD_AVG: 0.02},
    ),
    "a card without limit has no rate but an average": (
        make_history(cards=[make_card(0, 500)]),
        {CARD_AVG: 0},
    ),
    "cards that share a code keep their own limits": (
        make_history(cards=[make_card(1000, 500), make_card(3000, 500)]),
        {CARD_MAX: 0.25, CARD_AVG: 0.01},
    ),
    "a card needs no code": (
        make_history(cards=[make_card(100, -50, contract_code=None)]),
        {CARD_MAX: -0.5, CARD_AVG: -0.02},
    ),
    "a card month outside the window": (
        make_history(cards=[make_card(1000, 500, month="2023-02")]),
        {},
    ),
    "an impossible month is in no window": (
        make_history(cards=[make_card(1000, 500, month="2024-13")]),
        {},
    ),
    "another loan type makes a payment zero": (
        make_history(loans=[make_loan("23", "2025-02")]),
        {CASH: 0, CONSUMER: 100},
    ),
    "an older loan leaves the short window missing": (
        make_history(loans=[make_loan("22", "2024-11")]),
        {CONSUMER: 0},
    ),
    "a repeated month pays again": (
        make_history(loans=[make_loan(22, "2025-02", "2025-2")]),
        {CASH: 200, CONSUMER: 0},
    ),
    "a month up to 30 days ahead counts": (
        make_history(loans=[make_loan("22", "2025-04", "2025-05")]),
        {CASH: 100, CONSUMER: 0},
    ),
    "a term of zero pays infinitely": (
        make_history(loans=[make_loan("22", "2025-02", term=0)]),
        {CASH: math.inf, CONSUMER: 0},
    ),
    "opposite infinities in one month are skipped": (
        make_history(
            loans=[
                make_loan("22", "2025-02", term=0),
                make_loan("22", "2025-02", amount=-1, term=0),
                make_loan("22", "2025-01"),
            ]
        ),
        {CASH: 100, CONSUMER: 0},
    ),
    "opposite infinities in two months are missing": (
        make_history(
            loans=[
                make_loan("22", "2025-02", term=0),
                make_loan("22", "2025-01", amount=-1, term=0),
            ]
        ),
        {CONSUMER: 0},
    ),
    "a loan without code has a status and a term but no payment": (
        make_history(
            loans=make_contract(
                make_profile("2025-02", status="02"),
                contract_code="",
                phase="LV",
                total_instalments=4,
            )
        ),
        {STATUS: 2, TERM_LEFT: 0},
    ),
    "instalments left of no term": (
        make_history(
            loans=[make_loan("22", term=0, phase="LV", remaining_instalments=3)]
        ),
        {TERM_LEFT: math.inf},
    ),
    "only the exact phase is living": (
        make_history(loans=[make_loan("22", phase="lv", remaining_instalments=3)]),
        {},
    ),
    "an overdraft above its limit": (overdraft((1500, 1000)), {OVERDRAFT: 1.5}),
    "a drawing on no limit replaces the peak": (
        overdraft((1500, 1000), (10, 0)),
        {OVERDRAFT: 1},
    ),
    "a credit on no limit stays infinite": (
        overdraft((-10, None)),
        {OVERDRAFT: -math.inf},
    ),
    "nothing drawn on no limit": (overdraft((0, 0)), {}),
    "only the exact type is an overdraft": (overdraft((5, 10), kind="041"), {}),
    "an overdraft needs a code": (overdraft((5, 10), contract_code="null"), {}),
    "terminated counts at any depth and only in that case": (
        {
            "Terminated": {"Old": {"Count": "4"}},
            "X": {"terminated": 8, "AllTerminated": True},
            "TerminatedNow": 1,
        },
        {TERMINATED: 5},
    ),
    "terminated counts below a declared counter": (
        {
            "Contract": {
                "Cards": {"Summary": {"NumberOfTerminated": {"Early": 4, "OnTime": 3}}}
            }
        },
        {TERMINATED: 7},
    ),
    "terminated counts above, at and below the depth of the summaries add up": (
        {
            "Contract": {
                "Cards": {
                    "Terminated": 1,
                    "Summary": {"NumberOfTerminated": 2, "Old": {"Terminated": 4}},
                }
            }
        },
        {TERMINATED: 7},
    ),
    "terminated counts below an undeclared summary key, but not in lists": (
        {
            "A": {
                "B": {
                    "C": {"D": {"Terminated": "3"}, "E": [{"Terminated": 9}]},
                    "F": 5,
                },
                "G": [1],
            },
            "H": None,
        },
        {TERMINATED: 3},
    ),
    "an escape elsewhere changes nothing": (
        {
            "Contract": {
                "Cards": {"Summary": {"NumberOfTerminated": {"Early": 4, "OnTime": 3}}}
            },
            "Remark": "é",
        },
        {TERMINATED: 7},
    ),
    "a very long bare code is a code": (
        make_history(loans=[make_loan("23", "2025-02", contract_code=10**45)]),
        {CASH: 0, CONSUMER: 100},
    ),
    "terminated without numbers": (
        {"NumberOfTerminated": "N/A", "Lists": [{"Terminated": 2}]},
        {},
    ),
}


@pytest.fixture(scope="module")
def computed(spark, tmp_path_factory):
    histories = [history for history, _ in CASES.values()]
    tables = {
        "score_requests": make_request_rows(*map(payload, histories)),
        **make_archive_tables(histories),
    }
    inputs = InputTables(
        spark, write_tables(tmp_path_factory.mktemp("cases"), **tables)
    )
    features_by_source = {
        "request": with_document_features(inputs.requests),
        "archive": inputs.features,
    }
    return {
        source: dict(zip(CASES, df.sort("report_id").select(*FEATURES).collect()))
        for source, df in features_by_source.items()
    }


@pytest.mark.parametrize("form", ["request", "archive"])
@pytest.mark.parametrize("case", CASES)
def test_features_match_expected_values(computed, case, form):
    assert computed[form][case].asDict() == pytest.approx(
        dict.fromkeys(FEATURES) | CASES[case][1]
    )


def test_counts_terminated_counter_with_unicode_escaped_key(spark):
    escaped_payload = payload({"Other": {"TerminatedCount": 4}}).replace(
        "Terminated", r"\u0054erminated"
    )
    features_df = with_document_features(
        parse_requests(
            make_df(spark, "score_requests", make_request_rows(escaped_payload))
        )
    )
    assert features_df.first()[TERMINATED] == 4


def test_request_features_match_ingested_table_features(spark, messy_dir, tmp_path):
    ingest_reports(spark, messy_dir, str(tmp_path))
    tables = [
        spark.read.parquet(str(tmp_path / name))
        for name in ("reports", "counters", "contracts", "profiles")
    ]
    table_features_df = compute_report_features(*tables)
    document_features_df = with_document_features(
        accepted(InputTables(spark, messy_dir).requests)
    ).select(table_features_df.columns)
    assert_same_table(document_features_df.toArrow(), table_features_df.toArrow())


def test_features_backdated_zero_months_match_current_features(spark, messy_dir):
    columns = ["report_id", *WINDOWED_FEATURES]
    zero_offset_df = (
        backdated_features(spark, messy_dir).filter("months_back = 0").select(columns)
    )
    assert_same_table(
        zero_offset_df.toArrow(),
        InputTables(spark, messy_dir).features.select(columns).toArrow(),
    )
