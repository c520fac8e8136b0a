"""Test the portfolio, monitoring and data quality jobs on small synthetic datasets against hand-calculated results.

The champion scorecard scores a report with no history at 573.68. Zero renounced cards add 3.46 points; two subtract 8.66.
"""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from scoreloom.plans.catalog import discover_batch_jobs
from tests.builders import (
    AS_OF,
    RECEIVED_AT,
    make_archive_tables,
    make_contract,
    make_history,
    payload,
    make_profile,
    make_request_rows,
    write_tables,
)
from tests.support import collect_sorted

RENOUNCED_FEATURE = "card_summary_renounces"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))
NEXT_DAY_RECEIVED_AT = RECEIVED_AT + timedelta(days=1)


class Example(NamedTuple):
    tables: dict[str, list]
    expected: list[tuple]
    columns: Sequence[str] = ()
    where: str = "true"


def reports(*report_specs: tuple) -> dict[str, list]:
    """Build archive tables from `(history, as_of[, customer])` tuples, with IDs from 0 and a pull date of 2025-03-17."""
    headers = [
        (report_id, *(customer or ["C1"]), as_of, date(2025, 3, 17))
        for report_id, (_, as_of, *customer) in enumerate(report_specs)
    ]
    return make_archive_tables([spec[0] for spec in report_specs], headers)


def make_card_summary_report(**counters: object) -> dict:
    return {
        "Contract": {
            "Cards": {
                "Summary": {
                    f"NumberOf{name}": value for name, value in counters.items()
                }
            }
        }
    }


def make_card_contract(
    balance: int = 500, month: str = "2025-02", **overrides: object
) -> dict:
    return make_contract(
        [make_profile(month, residual_amount=balance)],
        **{"credit_limit": 1000, **overrides},
    )


def make_loan_report(*monthly_statuses: tuple[str, object]) -> dict:
    return make_history(
        loans=[
            make_contract(
                [
                    make_profile(month, status=status)
                    for month, status in monthly_statuses
                ]
            )
        ]
    )


def compute_psi(*bin_shares: tuple[float, float]) -> float:
    return sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in bin_shares
    )


def probability(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


# Reports 0-4 score 577, 577, 565, 565 and 585. Reports 1 and 2 default, 3 is unlabelled, and 9 is not in the archive.
LABELLED_REPORTS = reports(
    (make_card_summary_report(Renounced=0), "2025-01-01"),
    (make_card_summary_report(Renounced=0), "2025-01-01 23:00:00"),
    (make_card_summary_report(Renounced=2), "2025-01-01 12:00:00"),
    (make_card_summary_report(Renounced=2), "2025-03-31 23:59:59"),
    (make_card_summary_report(Renounced=0, Terminated=5), "2025-04-01"),
) | {
    "loan_outcomes": [
        *[
            (0, datetime(2025, 2, 1), 0),
            (1, datetime(2025, 4, 1, 23, 59), 1),
            (1, datetime(2025, 9, 1), 0),
        ]
        * 2,
        *[
            (2, datetime(2024, 12, 31), 1),
            (2, datetime(2025, 4, 2), 1),
            (3, None, 7),
            (4, None, 0),
            (9, None, 1),
        ],
    ]
}
# Last update dates: 183 and 184 days before the pull date, after the pull date, and missing.
AGED_CARDS = [
    make_card_contract(last_update=day)
    for day in ("15092024", "14092024", "1052025", "")
]

EXAMPLES = {
    "mask_stale": Example(
        reports((make_history(cards=AGED_CARDS), AS_OF)),
        [
            (0, 6, False, 1000, 500),
            (1, 7, True, None, None),
            (2, -1, False, 1000, 500),
            (3, None, True, None, None),
        ],
        ["contract_pos", "update_lag", "stale", "credit_limit", "residual_amount"],
    ),
    "rescore_without_stale": Example(
        reports(*((make_history(cards=[card]), AS_OF) for card in AGED_CARDS[:2])),
        [(0, 0, 0.5, 0.02, 577, 577), (1, 1, None, 0, 577, 583)],
    ),
    "rescore_without_future": Example(
        reports(
            *(
                (make_history(cards=[make_card_contract(month="2025-04")]), as_of)
                for as_of in ("2025-04-01", "2025-03-02", "2025-03-01")
            )
        ),
        [
            (0, 0, 577, probability(-3.1), 577),
            (1, 1, 577, probability(-3), 574),
            (2, 0, 574, probability(-3), 574),
        ],
    ),
    "roll_rates": Example(
        reports(
            (
                make_loan_report(
                    ("2024-11", 1), ("2024-12", 1), ("2025-01", 1), ("2025-03", 5)
                ),
                AS_OF,
            ),
            (
                make_loan_report(("2024-12", "01"), ("2025-01", 2), ("2025-02", "")),
                AS_OF,
                "C2",
            ),
        ),
        [("Instalments", 1, 1, 1, 0.5), ("Instalments", 1, 2, 1, 0.5)],
    ),
    "arrears_spells": Example(
        reports(
            (
                make_loan_report(
                    *zip(
                        [
                            "2024-11",
                            "2024-12",
                            "2024-12",
                            "2025-01",
                            "2025-02",
                            "2025-04",
                        ],
                        [2, 1, 4, 1, 2, 3],
                    )
                ),
                AS_OF,
            )
        ),
        [
            (date(2024, 11, 1), date(2024, 12, 1), 2, 4, "cured"),
            (FEBRUARY, FEBRUARY, 1, 2, "gap"),
            (APRIL, APRIL, 1, 3, "open"),
        ],
        ["first_month", "last_month", "months", "worst_status", "ending"],
    ),
    "history_gaps": Example(
        reports(
            (
                make_loan_report(
                    ("2022-12", 1),
                    ("2023-04", ""),
                    ("2023-05", 1),
                    ("2023-05", 1),
                    ("2025-06", 1),
                ),
                AS_OF,
            )
        ),
        [
            (date(2023, 1, 1), date(2023, 3, 1), 3, 1),
            (date(2023, 6, 1), date(2025, 5, 1), 24, 23),
        ],
        ["first_month", "last_month", "months", "months_in_window"],
    ),
    "contract_versions": Example(
        reports(
            *(
                (
                    make_history(cards=[make_card_contract(credit_limit=limit)]),
                    "2025-01-01",
                )
                for limit in ("10", "1.0e1", "")
            ),
            (make_history(cards=[make_card_contract(credit_limit=10)]), "2025-02-01"),
        ),
        [
            (1, 10, datetime(2025, 1, 1), datetime(2025, 1, 1), 2),
            (2, None, datetime(2025, 1, 1), datetime(2025, 2, 1), 1),
            (3, 10, datetime(2025, 2, 1), None, 1),
        ],
        ["version_no", "credit_limit", "valid_from", "valid_to", "sightings"],
    ),
    "history_restatements": Example(
        reports(
            *(
                (
                    make_loan_report(
                        ("2025-01", 1), ("2025-01", jan_status), ("2025-02", feb_status)
                    ),
                    AS_OF,
                )
                for jan_status, feb_status in [(1, 1), (3, "01"), (1, "1.0")]
            )
        ),
        [("Instalments", "K1", JANUARY, 3, 1, 1, 2)],
    ),
    "customer_lookback": Example(
        reports(
            *(
                (
                    make_card_summary_report(Renounced=days % 2 * 2),
                    str(MARCH - timedelta(days)),
                )
                for days in (0, 0, 1, 122, 123, 762, 763)
            )
        ),
        [(0, "C1", 577, 2, 4, 565, 571)],
        where="report_id = 0",
    ),
    "score_change_attribution": Example(
        LABELLED_REPORTS,
        [
            (1, "C1", 2, 0, 12, RENOUNCED_FEATURE, 12.12),
            (2, "C1", 0, 0, -12, RENOUNCED_FEATURE, -12.12),
            (3, "C1", 1, 89, -12, RENOUNCED_FEATURE, -12.12),
            (4, "C1", 3, 1, 20, RENOUNCED_FEATURE, 12.12),
        ],
    ),
    "request_vs_last_report": Example(
        reports(
            ({}, AS_OF),
            (make_history(cards=[make_card_contract()]), AS_OF),
            ({}, f"{AS_OF}.000001"),
        )
        | {
            "score_requests": make_request_rows(
                payload(
                    make_history(
                        loans=[
                            make_contract([], contract_code=code)
                            for code in ("K1", "k1", "k1", "")
                        ]
                    )
                ),
                payload({}, as_of="2025-03-17"),
            )
        },
        [(0, "C1", 574, 1, 577, 1), (1, "C1", 574, None, None, None)],
    ),
    "portfolio_exposure": Example(
        reports(
            (
                make_history(cards=[make_card_contract(phase="LV", credit_limit=7)]),
                AS_OF,
            ),
            (
                make_history(
                    cards=[
                        make_card_contract(phase="LV"),
                        make_card_contract(phase="LV", financing_type="31"),
                        make_card_contract(phase="lv"),
                    ]
                ),
                AS_OF,
            ),
            (
                make_history(cards=[make_card_contract(phase="LV", credit_limit="")]),
                AS_OF,
                "C2",
            ),
        ),
        [
            ("all", None, None, 3, 2, 2000, 0),
            ("family", "Cards", None, 3, 2, 2000, 0),
            ("type", "Cards", None, 2, 2, 1000, 0),
            ("type", "Cards", "31", 1, 1, 1000, 0),
        ],
    ),
    "score_band_performance": Example(
        LABELLED_REPORTS,
        [
            (
                JANUARY,
                560,
                4,
                3,
                2,
                2 / 3,
                (2 * probability(-3.12) + probability(-2.7)) / 3,
            ),
            (APRIL, 580, 1, 1, 0, 0, probability(-3.4)),
        ],
    ),
    "cutoff_table": Example(
        LABELLED_REPORTS,
        [
            (565, 5, 1, 4, 2, 0.5, 0),
            (577, 3, 0.6, 3, 1, 1 / 3, 0.5),
            (585, 1, 0.2, 1, 0, 0, 1),
        ],
    ),
    "vintage_curves": Example(
        LABELLED_REPORTS,
        [
            (JANUARY, 560, 90, 3, 1, 1 / 3),
            *((JANUARY, 560, days, 3, 2, 2 / 3) for days in (180, 270, 360)),
        ],
        where="band = 560",
    ),
    "bin_performance": Example(
        LABELLED_REPORTS,
        [
            (
                RENOUNCED_FEATURE,
                0,
                2,
                1,
                0.2,
                math.log(2),
                math.log(2) / 2,
                math.log(2) / 2,
            ),
            (RENOUNCED_FEATURE, 2, 0, 1, -0.5, None, None, math.log(2) / 2),
        ],
        where=f"feature = '{RENOUNCED_FEATURE}'",
    ),
    # The challenger scores are 552, 552, 541, 541 and 563.
    "challenger_swap_sets": Example(
        LABELLED_REPORTS, [(560, 540, 4, 3, 2, 2 / 3), (580, 560, 1, 1, 0, 0)]
    ),
    "feature_ablation": Example(
        LABELLED_REPORTS,
        [(RENOUNCED_FEATURE, 0.875, 0.75, 0.125)],
        where=f"feature = '{RENOUNCED_FEATURE}'",
    ),
    "score_stability": Example(
        LABELLED_REPORTS
        | {
            "score_requests": make_request_rows(
                payload({}), payload(make_card_summary_report(Renounced=0)), None
            )
        },
        [(MARCH, 2, 575.5, compute_psi((2.5 / 3, 4.5 / 6), (0.5 / 3, 1.5 / 6)))],
    ),
    "feature_stability": Example(
        LABELLED_REPORTS,
        [
            (
                RENOUNCED_FEATURE,
                JANUARY,
                4,
                compute_psi((0.5, 3.5 / 6), (0.5, 2.5 / 6)),
                61.15,
                62.362,
            ),
            (
                RENOUNCED_FEATURE,
                APRIL,
                1,
                compute_psi((0.75, 3.5 / 6), (0.25, 2.5 / 6)),
                67.21,
                62.362,
            ),
        ],
        where=f"feature = '{RENOUNCED_FEATURE}'",
    ),
    "feature_coverage": Example(
        reports(
            ({}, AS_OF),
            *(
                (
                    make_history(
                        loans=[
                            make_contract(
                                [],
                                phase="LV",
                                remaining_instalments=remaining,
                                total_instalments=total,
                            )
                        ]
                    ),
                    AS_OF,
                )
                for remaining, total in [(0, 4), (3, 4), (3, 0), (-3, 0)]
            ),
        ),
        [("pct_rm_term_lv", MARCH, 5, 1, 1, 2, 0, 0.75, 0.375)],
        where="feature = 'pct_rm_term_lv'",
    ),
    "woe_correlations": Example(
        LABELLED_REPORTS,
        [(RENOUNCED_FEATURE, "contracts_summary_terminates", 5, 1 / math.sqrt(6))],
        where="correlation IS NOT NULL",
    ),
    "payload_schema_census": Example(
        {
            "score_requests": [
                (0, RECEIVED_AT, '{"a": [{"b": 1}, [{"b": 2}], 3]}'),
                (1, NEXT_DAY_RECEIVED_AT, '{"a": {"b": 0, "B": "1"}}'),
            ]
        },
        [
            ("a", "list", 1, 1, RECEIVED_AT, RECEIVED_AT),
            ("a", "object", 1, 1, NEXT_DAY_RECEIVED_AT, NEXT_DAY_RECEIVED_AT),
            ("a.B", "string", 1, 1, NEXT_DAY_RECEIVED_AT, NEXT_DAY_RECEIVED_AT),
            ("a.b", "number", 3, 2, RECEIVED_AT, NEXT_DAY_RECEIVED_AT),
        ],
    ),
    "field_quality": Example(
        reports(
            (
                make_loan_report(
                    *(
                        ("2025-01", status)
                        for status in (None, "", "null", " 1 ", "n/a", "NULL")
                    )
                ),
                AS_OF,
            )
        ),
        [("status", "Instalments", 6, 3, 1, 2, "NULL")],
        where="field = 'status'",
    ),
    "archive_integrity": Example(
        reports(
            (
                make_history(cards=[make_card_contract()], loans=[make_contract([])]),
                AS_OF,
            ),
            ({}, f"{AS_OF}.0Z"),
            ({}, "soon"),
        )
        | {
            "report_profiles": [
                (9, "C1", "Cards", 0, "2025", month)
                for month in ("1", "01", "13", "13")
            ]
        },
        [
            *[
                (0, "refiled", 1),
                (0, "repeated_code", 1),
                (1, "refiled", 1),
                (2, "unusable_header", 1),
            ],
            *[(9, "no_contract", 4), (9, "no_header", 4), (9, "repeated_month", 1)],
        ],
    ),
    "reconcile_summary": Example(
        reports(
            (
                make_history(
                    cards=[
                        make_card_contract(phase=phase) for phase in ("TM", "TA", "lv")
                    ]
                ),
                AS_OF,
            ),
            (make_card_summary_report(Living=1, Terminated=0), AS_OF),
        ),
        [
            (0, "Cards", "NumberOfTerminated", None, 2),
            (1, "Cards", "NumberOfLiving", 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected tests' jobs. These small jobs spend most of their time waiting, so run them concurrently."""
    jobs = discover_batch_jobs()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        tables, _, columns, predicate = EXAMPLES[name]
        return collect_sorted(
            jobs[name](spark, write_tables(base_dir / name, **tables)).filter(
                predicate
            ),
            *columns,
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_example, name) for name in selected_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_worked_example(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name].expected
    ]
    assert results[name].result() == expected
