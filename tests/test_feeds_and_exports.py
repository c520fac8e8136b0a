"""Tests for scoring with feed-specific settings, scorecard storage, and exporting the archive as requests."""

import json
import math
from dataclasses import replace
from datetime import date, datetime

import pytest

from scoreloom.plans.intake.export import export_reports
from scoreloom.plans.scoring.archive import score_archive
from scoreloom.plans.scoring.requests import score_feed
from scoreloom.scorecard import ScoreScaling
from scoreloom.sources.scorecards import read_scorecards, write_scorecard
from tests.builders import (
    AS_OF,
    CHAMPION_SCORECARD,
    make_archive_tables,
    make_contract,
    make_history,
    payload,
    make_profile,
    make_request_rows,
    make_scorecard_tables,
    write_tables,
)
from tests.support import sample_data_dir, collect_sorted


def test_feed_parses_custom_dates_and_masks_cards_at_least_184_days_stale(
    spark, tmp_path
):
    def make_card(last_update: str | None, balance: int) -> dict:
        return make_contract(
            [make_profile("2025-02", residual_amount=balance)],
            credit_limit=1000,
            last_update=last_update,
        )

    fresh = make_card("15092024", 500)
    stale = make_card("14092024", 900)
    histories = [
        make_history(cards=cards)
        for cards in (
            [fresh, stale, make_card(None, 1)],
            [stale],
            [make_card("1012030", 500)],
        )
    ]
    raw_dates = [
        "17/03/2025",
        "7/03/2025",
        " 17/03/2025",
        "30/02/2025",
        "17/03/0000",
        "17/03/+2025",
    ]
    requests = make_request_rows(
        *map(payload, histories),
        *(payload({}, as_of=raw_date) for raw_date in raw_dates),
    )
    scores_df = score_feed(spark, write_tables(tmp_path, score_requests=requests)).drop(
        "customer_id", "probability"
    )
    as_of = datetime.fromisoformat(AS_OF)
    assert collect_sorted(scores_df) == [
        (0, as_of, None, 2, 0.5, 0.02, 577),
        (1, as_of, None, 1, -1, 0, 583),
        (2, as_of, None, 0, 0.5, 0.02, 577),
        (3, datetime(2025, 3, 17), None, 0, -1, -1, 574),
        *(
            (report_id, None, "bad_time", None, None, None, None)
            for report_id in range(4, 9)
        ),
    ]


def test_read_scorecards_ignores_any_number_of_orphan_bins(spark, tmp_path):
    tables = make_scorecard_tables(CHAMPION_SCORECARD)
    tables["scorecard_bins"] += [
        tables["scorecard_bins"][0] | {"model_name": f"gone {n}"} for n in range(10_001)
    ]
    assert read_scorecards(spark, write_tables(tmp_path, **tables)) == [
        CHAMPION_SCORECARD
    ]


def test_write_scorecard_rejects_custom_scaling(spark, tmp_path):
    with pytest.raises(ValueError, match="own scaling"):
        write_scorecard(
            spark,
            replace(CHAMPION_SCORECARD, scaling=ScoreScaling(offset=500)),
            str(tmp_path),
        )


def test_export_nests_raw_values_and_quarantines_invalid_rows(spark, tmp_path):
    def drop_null_fields(pairs: list[tuple]) -> dict:
        assert len(dict(pairs)) == len(pairs)
        return {key: value for key, value in pairs if value is not None}

    profiles = [make_profile("2025-2", status="N/A")] * 2
    cards = [
        make_contract(
            profiles, contract_code=f"K{n}", credit_limit="[1]", total_amount=1.5
        )
        for n in range(11)
    ]
    counters = {"A": {"b": {"c": 'Zoë "\\\n'}, "b-": "", "": {"": "1"}}, "Z": "null"}
    expected = {
        "Contract": {"Cards": {"GrantedContract": cards, "Summary": {"N": "2"}}},
        **counters,
    }
    headers = [
        (n, customer, AS_OF, date(2025, 3, 17))
        for n, customer in enumerate(["C1", "C2", ""])
    ]
    archive = make_archive_tables([expected, {}, {}], headers)
    archive["report_contracts"][0]["remaining_amount"] = math.nan
    archive["report_counters"] += [
        (0, path, "1")
        for path in ("A.b", "Contract", "Contract.Cards.GrantedContract.x")
    ]
    orphan_profile = {"family": "Cards", "contract_pos": 20, "status": "3"}
    archive["report_profiles"] += [orphan_profile | {"report_id": n} for n in (0, 0, 2)]
    archive["report_profiles"] += [
        orphan_profile | {"report_id": 0, "family": "Leases"}
    ]
    cards.append({"Profiles": [{"Status": "3"}] * 2})

    populated_report, empty_report = collect_sorted(
        export_reports(spark, write_tables(tmp_path, **archive), str(tmp_path / "out"))
    )
    exported = json.loads(
        populated_report[1],
        object_pairs_hook=drop_null_fields,
        parse_constant=pytest.fail,
    )
    assert exported == json.loads(payload(expected))
    assert populated_report[2:] == (5, 12, 24, 583)
    assert (json.loads(empty_report[1]), *empty_report[2:]) == (
        json.loads(payload({}, "C2")),
        0,
        0,
        0,
        574,
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "set_aside")), "table", "error"
    ) == [
        *[("report_counters", "contract_path")] * 2,
        ("report_counters", "counter_below"),
        ("report_headers", "no_customer"),
        ("report_profiles", "no_usable_report"),
        ("report_profiles", "unknown_family"),
    ]


def test_exported_report_scores_match_archive_scores(spark):
    data_dir = sample_data_dir("sf0.001")
    scores = [
        collect_sorted(job(spark, data_dir), "report_id", "score")
        for job in (export_reports, score_archive)
    ]
    assert scores[0] == scores[1]
