"""Small synthetic input tables in which nearly every row contains an edge case or data quality issue."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

from scoreloom.definitions import FAMILIES
from tests.builders import (
    CHALLENGER_SCORECARD,
    CHAMPION_SCORECARD,
    make_archive_tables,
    make_contract,
    make_history,
    payload,
    make_profile,
    make_scorecard_tables,
    write_tables,
)

CUSTOMERS = ["walk-in"] * 8 + [
    "a",
    "A",
    " a",
    "007",
    "7",
    "é",
    "￮",
    "\U0001f600",
    "Null",
    "",
    "null",
    None,
]
CONTRACT_CODES = [
    *(f"K{number}" for number in range(6)),
    "k1",
    "K1 ",
    12,
    "",
    "null",
    None,
]
VALID_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00+09:30",
    "2024-03-31",
    "2024-06-30 23:59:59.999999",
    "2024-07-01T00:00:00Z",
    "2024-08-01 12:00:00.25",
    "2024-11-03 01:30:00",
    "2025-01-31 08:00:00",
]
INVALID_TIMESTAMPS = [
    "soon",
    "2024-02-30",
    "2024-05-01 24:00:00",
    "0000-01-01",
    " 2024-05-01",
    "2024-05-01Z",
    "",
    None,
]
INVALID_NUMBERS = ["N/A", "NaN", "Infinity", "1e999", "1,200", "1d", "", None]
EDGE_CASE_NUMBERS = [0, 0, "0", -35, " 7.50 ", ".5", "1.2E+03", "01", *INVALID_NUMBERS]
RAW_DATES = [
    "01032024",
    1122024,
    "15062024",
    "30122025",
    "10092023",
    "31022024",
    "00000000",
    "2024-03-01",
    "null",
    None,
]
# Intentionally malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "[]",
    "7",
    "timeout",
    '{"contract_info": {"customer_id": "a"',
    "{} {}",
    "{}",
]


def write_messy_tables(output_dir: Path, seed: int = 7, num_reports: int = 150) -> str:
    rng = random.Random(seed)
    headers = [
        (
            report_id,
            rng.choice(CUSTOMERS),
            _random_timestamp(rng),
            date(2024, rng.randint(8, 12), 1),
        )
        for report_id in range(num_reports)
    ]
    archive = make_archive_tables(
        [generate_messy_history(rng) for _ in headers], headers
    )
    for name in ("report_headers", "report_contracts"):
        archive[name] = [row for row in archive[name] if rng.random() > 0.05]
    for name in ("report_contracts", "report_profiles"):
        archive[name] += [
            row | {"family": "Leases"}
            for row in archive[name]
            if row["family"] == "Cards"
        ][:20]
    archive["report_profiles"] += rng.sample(archive["report_profiles"], 200)
    rng.shuffle(archive["report_profiles"])

    json_customer_ids = [*CUSTOMERS, 7, 7.5, True]
    payloads = [
        payload(
            generate_messy_history(rng),
            rng.choice(json_customer_ids),
            _random_timestamp(rng),
            indent=rng.choice([None, 1]),
        )
        for _ in range(num_reports // 2)
    ]
    payloads += [
        *payloads[:5],
        *MALFORMED_PAYLOADS,
        *map(payload, [None, {}, [], "none", {"Contract": 3}]),
    ]
    # Half of the requests share their id with an archived report.
    first_id = num_reports - len(payloads) // 2
    requests = [
        (
            first_id + index,
            datetime(2025, 1, 30) + timedelta(minutes=30 * rng.randrange(150)),
            raw_payload,
        )
        for index, raw_payload in enumerate(payloads)
    ]
    observation_times = [
        None,
        *(
            datetime(2024, 3, 10, 2, 30) + timedelta(days=days)
            for days in (-1, 0, 90, 91, 200, 365, 366)
        ),
    ]
    outcomes = [
        (
            rng.randrange(2 * num_reports),
            rng.choice(observation_times),
            rng.choice([0, 0, 0, 0, 1, -1, 2, None]),
        )
        for _ in range(6 * num_reports)
    ]
    scorecards = make_scorecard_tables(
        CHAMPION_SCORECARD,
        CHALLENGER_SCORECARD,
        replace(CHALLENGER_SCORECARD, name="late", valid_from=datetime(2024, 7, 1)),
        replace(CHAMPION_SCORECARD, name="Late", valid_from=datetime(2024, 7, 1)),
        replace(
            CHAMPION_SCORECARD,
            name="draft",
            binnings=CHAMPION_SCORECARD.binnings[1:],
            valid_from=datetime(2024, 8, 1),
        ),
    )
    return write_tables(
        output_dir,
        score_requests=requests,
        loan_outcomes=outcomes,
        **archive,
        **scorecards,
    )


def _random_timestamp(rng: random.Random) -> str | None:
    return rng.choice(VALID_TIMESTAMPS if rng.random() > 0.1 else INVALID_TIMESTAMPS)


def _random_number(rng: random.Random, max_value: int) -> object:
    return (
        rng.choice([int, str])(rng.randint(1, max_value))
        if rng.random() > 0.3
        else rng.choice(EDGE_CASE_NUMBERS)
    )


def _random_list_encoding(rng: random.Random, items: list) -> object:
    """Randomly choose one of the list encodings used by the credit bureau."""
    encodings = [
        items,
        items,
        items,
        [None, *items, "null", [{}]],
        items[0] if items else "",
        '[{"Status": "5"}]',
    ]
    return rng.choice(encodings)


def _random_profile(rng: random.Random) -> dict:
    year = rng.choice(
        ["2024"] * 12 + [2024, "2025", "2022", "24", "0000", 2024.0, None]
    )
    month = rng.choice(
        [
            *range(1, 13),
            *(f"{number:02d}" for number in range(1, 9)),
            "13",
            "0",
            " 3",
            "",
        ]
    )
    amounts = {
        name: _random_number(rng, 997)
        for name in ("residual_amount", "utilization", "granted", "guaranteed_amount")
    }
    flag = rng.choice(["0", 1, "", True, 1.0])
    return make_profile(
        "-",
        ref_year=year,
        ref_month=month,
        status=_random_number(rng, 3),
        default_flag=flag,
        **amounts,
    )


def _random_contract(rng: random.Random) -> dict:
    return make_contract(
        _random_list_encoding(
            rng, [_random_profile(rng) for _ in range(rng.randint(0, 12))]
        ),
        contract_code=rng.choice(CONTRACT_CODES),
        financing_type=rng.choice(["22", "22", "23", 23, "41", 41, "41 ", "041", None]),
        phase=rng.choice(["LV", "LV", "LV", "TM", "TA", "lv", "null"]),
        start_date=rng.choice(RAW_DATES),
        last_update=rng.choice(RAW_DATES),
        credit_limit=rng.choice([1009, "1009.0", "2003", 0, "N/A"]),
        total_amount=rng.choice([1201, 1201, "77777", -601, 0, "NaN", "Infinity"]),
        total_instalments=rng.choice([12, "7", 0, 0, "null"]),
        remaining_amount=_random_number(rng, 900),
        remaining_instalments=_random_number(rng, 7),
    )


def generate_messy_history(rng: random.Random) -> dict:
    history = make_history(
        *(
            _random_list_encoding(
                rng, [_random_contract(rng) for _ in range(rng.randint(0, 4))]
            )
            for _ in FAMILIES
        )
    )
    for family in FAMILIES:
        counters = rng.sample(
            ["NumberOfTerminated", "NumberOfRenounced", "NumberOfLiving"],
            rng.randint(0, 3),
        )
        history["Contract"][family]["Summary"] = {
            counter: _random_number(rng, 3) for counter in counters
        }
    undeclared_fields = {
        "Terminated": {
            "a": {"b": {"c": {"d": {"e": {"Count": _random_number(rng, 4)}}}}}
        },
        "Other": {
            "terminatedByLender": 5,
            "Count": 1,
            "count": "2",
            "Empty": {},
            "odd `key` \"'?": None,
        },
        "AllTerminated": True,
        "Notices": [{"Terminated": 9, "Tags": [[{"deep": 1}], "x"]}],
        "report_id": "霧",
    }
    return history | dict(
        rng.sample(sorted(undeclared_fields.items()), rng.randint(0, 3))
    )
