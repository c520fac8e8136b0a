"""Tests for request validation and history flattening. Malformed payloads are intentional."""

import json
from datetime import date, datetime
from functools import reduce

from scoreloom.operators import history as nested
from scoreloom.operators.envelope import accepted, flag_duplicates, parse_requests
from scoreloom.operators.root_fields import (
    REQUIRED_PATHS,
    summarize_root_fields,
    pivot_root_fields,
)
from tests.builders import (
    make_contract,
    make_df,
    make_history,
    payload,
    make_profile,
    make_request_rows,
)
from tests.support import collect_sorted


def parse_payloads(spark, *payloads):
    return parse_requests(
        make_df(spark, "score_requests", make_request_rows(*payloads))
    )


def build_report_tables(spark, *histories):
    return nested.split_report_tables(
        nested.build_nested_reports(parse_payloads(spark, *map(payload, histories)))
    )


def test_payload_must_be_single_json_object(spark):
    valid = payload({})
    malformed = [
        None,
        "",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid},1]",
        f"[{valid}]",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.replace("{}", "NaN"),
        valid.replace("{}", "01"),
        json.dumps(valid),
        "null",
    ]
    envelopes = collect_sorted(
        parse_payloads(spark, *malformed),
        "customer_id",
        "as_of",
        "has_history",
        "error",
    )
    assert envelopes == [(None, None, None, "bad_json")] * len(malformed)
    assert collect_sorted(parse_payloads(spark, f"\r\n {valid}\t\n"), "error") == [
        (None,)
    ]


def test_envelope_reports_first_validation_error(spark):
    requests = parse_payloads(
        spark,
        payload({}, "", "soon"),
        payload({}, "C1", "soon"),
        "{}",
        payload({}, None, "2025-01-02"),
    )
    assert collect_sorted(requests, "report_id", "customer_id", "as_of", "error") == [
        (0, None, None, "no_customer"),
        (1, "C1", None, "bad_time"),
        (2, None, None, "no_customer"),
        (3, None, datetime(2025, 1, 2), "no_customer"),
    ]


def test_customer_id_must_be_string_or_integer(spark):
    cases = [("007", "007"), (-7, "-7"), (10**25, str(10**25)), ("true", "true")]
    cases += [(7.0, None), (True, None), (["a"], None)]
    cases += [(-(10**39) - 1, str(-(10**39) - 1)), (f'":{10**20}', f'":{10**20}')]
    requests = parse_payloads(spark, *(payload({}, raw_id) for raw_id, _ in cases))
    assert collect_sorted(requests, "report_id", "customer_id") == [
        (index, expected) for index, (_, expected) in enumerate(cases)
    ]


def test_large_ids_require_integer_literals_and_large_counters_stay_numeric(spark):
    literals = [
        "1000000000000000000001.0",
        "1000000000000000000001e0",
        "0.1000000000000000000001",
        "0" + "1" * 20,
    ]
    requests = parse_payloads(
        spark, *(payload({}).replace('"C1"', literal) for literal in literals)
    )
    assert [error for _, error in collect_sorted(requests, "report_id", "error")] == [
        "no_customer"
    ] * 3 + ["bad_json"]
    assert collect_sorted(
        build_report_tables(spark, {"n": 10**40})["counters"], "kind", "value"
    ) == [("number", 1e40)]


def test_unpaired_surrogates_do_not_fail_job(spark):
    cases = [
        ("a\ud800", "a?"),
        ("\udc00\ud800", "??"),
        ("\U0001f600", "\U0001f600"),
        (r"\ud800", r"\ud800"),
    ]
    requests = parse_payloads(
        spark,
        *(payload({}, raw_id) for raw_id, _ in cases),
        payload({"a": {"\ud800": 1, "\ud801": 2}}),
    )
    nested_rows = nested.build_nested_reports(requests).orderBy("report_id").collect()
    assert [row.customer_id or row.error for row in nested_rows] == [
        *(expected for _, expected in cases),
        "bad_json",
    ]


def test_keys_are_case_sensitive(spark):
    assert collect_sorted(
        parse_payloads(spark, payload({}).replace("customer_id", "Customer_ID")),
        "error",
    ) == [("no_customer",)]


def test_has_history_requires_non_empty_object(spark):
    requests = parse_payloads(
        spark, *map(payload, [{"a": None}, {}, None, [{"a": 1}], '{"a": 1}'])
    )
    assert [
        flag for _, flag in collect_sorted(requests, "report_id", "has_history")
    ] == [True, False, False, False, False]


def test_counters_cover_all_value_types_without_traversing_lists(spark):
    fields = {
        "A": {"n": 2.5, "s": " 3", "junk": "x", "empty": {}},
        "b": True,
        "l": [{"n": 1}],
        "z": None,
        "": {"": 1},
    }
    assert collect_sorted(
        build_report_tables(spark, fields)["counters"], "path", "kind", "value"
    ) == [
        (".", "number", 1.0),
        ("A.junk", "string", None),
        ("A.n", "number", 2.5),
        ("A.s", "string", 3.0),
        ("b", "boolean", None),
        ("l", "list", None),
        ("z", "null", None),
    ]


def test_counters_are_extracted_at_any_depth(spark):
    depths = [1, 4, 5, 12, 13, 45, 300]
    histories = [
        reduce(lambda inner, _: {"k": inner}, range(depth), depth) for depth in depths
    ]
    counters = collect_sorted(
        build_report_tables(spark, *histories)["counters"], "value", "path"
    )
    assert counters == [(depth, ".".join("k" * depth)) for depth in depths]


def test_non_object_children_are_skipped_without_dropping_siblings(spark):
    january = make_profile("2025-01")
    march = make_profile("2025-3")
    cards = [
        "null",
        make_contract([None, january, 5, [january], march]),
        None,
        make_contract(json.dumps([january]), contract_code="K2"),
        make_contract(january, contract_code=""),
        {},
    ]
    tables = build_report_tables(
        spark,
        make_history(
            cards=cards,
            loans=json.dumps(make_contract([])),
            overdrafts=make_contract([]),
        ),
    )
    assert collect_sorted(
        tables["contracts"], "family", "contract_pos", "contract_key"
    ) == [
        ("Cards", 0, "C1_K1"),
        ("Cards", 1, "C1_K2"),
        ("Cards", 2, None),
        ("Cards", 3, None),
        ("NonInstalments", 0, "C1_K1"),
    ]
    assert collect_sorted(
        tables["profiles"], "contract_pos", "profile_pos", "month"
    ) == [
        (0, 0, date(2025, 1, 1)),
        (0, 1, date(2025, 3, 1)),
        (2, 0, date(2025, 1, 1)),
    ]


def test_large_report_is_not_truncated(spark):
    profiles = [
        make_profile(f"{year}-{month}", status="1")
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    assert (
        build_report_tables(spark, make_history(loans=[make_contract(profiles)] * 900))[
            "profiles"
        ].count()
        == 900 * 24
    )


def test_duplicates_are_detected_across_timestamp_formats(spark):
    timestamps = [
        "2025-01-02",
        "2025-01-02T00:00:00Z",
        "2025-01-02 00:00:00.000001",
        "soon",
        "soon",
    ]
    flagged = flag_duplicates(
        parse_payloads(
            spark, *(payload({}, "C1", timestamp) for timestamp in timestamps)
        )
    )
    errors = [error for _, error in collect_sorted(flagged, "report_id", "error")]
    assert errors == ["duplicate", "duplicate", None, "bad_time", "bad_time"]


def test_pivot_adds_required_columns_and_resolves_case_insensitive_name_collisions(
    spark,
):
    fields = {"Other": {"Count": 1, "count": "two", "Tags": ["a"]}, "report_id": False}
    wide_df = pivot_root_fields(accepted(parse_payloads(spark, payload(fields))))
    assert wide_df.first().asDict() == {
        "report_id": 0,
        "customer_id": "C1",
        "Other.Count": "1",
        "Other.count~": "two",
        "report_id~": "false",
        **dict.fromkeys(REQUIRED_PATHS.values()),
    }


def test_pivot_creates_column_for_every_path_at_high_cardinality(spark):
    renounced = {"Contract": {"Cards": {"Summary": {"NumberOfRenounced": "2"}}}}
    rare_fields = {f"rare{index}": "" for index in range(2100)}
    wide_df = pivot_root_fields(
        accepted(
            parse_payloads(
                spark, payload({**rare_fields, **renounced}), payload({"rare0": None})
            )
        )
    )
    assert set(wide_df.columns) == {
        "report_id",
        "customer_id",
        *REQUIRED_PATHS.values(),
        *rare_fields,
    }
    summary = summarize_root_fields(wide_df)
    assert collect_sorted(summary, "report_id", "cards_renounced", "other_fields") == [
        (0, 2, 2100),
        (1, None, 0),
    ]
