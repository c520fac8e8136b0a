"""Tests for jobs that write tables, covering reruns, replays and recovery from partial failures."""

import gzip
import json
from datetime import date
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom import storage
from scoreloom.operators.history import CONTRACT_FIELDS, PROFILE_FIELDS, REPORT_TABLES
from scoreloom.plans.inputs import InputTables
from scoreloom.plans.intake.requests import ingest_reports
from scoreloom.plans.portfolio.contracts import merge_contract_history
from scoreloom.plans.scoring.requests import score_report_files
from scoreloom.plans.scoring.stored import (
    iter_archive_batches,
    backfill_scores,
    upsert_customer_scores,
)
from scoreloom.scorecard import InvalidScorecardError
from scoreloom.sources.merge_table import MergeTable
from scoreloom.sources.monthly_table import MonthlyTable
from scoreloom.sources.report_files import read_report_files
from scoreloom.storage import materialize, get_shared_dir, write_table
from tests.builders import (
    make_archive_tables,
    make_contract,
    make_df,
    make_history,
    payload,
    make_request_rows,
    make_reference_history,
    write_tables,
)
from tests.support import collect_sorted

VERSIONED_SCHEMA = "k string, version int, value string"


def list_parquet_files(table_dir: Path) -> set[Path]:
    return set(table_dir.glob("*=*/*.parquet"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_rerun_overwrites_table_and_backs_up_previous_version(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "scores")
    assert write_table(spark.range(1), str(tmp_path), "scores").count() == 1
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_failed_rerun_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "scores")
    with pytest.raises(PySparkException):
        write_table(
            spark.range(1).select(F.raise_error("made-up outage").cast("long")),
            str(tmp_path),
            "scores",
        )
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 3


def test_merge_compacts_in_tiers_and_expires_only_current_writer_dirs(spark, tmp_path):
    MergeTable(spark, str(tmp_path), ["k"], ["version"]).merge(
        make_df(spark, VERSIONED_SCHEMA, [("first", 0, None)])
    )
    previous_run_paths = set(tmp_path.iterdir())
    table = MergeTable(spark, str(tmp_path), ["k"], ["version"], fold_at=2)
    for version in range(5):
        table.merge(make_df(spark, VERSIONED_SCHEMA, [("a", version, None)]))
    assert collect_sorted(table.read()) == [("a", 4, None), ("first", 0, None)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert (
        previous_run_paths < set(tmp_path.iterdir())
        and len(list(tmp_path.glob("0*"))) == 5
    )


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [("a", 1, "old"), ("b", 2, "only")],
        [("a", 3, None), (None, 1, "no key")],
        [("a", 2, "late")],
    ]
    for index, ordered_batches in enumerate(list(permutations(batches))[::2]):
        table = MergeTable(
            spark, str(tmp_path / str(index)), ["k"], ["version"], fold_at=2
        )
        for batch in (*ordered_batches, ordered_batches[0]):
            table.merge(make_df(spark, VERSIONED_SCHEMA, batch))
        assert collect_sorted(table.read()) == [
            (None, 1, "no key"),
            ("a", 3, None),
            ("b", 2, "only"),
        ]


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["k"], ["version"])
    table.merge(make_df(spark, VERSIONED_SCHEMA, [("a", 1, "kept")]))
    updates = make_df(spark, VERSIONED_SCHEMA, [("a", 2, "newer")])
    with pytest.raises(PySparkException):
        table.merge(
            updates.repartition(2).withColumn(
                "value", F.raise_error(F.col("value")).cast("string")
            )
        )
    writer_without_marker = updates.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "0000000009-snapshot"))
    assert collect_sorted(table.read()) == [("a", 1, "kept")]

    table.merge(updates)
    assert collect_sorted(table.read()) == [("a", 2, "newer")]


def test_late_request_does_not_overwrite_newer_score(spark, tmp_path):
    def upsert(run_name: str, *payloads: str) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / run_name,
            score_requests=make_request_rows(*payloads),
            **make_archive_tables([{}]),
        )
        return collect_sorted(
            upsert_customer_scores(spark, data_dir, str(tmp_path / "out")),
            "customer_id",
            "origin",
            "score",
        )

    assert upsert("first", payload(make_reference_history(), as_of="2025-03-16")) == [
        ("C1", "archive", 574)
    ]
    merged = upsert("second", payload(make_reference_history()), payload({}, "C2"))
    assert merged == [("C1", "request", 530), ("C2", "request", 574)]


def test_history_merge_is_idempotent_and_quarantines_unmatched_profiles(
    spark, messy_dir, tmp_path
):
    first_result = collect_sorted(
        merge_contract_history(spark, messy_dir, str(tmp_path), batches=1)
    )
    assert (
        collect_sorted(
            merge_contract_history(spark, messy_dir, str(tmp_path), batches=2)
        )
        == first_result
    )
    errors = collect_sorted(
        spark.read.parquet(str(tmp_path / "unmatched_profiles")), "error"
    )
    assert set(errors) == {("no_contract",), ("no_code",), ("no_month",)}


def test_backfill_resumes_and_reprocesses_individual_months(spark, messy_dir, tmp_path):
    expected = collect_sorted(
        backfill_scores(spark, messy_dir, str(tmp_path / "whole"))
    )
    output_dir = str(tmp_path / "parts")
    scores_dir = tmp_path / "parts" / "scores"

    partial_scores = backfill_scores(spark, messy_dir, output_dir, max_months=2)
    assert set(collect_sorted(partial_scores, "as_of_month")) == {
        (date(2024, 3, 1),),
        (date(2024, 6, 1),),
    }
    partial_run_files = list_parquet_files(scores_dir)
    assert collect_sorted(backfill_scores(spark, messy_dir, output_dir)) == expected
    full_run_files = list_parquet_files(scores_dir)
    assert partial_run_files < full_run_files

    assert collect_sorted(backfill_scores(spark, messy_dir, output_dir)) == expected
    assert list_parquet_files(scores_dir) == full_run_files
    assert (
        collect_sorted(
            backfill_scores(spark, messy_dir, output_dir, redo_month=date(2024, 6, 15))
        )
        == expected
    )
    assert {
        path.parent.name for path in list_parquet_files(scores_dir) ^ full_run_files
    } == {"as_of_month=2024-06-01"}


@pytest.mark.parametrize("moves_before_stop", range(4))
def test_interrupted_partition_overwrite_leaves_month_complete_or_pending(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    schema = "id bigint, month date"
    months = [date(2024, 1, 1), date(2024, 2, 1)]
    table = MonthlyTable(spark, str(tmp_path), "scores", schema, "month", "model")
    rows = list(enumerate(months))
    table.write_months(make_df(spark, schema, rows), months)
    original_move = storage._move
    allowed_moves = iter(range(moves_before_stop))

    def move_or_fail(*args) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("made-up outage")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(storage, "_move", move_or_fail)
        table.write_months(make_df(spark, schema, rows[1:]), months[1:])
    if months[1] not in table.finished_months():
        table.write_months(make_df(spark, schema, rows[1:]), months[1:])
    assert collect_sorted(table.read()) == rows and table.finished_months() == set(
        months
    )


@pytest.mark.parametrize("steps", [[[3]], [[1, 2], [7]]])
def test_backfill_batch_contains_only_profiles_for_its_months(spark, tmp_path, steps):
    headers = [
        (index, "C1", f"2024-{index % 12 + 1:02d}-05", date(2025, 1, 1))
        for index in range(120)
    ]
    archive = make_archive_tables([make_reference_history()] * len(headers), headers)
    inputs = InputTables(spark, write_tables(tmp_path, **archive))
    batches = iter_archive_batches(
        inputs, [[date(2024, month, 1) for month in step] for step in steps]
    )
    assert [tables[-1].count() for tables in batches] == [
        len(archive["report_profiles"]) // 12 * len(s) for s in steps
    ]


def test_backfill_supports_extreme_dates_and_rejects_model_change(spark, tmp_path):
    as_of_dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    headers = [
        (index, "C1", as_of, date(2024, 1, 1))
        for index, as_of in enumerate(as_of_dates)
    ]
    data_dir = write_tables(tmp_path, report_headers=headers)
    output_dir = str(tmp_path / "out")
    scores = backfill_scores(spark, data_dir, output_dir, months_per_step=2)
    assert collect_sorted(scores, "as_of_month") == [
        (date(1, 1, 1),),
        (date(1582, 10, 1),),
        (date(9999, 12, 1),),
    ]
    with pytest.raises(ValueError, match="begun with 'challenger'"):
        backfill_scores(spark, data_dir, output_dir, "champion")


def test_ingestion_is_idempotent_and_empty_tables_keep_schema(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        score_requests=make_request_rows(payload({"a": 1}), "made-up gateway timeout"),
    )
    for _ in range(2):
        counts = ingest_reports(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted(counts) == [(0, None, 1, 0, 0), (1, "bad_json", 0, 0, 0)]
    tables = {
        name: spark.read.parquet(str(tmp_path / "out" / name)) for name in REPORT_TABLES
    }
    assert set(CONTRACT_FIELDS) < set(tables["contracts"].columns)
    assert set(PROFILE_FIELDS) < set(tables["profiles"].columns)
    assert collect_sorted(tables["quarantine"], "payload") == [
        ("made-up gateway timeout",)
    ]


def test_score_report_files_writes_responses_and_quarantines_invalid_payloads(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "tables")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    (input_dir / "older").mkdir(parents=True)
    zero_term_history = make_history(
        loans=make_contract(
            [], phase="LV", total_instalments=0, remaining_instalments=3
        )
    )
    # One line and one file are intentionally malformed.
    lines = [
        payload({}, "twice"),
        "",
        "{",
        payload(zero_term_history, "endless", "2025-03-17 10:30:00.000001"),
    ]
    truncated_payload = payload({}, "cut", indent=2)[:-9]
    (input_dir / "day.jsonl").write_text("\r\n".join(lines))
    (input_dir / "worked.json").write_text(
        payload(make_reference_history(), "Zoë", indent=2, ensure_ascii=False),
        encoding="utf-8",
    )
    (input_dir / "older" / "copy").write_text(payload({}, "twice", indent=2))
    (input_dir / "older" / "cut.json").write_text(truncated_payload)

    for _ in range(2):
        results = score_report_files(spark, data_dir, str(input_dir), str(output_dir))
        assert collect_sorted(results, "customer_id", "error", "score") == [
            (None, "bad_json", None),
            (None, "bad_json", None),
            ("Zoë", None, 530),
            ("endless", None, 567),
            ("twice", "duplicate", None),
            ("twice", "duplicate", None),
        ]

    def read_json_output(name: str) -> list[dict]:
        lines = [
            line
            for file in (output_dir / name).glob("*.json")
            for line in file.read_bytes().splitlines()
        ]
        return [json.loads(line, parse_constant=pytest.fail) for line in lines]

    responses = {
        response["customer_id"]: response for response in read_json_output("responses")
    }
    assert responses["Zoë"]["points"]["pct_rm_term_lv"] == 66.56
    assert responses["endless"]["features"]["pct_rm_term_lv"] == "Infinity"
    assert responses["endless"]["as_of"] == "2025-03-17T10:30:00.000001"
    assert truncated_payload in [
        document["payload"] for document in read_json_output("quarantine")
    ]


def test_report_file_format_is_detected_from_content_only(spark, tmp_path):
    line = payload({})
    indented = payload({}, indent=2)
    lines = [line, line, payload({}, "C2")]
    mostly_malformed = ["{", "made-up junk", line, "]"]
    payloads_by_file = {
        **dict.fromkeys(
            [
                "part-00000.json",
                "_lines",
                "plain.gz",
                "packed.gz",
                ".hidden/deep/a",
                "x.gz/a",
            ],
            lines,
        ),
        **dict.fromkeys(["_17.json", ".18", "x.jsonl/a.json", "_a=b"], [indented]),
        "mostly-broken": mostly_malformed,
        "one-list": [f"[\n{line}\n]"],
        "one-line": [f"{line}\n"],
        "indented-lines": [f" {line}\n {line}"],
        "blank": [],
    }
    for name, payloads in payloads_by_file.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        content = "\n".join(payloads).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name == "packed.gz" else content
        )
    (tmp_path / "_SUCCESS").write_text(line)
    actual = [
        (file.split(f"{tmp_path}/")[1], text)
        for file, text in read_report_files(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == sorted(
        (name, text) for name, payloads in payloads_by_file.items() for text in payloads
    )


def test_invalid_scorecard_produces_no_output(spark, messy_dir, tmp_path):
    with pytest.raises(InvalidScorecardError):
        score_report_files(
            spark, messy_dir, str(tmp_path), str(tmp_path / "out"), "draft"
        )
    with pytest.raises(InvalidScorecardError):
        backfill_scores(spark, messy_dir, str(tmp_path / "out"), "draft")
    assert not (tmp_path / "out").exists()
