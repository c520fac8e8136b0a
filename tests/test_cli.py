"""Tests for the command-line interface."""

import shutil
from datetime import date

import pytest

from scoreloom import cli
from scoreloom.sources.tables import table_path
from tests.builders import (
    payload,
    make_request_rows,
    make_reference_history,
    write_tables,
)
from tests.support import collect_sorted


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        score_requests=make_request_rows(payload(make_reference_history())),
    )


def test_batch_job_prints_result(spark, data_dir, capsys):
    cli.main(["extract_envelope", "--data-dir", data_dir])
    assert "2025-03-17 10:30:00" in capsys.readouterr().out


def test_batch_job_parses_typed_options_and_saves_result(spark, messy_dir, tmp_path):
    path_args = [
        "--data-dir",
        messy_dir,
        "--output-dir",
        str(tmp_path / "out"),
        "--save-to",
        str(tmp_path / "saved"),
    ]
    cli.main(
        [
            "backfill_scores",
            "--model-name",
            "late",
            "--redo-month",
            "2024-06-01",
            *path_args,
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert set(collect_sorted(saved_df, "as_of_month", "model_name")) == {
        (date(2024, 6, 1), "late")
    }


def test_streaming_job_processes_available_data_and_terminates(
    spark, data_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    shutil.copy(table_path(data_dir, "score_requests"), input_dir)
    cli.main(
        [
            "score_stream",
            "--data-dir",
            data_dir,
            "--score-requests",
            str(input_dir),
            "--output-dir",
            str(output_dir),
        ]
    )
    assert collect_sorted(spark.read.parquet(str(output_dir / "scores")), "score") == [
        (530,)
    ]


def test_streaming_job_reads_json_lines(spark, data_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "day.jsonl").write_text(
        f"{payload(make_reference_history())}\n\n{payload({})}\n{payload({})}\n"
    )
    path_args = [
        "--data-dir",
        data_dir,
        "--score-requests",
        str(input_dir),
        "--output-dir",
        str(output_dir),
    ]
    cli.main(["score_stream", "--json-lines", *path_args])
    scores = dict(
        collect_sorted(
            spark.read.parquet(str(output_dir / "scores")), "report_id", "score"
        )
    )
    assert sorted(scores.values()) == [530, 574, 574]


def test_streaming_job_applies_feed_options(spark, data_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "day").write_text(
        payload(make_reference_history(), as_of="17.03.2025")
    )
    path_args = [
        "--data-dir",
        data_dir,
        "--score-requests",
        str(input_dir),
        "--output-dir",
        str(output_dir),
    ]
    cli.main(
        [
            "score_stream",
            "--json-lines",
            "--time-pattern",
            "dd.MM.yyyy",
            "--fresh-months",
            "6",
            *path_args,
        ]
    )
    assert collect_sorted(
        spark.read.parquet(str(output_dir / "scores")), "stale_cards", "score"
    ) == [(2, 545)]


def test_error_lists_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["score_report_files", "--data-dir", "tables"])
    assert "required: --input-dir, --output-dir" in capsys.readouterr().err
