"""Tests for streaming jobs, covering late data, restarts and replayed micro-batches."""

import re
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.operators.features import WINDOWED_FEATURES
from scoreloom.plans.inputs import InputTables
from scoreloom.plans.intake.requests import ingest_reports
from scoreloom.plans.scoring.requests import score_reports
from scoreloom.sources.merge_table import MergeTable
from scoreloom.sources.tables import SCHEMAS, table_path
from scoreloom.streaming import intake
from scoreloom.streaming.features import ProfileFeatureStream
from scoreloom.streaming.intake import IngestStream, RequestBurstStream
from scoreloom.streaming.job import StreamJob, read_table_stream
from scoreloom.streaming.scoring import (
    CustomerScoreTracker,
    DailyMonitor,
    ReportDeduplicationStream,
    OutcomeJoinStream,
    ScoreStream,
)
from tests.builders import (
    CHAMPION_SCORECARD,
    RECEIVED_AT,
    make_archive_tables,
    make_arrow_table,
    payload,
    make_reference_history,
    write_tables,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_table,
    collect_sorted,
    session_settings,
)

# The empty history scores 574 and the reference history scores 530.
EMPTY, WORKED = {}, make_reference_history()


def ingest_batch(job: StreamJob, **rows_by_table: list) -> None:
    """Write one new input file per table, then run the job from its checkpoint until it terminates."""
    input_dir = Path(job.output_dir) / "inbox"
    for table in job.reads:
        (input_dir / table).mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows),
            input_dir / table / f"{uuid.uuid4()}.parquet",
        )
    job.start(
        *(
            read_table_stream(job.spark, str(input_dir / table), table)
            for table in job.reads
        )
    ).awaitTermination()


def ingest_batch_with_crash_recovery(
    job: StreamJob, patch_target: object, write_func_name: str, **rows_by_table: list
) -> None:
    """Ingest a batch, inject a failure after the named write function first succeeds, then restart the job."""
    original_write = getattr(patch_target, write_func_name)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(patch_target, write_func_name, write_then_fail)
        ingest_batch(job, **rows_by_table)
    ingest_batch(job)


def request(report_id: int, offset_minutes: float, raw_payload: str | None) -> tuple:
    return report_id, RECEIVED_AT + timedelta(minutes=offset_minutes), raw_payload


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def test_streaming_scores_match_batch_scores_across_restarts(
    spark, messy_dir, tmp_path
):
    job = ScoreStream(spark, str(tmp_path), CHAMPION_SCORECARD)
    requests = read_stored_rows(messy_dir, "score_requests")
    ingest_batch(job, score_requests=requests[1::2])
    ingest_batch(job, score_requests=requests[::2])
    ingest_batch(job)
    assert_same_table(job.result().toArrow(), score_reports(spark, messy_dir).toArrow())


def test_ingestion_recovers_from_failure_between_table_writes_without_duplicates(
    spark, messy_dir, tmp_path
):
    job = IngestStream(spark, str(tmp_path / "stream"))
    requests = read_stored_rows(messy_dir, "score_requests")
    ingest_batch(job, score_requests=requests[:30])
    ingest_batch_with_crash_recovery(
        job, intake, "write_table", score_requests=requests[30:]
    )

    ingest_reports(spark, messy_dir, str(tmp_path / "batch"))
    for name, table in job.tables().items():
        assert_same_table(
            table.toArrow(),
            spark.read.parquet(str(tmp_path / "batch" / name)).toArrow(),
        )
    assert sum(
        map(sum, collect_sorted(job.result(), "report_rows", "quarantined"))
    ) == len(requests)


def test_deduplication_keeps_latest_received_report_regardless_of_processing_order(
    spark, tmp_path
):
    job = ReportDeduplicationStream(spark, str(tmp_path), CHAMPION_SCORECARD)
    retried_payload = payload(EMPTY, "C2")
    ingest_batch(
        job,
        score_requests=[
            request(1, 9, payload(WORKED)),
            request(2, 0, retried_payload),
            request(3, 0, None),
        ],
    )
    earlier_request = request(4, 1, payload(EMPTY, as_of="2025-03-17T10:30:00Z"))
    ingest_batch_with_crash_recovery(
        job,
        MergeTable,
        "merge",
        score_requests=[earlier_request, request(5, 0, retried_payload)],
    )
    reports = job.result().drop("as_of", "probability")
    assert collect_sorted(reports) == [
        ("C1", 2, 4, 1, 530, True),
        ("C2", 2, 2, 5, 574, False),
    ]


def test_late_requests_are_aggregated_by_received_date(spark, tmp_path):
    job = DailyMonitor(spark, str(tmp_path), CHAMPION_SCORECARD)
    minutes_per_year = 365 * 24 * 60
    ingest_batch(
        job,
        score_requests=[
            request(1, 0, payload(WORKED)),
            request(2, minutes_per_year, None),
        ],
    )
    ingest_batch(
        job,
        score_requests=[
            request(3, 1, payload(EMPTY)),
            request(4, 2, payload(EMPTY, None)),
        ],
    )
    assert collect_sorted(job.result().drop("received_date", "mean_probability")) == [
        (1, 1, 0, 0, 0, 0, None),
        (3, 0, 1, 0, 2, 1, 552.0),
    ]


def test_customer_state_handles_out_of_order_requests_and_ignores_replays(
    spark, tmp_path
):
    job = CustomerScoreTracker(spark, str(tmp_path), CHAMPION_SCORECARD)
    columns = ["requests", "score", "previous_score", "alert"]
    initial_requests = [
        request(5, 0, payload(WORKED)),
        request(6, 0, payload(WORKED, as_of="2025-03-10")),
    ]
    ingest_batch_with_crash_recovery(
        job,
        MergeTable,
        "merge",
        score_requests=[*initial_requests, request(7, 0, payload(EMPTY, "C2"))],
    )
    assert collect_sorted(job.result(), *columns) == [
        (1, 574, None, False),
        (2, 530, 530, False),
    ]

    intermediate_request = request(8, 0, payload(EMPTY, as_of="2025-03-12"))
    superseded_request = request(1, 0, payload(EMPTY))
    ingest_batch_with_crash_recovery(
        job,
        MergeTable,
        "merge",
        score_requests=[intermediate_request, superseded_request],
    )
    assert collect_sorted(job.result(), *columns) == [
        (1, 574, None, False),
        (4, 530, 574, True),
    ]


def test_late_request_merges_adjacent_bursts(spark, tmp_path):
    job = RequestBurstStream(spark, str(tmp_path))
    raw_payload = payload(EMPTY)
    offset_past_gap = 240 + 1 / 60_000
    ingest_batch(
        job,
        score_requests=[
            request(index, offset, raw_payload)
            for index, offset in enumerate([0, 60, 170, 180, offset_past_gap])
        ],
    )
    assert collect_sorted(job.result(), "requests", "applications") == [(2, 1), (2, 1)]

    late_request = request(8, 110, payload(EMPTY, as_of="soon"))
    ingest_batch(
        job,
        score_requests=[
            late_request,
            request(9, 1, payload(EMPTY, as_of="2025-01-01")),
        ],
    )
    assert collect_sorted(job.result()) == [
        ("C1", RECEIVED_AT, RECEIVED_AT + timedelta(hours=3), 6, 2)
    ]


def test_outcomes_join_to_requests_regardless_of_arrival_order(spark, tmp_path):
    job = OutcomeJoinStream(spark, str(tmp_path), CHAMPION_SCORECARD)
    as_of = datetime(2025, 3, 17, 10, 30)
    window_end = as_of + timedelta(days=365)
    microsecond = timedelta(microseconds=1)
    unmatched = [
        (1, as_of - microsecond, 1),
        (1, window_end + microsecond, 1),
        (1, None, 1),
        (1, as_of, -1),
        (2, as_of, 1),
    ]
    ingest_batch(job, loan_outcomes=[(1, as_of, 0), *unmatched])
    ingest_batch(job, score_requests=[request(1, 0, payload(WORKED))])
    ingest_batch(
        job, loan_outcomes=[(1, as_of, 0), (1, window_end, 1), (1, window_end, 1)]
    )
    assert collect_sorted(job.result(), "defaulted", "days_on_book", "score") == [
        (0, 0, 530),
        (1, 365, 530),
    ]


def test_incremental_profile_features_match_batch_features(spark, messy_dir, tmp_path):
    inputs = InputTables(spark, messy_dir)
    profiles = read_stored_rows(messy_dir, "report_profiles")
    job = ProfileFeatureStream(spark, str(tmp_path), inputs.reports, inputs.contracts)
    ingest_batch(job, report_profiles=profiles[:-60])
    ingest_batch_with_crash_recovery(
        job, MergeTable, "merge", report_profiles=profiles[-60:]
    )

    counts = (
        inputs.profiles.groupBy("report_id")
        .count()
        .withColumnRenamed("count", "profile_rows")
    )
    expected = counts.join(
        inputs.features.select("report_id", *WINDOWED_FEATURES), "report_id"
    )
    assert_same_table(job.result().toArrow(), expected.toArrow())


@pytest.mark.parametrize(
    ("all_keys", "salts", "shuffles"), [("true", 1, 4), ("false", 2, 3)]
)
def test_streaming_profile_join_partitions_scale_with_archive_size(
    spark, tmp_path, monkeypatch, capsys, all_keys, salts, shuffles
):
    archive = make_archive_tables([WORKED] * 30)
    contracts, profiles = archive["report_contracts"], archive["report_profiles"]
    contracts += [
        contracts[0],
        contracts[0] | {"report_id": None},
        contracts[1] | {"contract_pos": None},
    ]
    profiles += [
        profiles[0],
        *(profiles[0] | {key: None} for key in ("report_id", "family", "contract_pos")),
        {},
    ]
    data_dir = write_tables(tmp_path / "tables", **archive)
    inputs = InputTables(spark, data_dir)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table(SCHEMAS["report_profiles"], profiles), input_dir / "0.parquet"
    )

    def run_stream(rows_per_task: int) -> tuple[str, pa.Table]:
        monkeypatch.setattr("scoreloom.operators.shares.ROWS_PER_TASK", rows_per_task)
        job = ProfileFeatureStream(
            spark,
            str(tmp_path / str(rows_per_task)),
            inputs.reports,
            inputs.contracts,
            salts,
        )
        query = job.start(read_table_stream(spark, str(input_dir), "report_profiles"))
        query.awaitTermination()
        query.explain()
        return capsys.readouterr().out, job.result().toArrow()

    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.requireAllClusterKeysForCoPartition": all_keys,
    }
    with session_settings(spark, LARGE_DATA_CONFIG | settings):
        (_, baseline), (plan, repartitioned) = run_stream(1 << 20), run_stream(
            2 * len(contracts) * salts
        )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*salt#\d+, (\d+)\)", plan
    )
    assert len(partition_counts) == shuffles and min(map(int, partition_counts)) >= 10
    assert re.search(r"ShuffledHashJoin .*contract_pos.*BuildRight", plan)
    assert_same_table(repartitioned, baseline)


def test_each_profile_batch_updates_state_only_for_affected_reports(spark, tmp_path):
    archive = make_archive_tables([WORKED] * 30)
    inputs = InputTables(spark, write_tables(tmp_path / "tables", **archive))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_id in range(10):
        rows = [
            row
            for index, row in enumerate(archive["report_profiles"])
            if (row["report_id"] + index % 2 * 5) % 10 == batch_id
        ]
        pq.write_table(
            make_arrow_table(SCHEMAS["report_profiles"], rows),
            input_dir / f"{batch_id}.parquet",
        )
    job = ProfileFeatureStream(
        spark, str(tmp_path / "out"), inputs.reports, inputs.contracts, salts=2
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        query = job.start(
            read_table_stream(
                spark, str(input_dir), "report_profiles", files_per_batch=1
            )
        )
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [6] * 10
    assert (
        collect_sorted(job.result().drop("report_id"))
        == [pytest.approx((17, 0.066, 3, 300, 0.9, 1, 450))] * 30
    )
