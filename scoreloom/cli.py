"""Command-line interface with one subcommand per batch or streaming job."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from scoreloom.definitions import CHAMPION
from scoreloom.plans.catalog import Job, discover_batch_jobs
from scoreloom.plans.inputs import InputTables
from scoreloom.session import build_session
from scoreloom.streaming.features import ProfileFeatureStream
from scoreloom.streaming.intake import IngestStream, RequestBurstStream
from scoreloom.streaming.job import StreamJob, read_json_lines_stream, read_table_stream
from scoreloom.streaming.scoring import (
    CustomerScoreTracker,
    DailyMonitor,
    ReportDeduplicationStream,
    OutcomeJoinStream,
    ScoreStream,
    ScoringJob,
)

STREAM_JOBS = {
    "score_stream": ScoreStream,
    "stream_customer_state": CustomerScoreTracker,
    "stream_daily_monitor": DailyMonitor,
    "stream_distinct_reports": ReportDeduplicationStream,
    "stream_ingest": IngestStream,
    "stream_outcome_join": OutcomeJoinStream,
    "stream_profile_features": ProfileFeatureStream,
    "stream_request_bursts": RequestBurstStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="scoreloom", description="Credit-report features and scores on Spark."
    )
    dispatch_job(
        parser, dict(sorted(discover_batch_jobs().items())) | STREAM_JOBS, argv
    )


def dispatch_job(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Job | type[StreamJob]],
    argv: Sequence[str] | None,
) -> None:
    """Register a subcommand for each job, parse `argv` and run the selected job."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        (_add_stream_options if inspect.isclass(job) else _add_batch_options)(
            command, job
        )
    options = vars(parser.parse_args(argv))
    options.pop("run")(build_session(), **options)


def _add_batch_options(command: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after the Spark session."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        kwargs = (
            {"action": "store_true"}
            if arg_type is bool
            else {"type": date.fromisoformat if arg_type is date else arg_type}
        )
        required = parameter.default is parameter.empty
        command.add_argument(
            _to_cli_flag(parameter.name),
            required=required,
            default=parameter.default,
            **kwargs
        )
    command.add_argument(
        "--save-to",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )
    command.set_defaults(run=partial(_run_batch, job))


def _add_stream_options(command: argparse.ArgumentParser, job: type[StreamJob]) -> None:
    for table in job.reads:
        command.add_argument(
            _to_cli_flag(table),
            required=True,
            help="the folder in which this table's Parquet files arrive",
        )
    command.add_argument(
        "--output-dir",
        required=True,
        help="the folder for the job's tables and its progress",
    )
    if issubclass(job, ScoringJob | ProfileFeatureStream):
        command.add_argument(
            "--data-dir",
            required=True,
            help="the folder with the tables that are read whole",
        )
    if issubclass(job, ScoringJob):
        command.add_argument("--model-name", default=CHAMPION)
        command.add_argument(
            "--fresh-months",
            type=int,
            help="mask cards that were last updated longer ago",
        )
    if "score_requests" in job.reads:
        command.add_argument(
            "--time-pattern",
            help="a further format for the as-of time, such as dd/MM/yyyy",
        )
    if job in (OutcomeJoinStream, ProfileFeatureStream):
        command.add_argument(
            "--salts",
            type=int,
            default=1,
            help="over how many tasks to spread a hot join key",
        )
    if job.reads == ("score_requests",):
        command.add_argument(
            "--json-lines",
            action="store_true",
            help="requests arrive as JSON lines, not as Parquet",
        )
    command.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)
    command.set_defaults(run=partial(_run_stream, job))


def _run_batch(
    job: Job, spark: SparkSession, save_to: str | None, **options: object
) -> None:
    result_df = job(spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=False)


def _run_stream(
    job_type: type[StreamJob],
    spark: SparkSession,
    output_dir: str,
    **options: typing.Any
) -> None:
    job_kwargs = {
        name: options[name]
        for name in ("time_pattern", "fresh_months", "salts")
        if name in options
    }
    if issubclass(job_type, ScoringJob):
        scorecard = InputTables(spark, options["data_dir"]).scorecard(
            options["model_name"]
        )
        job = job_type(spark, output_dir, scorecard, **job_kwargs)
    elif job_type is ProfileFeatureStream:
        inputs = InputTables(spark, options["data_dir"])
        job = ProfileFeatureStream(
            spark, output_dir, inputs.reports, inputs.contracts, **job_kwargs
        )
    else:
        job = job_type(spark, output_dir, **job_kwargs)
    if options.get("json_lines"):
        streams = [
            read_json_lines_stream(
                spark, options["score_requests"], options["files_per_batch"]
            )
        ]
    else:
        streams = [
            read_table_stream(spark, options[table], table, options["files_per_batch"])
            for table in job.reads
        ]
    job.start(*streams, interval=options["interval"]).awaitTermination()


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
