"""Shared components for streaming jobs: file sources, checkpointing, and append and upsert sinks."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from scoreloom.operators.envelope import parse_requests
from scoreloom.sources.merge_table import MergeTable
from scoreloom.sources.report_files import is_not_blank
from scoreloom.sources.tables import SCHEMAS

BATCH_ID = "batch_id"


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema."""
    return (
        _build_file_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def read_json_lines_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read JSON Lines files from a directory as a stream of requests.

    The files contain no IDs, so `report_id` is a hash of the file path and the line's position, and `received_at` is
    the file modification time. Large files are still split across tasks.
    """

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(count)
        for batch in batches:
            line_numbers = [
                next(counters[split]) for split in batch["split"].to_pylist()
            ]
            yield batch.append_column("line", pa.array(line_numbers, pa.int64()))

    lines_df = (
        _build_file_reader(spark, files_per_batch)
        .text(input_dir)
        .filter(is_not_blank(F.col("value")))
    )
    requests = lines_df.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("value").alias("payload"),
    )
    numbered_df = requests.mapInArrow(
        add_line_numbers,
        "split long, received_at timestamp_ntz, payload string, line long",
    )
    return numbered_df.select(
        F.xxhash64("split", "line").alias("report_id"), "received_at", "payload"
    )


def _build_file_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one output directory."""

    # Names of the input tables that `start` expects as streams, in argument order.
    reads: Sequence[str] = ("score_requests",)

    def __init__(
        self, spark: SparkSession, output_dir: str, time_pattern: str | None = None
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.time_pattern = time_pattern

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger `interval` (e.g. '1 minute'), process available data and stop."""
        writer = self._writer(*streams).option(
            "checkpointLocation", self.path("progress")
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result, read from its stored output."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _parse(self, requests: DataFrame) -> DataFrame:
        return parse_requests(requests, self.time_pattern)

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose metadata log provides exactly-once output."""
        return df.writeStream.format("parquet").option("path", self.path(name))

    def _keyed_table(self, name: str, *keys: str) -> MergeTable:
        """Return a table that keeps the row from the latest batch for each key. See `upsert_stream`."""
        return MergeTable(self.spark, self.path(name), keys, precedence=[BATCH_ID])


def upsert_stream(table: MergeTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table, writing only the groups updated in each micro-batch.

    Replays are idempotent because a replayed batch writes identical rows.
    """
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(
            batch_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        )
    )


def salt(num_salts: int, *columns: str) -> Column:
    """Hash rows into `num_salts` salt buckets. Spark cannot optimize skewed joins in stateful streaming queries."""
    return F.pmod(F.hash(*columns), F.lit(num_salts))


def replicate_with_salt(df: DataFrame, num_salts: int) -> DataFrame:
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
