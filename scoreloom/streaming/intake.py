"""Streaming jobs that process raw requests and need no scorecard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.operators.history import (
    CHILD_COUNT_COLUMNS,
    REPORT_TABLES,
    build_nested_reports,
    split_report_tables,
    count_stored_rows,
)
from scoreloom.sources.merge_table import MergeTable
from scoreloom.storage import cached, list_completed_dirs, materialize, write_table
from scoreloom.streaming.job import BATCH_ID, StreamJob, upsert_stream


class IngestStream(StreamJob):
    """Parses requests into the report, counter, contract, profile and quarantine tables.

    Each micro-batch writes its own partition in every table. A batch that fails between table writes is replayed
    on restart and overwrites only its own partitions.
    """

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        return build_nested_reports(self._parse(requests)).writeStream.foreachBatch(
            self._store
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, df in split_report_tables(batch_df).items():
                write_table(df, self.path(name), f"{BATCH_ID}={batch_id}")

    def tables(self) -> dict[str, DataFrame]:
        """Read the output tables, including only batches that have been fully written to all of them."""
        completed_batches = set.intersection(
            *(
                set(list_completed_dirs(self.spark, self.path(name)))
                for name in REPORT_TABLES
            )
        )
        return {
            name: self.spark.read.parquet(
                *(self.path(f"{name}/{batch}") for batch in sorted(completed_batches))
            )
            for name in REPORT_TABLES
        }

    def result(self) -> DataFrame:
        """Return each table's row count by received date."""
        error = F.col("error")
        return (
            count_stored_rows(self.tables())
            .groupBy(F.col("received_at").cast("date").alias("received_date"))
            .agg(
                F.count_if(error.isNull()).alias("report_rows"),
                *(F.sum(name).alias(name) for name in CHILD_COUNT_COLUMNS.values()),
                F.count(error).alias("quarantined"),
            )
        )


class RequestBurstStream(StreamJob):
    """Detects bursts: two or more requests from one customer, with gaps of at most one hour.

    Requests in the same clock hour always belong to the same burst, so the stream stores only aggregates per
    customer, hour and as-of time. These are sessionized into bursts at read time. Late requests therefore never
    require rewriting stored bursts, and each customer adds at most 24 hourly buckets per day.
    """

    @property
    def _calls(self) -> MergeTable:
        return self._keyed_table("calls", "customer_id", "hour", "as_of")

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        epoch_hour = F.unix_date(F.col("received_at").cast("date")) * 24 + F.hour(
            "received_at"
        )
        request_stats_df = (
            self._parse(requests)
            .dropna(subset="customer_id")
            .groupBy("customer_id", epoch_hour.alias("hour"), "as_of")
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                F.count("*").alias("requests"),
            )
        )
        return upsert_stream(self._calls, request_stats_df)

    def result(self) -> DataFrame:
        request_stats_df = self._calls.read()
        time_range_aggs = F.min("first_at").alias("first_at"), F.max("last_at").alias(
            "last_at"
        )
        customer_window = Window.partitionBy("customer_id").orderBy("hour")
        is_new_burst = F.col("first_at") > F.lag("last_at").over(
            customer_window
        ) + F.expr("INTERVAL 1 HOUR")
        hourly_df = (
            request_stats_df.groupBy("customer_id", "hour")
            .agg(*time_range_aggs)
            .withColumn("after_pause", is_new_burst)
        )
        burst_ids_df = hourly_df.select(
            "customer_id",
            "hour",
            F.count_if("after_pause").over(customer_window).alias("burst"),
        )
        return (
            request_stats_df.join(materialize(burst_ids_df), ["customer_id", "hour"])
            .groupBy("customer_id", "burst")
            .agg(
                *time_range_aggs,
                F.sum("requests").alias("requests"),
                F.count_distinct("as_of").alias("applications"),
            )
            .filter(F.col("requests") > 1)
            .drop("burst")
        )
