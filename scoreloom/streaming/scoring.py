"""Streaming jobs over scored requests. Scoring is stateless, so stateful operators can follow it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.functions.credit import BAND_POINTS
from scoreloom.operators.document_features import with_document_features
from scoreloom.operators.envelope import BAD_JSON, BAD_TIME, MISSING_CUSTOMER, accepted
from scoreloom.operators.performance import filter_known_outcomes
from scoreloom.operators.scoring import (
    flatten_responses,
    build_request_responses,
    with_score,
)
from scoreloom.scorecard import Scorecard
from scoreloom.sources.merge_table import MergeTable
from scoreloom.streaming.job import (
    BATCH_ID,
    StreamJob,
    replicate_with_salt,
    salt,
    upsert_stream,
)

# Outcomes are matched to a request for this long after its as-of time.
_OUTCOME_PERIOD = "INTERVAL 365 DAYS"
# Number of bits needed to represent any as-of time as microseconds since year 1.
_TIME_BITS = 59


class ScoringJob(StreamJob):
    """Base class for streaming jobs that score requests with one scorecard and the feed settings of `score_reports`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        scorecard: Scorecard,
        time_pattern: str | None = None,
        fresh_months: int | None = None,
    ):
        super().__init__(spark, output_dir, time_pattern)
        self.scorecard = scorecard
        self.fresh_months = fresh_months

    def _score(self, parsed: DataFrame) -> DataFrame:
        return with_score(
            with_document_features(parsed, self.fresh_months), self.scorecard
        )


class ScoreStream(ScoringJob):
    """Appends one response or error per request to the `scores` table."""

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        responses = build_request_responses(
            self._parse(requests), self.scorecard, fresh_months=self.fresh_months
        )
        return self._append_to("scores", responses)

    def result(self) -> DataFrame:
        return flatten_responses(self.spark.read.parquet(self.path("scores")))


class ReportDeduplicationStream(ScoringJob):
    """Deduplicates retries and corrections, keeping the latest score per customer and as-of time."""

    @property
    def _reports(self) -> MergeTable:
        return self._keyed_table("reports", "customer_id", "as_of")

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        scored = self._score(accepted(self._parse(requests))).withColumn(
            "digest", F.sha2("payload", 256)
        )
        delivery = F.struct("received_at", "report_id", "probability", "score")
        reports = scored.groupBy("customer_id", "as_of").agg(
            F.count("*").alias("deliveries"),
            F.min(delivery)["report_id"].alias("first_report_id"),
            *(
                F.max(delivery)[name].alias(name)
                for name in ("report_id", "probability", "score")
            ),
            (F.min("digest") != F.max("digest")).alias("corrected"),
        )
        return upsert_stream(self._reports, reports)

    def result(self) -> DataFrame:
        return self._reports.read().drop(BATCH_ID)


class DailyMonitor(ScoringJob):
    """Tracks request volume, errors, empty credit histories and mean score per received date."""

    @property
    def _days(self) -> MergeTable:
        return self._keyed_table("days", "received_date")

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        error = F.col("error")
        daily_metrics = (
            self._score(self._parse(requests))
            .groupBy(F.col("received_at").cast("date").alias("received_date"))
            .agg(
                F.count("*").alias("requests"),
                *(
                    F.count_if(error == name).alias(name)
                    for name in (BAD_JSON, MISSING_CUSTOMER, BAD_TIME)
                ),
                F.count_if(error.isNull()).alias("scored"),
                F.count_if(error.isNull() & ~F.col("has_history")).alias("no_history"),
                F.avg(F.when(error.isNull(), F.col("score"))).alias("mean_score"),
                F.avg(F.when(error.isNull(), F.col("probability"))).alias(
                    "mean_probability"
                ),
            )
        )
        return upsert_stream(self._days, daily_metrics)

    def result(self) -> DataFrame:
        return self._days.read().drop(BATCH_ID)


class CustomerScoreTracker(ScoringJob):
    """Tracks each customer's two latest scores and alerts when the odds of default have doubled.

    Per-customer state is a count and a fixed number of max aggregates in Spark's state store. A micro-batch reads state
    only for its own customers, and partial aggregation reduces a hot key to one row per task before the shuffle.
    """

    @property
    def _customers(self) -> MergeTable:
        return self._keyed_table("customers", "customer_id")

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        # Spark has no second-largest aggregate. At the highest bit where the two latest timestamps differ, the previous
        # request has a 0 and the latest a 1, so the previous request is the max over all requests with a 0 at that bit.
        request = F.struct("as_of", "report_id", "score")
        as_of_micros = F.timestamp_diff(
            "MICROSECOND", F.lit("0001-01-01").cast("timestamp_ntz"), "as_of"
        )
        candidates = F.array(
            *(
                F.max(F.when(F.getbit("ticks", F.lit(bit)) == 0, request))
                for bit in range(_TIME_BITS)
            )
        )
        scored = self._score(accepted(self._parse(requests))).withColumn(
            "ticks", as_of_micros
        )
        states = scored.groupBy("customer_id").agg(
            F.count("*").alias("requests"),
            F.max(request).alias("newest"),
            candidates.alias("rivals"),
        )
        previous_score = F.array_max(
            F.filter("rivals", lambda x: x["as_of"] < F.col("newest.as_of"))
        )["score"]
        alert = F.coalesce(
            previous_score - F.col("newest.score") >= BAND_POINTS, F.lit(False)
        )
        columns = (
            "newest.as_of",
            "newest.score",
            previous_score.alias("previous_score"),
            alert.alias("alert"),
        )
        return upsert_stream(
            self._customers, states.select("customer_id", "requests", *columns)
        )

    def result(self) -> DataFrame:
        return self._customers.read().drop(BATCH_ID)


class OutcomeJoinStream(ScoringJob):
    """Joins each distinct first-year loan outcome to its request's score, regardless of arrival order.

    By default the join state stores each request once. To handle skew, `salts` spreads a loan's outcomes over that many
    tasks, at the cost of replicating every request once per salt.
    """

    reads = ("score_requests", "loan_outcomes")

    def __init__(self, *args, salts: int = 1, **kwargs):
        super().__init__(*args, **kwargs)
        self.salts = salts

    def _writer(self, requests: DataFrame, outcomes: DataFrame) -> DataStreamWriter:
        scores = self._score(accepted(self._parse(requests))).select(
            "report_id", "as_of", "probability", "score"
        )
        distinct_outcomes = (
            filter_known_outcomes(outcomes)
            .dropna(subset="observed_at")
            .dropDuplicates()
        )
        as_of = F.col("as_of")
        matches = (
            distinct_outcomes.withColumn("salt", salt(self.salts, "observed_at"))
            .join(replicate_with_salt(scores, self.salts), ["report_id", "salt"])
            .filter(
                F.col("observed_at").between(as_of, as_of + F.expr(_OUTCOME_PERIOD))
            )
            .select(
                *outcomes.columns,
                F.datediff("observed_at", as_of).alias("days_on_book"),
                "probability",
                "score",
            )
        )
        return self._append_to("matches", matches)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("matches"))
