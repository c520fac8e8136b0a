"""Typed tables, features and scores used as job inputs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import cleaning
from scoreloom.operators.document_features import with_document_features
from scoreloom.operators.envelope import accepted, parse_requests, filter_rejected
from scoreloom.operators.features import model_profiles, compute_report_features
from scoreloom.operators.performance import with_label
from scoreloom.operators.profiles import attach_as_of, join_profiles
from scoreloom.operators.scoring import with_score
from scoreloom.operators.shares import estimate_partition_count
from scoreloom.scorecard import Scorecard
from scoreloom.sources.scorecards import read_scorecard
from scoreloom.sources.tables import read_repartitioned, read_table


class InputTables:
    """Lazy views over a data directory. Each table is loaded only when a job accesses it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, time_pattern: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.time_pattern = time_pattern

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def scorecard(self, model_name: str) -> Scorecard:
        return read_scorecard(self.spark, self.data_dir, model_name)

    @cached_property
    def requests(self) -> DataFrame:
        """All scoring requests, parsed and validated."""
        return parse_requests(
            read_repartitioned(self.spark, self.data_dir, "score_requests"),
            self.time_pattern,
        )

    @cached_property
    def headers(self) -> DataFrame:
        """All archived headers, including invalid ones."""
        return cleaning.clean_headers(self.raw("report_headers"))

    @cached_property
    def reports(self) -> DataFrame:
        """Valid archived reports: those with a customer and an as-of time."""
        return accepted(self.headers).select(
            "report_id", "customer_id", "as_of", "process_date"
        )

    @cached_property
    def unusable_headers(self) -> DataFrame:
        return filter_rejected(self.headers).drop("as_of")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.raw("loan_outcomes")

    @cached_property
    def counters(self) -> DataFrame:
        return cleaning.clean_counters(self.raw("report_counters"))

    @cached_property
    def contracts(self) -> DataFrame:
        return cleaning.clean_contracts(self.raw("report_contracts"))

    @cached_property
    def profiles(self) -> DataFrame:
        return cleaning.clean_profiles(
            read_repartitioned(self.spark, self.data_dir, "report_profiles")
        )

    @cached_property
    def profile_tasks(self) -> int | None:
        """The partition count for repartitioning `enriched_profiles` by report, or None to leave it to Spark."""
        return estimate_partition_count(self.raw("report_profiles"), ["report_id"])

    @cached_property
    def dated_profiles(self) -> DataFrame:
        """Profiles of valid reports, with their month lag."""
        return attach_as_of(self.profiles, self.reports)

    @cached_property
    def enriched_profiles(self) -> DataFrame:
        """Profiles of valid reports, with their month lag and contract attributes."""
        return join_profiles(
            self.profiles, self.reports, self.contracts, self.profile_tasks
        )

    @cached_property
    def model_profiles(self) -> DataFrame:
        """`enriched_profiles` restricted to the values used by the model."""
        return model_profiles(self.profiles, self.reports, self.contracts)

    @cached_property
    def features(self) -> DataFrame:
        """The nine model features for every valid archived report."""
        return compute_report_features(
            self.reports, self.counters, self.contracts, self.profiles
        )

    @cached_property
    def labelled_features(self) -> DataFrame:
        """Features and `label` for reports with a known loan outcome."""
        return with_label(self.features, self.outcomes, "inner")

    def archive_scores(self, scorecard: Scorecard) -> DataFrame:
        return with_score(self.features, scorecard)

    def request_scores(self, scorecard: Scorecard) -> DataFrame:
        """Return the accepted requests with their features and score."""
        return with_score(with_document_features(accepted(self.requests)), scorecard)
