"""Score tables that are updated incrementally across runs."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CHALLENGER, CHAMPION
from scoreloom.functions.periods import date_array, month_start
from scoreloom.operators.features import compute_report_features
from scoreloom.operators.frames import split_by_time
from scoreloom.operators.pruning import KeyBloomFilter
from scoreloom.operators.scoring import with_score
from scoreloom.operators.shares import repartition_by_size
from scoreloom.plans.inputs import InputTables
from scoreloom.sources.merge_table import MergeTable
from scoreloom.sources.monthly_table import MonthlyTable
from scoreloom.storage import materialize, new_temp_path


def customer_scores_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of latest scores per customer. Ties prefer the higher report ID, then 'request' to 'archive'."""
    return MergeTable(
        spark,
        f"{output_dir}/customer_scores",
        ["customer_id"],
        ["as_of", "report_id", "origin"],
    )


def upsert_customer_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHAMPION,
    batches: int = 3,
) -> DataFrame:
    """Upsert each customer's latest score from batches of requests, after an initial load from the archive.

    Late-arriving requests never overwrite a newer score. Reruns and replayed batches are idempotent.
    """
    inputs = InputTables(spark, data_dir)
    scorecard = inputs.scorecard(model_name)
    table = customer_scores_table(
        spark, output_dir or new_temp_path(spark, "upsert_customer_scores")
    )

    def build_score_records(
        scores: DataFrame, origin: str, *extra_columns: str
    ) -> DataFrame:
        columns = (
            "customer_id",
            "report_id",
            "as_of",
            F.lit(origin).alias("origin"),
            "probability",
            "score",
        )
        return scores.select(*columns, *extra_columns)

    if not table.exists():
        table.merge(build_score_records(inputs.archive_scores(scorecard), "archive"))
    requests = build_score_records(
        inputs.request_scores(scorecard), "request", "received_at"
    )
    for batch in split_by_time(
        requests, "received_at", batches, inputs.raw("score_requests")
    ):
        table.merge(batch.drop("received_at"))
    return table.read()


def backfill_table(
    spark: SparkSession, output_dir: str, model_name: str
) -> MonthlyTable:
    """Return the table of archive scores for one model, partitioned by as-of month."""
    schema = "report_id bigint, as_of_month date, model_name string, probability double, score bigint"
    return MonthlyTable(
        spark, output_dir, "scores", schema, month="as_of_month", source=model_name
    )


def backfill_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_name: str = CHALLENGER,
    months_per_step: int = 24,
    max_months: int | None = None,
    redo_month: date | None = None,
) -> DataFrame:
    """Rescore the archive with a new model into the `scores` table, partitioned by as-of month.

    Each run processes only pending months, oldest first, up to `max_months` if set. Completed batches are
    preserved if the run is interrupted. If `redo_month` is set, only that month is overwritten instead. Returns
    the current contents of the table.
    """
    inputs = InputTables(spark, data_dir)
    table = backfill_table(spark, output_dir, model_name)
    scorecard = inputs.scorecard(model_name)
    completed_months = table.finished_months()
    month_col = month_start(F.col("as_of")).alias(table.month)
    model_col = F.lit(model_name).alias("model_name")
    if redo_month:
        pending_months = [redo_month.replace(day=1)]
    else:
        pending_months = sorted(
            {
                month
                for (month,) in inputs.reports.select(month_col).distinct().collect()
            }
            - completed_months
        )[:max_months]

    batches = [
        pending_months[start : start + months_per_step]
        for start in range(0, len(pending_months), months_per_step)
    ]
    for batch_months, tables in zip(batches, iter_archive_batches(inputs, batches)):
        scores = with_score(compute_report_features(*tables), scorecard)
        table.write_months(
            scores.select("report_id", month_col, model_col, "probability", "score"),
            batch_months,
        )
    return table.read()


def iter_archive_batches(
    inputs: InputTables, batches: Sequence[Sequence[date]]
) -> Iterator[list[DataFrame]]:
    """Yield the reports for each batch of as-of months, with the counters, contracts and profiles they may need.

    Archive data is read once, and unrelated rows are pruned before any shuffle. With multiple batches, staged data is
    partitioned by batch so each reads only its own rows. That write sorts within each task, so task size is bounded
    by repartitioning first.
    """
    batch_ids = F.lit(
        [
            batch_id
            for batch_id, batch_months in enumerate(batches)
            for _ in batch_months
        ]
    )
    batch_id_col = F.map_from_arrays(date_array(chain(*batches)), batch_ids)[
        month_start(F.col("as_of"))
    ]
    reports = materialize(
        inputs.reports.withColumn("step", batch_id_col).dropna(subset="step")
    )
    # Report IDs tend to cluster by month, so pushing this range filter down to Parquet skips most of the archive.
    in_id_range = F.col("report_id").between(
        *map(F.lit, reports.agg(F.min("report_id"), F.max("report_id")).first())
    )
    bloom_filter = KeyBloomFilter(reports, "report_id")
    child_tables = [
        bloom_filter.apply(df.filter(in_id_range))
        for df in (inputs.counters, inputs.contracts, inputs.profiles)
    ]
    if len(batches) == 1:
        yield [reports, *child_tables]
        return
    report_batches = reports.select("report_id", "step")
    staged = [
        materialize(
            repartition_by_size(df, ["report_id"]).join(report_batches, "report_id"),
            "step",
        )
        for df in child_tables
    ]
    for batch_id in range(len(batches)):
        yield [
            df.filter(F.col("step") == batch_id).drop("step")
            for df in (reports, *staged)
        ]


def staged_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHALLENGER,
    trial_months: int = 6,
) -> DataFrame:
    """Run a backfill in three stages: a trial on the oldest months, the remaining months, then the latest month again.

    The latest month is reprocessed because it may have received new reports during the earlier stages.
    """
    output_dir = output_dir or new_temp_path(spark, "backfill_scores")
    run_backfill = partial(backfill_scores, spark, data_dir, output_dir, model_name)
    run_backfill(max_months=trial_months)
    run_backfill()
    return run_backfill(
        redo_month=max(
            backfill_table(spark, output_dir, model_name).finished_months(),
            default=None,
        )
    )
