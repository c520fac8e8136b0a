"""Export the flat archive tables as JSON reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.definitions import CHAMPION
from scoreloom.operators.document_features import with_document_features
from scoreloom.operators.envelope import accepted, parse_requests, filter_rejected
from scoreloom.operators.export import (
    flag_counters,
    flag_families,
    estimate_payload_partitions,
    build_report_payloads,
)
from scoreloom.operators.frames import left_join_by_report, union_by_name
from scoreloom.operators.history import contract_list
from scoreloom.operators.scoring import with_score
from scoreloom.plans.inputs import InputTables
from scoreloom.storage import materialize, new_temp_path, write_table


def export_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHAMPION,
) -> DataFrame:
    """Rebuild each valid archived report as a JSON request payload that any scorer of raw requests can replay.

    Writes the payloads to the `payloads` table and excluded rows to `set_aside`, with the rejection reason. Returns
    each stored payload with its counters, plus the contract count, profile count and score from replaying it.
    """
    inputs = InputTables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "export_reports")
    scorecard = inputs.scorecard(model_name)
    headers = accepted(inputs.headers)
    validators = {
        "report_counters": flag_counters,
        "report_contracts": flag_families,
        "report_profiles": flag_families,
    }
    num_partitions = estimate_payload_partitions(*map(inputs.raw, validators))
    validators["report_counters"] = partial(flag_counters, tasks=num_partitions)
    child_tables = {
        name: validate(inputs.raw(name)) for name, validate in validators.items()
    }
    payloads = write_table(
        build_report_payloads(
            headers, *map(accepted, child_tables.values()), num_partitions
        ),
        output_dir,
        "payloads",
    )

    def build_rejected_records(name: str, df: DataFrame) -> DataFrame:
        row_json = F.to_json(F.struct(*inputs.raw(name).columns)).alias("row")
        return filter_rejected(df).select(
            F.lit(name).alias("table"), "report_id", "error", row_json
        )

    report_ids = union_by_name(
        *(inputs.raw(name).select("report_id") for name in child_tables)
    ).distinct()
    orphan_ids = materialize(
        report_ids.join(headers, "report_id", "anti").withColumn(
            "orphaned", F.lit(True)
        )
    )

    def filter_excluded_rows(df: DataFrame) -> DataFrame:
        """Select invalid or orphaned rows. Few reports usually lack a valid header, so this can avoid a shuffle."""
        is_excluded = (
            F.col("orphaned") | F.col("report_id").isNull() | F.col("error").isNotNull()
        )
        return left_join_by_report(
            left_join_by_report(df, orphan_ids).filter(is_excluded), valid_ids
        )

    valid_ids = headers.select("report_id", F.lit(True).alias("usable"))
    error = F.when(F.col("usable"), F.col("error")).otherwise("no_usable_report")
    flagged = {
        name: filter_excluded_rows(df).withColumn("error", error)
        for name, df in child_tables.items()
    }
    flagged["report_headers"] = inputs.headers
    write_table(
        union_by_name(
            *(build_rejected_records(name, df) for name, df in flagged.items())
        ),
        output_dir,
        "set_aside",
    )

    replayed = with_score(with_document_features(parse_requests(payloads)), scorecard)
    return replayed.withColumn("contracts", contract_list((), ())).select(
        *payloads.columns,
        F.size("contracts").cast("bigint").alias("contract_rows"),
        F.size(F.flatten("contracts.profiles")).cast("bigint").alias("profile_rows"),
        F.when(F.col("error").isNull(), F.col("score")).alias("score"),
    )
