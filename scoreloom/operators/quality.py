"""Data quality checks for bureau payloads and archive tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import (
    CONTRACT_KEY_COLUMNS,
    TERMINATED_PHASES,
    FAMILIES,
    ACTIVE_PHASE,
    ACTIVE_COUNTER,
    TERMINATED_COUNTER,
    summary_path,
)
from scoreloom.functions.arithmetic import null_to_zero
from scoreloom.functions.columns import alias_columns
from scoreloom.functions.documents import get_field_types
from scoreloom.functions.values import read_text
from scoreloom.operators.cleaning import ColumnParser, is_unparseable
from scoreloom.operators.envelope import BAD_JSON, DUPLICATE, flag_duplicates
from scoreloom.operators.frames import union_by_name

# Maps each per-family summary counter to the contract phases it counts.
_PHASE_COUNTERS = {
    ACTIVE_COUNTER: (ACTIVE_PHASE,),
    TERMINATED_COUNTER: TERMINATED_PHASES,
}


def profile_json_schema(parsed: DataFrame) -> DataFrame:
    """Return occurrence counts, request counts, and first and last seen times per JSON path and type."""
    valid_json = parsed.filter(~F.col("error").eqNullSafe(BAD_JSON))
    field_types = valid_json.select(
        "report_id", "received_at", F.inline(get_field_types(F.col("document")))
    )
    per_request = field_types.groupBy(
        "report_id", "received_at", "path", "kind"
    ).count()
    return per_request.groupBy("path", "kind").agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def field_quality(raw: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Count blank, parseable and unparseable values per field and family, with the most frequent unparseable value."""

    def check_field(field: str, parser: ColumnParser) -> Column:
        value = F.col(field)
        invalid_value = F.when(is_unparseable(value, parser), value)
        return F.struct(
            *alias_columns(
                {
                    "field": F.lit(field),
                    "is_blank": read_text(value).isNull(),
                    "junk": invalid_value,
                }
            )
        )

    field_checks = raw.select(
        "family", F.inline(F.array(*(check_field(*entry) for entry in parsers.items())))
    )
    counts = field_checks.groupBy("field", "family", "is_blank", "junk").count()
    count = F.col("count")
    is_blank = F.col("is_blank")
    is_invalid = F.col("junk").isNotNull()
    categories = {
        "blank": is_blank,
        "readable": ~is_blank & ~is_invalid,
        "unreadable": is_invalid,
    }
    return counts.groupBy("field", "family").agg(
        F.sum(count).alias("row_count"),
        *(
            null_to_zero(F.sum(F.when(condition, count))).alias(name)
            for name, condition in categories.items()
        ),
        F.min(F.when(is_invalid, F.struct(-count, "junk")))["junk"].alias(
            "top_unreadable"
        ),
    )


def archive_integrity(
    headers: DataFrame, counters: DataFrame, contracts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per report and integrity issue, with the number of affected rows.

    Each table is reduced to per-report counts, which are unioned and summed to avoid joining large tables.
    """
    error = F.col("error")
    header_counts = flag_duplicates(headers).select(
        "report_id",
        F.lit(1).alias("headers"),
        (error != DUPLICATE).cast("bigint").alias("unusable_header"),
        (error == DUPLICATE).cast("bigint").alias("refiled"),
    )
    counter_counts = counters.select("report_id", F.lit(1).alias("children"))
    contract_counts = contracts.groupBy("report_id", "contract_code").agg(
        F.count("*").alias("children"),
        F.greatest(F.count("contract_code") - 1, F.lit(0)).alias("repeated_code"),
    )
    contract_rows = contracts.select(
        *CONTRACT_KEY_COLUMNS, F.lit(False).alias("is_profile")
    )
    profile_rows = profiles.select(
        *CONTRACT_KEY_COLUMNS, "month", F.lit(True).alias("is_profile")
    )
    profile_counts = (
        union_by_name(contract_rows, profile_rows)
        .groupBy(*CONTRACT_KEY_COLUMNS)
        .agg(
            F.count_if("is_profile").alias("children"),
            F.when(F.bool_and("is_profile"), F.count("*")).alias("no_contract"),
            (F.count("month") - F.size(F.collect_set("month"))).alias("repeated_month"),
        )
    )
    sum_columns = (
        "unusable_header",
        "refiled",
        "no_contract",
        "repeated_code",
        "repeated_month",
    )
    issues = {"no_header": F.when(F.count("headers") == 0, F.sum("children"))} | {
        name: F.sum(name) for name in sum_columns
    }
    counts = union_by_name(
        header_counts, counter_counts, contract_counts, profile_counts
    )
    per_report = counts.groupBy("report_id").agg(*alias_columns(issues))
    return per_report.unpivot("report_id", list(issues), "issue", "row_count").filter(
        F.col("row_count") > 0
    )


def reconcile_summary(
    reports: DataFrame, counters: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return the summary counters, per report and family, that do not match the number of listed contracts."""
    paths = [
        summary_path(family, counter)
        for family in FAMILIES
        for counter in _PHASE_COUNTERS
    ]
    path_parts = F.split("path", r"\.")
    stated = counters.filter(F.col("path").isin(paths)).select(
        "report_id",
        path_parts[1].alias("family"),
        path_parts[3].alias("counter"),
        "value",
    )
    counter = F.coalesce(
        *(
            F.when(F.col("phase").isin(*phases), name)
            for name, phases in _PHASE_COUNTERS.items()
        )
    )
    listed = (
        contracts.filter(F.col("family").isin(*FAMILIES))
        .select(*CONTRACT_KEY_COLUMNS, counter.alias("counter"))
        .dropna()
    )
    comparison = (
        union_by_name(stated, listed)
        .groupBy("report_id", "family", "counter")
        .agg(F.max("value").alias("stated"), F.count("contract_pos").alias("listed"))
    )
    return comparison.filter(null_to_zero(F.col("stated")) != F.col("listed")).join(
        reports, "report_id", "semi"
    )
