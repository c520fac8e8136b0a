"""Customer-level analysis across reports.

Walk-in applicants share one customer id, making it a hot key, so nothing here shuffles all of a customer's rows
to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.definitions import (
    ARREARS_STATUS,
    FEATURES,
    ACTIVE_PHASE,
    LONG_HORIZON_MONTHS,
    SHORT_HORIZON_MONTHS,
)
from scoreloom.functions.arithmetic import null_to_zero
from scoreloom.functions.columns import alias_columns
from scoreloom.functions.periods import max_age_days
from scoreloom.operators.components import connected_components
from scoreloom.operators.frames import deduplicate_by_order, union_by_name
from scoreloom.operators.scoring import to_hundredths, points_name
from scoreloom.operators.sequences import with_preceding_aggregates
from scoreloom.storage import materialize

# HyperLogLog sketches with 2**14 buckets have a standard error below 1%.
_SKETCH_PRECISION = 14


def customer_lookback(scores: DataFrame) -> DataFrame:
    """For each report, compute the count and score statistics of the customer's reports from earlier days.

    The window functions run over one row per customer and day, so the number of days bounds partition size.
    """
    day = F.unix_date(F.col("as_of").cast("date")).alias("day")
    reports = materialize(scores.select("report_id", "customer_id", "score", day))
    daily_stats = reports.groupBy("customer_id", "day").agg(
        F.count("*").alias("reports"),
        F.min("score").alias("lowest"),
        F.sum("score").alias("total"),
    )
    short_window, long_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rangeBetween(-max_age_days(horizon), -1)
        for horizon in (SHORT_HORIZON_MONTHS, LONG_HORIZON_MONTHS)
    )
    lookback_columns = {
        "reports_l4m": null_to_zero(F.sum("reports").over(short_window)),
        "reports_l25m": null_to_zero(F.sum("reports").over(long_window)),
        "score_min_l25m": F.min("lowest").over(long_window),
        "score_mean_l25m": F.sum("total").over(long_window)
        / F.sum("reports").over(long_window),
    }
    daily_lookback = materialize(
        daily_stats.select("customer_id", "day", *alias_columns(lookback_columns))
    )
    return reports.join(daily_lookback, ["customer_id", "day"]).select(
        "report_id", "customer_id", "score", *lookback_columns
    )


def compute_score_changes(scores: DataFrame) -> DataFrame:
    """Return each report's score change since the customer's previous report, and the feature that changed most.

    Expects the output of `with_feature_points`. Reports without a previous report are omitted.
    """
    features = sorted(FEATURES)
    hundredths = F.array(
        *(to_hundredths(F.col(points_name(feature))) for feature in features)
    ).alias("hundredths")
    reports = materialize(
        scores.select("report_id", "customer_id", "as_of", "score", hundredths)
    )
    previous_columns = {
        "previous": F.struct("report_id", "as_of", "score", "hundredths")
    }
    with_previous = with_preceding_aggregates(
        reports, ["customer_id"], ["as_of", "report_id"], latest=previous_columns
    )

    def compute_feature_change(current: Column, index: Column) -> Column:
        change = current - F.col("previous.hundredths")[index]
        fields = {
            "order": -F.abs(change),
            "feature": F.lit(features)[index],
            "change": change,
        }
        return F.when(change != 0, F.struct(*alias_columns(fields)))

    largest_change = F.array_min(F.transform("hundredths", compute_feature_change))
    return (
        with_previous.filter(F.col("previous").isNotNull())
        .withColumn("largest", largest_change)
        .select(
            "report_id",
            "customer_id",
            F.col("previous.report_id").alias("previous_report_id"),
            F.datediff("as_of", "previous.as_of").alias("days_between"),
            (F.col("score") - F.col("previous.score")).alias("score_change"),
            F.col("largest.feature").alias("main_feature"),
            (F.col("largest.change") / 100).alias("points_change"),
        )
    )


def compare_with_last_report(
    requests: DataFrame, archive: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Match each scored request to the customer's last archived report, and count its new contract codes.

    `requests` must have a `codes` array of distinct contract codes. The as-of join is a single ordered pass over
    the union of both tables, so each request matches at most one report.
    """
    columns = ["report_id", "customer_id", "as_of", "score"]
    timeline = union_by_name(
        archive.select(*columns, F.lit(False).alias("is_request")),
        requests.select(*columns, "codes", F.lit(True).alias("is_request")),
    )
    last_report = {"last": F.when(~F.col("is_request"), F.struct("report_id", "score"))}
    matched = with_preceding_aggregates(
        materialize(timeline),
        ["customer_id"],
        ["as_of", "is_request", "report_id"],
        latest=last_report,
    )
    request_codes = matched.filter("is_request").select(
        "report_id",
        "customer_id",
        "score",
        F.col("last.report_id").alias("last_report_id"),
        F.col("last.score").alias("last_score"),
        # The appended null never matches, so a request with no new codes still has a row after the anti join.
        F.explode(F.array_append("codes", None)).alias("contract_code"),
    )
    # Rows that cannot match use their own request's id as the join key, to avoid skewing them into one task.
    can_match = F.col("last_report_id").isNotNull() & F.col("contract_code").isNotNull()
    join_keys = {
        "holder": F.when(can_match, F.col("last_report_id")).otherwise(
            F.col("report_id")
        ),
        "contract_code": F.when(can_match, F.col("contract_code")),
    }
    known_codes = contracts.select(F.col("report_id").alias("holder"), "contract_code")
    return (
        request_codes.withColumns(join_keys)
        .join(known_codes, known_codes.columns, "anti")
        .groupBy("report_id", "customer_id", "score", "last_report_id", "last_score")
        .agg(
            F.when(F.col("last_report_id").isNotNull(), F.count("contract_code")).alias(
                "new_contracts"
            )
        )
    )


def portfolio_exposure(reports: DataFrame, contracts: DataFrame) -> DataFrame:
    """Roll up the active contracts in each customer's latest report by financing type, by family and overall."""
    latest_reports = deduplicate_by_order(
        reports.select("customer_id", "as_of", "report_id"),
        ["customer_id"],
        ["as_of", "report_id"],
    )
    active_contracts = contracts.filter(F.col("phase") == ACTIVE_PHASE).join(
        latest_reports, "report_id", "semi"
    )
    measures = {
        "contracts": F.count("*"),
        # There is exactly one latest report per customer, so distinct reports equal distinct customers.
        "customers": F.count_distinct("report_id"),
        "credit_limit": F.sum("credit_limit"),
        "remaining_amount": F.sum("remaining_amount"),
    }
    grain = (
        F.when(F.grouping_id() == 0, "type")
        .when(F.grouping_id() == 1, "family")
        .otherwise("all")
    )
    totals = active_contracts.rollup("family", "financing_type").agg(
        grain.alias("grain"), *alias_columns(measures)
    )
    # A rollup of empty input returns no rows, but the grand total must always be reported.
    grand_total = reports.sparkSession.range(1).select(F.lit("all").alias("grain"))
    zero_filled = {name: null_to_zero(F.sum(name)) for name in measures}
    return (
        union_by_name(totals, grand_total)
        .groupBy("grain", "family", "financing_type")
        .agg(*alias_columns(zero_filled))
    )


def group_linked_borrowers(contracts: DataFrame) -> DataFrame:
    """Assign each customer to the connected component of customers linked by shared contract codes.

    Customers who share a code are linked only to the one with the lowest id rather than pairwise, so the
    number of edges is linear in the number of customers per code.
    """
    customer_codes = materialize(
        contracts.select("customer_id", "contract_code")
        .dropna(subset="customer_id")
        .distinct()
    )
    non_null_codes = customer_codes.dropna(subset="contract_code")
    representatives = materialize(
        non_null_codes.groupBy("contract_code").agg(F.min("customer_id").alias("other"))
    )
    edges = non_null_codes.join(representatives, "contract_code").select(
        F.col("customer_id").alias("node"), "other"
    )

    # Attribute each code to its representative customer so that it is counted only once.
    code_counts = union_by_name(
        customer_codes.select(
            F.col("customer_id").alias("node"), F.lit(0).alias("codes")
        ),
        representatives.select(F.col("other").alias("node"), F.lit(1).alias("codes")),
    )
    customers = code_counts.groupBy("node").agg(F.sum("codes").alias("codes"))
    with_components = customers.join(connected_components(edges), "node", "left")
    members = materialize(
        with_components.withColumn("component", F.coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("codes").alias("group_contracts"),
    )
    return members.join(materialize(groups), "component").select(
        F.col("node").alias("customer_id"), "group_id", "group_size", "group_contracts"
    )


def estimate_distinct_borrowers(
    profiles: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Estimate distinct customers per month: in total, in arrears, and over the trailing months.

    Profiles are scanned once into monthly HyperLogLog sketches, which are merged for the trailing count.
    """
    customer_id = F.col("customer_id")
    arrears_customer_id = F.when(F.col("status") >= ARREARS_STATUS, customer_id)
    monthly_sketches = (
        profiles.dropna(subset=["month", "customer_id"])
        .groupBy("month")
        .agg(
            F.hll_sketch_agg(customer_id, _SKETCH_PRECISION).alias("everyone"),
            F.hll_sketch_agg(arrears_customer_id, _SKETCH_PRECISION).alias("behind"),
        )
    )
    with_offsets = monthly_sketches.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
    )
    is_same_month = F.col("ahead") == 0
    return (
        with_offsets.groupBy(F.add_months("month", "ahead").alias("month"))
        .agg(
            F.max(F.when(is_same_month, F.hll_sketch_estimate("everyone"))).alias(
                "borrowers"
            ),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("behind"))).alias(
                "in_arrears"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("everyone")).alias(
                f"borrowers_{trailing_months}m"
            ),
        )
        .dropna(subset="borrowers")
    )
