"""Rebuild the bureau's nested JSON payloads from the flat archive tables, preserving raw values."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.definitions import CONTRACT_KEY_COLUMNS, FAMILIES, granted_contracts_path
from scoreloom.functions.arithmetic import finite
from scoreloom.functions.columns import bind_once
from scoreloom.operators.envelope import CUSTOMER_PATH, HISTORY_PATH, TIME_PATH
from scoreloom.operators.frames import left_join_by_report, union_by_name
from scoreloom.operators.history import CONTRACT_FIELDS, PROFILE_FIELDS, PROFILES_KEY
from scoreloom.operators.shares import repartition_by_keys, estimate_partition_count

_CONTRACT_PATHS = {name: field.paths[0] for name, field in CONTRACT_FIELDS.items()}
_CONTRACT_PATHS["start_date"] = "CommonData.StartDate"
_PROFILE_PATHS = dict(zip(("ref_year", "ref_month"), PROFILE_FIELDS["month"].paths))
_PROFILE_PATHS |= {
    name: field.paths[0] for name, field in PROFILE_FIELDS.items() if name != "month"
}


def estimate_payload_partitions(
    counters: DataFrame, contracts: DataFrame, profiles: DataFrame
) -> int | None:
    """Estimate the partition count for exporting these raw rows by report, or return None to let Spark decide."""
    num_partitions = estimate_partition_count(
        union_by_name(counters, contracts, profiles), ["report_id"], weight=4
    )
    # Each sort buffer stays in memory while the next one fills, so a task holds its rows twice. Halve the partition size.
    return 2 * num_partitions if num_partitions else None


def flag_counters(counters: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add an `error` column that flags raw counters whose path would conflict with another in the JSON payload.

    Pass the result of `estimate_payload_partitions` as `tasks` so that this sort and the later aggregation share
    the same partitioning.
    """
    path_keys = F.split("path", r"\.")
    path_prefix = F.concat("path", F.lit("."))
    # Sorting by path segments places the descendants of a path immediately after it.
    next_path = F.lead("path").over(
        Window.partitionBy("report_id").orderBy(path_keys, "value")
    )
    contract_prefixes = [
        F.lit(f"{granted_contracts_path(family)}.") for family in FAMILIES
    ]
    error = (
        F.when(
            reduce(
                or_,
                (
                    path_prefix.startswith(path) | path.startswith(path_prefix)
                    for path in contract_prefixes
                ),
            ),
            "contract_path",
        )
        .when(next_path.startswith(path_prefix), "counter_below")
        .when(next_path == F.col("path"), "repeated_path")
    )
    return repartition_by_keys(counters, ["report_id"], tasks).withColumn(
        "error", error
    )


def flag_families(rows: DataFrame) -> DataFrame:
    """Add an `error` column that flags raw contracts or profiles with an unknown family."""
    return rows.withColumn(
        "error",
        F.when(F.col("family").isin(*FAMILIES), None).otherwise("unknown_family"),
    )


def build_report_payloads(
    headers: DataFrame,
    counters: DataFrame,
    contracts: DataFrame,
    profiles: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Build `(report_id, payload, counter_rows)` for each raw header. The input rows must be free of errors.

    For large tables, pass the result of `estimate_payload_partitions` as `tasks` to keep per-task memory bounded.
    """
    member = F.struct(F.split("path", r"\.").alias("keys"), "json")
    counter_values = (
        _repartition_by_report(counters, tasks)
        .withColumn("json", _to_json_value(F.col("value")))
        .groupBy("report_id")
    )
    counter_values = counter_values.agg(
        F.collect_list(member).alias("values"), F.count("*").alias("counter_rows")
    )
    contract_lists = _build_contract_lists(contracts, profiles, tasks)
    # Force sort-merge joins: Spark estimates size from the source files and would broadcast far more JSON than it expects.
    reports = left_join_by_report(
        headers, contract_lists.hint("merge"), counter_values.hint("merge")
    )

    history_members = F.concat(
        F.coalesce("values", F.array()), F.coalesce("lists", F.array())
    )
    history = bind_once(F.sort_array(history_members), _build_nested_json)
    json_by_path = {
        CUSTOMER_PATH: _to_json_value(F.col("customer_id")),
        TIME_PATH: _to_json_value(F.col("disbursed_time")),
    }
    json_by_path[HISTORY_PATH] = history
    members = (
        F.struct(F.lit(path.split(".")).alias("keys"), json_by_path[path].alias("json"))
        for path in sorted(json_by_path)
    )
    payload = bind_once(F.array(*members), _build_nested_json).alias("payload")
    return reports.select("report_id", payload, "counter_rows").fillna(0)


def _repartition_by_report(rows: DataFrame, tasks: int | None) -> DataFrame:
    return (
        rows.repartition(tasks, "report_id") if tasks else rows.repartition("report_id")
    )


def _build_contract_lists(
    contracts: DataFrame, profiles: DataFrame, tasks: int | None
) -> DataFrame:
    """Build a `lists` column per report with one `(keys, json)` per family. Orphan profiles get an empty contract.

    Profiles are shuffled once, by report, before being serialized, because the JSON is many times larger. Every
    aggregation sorts that JSON twice, so all families are collected in a single aggregation.
    """
    dtypes = dict(contracts.dtypes)
    fields = {
        path: finite(F.col(name)) if dtypes[name] == "double" else F.col(name)
        for name, path in _CONTRACT_PATHS.items()
    }
    json_prefixes = contracts.select(
        *CONTRACT_KEY_COLUMNS,
        F.regexp_replace(_to_json_value(_record(fields)), r"\}\z", ",").alias(
            "opening"
        ),
    )
    partitioned = _repartition_by_report(
        union_by_name(
            json_prefixes, profiles.select(*CONTRACT_KEY_COLUMNS, *_PROFILE_PATHS)
        ),
        tasks,
    )

    is_profile = F.col("opening").isNull()
    profile_json = F.when(
        is_profile,
        _to_json_value(
            _record({path: F.col(name) for name, path in _PROFILE_PATHS.items()})
        ),
    )
    # As with a join key, a null position never matches, not even another null.
    is_missing_position = (is_profile & F.col("contract_pos").isNull()).alias(
        "unplaced"
    )
    by_position = partitioned.groupBy(*CONTRACT_KEY_COLUMNS, is_missing_position)
    by_position = by_position.agg(
        F.collect_list("opening").alias("openings"),
        F.collect_list(profile_json).alias("months"),
    )

    json_suffix = (
        F.lit(f'"{PROFILES_KEY}":'),
        _to_json_array(F.col("months")),
        F.lit("}"),
    )
    contract = F.struct(
        "contract_pos",
        F.concat(F.coalesce("opening", F.lit("{")), *json_suffix).alias("json"),
    )

    def collect_family_contracts(family: str) -> Column:
        family_contracts = F.collect_list(F.when(F.col("family") == family, contract))
        keys = F.lit(granted_contracts_path(family).split("."))
        json = _to_json_array(F.sort_array(family_contracts)["json"])
        return F.when(
            F.size(family_contracts) > 0,
            F.struct(keys.alias("keys"), json.alias("json")),
        )

    by_report = by_position.withColumn("opening", F.explode_outer("openings")).groupBy(
        "report_id"
    )
    return by_report.agg(
        F.array_compact(F.array(*map(collect_family_contracts, FAMILIES))).alias(
            "lists"
        )
    )


def _build_nested_json(members: Column) -> Column:
    """Build a JSON object with each member's `json` at its `keys` path. Members must be sorted, with no path nested in another."""

    def serialize_member(member: Column, index: Column) -> Column:
        keys = member["keys"]
        prev_keys = F.get(members, index - 1)["keys"]
        first_diff_pos = F.coalesce(
            F.array_position(F.zip_with(keys, prev_keys, lambda a, b: a == b), False),
            F.lit(1),
        ).cast("int")
        closing_braces = F.when(
            index > 0,
            F.concat(
                F.repeat(F.lit("}"), F.size(prev_keys) - first_diff_pos), F.lit(",")
            ),
        )
        opening_keys = F.transform(
            F.slice(keys, first_diff_pos, F.size(keys)),
            lambda key: F.concat(_to_json_value(key), F.lit(":")),
        )
        return F.concat_ws(
            "", closing_braces, F.array_join(opening_keys, "{"), member["json"]
        )

    depth = F.greatest(F.size(F.try_element_at(members, F.lit(-1))["keys"]), F.lit(1))
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(members, serialize_member), ""),
        F.repeat(F.lit("}"), depth),
    )


def _record(values: Mapping[str, Column]) -> Column:
    """Build a nested struct from a mapping of dotted paths to values."""
    fields = []
    for key in dict.fromkeys(path.partition(".")[0] for path in values):
        children = {
            path.partition(".")[2]: value
            for path, value in values.items()
            if path.startswith(f"{key}.")
        }
        fields.append((_record(children) if children else values[key]).alias(key))
    return F.struct(*fields)


def _to_json_value(value: Column) -> Column:
    """Serialize a string, struct or null as JSON. `to_json` rejects scalars, so wrap it in an array and trim the brackets."""
    return F.btrim(
        F.to_json(F.array(value), {"ignoreNullFields": "false"}), F.lit("[]")
    )


def _to_json_array(items: Column) -> Column:
    return F.concat(F.lit("["), F.concat_ws(",", items), F.lit("]"))
