"""Tests for jobs that repartition large archives, simulated with small tables and a very low rows-per-task target."""

import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scoreloom.operators.export import build_report_payloads
from scoreloom.operators.features import aggregate_monthly_measures
from scoreloom.operators.shares import estimate_partition_count
from scoreloom.plans.catalog import discover_batch_jobs
from scoreloom.plans.inputs import InputTables
from scoreloom.plans.intake.export import export_reports
from scoreloom.plans.scoring.stored import iter_archive_batches
from scoreloom.plans.sql_definitions import SqlDefinitions
from scoreloom.sources.tables import table_path
from tests.builders import AS_OF, make_archive_tables, write_tables
from tests.support import (
    assert_same_table,
    connect_duckdb,
    collect_sorted,
    session_settings,
)

CO_PARTITION_CONFIG_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


@pytest.fixture(autouse=True)
def share(spark, messy_dir, monkeypatch):
    rows_per_task = (
        pq.read_table(table_path(messy_dir, "report_profiles")).num_rows // 10
    )
    monkeypatch.setattr("scoreloom.operators.shares.ROWS_PER_TASK", rows_per_task)
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", CO_PARTITION_CONFIG_KEY: "true"},
    ):
        yield rows_per_task


@pytest.fixture
def shuffle_keys(capsys):
    def get_shuffle_keys(df) -> list[str]:
        df.select("*").explain()
        return re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)",
            re.sub(r"#\d+L?", "", capsys.readouterr().out),
        )

    return get_shuffle_keys


def run_and_check_job(spark, data_dir: str, job_name: str):
    result_df = discover_batch_jobs()[job_name](spark, data_dir)
    assert_same_table(
        result_df.toArrow(),
        connect_duckdb(data_dir)
        .sql(SqlDefinitions().statement(job_name))
        .to_arrow_table(),
    )
    return result_df


def test_partition_count_scales_with_rows_unless_input_is_small_or_skewed(spark, share):
    df = spark.range(500 * share)
    assert estimate_partition_count(df, ["id"]) == 500
    assert estimate_partition_count(spark.range(share), ["id"]) is None
    assert (
        estimate_partition_count(
            df.withColumn("id", F.greatest("id", F.lit(5 * share))), ["id"]
        )
        is None
    )


@pytest.mark.parametrize("all_keys", ["true", "false"])
def test_features_use_bounded_partitions_that_colocate_report_rows(
    spark, messy_dir, share, all_keys
):
    with session_settings(spark, {CO_PARTITION_CONFIG_KEY: all_keys}):
        report_partitions = InputTables(spark, messy_dir).model_profiles.select(
            "report_id", F.spark_partition_id().alias("task")
        )
        report_partitions = report_partitions.toPandas()
        assert report_partitions.groupby("task").size().max() <= 4 * share
        assert report_partitions.groupby("report_id").task.nunique().max() == 1
        run_and_check_job(spark, messy_dir, "build_features")


def test_roll_rates_shuffle_once_by_contract(spark, messy_dir, shuffle_keys):
    shuffles = shuffle_keys(run_and_check_job(spark, messy_dir, "roll_rates"))
    assert [keys for keys in shuffles if "contract_code" in keys] == [
        "family, contract_code"
    ]


def test_arrears_spells_shuffle_once_by_contract(spark, messy_dir, shuffle_keys):
    assert shuffle_keys(run_and_check_job(spark, messy_dir, "arrears_spells")) == [
        "report_id, family, contract_pos"
    ]


def test_export_shuffles_inputs_once_without_reshuffling_aggregated_json(
    spark, messy_dir, shuffle_keys
):
    table_names = (
        "report_headers",
        "report_counters",
        "report_contracts",
        "report_profiles",
    )
    assert (
        shuffle_keys(
            build_report_payloads(*map(InputTables(spark, messy_dir).raw, table_names))
        )
        == ["report_id"] * 3
    )


def test_export_sorts_only_bounded_partitions_and_aggregates_each_report_once(
    spark, messy_dir, share, monkeypatch, capsys
):
    plans = {}

    def capture_plan(df, _output_dir, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return df

    monkeypatch.setattr("scoreloom.plans.intake.export.write_table", capture_plan)
    export_reports(spark, messy_dir)
    table_names = "report_counters", "report_contracts", "report_profiles"
    total_rows = sum(
        pq.read_metadata(table_path(messy_dir, name)).num_rows for name in table_names
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(report_id#\d+L, (\d+)\)", plans["payloads"]
    )
    assert len(partition_counts) == 3 and all(
        total_rows / int(count) <= share / 8 for count in partition_counts
    )
    assert plans["payloads"].count("functions=[partial_collect_list") == 3
    assert (
        plans["payloads"].count("SortMergeJoin") == 2
        and "ShuffledHashJoin" not in plans["payloads"]
    )
    window_subplan = plans["set_aside"].partition("Window")[2]
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", window_subplan)[0]
        == partition_counts[0]
    )


@pytest.mark.parametrize("rows_per_task", [32, 1 << 20])
def test_export_preserves_duplicate_and_orphan_rows_for_any_partition_size(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr("scoreloom.operators.shares.ROWS_PER_TASK", rows_per_task)
    archive = make_archive_tables(
        [{}] * 2, [(n, "C1", AS_OF, date(2025, 3, 17)) for n in (0, 1, 1, None)]
    )
    card, loan = (
        {"report_id": 0, "family": family} for family in ("Cards", "Instalments")
    )
    archive["report_counters"] = [
        (0, "A", "1"),
        (0, "A", "1"),
        (0, "B", None),
        (None, "A", "1"),
    ]
    archive["report_contracts"] = [
        card | {"contract_pos": position} for position in (1, 1, None)
    ]
    archive["report_profiles"] = [card | {"contract_pos": 1}] * 3 + [
        card,
        card,
        loan,
        {"report_id": 0},
        {},
    ]

    result_df = export_reports(
        spark, write_tables(tmp_path, **archive), str(tmp_path / "out")
    )
    exported = collect_sorted(
        result_df,
        "report_id",
        "counter_rows",
        "contract_rows",
        "profile_rows",
        "payload",
    )
    # The header with a null id is exported as a separate row with id 0 and matches no other report's rows.
    assert [row[:4] for row in exported] == [
        (0, 0, 0, 0),
        (0, 2, 5, 9),
        (1, 0, 0, 0),
        (1, 0, 0, 0),
    ]
    families = json.loads(exported[1][4])["pcb_info"]["pcb_output"]["CI_Req_Output"][
        "CreditHistory"
    ]["Contract"]
    profile_counts = {
        name: [len(contract["Profiles"]) for contract in section["GrantedContract"]]
        for name, section in families.items()
    }
    assert profile_counts == {"Cards": [0, 2, 3, 3], "Instalments": [1]}
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "set_aside")), "table", "error"
    ) == [
        ("report_counters", "no_usable_report"),
        ("report_counters", "repeated_path"),
        ("report_profiles", "no_usable_report"),
        ("report_profiles", "unknown_family"),
    ]


def test_backfill_sorts_profiles_by_batch_in_bounded_partitions(
    spark, messy_dir, share
):
    month_batches = [
        [date(year, month, 1) for month in range(1, 13)] for year in (2024, 2025)
    ]
    *_, profiles_df = next(
        iter_archive_batches(InputTables(spark, messy_dir), month_batches)
    )
    row_counts = [pq.read_metadata(path).num_rows for path in profiles_df.inputFiles()]
    assert max(row_counts) <= 4 * share < sum(row_counts)


def test_merge_contract_history_shuffles_once_by_contract(
    spark, messy_dir, shuffle_keys
):
    assert shuffle_keys(
        run_and_check_job(spark, messy_dir, "merge_contract_history")
    ) == ["customer_id, contract_code"]
