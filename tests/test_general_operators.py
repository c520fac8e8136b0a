"""Tests for the domain-independent operators: reshaping, statistics, sequences and connected components."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from scoreloom.operators.components import connected_components
from scoreloom.operators.frames import (
    add_missing_columns,
    flatten_structs,
    deduplicate_by_order,
    merge_on_keys,
    split_by_time,
)
from scoreloom.operators.lookback import (
    compute_grouped_stats,
    compute_lookback_features,
)
from scoreloom.operators.sequences import with_preceding_aggregates
from tests.builders import make_df
from tests.support import LARGE_DATA_CONFIG, collect_sorted, session_settings


def test_add_missing_columns_preserves_existing_and_extra_columns(spark):
    result_df = add_missing_columns(
        make_df(spark, "a string, extra int", [("x", 1)]),
        {"a": "int", "b.c": "double"},
        default=0,
    )
    assert result_df.first().asDict() == {"a": "x", "extra": 1, "b.c": 0.0}


def test_flatten_structs_names_columns_by_path_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('b', named_struct('c', 2), 'items', array(3, 4)) AS a"
    )
    assert flatten_structs(nested_df).first().asDict() == {
        "id": 1,
        "a.b.c": 2,
        "a.items": [3, 4],
    }


def test_merge_on_keys_keeps_all_keys_and_is_null_safe(spark):
    left_df = make_df(spark, "k int, a int", [(1, 10), (None, 20)])
    right_df = make_df(spark, "k int, b int", [(2, 30), (None, 40)])
    assert collect_sorted(merge_on_keys([left_df, right_df], ["k"])) == [
        (None, 20, 40),
        (1, 10, None),
        (2, None, 30),
    ]


def test_deduplicate_keeps_entire_max_row_with_nulls_ranked_lowest(spark):
    df = make_df(
        spark,
        "other string, k int, rank int",
        [("a", 1, None), (None, 1, -5), ("c", 2, None)],
    )
    assert collect_sorted(deduplicate_by_order(df, ["k"], ["rank"])) == [
        (None, 1, -5),
        ("c", 2, None),
    ]


def test_split_by_time_assigns_each_row_to_one_batch_in_order(spark):
    days = [(date(2024, 1, 1) + timedelta(offset),) for offset in range(10)]
    batches = [
        collect_sorted(batch)
        for batch in split_by_time(make_df(spark, "day date", days), "day", 3)
    ]
    assert batches == [days[:4], days[4:8], days[8:]]


def test_grouped_stats_handle_null_values_and_keys(spark):
    df = make_df(
        spark, "k string, x double", [("a", 1.0), ("a", 5.0), ("a", None), (None, None)]
    )
    stats_df = compute_grouped_stats(df, ["k"], "x", months=12)
    assert collect_sorted(stats_df) == [
        (None, None, None, None, 0, 0, 0),
        ("a", 3, 1, 5, 6, 2, 0.5),
    ]
    assert compute_grouped_stats(df, [], "x", ["max", "avg"]).first().asDict() == {
        "x_max": 5,
        "x_avg": None,
    }
    with pytest.raises(ValueError, match="unknown statistic 'mode'"):
        compute_grouped_stats(df, ["k"], "x", ["mode"])


def test_lookback_window_spans_horizon_plus_one_month_and_is_null_when_empty(spark):
    rows = [
        (1, -1, 100.0),
        (1, 0, 1.0),
        (1, 2, 3.0),
        (1, 3, 8.0),
        (2, 4, None),
        (3, 5, 1.0),
        (4, None, 1.0),
    ]
    features_df = compute_lookback_features(
        make_df(spark, "k int, lag int, x double", rows),
        ["k"],
        ["x"],
        ["count", "avg"],
        [1, 3],
    )
    assert features_df.columns == [
        "k",
        "x_count_l2m",
        "x_avg_l2m",
        "x_count_l4m",
        "x_avg_l4m",
    ]
    assert collect_sorted(features_df) == [(1, 2, 2.0, 3, 3.0), (2, None, None, 0, 0.0)]


@pytest.mark.parametrize("slices", [1, 7, 64])
def test_preceding_aggregates_match_sequential_scan_for_any_partition_count(
    spark, slices
):
    rng = random.Random(slices)
    # The hot key has long runs of nulls, so its last value must be forward-filled across entire partitions.
    keys = ["hot"] * 20 + list("abcxyz")
    rows = [
        (rng.choice(keys), step, step if rng.random() < 0.03 else None)
        for step in range(400)
    ]
    expected = []
    for key, step, _ in rows:
        preceding = [
            value
            for other_key, other_step, value in rows
            if other_key == key and other_step < step and value is not None
        ]
        expected.append(
            (key, step, preceding[-1] if preceding else None, sum(preceding))
        )

    df = make_df(spark, "k string, step int, x bigint", rng.sample(rows, len(rows)))
    with session_settings(
        spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": str(slices)}
    ):
        aggregated_df = with_preceding_aggregates(
            df,
            ["k"],
            ["step"],
            latest={"last": F.col("x")},
            totals={"total": F.col("x")},
        )
        results = aggregated_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.k, row.step, row.last, row.total) for row in results) == sorted(
        expected
    )
    assert len({row.task for row in results if row.k == "hot"}) >= slices / 3


def test_connected_components_of_long_chain_star_and_small_groups(spark):
    chain = random.Random(1).sample(range(1500), 1500)
    star_edges = [(2000, leaf) for leaf in range(2001, 2400)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (3001, 3000),
        (3000, 3001),
        (4000, 4000),
    ]
    components_df = connected_components(make_df(spark, "node int, other int", edges))
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted(summary_df) == [
        (0, 1499, 1500),
        (2000, 2399, 400),
        (3000, 3001, 2),
    ]
