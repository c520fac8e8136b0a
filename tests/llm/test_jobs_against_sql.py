"""Test the exact deduplication jobs against brute-force, all-pairs reference SQL."""

from pathlib import Path

import duckdb
import pyarrow as pa

from scoreloom.llm import jobs
from scoreloom.plans.sql_definitions import SqlDefinitions
from scoreloom.sources.tables import table_path
from tests.support import assert_same_table, sample_data_dir

# Synthetic near-duplicate chains: vectors one step apart are similar, but vectors two steps apart are not.
PERTURBED_VECTORS_SQL = """
    SELECT 3 * vec_id + step AS vec_id, label,
        CAST([x * (1 + 0.35 * step * (-1) ** i) FOR x, i IN embedding] AS FLOAT[]) AS embedding
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM embeddings)
"""


def run_reference_sql(name: str, data_dir: str, table: str) -> pa.Table:
    statement = SqlDefinitions(Path(jobs.__file__).parent).statement(name)
    return (
        duckdb.read_parquet(table_path(data_dir, table))
        .query(table, statement)
        .to_arrow_table()
    )


def test_substring_dedup_matches_sql_on_sample_documents(spark):
    expected = run_reference_sql(
        "substring_dedup", sample_data_dir("sf0.01"), "documents"
    )
    assert max(expected["n_spans"].to_pylist()) > 1
    assert_same_table(
        jobs.substring_dedup(spark, sample_data_dir("sf0.01")).toArrow(), expected
    )


def test_embedding_dedup_matches_sql_on_near_duplicate_chains(spark, tmp_path):
    sample = duckdb.read_parquet(table_path(sample_data_dir("sf0.01"), "embeddings"))
    sample.query("embeddings", PERTURBED_VECTORS_SQL).write_parquet(
        table_path(str(tmp_path), "embeddings")
    )
    expected = run_reference_sql("embedding_dedup", str(tmp_path), "embeddings")
    assert {1, 2} <= set(expected["n_links"].to_pylist())
    assert_same_table(jobs.embedding_dedup(spark, str(tmp_path)).toArrow(), expected)
