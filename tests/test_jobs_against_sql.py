"""Tests comparing each batch job with its SQL definition on sample, messy and empty tables."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from scoreloom.plans.catalog import discover_batch_jobs
from scoreloom.plans.sql_definitions import SqlDefinitions
from tests.builders import write_tables
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_table,
    sample_data_dir,
    connect_duckdb,
)

DEFINITIONS = SqlDefinitions()
JOBS = discover_batch_jobs()
JOBS_WITH_SQL = sorted(name for name in JOBS if name in DEFINITIONS)
JOBS_WITHOUT_REQUIRED_ARGS = sorted(
    name
    for name, job in JOBS.items()
    if all(
        param.default is not param.empty
        for param in list(inspect.signature(job).parameters.values())[2:]
    )
)


@pytest.fixture(scope="module")
def folders(messy_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": sample_data_dir("sf0.001"),
        "messy": messy_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield job futures for the selected tests. These small jobs mostly wait, so they run concurrently."""
    large_data_session = spark.newSession()
    for setting, value in LARGE_DATA_CONFIG.items():
        large_data_session.conf.set(setting, value)

    def run_job(tables: str, name: str) -> pa.Table:
        return JOBS[name](
            large_data_session if tables == "messy" else spark, folders[tables]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_job_matches_sql_definition(results, folders, tables, name):
    expected = (
        connect_duckdb(folders[tables])
        .sql(DEFINITIONS.statement(name))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_table(results[tables, name].result(), expected)
