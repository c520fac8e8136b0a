"""Runtime helpers for corpus operators: shipping code to executors, partitioning, and intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import scoreloom
from scoreloom.storage import temporary_folder, write_table, write_temporary_file

MaterializeFn = Callable[[DataFrame], DataFrame]

# Logical partitions stay small at any scale. Beyond this many, each task processes several of them sequentially.
MAX_TASKS = 1 << 15

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so Python workers can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(scoreloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_temporary_file(spark, "library", ".zip", buffer.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply a function to a column as an Arrow UDF, marked nondeterministic so the optimizer never duplicates it."""

    def apply_to_batch(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply_to_batch, return_type).asNondeterministic()(column)


def compute_num_partitions(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return the partition count needed to keep each partition within `partition_size`, with at least one per core."""
    return max(
        -(-(total_size or 0) // partition_size), spark.sparkContext.defaultParallelism
    )


def repartition_by_index(df: DataFrame, index_col: str, n_partitions: int) -> DataFrame:
    """Repartition by an explicit partition index column. Hash partitioning would skew some tasks and leave others empty."""
    return df.withColumn(index_col, F.col(index_col).cast("int")).repartitionById(
        min(n_partitions, MAX_TASKS), index_col
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that writes a DataFrame to the shared directory and reads it back. Tables are deleted on exit.

    Losing an executor then only requires recomputing its partitions of the current step. A finished step's shuffle files
    are never read again, so within this context Spark cleans them up immediately instead of at a later garbage collection.
    """
    step_counter = count()
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), temporary_folder(
        spark, "interim"
    ) as temp_dir:
        yield lambda df: write_table(df, temp_dir, f"step-{next(step_counter)}")
