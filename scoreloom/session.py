"""SparkSession builder with tuned defaults for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    # Reuse the report_id partitioning for the contract join, so features need only one shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Optimize skewed joins even when that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting profiles when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Avoid sort-based aggregation for sketches, which have only a few hundred (family, month) groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Raw text compresses well and is expensive to read, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording a Python call site for each column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Streams never drop late rows, so state is unbounded. Use RocksDB to keep it on disk.
STREAMING_SPARK_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("scoreloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={
            **DEFAULT_SPARK_CONFIG,
            **STREAMING_SPARK_CONFIG,
            **(config_overrides or {}),
        }
    ).getOrCreate()
