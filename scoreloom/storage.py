"""Storage helpers for output tables and for intermediate tables in the directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cache

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session within a single process may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return shared_dir or _get_process_temp_dir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/scoreloom/{purpose}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write Parquet to `<folder>/<name>` and read it back. Existing data is replaced only after the write completes."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).partitionBy(*partition_by)
    path = _write_and_replace(rows.sparkSession, writer.parquet, folder, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Like `write_table`, but for JSON Lines. Timestamps keep microseconds, and infinity is written as "Infinity"."""
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    path = _write_and_replace(
        rows.sparkSession,
        rows.write.options(ignoreNullFields=False, **options).json,
        folder,
        name,
    )
    return rows.sparkSession.read.schema(rows.schema).options(**options).json(path)


def replace_with_backup(
    spark: SparkSession, written: str, folder: str, name: str
) -> None:
    """Move any existing `<folder>/<name>` into `<folder>/_replaced`, then move `written` into place if it exists.

    Earlier scores were used to make decisions, so a rerun must preserve them. Spark ignores the backup directory.
    """
    _move(
        spark,
        f"{folder}/{name}",
        f"{folder}/_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
    )
    _move(spark, written, f"{folder}/{name}")


@contextmanager
def staging_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path in `folder`, hidden from Spark's readers. Anything left there is deleted on exit."""
    path = f"{folder}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory, so it is computed once and survives executor loss.

    This also gives Spark accurate size statistics. It broadcasts the result in a join only if it is small, and
    can otherwise split skewed partitions on the other side, which it cannot do next to an aggregation.
    The temporary directory is deleted when the application exits.
    """
    temp_dir = new_temp_path(rows.sparkSession, "stage")
    materialized_df = write_table(rows, temp_dir, "rows", *partition_by)
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


class TempDirManager:
    """Generates and tracks unique names in a directory. Cleanup only deletes paths generated by this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._names = set()

    def new_name(self, prefix: str) -> str:
        self._names.add(name := f"{prefix}-{uuid.uuid4().hex}")
        return name

    def remove_all_but(self, names_to_keep: set[str]) -> None:
        for name in self._names - names_to_keep:
            fs, hadoop_path = _resolve_hadoop_path(
                self._spark, f"{self._folder}/{name}"
            )
            fs.delete(hadoop_path, True)
        self._names &= names_to_keep


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it when the context exits."""
    temp_dir = new_temp_path(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def write_temporary_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Write a file to the shared directory and return its URI. The file is deleted when the application exits."""
    path = qualify_path(spark, new_temp_path(spark, purpose) + suffix)
    write_file(spark, path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small new file."""
    with staging_folder(spark, path.rpartition("/")[0]) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
        _move(spark, staging_path, path)


def read_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_path`, so tasks can open files directly."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several writes and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, root = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(root) if fs.exists(root) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_completed_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subdirectories that contain a `_SUCCESS` marker."""
    fs, root = _resolve_hadoop_path(spark, folder)
    return [
        name
        for name in list_dir(spark, folder)
        if fs.exists(root.suffix(f"/{name}/_SUCCESS"))
    ]


def find_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Recursively find files and directories whose names match a glob, yielding paths relative to `folder`."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    root = parent_glob = qualify_path(spark, folder)
    while fs.globStatus(_resolve_hadoop_path(spark, f"{parent_glob}/*")[1]):
        matches = fs.globStatus(
            _resolve_hadoop_path(spark, f"{parent_glob}/{pattern}")[1]
        )
        yield from (
            status.getPath().toString().removeprefix(f"{root}/") for status in matches
        )
        parent_glob += "/*"


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="scoreloom-")


def _write_and_replace(
    spark: SparkSession, write: Callable[[str], None], folder: str, name: str
) -> str:
    path = f"{folder}/{name}"
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        with staging_folder(spark, folder) as staging_dir:
            write(staging_dir)
            replace_with_backup(spark, staging_dir, folder, name)
    else:
        write(path)
    return path


def _move(spark: SparkSession, origin: str, destination: str) -> None:
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, origin
    ), _resolve_hadoop_path(spark, destination)
    if not fs.exists(source):
        return
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"cannot move {origin} to {destination}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects, which work with any storage backend Spark can read."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
