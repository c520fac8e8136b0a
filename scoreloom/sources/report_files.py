"""Read reports from JSON files, detecting layout and compression from file content rather than file names."""

import re
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind_once
from scoreloom.functions.documents import (
    is_single_object,
    is_single_value,
    parse_document,
)
from scoreloom.storage import (
    resolve_arrow_path,
    find_paths,
    materialize,
    qualify_path,
    temporary_folder,
)

# File names that Spark's readers skip or use to infer a compression codec.
_SPECIAL_SUFFIXES = (
    "_COPYING_",
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)
_SPECIAL_GLOB = (
    "{_*,.*," + ",".join(f"*.{suffix}" for suffix in _SPECIAL_SUFFIXES) + "}"
)
_SPECIAL_NAME_PATTERN = rf"\A[_.]|\.({'|'.join(_SPECIAL_SUFFIXES)})\z"
_SKIPPED_DIR_PATTERN = re.compile(
    r"(^|/)(\.[^/]*|_(?!(common_)?metadata)[^/=]*|[^/]*\._COPYING_)$"
)
# Marker, temporary, metadata and checksum files that Spark and Hadoop write alongside their output.
_METADATA_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary/.*|_spark_metadata/.*|\.[^/]*\.crc)$"
)
# File signatures used to detect the compression codec.
_CODECS_BY_MAGIC_BYTES = {
    b"\x1f\x8b": "gzip",
    b"BZh": "bz2",
    b"\x28\xb5\x2f\xfd": "zstd",
    b"\x04\x22\x4d\x18": "lz4",
}


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively and return one row per document, with its `source_file` and raw `payload`.

    A file is read as JSON Lines if it is not a single JSON value and has an unindented line that is a complete JSON
    object. Any other file is read as one document, so a truncated report yields a single malformed record. Blank lines
    and blank files are skipped. Files may be compressed with gzip, bzip2, Zstandard or LZ4.
    """
    documents = _read_documents(spark, folder)
    special_files = _list_special_files(spark, folder)
    if not special_files:
        return documents
    with temporary_folder(spark, "report_files") as staging_folder:
        path_mapping = _stage_decompressed_files(
            spark, folder, special_files, staging_folder
        )
        staged_documents = _read_documents(spark, staging_folder).withColumn(
            "copy", F.substring_index("source_file", "/", -1)
        )
        return documents.union(
            materialize(
                staged_documents.join(path_mapping, "copy").select("origin", "payload")
            )
        )


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from files without special names. Count lines first so JSON Lines files stay splittable."""
    payload = F.col("payload")
    object_lines = F.col("object_lines")
    other_lines = F.col("lines") - F.col("object_lines")

    def scan(whole_files: bool) -> DataFrame:
        raw_rows = spark.read.text(
            folder, wholetext=whole_files, recursiveFileLookup=True
        )
        filtered_rows = raw_rows.filter(
            ~F.col("_metadata.file_name").rlike(_SPECIAL_NAME_PATTERN)
        )
        metadata_cols = F.col("_metadata.file_path").alias("source_file"), F.col(
            "_metadata.file_size"
        ).alias("size")
        return filtered_rows.select(
            *metadata_cols, F.col("value").alias("payload")
        ).filter(is_not_blank(payload))

    is_object = F.when(
        payload.startswith("{"),
        bind_once(parse_document(payload), lambda doc: is_single_object(doc, payload)),
    )
    line_counts = F.count("*").alias("lines"), F.count_if(is_object).alias(
        "object_lines"
    )
    file_stats = materialize(
        scan(whole_files=False).groupBy("source_file", "size").agg(*line_counts)
    )

    # In a multiline JSON value, every line that is a complete object has non-object lines before and after it.
    whole_file_candidates = file_stats.filter(
        (F.col("lines") == 1) | (object_lines < other_lines)
    )
    max_size = whole_file_candidates.agg(F.max("size")).first()[0]
    candidate_texts = (
        scan(whole_files=True)
        .filter(F.col("size") <= F.lit(max_size))
        .join(whole_file_candidates, ["source_file", "size"])
    )
    is_value = bind_once(
        parse_document(payload), lambda doc: is_single_value(doc, payload)
    )
    whole_file_documents = materialize(
        candidate_texts.filter((object_lines == 0) | is_value).select(
            "source_file", "payload"
        )
    )
    jsonl_files = materialize(
        file_stats.join(whole_file_documents, "source_file", "anti").select(
            "source_file"
        )
    )
    return whole_file_documents.union(
        scan(whole_files=False).join(jsonl_files, "source_file", "semi").drop("size")
    )


def _list_special_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files that Spark would skip or misread because of their name or the name of a parent folder."""
    relative_paths = set()
    for matched_path in find_paths(spark, folder, _SPECIAL_GLOB):
        if _METADATA_FILE_PATTERN.search(matched_path):
            continue
        fs, root = resolve_arrow_path(qualify_path(spark, folder))
        if fs.get_file_info(f"{root}/{matched_path}").is_file:
            relative_paths.add(matched_path)
        elif _SKIPPED_DIR_PATTERN.search(matched_path):
            entries = fs.get_file_info(
                FileSelector(f"{root}/{matched_path}", recursive=True)
            )
            relative_paths.update(
                entry.path.removeprefix(f"{root}/")
                for entry in entries
                if entry.is_file
            )
    return sorted(
        path for path in relative_paths if not _METADATA_FILE_PATTERN.search(path)
    )


def _stage_decompressed_files(
    spark: SparkSession, folder: str, relative_paths: list[str], staging_folder: str
) -> DataFrame:
    """Copy files to a staging folder under names that Spark can read, decompressing them as needed.

    The copies run on the executors. Return a mapping from staged file name (`copy`) to source path (`origin`).
    """
    folder = qualify_path(spark, folder)
    (source_fs, source_root), (target_fs, target_root) = resolve_arrow_path(
        folder
    ), resolve_arrow_path(qualify_path(spark, staging_folder))

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["name"].to_pylist()):
            with source_fs.open_input_file(f"{source_root}/{path}") as input_file:
                header = input_file.read(4)
            codec = next(
                (
                    codec
                    for magic, codec in _CODECS_BY_MAGIC_BYTES.items()
                    if header.startswith(magic)
                ),
                None,
            )
            staged_name = uuid.uuid4().hex
            with source_fs.open_input_stream(
                f"{source_root}/{path}", codec
            ) as input_file:
                with target_fs.open_output_stream(
                    f"{target_root}/{staged_name}"
                ) as output_file:
                    shutil.copyfileobj(input_file, output_file)
            yield pa.record_batch(
                {"copy": [staged_name], "origin": [f"{folder}/{path}"]}
            )

    files = spark.createDataFrame(pa.table({"name": relative_paths})).repartition(
        spark.sparkContext.defaultParallelism
    )
    return materialize(files.mapInArrow(copy_files, "copy string, origin string"))
