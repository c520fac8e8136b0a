"""Read and write token ids as Simple-8b encoded binary files, ordered by document id.

A token directory contains `.s8b` files and a Parquet table, `manifest`, that lists their segments. Each task attempt
writes a uniquely named file, and Spark commits only the manifest rows of successful attempts. Orphaned files from a lost
executor or an earlier run are therefore never read.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.llm.documents import count_blocks, document_id, text_key, sanitize_text
from scoreloom.llm.kernels import simple8b
from scoreloom.llm.kernels.arrays import Ragged, rebatch_by_size
from scoreloom.llm.kernels.pieces import library_encoder
from scoreloom.llm.kernels.segments import Segment
from scoreloom.llm.runtime import (
    MAX_TASKS,
    interim_tables,
    compute_num_partitions,
    ship_library,
)
from scoreloom.llm.tokenizer_files import broadcast_tokenizer
from scoreloom.storage import resolve_arrow_path, qualify_path, write_table

_SEGMENTS_SCHEMA = "part long, file string, position long, n_bytes long, n_ids long"
_SEGMENTS_PER_READER = 4


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int = 0,
    *,
    file_bytes: int = 32 << 20,
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the ids in ascending `doc_id` order, and return the manifest.

    A null text is treated as empty and produces only `end_id`. Every row is written: duplicate ids are ordered
    deterministically by text key, and null ids come last. `file_bytes` and `segment_bytes` are measured in input text.
    """
    spark = docs.sparkSession
    tokenizer, output_dir = broadcast_tokenizer(spark, tokenizer_file), qualify_path(
        spark, output_dir
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (fs, path) = TaskContext.get().partitionId(), resolve_arrow_path(
            output_dir
        )
        file_name = f"ids-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
        entries = []
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            for batch in rebatch_by_size(batches, "text", segment_bytes):
                ids = library_encoder(tokenizer.value).encode(batch["text"], end_id)
                segment = Segment(
                    batch["doc_id"].combine_chunks(),
                    ids.offsets,
                    simple8b.pack(ids.values),
                ).to_bytes()
                location = {
                    "part": partition_id,
                    "file": file_name,
                    "position": file.tell(),
                }
                entries.append(
                    location | {"n_bytes": len(segment), "n_ids": len(ids.values)}
                )
                file.write(segment)
        if entries:
            yield pa.RecordBatch.from_pylist(entries)

    sort_keys = F.asc_nulls_last("doc_id"), F.col("text_key")
    texts = docs.select(
        document_id(), text_key().alias("text_key"), sanitize_text().alias("text")
    )
    n_files = min(count_blocks(docs, file_bytes), MAX_TASKS)
    sorted_texts = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with interim_tables(spark) as materialize_fn:
        return write_table(
            _with_start_offsets(
                materialize_fn(
                    sorted_texts.mapInArrow(write_partition, _SEGMENTS_SCHEMA)
                )
            ),
            output_dir,
            "manifest",
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `(doc_id, start, ids)`: each document's global token offset and its ids as little-endian 32-bit integers."""
    ship_library(spark)
    input_dir = qualify_path(spark, input_dir)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_arrow_path(input_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                doc_ids, offsets, packed = Segment.from_bytes(
                    file.read_at(entry["n_bytes"], entry["position"])
                )
            ids = Ragged(simple8b.unpack(packed), offsets).to_binary()
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": entry["start"] + offsets[:-1], "ids": ids}
            )

    manifest = spark.read.schema(f"{_SEGMENTS_SCHEMA}, start long").parquet(
        f"{input_dir}/manifest"
    )
    partitioned_manifest = manifest.repartition(
        min(
            compute_num_partitions(spark, manifest.count(), _SEGMENTS_PER_READER),
            MAX_TASKS,
        )
    )
    return partitioned_manifest.mapInArrow(
        read_segments, "doc_id long, start long, ids binary"
    )


def _with_start_offsets(segments: DataFrame) -> DataFrame:
    """Add each segment's global token offset as `start`. The unpartitioned window processes only one row per file."""
    files = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    files = files.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"),
    )
    offset_in_file = F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("position")
    ) - F.col("n_ids")
    return segments.join(files, "part").withColumn(
        "start", F.col("start") + offset_in_file
    )
