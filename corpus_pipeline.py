"""Turn raw documents into packed training sequences: filter, deduplicate documents and substrings, redact and pack.

Run with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. Each stage writes a Parquet table that the next stage
reads, so intermediate results can be inspected and losing an executor only recomputes the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm.jobs import read_corpus_table
from scoreloom.llm.near_dedup import drop_near_duplicates
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.quality import filter_quality
from scoreloom.llm.secret_scan import redact_secrets
from scoreloom.llm.substring_dedup import remove_repeated_spans
from scoreloom.llm.tokenizer_files import WORD_LEVEL_TOKENIZER, tokenizer_path
from scoreloom.session import build_session
from scoreloom.storage import new_temp_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source, including null and empty ones."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows, exact duplicates and near-duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that appear in an earlier document, and drop documents left empty."""
    return remove_repeated_spans(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of all documents, with their token ids and positions in 4,096-token sequences."""
    return pack_documents(docs, tokenizer_path(WORD_LEVEL_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output under its stage name in `output_dir`."""
    base_path = output_dir or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), base_path, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
