"""Shared helpers for document tables, which have at least the columns `doc_id` and `text`."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.runtime import compute_num_partitions


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_key() -> Column:
    """Hash the id and text to distinguish rows that share an id but differ in text."""
    return F.xxhash64(document_id(), sanitize_text())


def digest(value: Column | str) -> Column:
    """Hash a string or binary value into a 20-byte join key, long enough to make collisions negligible."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 20)


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int}"


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of about `block_bytes` needed for the documents, including per-row overhead."""
    total_bytes = docs.agg(F.sum(F.octet_length(sanitize_text()) + 32)).first()[0]
    return compute_num_partitions(docs.sparkSession, total_bytes, block_bytes)


def assign_text_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Return `(block, doc_id, text_key, text)`, assigning blocks by hash to spread duplicates and sources evenly."""
    keyed_docs = docs.select(
        document_id(), text_key().alias("text_key"), sanitize_text().alias("text")
    )
    return keyed_docs.select(F.pmod("text_key", F.lit(n_blocks)).alias("block"), "*")
