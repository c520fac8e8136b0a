"""Locate tokenizer files and broadcast them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from scoreloom.llm.runtime import ship_library

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents so executors need no local copy. Its size depends only on the vocabulary."""
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
