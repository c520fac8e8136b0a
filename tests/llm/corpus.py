"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreloom.llm.kernels.arrays import Ragged
from scoreloom.llm.tokenizer_files import tokenizer_path
from tests.builders import make_df

# Column names the operators use internally, added to test inputs to expose name collisions.
COLLIDING_COLUMN_NAMES = "block bucket counts digest fences group ids kept node root spans start text_digest text_key".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\ufeffÜnïcode\u00a0text\u2003with 文字, e\u0301 and 😀😀. İ ΟΔΟΣ \x00\x1c\x85 end",
    "It's  two spaces,\n\n a break and a mark <|endoftext|>  <|endoftext|>. 12345 ~ x~y don't 'S  ",
]

_SYLLABLES = "ba re mi to lu sen dor ka vi pol".split()


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from `(doc_id, text[, lang, source])` rows, adding colliding columns."""
    docs = make_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )
    colliding_columns = {name: F.lit("the caller's") for name in COLLIDING_COLUMN_NAMES}
    return docs.withColumns(
        {"n_chars": F.length("text").cast("long"), **colliding_columns}
    ).repartition(3)


def as_ragged(texts: Sequence[str | None]) -> Ragged:
    return Ragged.of_binary(pa.array([text or "" for text in texts], pa.string()))


def as_lists(ragged: Ragged) -> list[list[int]]:
    return [ragged.row(index).tolist() for index in range(ragged.n_rows)]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids
