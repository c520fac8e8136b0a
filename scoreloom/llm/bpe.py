"""Byte-level BPE as column expressions. Encoding and decoding are row-local, so no shuffle is needed."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.documents import sanitize_text
from scoreloom.llm.kernels.arrays import Ragged
from scoreloom.llm.kernels.byte_pairs import byte_pair_model
from scoreloom.llm.kernels.pieces import ID_TYPE
from scoreloom.llm.runtime import apply_arrow_udf
from scoreloom.llm.tokenizer_files import broadcast_tokenizer


class BytePairCodec:
    """BPE encoder and decoder that matches the `tokenizers` library, with no special tokens added or skipped.

    Token ids are a binary column of little-endian unsigned 32-bit integers. Null text and null ids are treated as
    empty. Output depends only on the input value, so duplicate rows get identical results regardless of other columns.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def encode(self, text: Column | str) -> Column:
        tokenizer = self._tokenizer

        def encode(texts: pa.Array) -> pa.Array:
            return (
                byte_pair_model(tokenizer.value)
                .encode(Ragged.of_binary(texts))
                .to_binary()
            )

        return apply_arrow_udf(encode, "binary", sanitize_text(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to text. Out-of-vocabulary ids are skipped, and invalid UTF-8 becomes replacement characters."""
        tokenizer = self._tokenizer

        def decode(batch: pa.Array) -> pa.Array:
            return byte_pair_model(tokenizer.value).decode(
                Ragged.of_binary(batch, ID_TYPE)
            )

        return apply_arrow_udf(decode, "string", F.coalesce(token_ids, F.lit(b"")))

    def encode_and_decode(self, text: Column | str) -> Column:
        """Return `struct<ids, decoded>` from one UDF, to validate a tokenizer without resending the ids to Python."""
        tokenizer = self._tokenizer

        def round_trip(texts: pa.Array) -> pa.Array:
            model = byte_pair_model(tokenizer.value)
            token_ids = model.encode(Ragged.of_binary(texts))
            return pa.StructArray.from_arrays(
                [token_ids.to_binary(), model.decode(token_ids)], ["ids", "decoded"]
            )

        return apply_arrow_udf(
            round_trip, "struct<ids: binary, decoded: string>", sanitize_text(text)
        )
