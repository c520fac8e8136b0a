"""Pack related documents into the same training sequence using lexical retrieval (after Staniszewski et al. 2023).

The BM25 index is sharded, and each seed document queries all shards. Many chains of windows are built concurrently, so
one pass over the index answers one query per chain. This search is exact and quadratic in the corpus size. Terms are
token ids, weighted by corpus-wide statistics.

Callers can instead restrict each seed to its own shard, which takes linear time but misses better neighbours in other
shards. Documents are sorted by a MinHash signature of their terms before sharding, so documents that share more terms
tend to be closer together.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.documents import document_id, text_key, sanitize_text
from scoreloom.llm.kernels.arrays import (
    Ragged,
    value_counts_per_row,
    splitmix64,
    rebatch_by_size,
)
from scoreloom.llm.kernels.bm25 import CorpusStatistics, order_by_retrieval
from scoreloom.llm.kernels.chains import split_chains, build_chains
from scoreloom.llm.kernels.pieces import ID_TYPE, library_encoder
from scoreloom.llm.retrieval import ShardedIndex
from scoreloom.llm.runtime import (
    MAX_TASKS,
    repartition_by_index,
    interim_tables,
    apply_arrow_udf,
)
from scoreloom.llm.tokenizer_files import broadcast_tokenizer
from scoreloom.storage import cached, materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_BATCH_BYTES = 8 << 20
_SIGNATURE_HASHES, _BITS_PER_HASH = 4, 10
_SAMPLES_PER_TASK = 64
_WINDOWS_PER_CHAIN, _MOST_CHAINS = 32, 1 << 11


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 4096,
    end_id: int = 2,
    shard_tokens: int = 1 << 21,
    own_shard_only: bool = False,
) -> DataFrame:
    """Pack documents into sequences of `window` tokens.

    Returns one row per document piece: `(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`. `start` is the
    piece's position in its document and `offset` its position in the sequence; `ids` are little-endian uint32 values.

    A document is encoded as its token ids followed by `end_id`, so a null or empty text yields only `end_id`. Every row
    is packed, including duplicates and rows with a null id. All sequences are full except the last one, or the last one
    per task with `own_shard_only`. The result is independent of input order and partitioning.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    n_terms = max(library_encoder(tokenizer.value).vocabulary_size, end_id + 1)
    term_dtype = np.min_scalar_type(n_terms - 1)
    tokens = _tokenize(docs, tokenizer, end_id, n_terms, term_dtype)
    tokens = materialize(tokens.withColumn("row", F.monotonically_increasing_id()))
    n_docs, n_tokens = tokens.agg(
        F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))
    ).first()
    corpus_stats = CorpusStatistics.of(
        _compute_document_frequencies(tokens, n_terms, term_dtype), n_docs, n_tokens
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for shard in rebatch_by_size(
            batches, "terms", shard_tokens * term_dtype.itemsize
        ):
            terms = Ragged.of_binary(shard["terms"], term_dtype)
            order = order_by_retrieval(terms, corpus_stats, window, token_offset)
            yield _split_into_pieces(
                shard.select(["task", "doc_id"]).take(order),
                terms.take(order),
                window,
                token_offset,
            )
            token_offset += len(terms.values)

    n_tasks = min(max(1, -(-n_tokens // shard_tokens)), MAX_TASKS)
    sorted_docs = _partition_by_signature(
        tokens, n_tokens, n_tasks
    ).sortWithinPartitions("signature", "doc_id", "terms")
    if own_shard_only or not n_docs:
        return sorted_docs.mapInArrow(pack_partition, _PIECES_SCHEMA)
    with interim_tables(docs.sparkSession) as materialize_fn:
        index = ShardedIndex(
            sorted_docs, corpus_stats, term_dtype, shard_tokens, materialize_fn
        )
        if index.n_shards == 1:
            return sorted_docs.mapInArrow(pack_partition, _PIECES_SCHEMA)
        n_chains = min(-(-n_tokens // (window * _WINDOWS_PER_CHAIN)), _MOST_CHAINS)
        with cached(index.shards):
            pieces = split_chains(
                build_chains(index.lengths, window, n_chains, index.search),
                index.lengths,
                window,
            )
    pieces["row"] = index.rows[pieces.pop("doc")]
    return _with_token_ids(
        materialize(docs.sparkSession.createDataFrame(pa.table(pieces))),
        tokens,
        term_dtype,
    )


def build_training_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into `(sequence_id, n_tokens, ids)`, padding to `window` unless `n_tokens` is a power of two."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("ids")
    )
    padded = F.rpad(
        "ids", window * ID_TYPE.itemsize, F.lit(ID_TYPE.type(pad_id).tobytes())
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def _tokenize(
    docs: DataFrame,
    tokenizer: Broadcast[str],
    end_id: int,
    n_terms: int,
    term_dtype: np.dtype,
) -> DataFrame:
    """Tokenize documents and compute their MinHash signatures.

    The low bits of each signature are salted with the row's hash, so even a huge group of duplicates can be sharded.
    """
    salt_bits = 63 - _SIGNATURE_HASHES * _BITS_PER_HASH

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_hashes = splitmix64(
            np.arange(1, _SIGNATURE_HASHES * n_terms + 1, dtype=np.uint64)
        ).astype(np.uint32)
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            ids = library_encoder(tokenizer.value).encode(batch["text"], end_id)
            terms = ids.values.astype(np.intp)
            signatures = np.zeros(ids.n_rows, np.int64)
            for hashes in term_hashes.reshape(_SIGNATURE_HASHES, n_terms):
                min_hashes = np.minimum.reduceat(hashes[terms], ids.offsets[:-1])
                signatures = signatures << _BITS_PER_HASH | min_hashes % (
                    1 << _BITS_PER_HASH
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].combine_chunks(),
                    "signature": signatures << salt_bits
                    | batch["text_key"].to_numpy() % (1 << salt_bits),
                    "n_tokens": ids.lengths,
                    "terms": Ragged(
                        ids.values.astype(term_dtype), ids.offsets
                    ).to_binary(),
                }
            )

    texts = docs.select(
        document_id(), text_key().alias("text_key"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, "doc_id long, signature long, n_tokens long, terms binary"
    )


def _compute_document_frequencies(
    tokens: DataFrame, n_terms: int, term_dtype: np.dtype
) -> np.ndarray:
    """Return the number of documents that contain each vocabulary term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in rebatch_by_size(batches, "terms", 1 << 20):
            distinct_terms, _ = value_counts_per_row(
                Ragged.of_binary(batch["terms"], term_dtype)
            )
            counts += np.bincount(distinct_terms.values, minlength=n_terms)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "n_docs": counts[counts > 0]}
        )

    partial_counts = tokens.select("terms").mapInArrow(
        count_partition, "term long, n_docs long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    return np.bincount(totals["term"].to_numpy(), totals["n_docs"].to_numpy(), n_terms)


def _partition_by_signature(
    tokens: DataFrame, n_tokens: int, n_tasks: int
) -> DataFrame:
    """Range-partition by signature, balancing token counts. Unlike `repartitionByRange`, the bounds are deterministic."""
    uniform = (F.pmod(F.xxhash64("signature"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    weighted_sample = tokens.filter(
        uniform * n_tokens < F.col("n_tokens") * (n_tasks * _SAMPLES_PER_TASK)
    )
    sample = np.sort(
        weighted_sample.select("signature").distinct().toArrow()["signature"].to_numpy()
    )
    bounds = np.array(
        [chunk[0] for chunk in np.array_split(sample, n_tasks)[1:] if len(chunk)],
        np.int64,
    )

    def assign_partition(signatures: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, signatures.to_numpy(), "right"))

    return repartition_by_index(
        tokens.withColumn(
            "task", apply_arrow_udf(assign_partition, "long", "signature")
        ),
        "task",
        n_tasks,
    )


def _with_token_ids(
    pieces: DataFrame, tokens: DataFrame, term_dtype: np.dtype
) -> DataFrame:
    def upcast_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "terms", _BATCH_BYTES):
            terms = Ragged.of_binary(batch["terms"], term_dtype)
            ids = Ragged(terms.values.astype(ID_TYPE), terms.offsets).to_binary()
            yield from batch.drop_columns("terms").append_column(
                "ids", ids
            ).combine_chunks().to_batches()

    start, length = (
        (F.col(name) * term_dtype.itemsize).cast("int") for name in ("start", "length")
    )
    piece_cols = (
        "doc_id",
        "start",
        "length",
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )
    joined = tokens.join(pieces.hint("shuffle_hash"), "row")
    return joined.select(
        *piece_cols, F.substring("terms", start + 1, length).alias("terms")
    ).mapInArrow(upcast_terms, _PIECES_SCHEMA)


def _split_into_pieces(
    docs: pa.Table, ids: Ragged, window: int, token_offset: int
) -> pa.RecordBatch:
    """Split concatenated documents at window boundaries. `token_offset` counts the tokens the task has already packed."""
    boundaries = np.union1d(
        ids.offsets, np.arange(-token_offset % window, ids.offsets[-1], window)
    )
    doc_indices = np.searchsorted(ids.offsets, boundaries[:-1], "right") - 1
    sequence_indices, offsets = np.divmod(token_offset + boundaries[:-1], window)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices).combine_chunks(),
            "start": boundaries[:-1] - ids.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": ids.lengths[doc_indices],
            "sequence_id": docs["task"][0].as_py() << 40 | sequence_indices,
            "offset": offsets,
            "ids": Ragged(ids.values.astype(ID_TYPE), boundaries).to_binary(),
        }
    )
