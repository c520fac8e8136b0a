"""Kernels for n-gram scoring. Per-block counts are shuffled to hash buckets, aggregated and returned to the blocks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.kernels.arrays import (
    Ragged,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from scoreloom.llm.kernels.words import ngram_hashes, lag_within_rows, word_hashes

COUNTS_SCHEMA = (
    "bucket long, block long, grams binary, target binary, background binary"
)
VOCABULARY_SCHEMA = "block long, bucket long, known binary, n_entries long"
TOTALS_SCHEMA = "block long, bucket long, target binary, background binary"
LOSSES_SCHEMA = "doc_id long, n_tokens long, n_unknown long, target_loss double, background_loss double"

_UNKNOWN, _END = np.uint64(2), np.uint64(3)


def count_words(block: pa.Table, n_buckets: int) -> pa.Table:
    return _counts_by_bucket(
        block, [word_hashes(Ragged.of_binary(block["text"]))], n_buckets
    )


def select_vocabulary(bucket: pa.Table, min_count: int) -> pa.Table:
    """Flag in-vocabulary words, preserving each block's word order. `n_entries` sums to the vocabulary size."""
    words = _decode_byte_planes(bucket["grams"])
    _, codes = np.unique(words.values, return_inverse=True)
    is_known = (
        np.bincount(codes, _decode_byte_planes(bucket["target"]).values) >= min_count
    )
    return pa.table(
        {
            "block": bucket["block"],
            "bucket": bucket["bucket"].cast(pa.int64()),
            "known": Ragged(is_known[codes], words.offsets).to_binary(),
            "n_entries": np.where(
                np.arange(len(bucket)) == 0, np.count_nonzero(is_known), 0
            ),
        }
    )


def count_ngrams(
    block: pa.Table, vocabulary: pa.Table, order: int, n_buckets: int
) -> pa.Table:
    return _counts_by_bucket(
        block, list(_hash_ngrams(_tokenize_block(block, vocabulary), order)), n_buckets
    )


def total_counts(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each block's n-grams, preserving the block's n-gram order."""
    ngrams = _decode_byte_planes(bucket["grams"])
    _, codes = np.unique(ngrams.values, return_inverse=True)
    totals = {
        model: _encode_byte_planes(
            np.bincount(codes, _decode_byte_planes(bucket[model]).values)[codes],
            ngrams.offsets,
        )
        for model in ("target", "background")
    }
    return pa.table(
        {
            "block": bucket["block"],
            "bucket": bucket["bucket"].cast(pa.int64()),
            **totals,
        }
    )


def compute_losses(
    block: pa.Table, block_stats: pa.Table, order: int, vocab_size: int, prior: float
) -> pa.Table:
    """Compute each document's mean loss in bits under the target and background models.

    `block_stats` holds both the block's vocabulary rows and its total-count rows.
    """
    tokens = _tokenize_block(block, block_stats.filter(block_stats["known"].is_valid()))
    totals = block_stats.filter(block_stats["known"].is_null()).sort_by("bucket")
    ngrams = np.concatenate([ngrams.values for ngrams in _hash_ngrams(tokens, order)])
    codes_by_order = np.unique(ngrams, return_inverse=True)[1].reshape(order + 1, -1)
    rows = tokens.row_numbers()
    in_doc_counts = [_count_within_rows(codes, rows) for codes in codes_by_order]

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, tokens.offsets[:-1], dtype=float)

    def leave_one_out_counts(
        model: str, is_member: np.ndarray | bool
    ) -> list[np.ndarray]:
        counts = _decode_byte_planes(totals[model]).values.astype(float)
        return [
            counts[codes] - is_member * in_doc
            for codes, in_doc in zip(codes_by_order, in_doc_counts)
        ]

    target = leave_one_out_counts("target", block["in_target"].to_numpy()[rows])
    target_loss = sum_per_doc(_compute_token_losses(target, tokens, vocab_size, prior))
    target_size = target[0]
    del target
    background = leave_one_out_counts("background", True)
    scale = target_size / np.maximum(background[0], 1)
    for counts in background:
        counts *= scale
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_tokens": tokens.lengths,
            "n_unknown": sum_per_doc(tokens.values == _UNKNOWN).astype(np.int64),
            "target_loss": target_loss / tokens.lengths,
            "background_loss": sum_per_doc(
                _compute_token_losses(background, tokens, vocab_size, prior)
            )
            / tokens.lengths,
        }
    )


def _compute_token_losses(
    counts: list[np.ndarray], tokens: Ragged, vocab_size: int, prior: float
) -> np.ndarray:
    """Compute each token's loss in bits. `counts[n]` holds the count of the n-gram ending at each token."""
    probabilities = (counts[1] + 1) / (counts[0] + vocab_size)
    n_docs = counts[1][tokens.offsets[1:] - 1]
    for lower_order_counts, ngram_counts in pairwise(counts[1:]):
        context_counts = lag_within_rows(
            Ragged(lower_order_counts, tokens.offsets), n_docs
        )
        probabilities = (ngram_counts + prior * probabilities) / (
            context_counts + prior
        )
    return -np.log2(probabilities)


def _tokenize_block(block: pa.Table, vocabulary: pa.Table) -> Ragged:
    words = word_hashes(Ragged.of_binary(block["text"]))
    vocab_mask = Ragged.of_binary(vocabulary.sort_by("bucket")["known"], "?").values
    sorted_words = np.sort(words.values)
    is_known = pc.is_in(
        words.values, pa.array(sorted_words[run_start_mask(sorted_words)][vocab_mask])
    ).to_numpy(zero_copy_only=False)
    tokens = np.insert(
        np.where(is_known, words.values, _UNKNOWN), words.offsets[1:], _END
    )
    return Ragged(tokens, words.offsets + np.arange(words.n_rows + 1))


def _hash_ngrams(tokens: Ragged, order: int) -> Iterator[Ragged]:
    """Yield hashes of the n-grams ending at each token, for n from 0 to `order`. The 0-gram counts corpus tokens."""
    yield Ragged(np.zeros_like(tokens.values), tokens.offsets)
    yield from ngram_hashes(tokens, order)


def _count_within_rows(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    order = stable_argsort(codes)
    run_lengths = np.diff(run_offsets(codes[order], rows[order]))
    counts = np.empty(len(codes), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def _counts_by_bucket(
    block: pa.Table, ngrams: list[Ragged], n_buckets: int
) -> pa.Table:
    in_target = np.repeat(block["in_target"].to_numpy(), ngrams[0].lengths)
    unique_ngrams, background_counts = np.unique(
        np.concatenate([part.values for part in ngrams]), return_counts=True
    )
    target_ngrams = np.sort(np.concatenate([part.values[in_target] for part in ngrams]))
    target_counts = np.diff(
        np.searchsorted(target_ngrams, unique_ngrams, "right"), prepend=0
    )
    buckets = ((unique_ngrams >> 32) * n_buckets >> 32).astype(np.int64)
    offsets = run_offsets(buckets)
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "grams": _encode_byte_planes(unique_ngrams, offsets),
            "target": _encode_byte_planes(target_counts, offsets),
            "background": _encode_byte_planes(background_counts, offsets),
        }
    )


def _encode_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of 64-bit integers as byte planes, lowest first, so small or sorted values compress well."""
    byte_matrix = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return pa.array(
        [byte_matrix[start:stop].T.tobytes() for start, stop in pairwise(offsets)],
        pa.binary(),
    )


def _decode_byte_planes(column: pa.ChunkedArray) -> Ragged:
    encoded = Ragged.of_binary(column, "<u8")
    byte_matrix = np.empty((len(encoded.values), 8), np.uint8)
    for start, stop in pairwise(encoded.offsets):
        byte_matrix[start:stop] = (
            encoded.values[start:stop].view(np.uint8).reshape(8, stop - start).T
        )
    return Ragged(byte_matrix.view("<u8").ravel(), encoded.offsets)
