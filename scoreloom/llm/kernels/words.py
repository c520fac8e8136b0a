"""Word splitting and n-gram hashing. A word is a maximal run of bytes that are not ASCII whitespace."""

from collections.abc import Iterator

import numpy as np

from scoreloom.llm.kernels.arrays import (
    GOLDEN_RATIO,
    Ragged,
    sliding_uint64_view,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

# Process texts in slices of this many bytes so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each word's byte offset (one row per text) and its length in bytes."""
    in_word = is_word_byte(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends - starts


def word_hashes(texts: Ragged) -> Ragged:
    """Return a 64-bit hash of each word, with one row per text."""
    empty = Ragged(np.empty(0, np.uint64), np.zeros(1, np.int64))
    return Ragged.concatenate([empty, *map(_hash_words, texts.slices(SLICE_BYTES))])


def _hash_words(texts: Ragged) -> Ragged:
    starts, lengths = find_words(texts)
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, n_chunks)
    padded = np.append(texts.values, np.zeros(8, np.uint8))
    chunks = sliding_uint64_view(padded)[
        np.repeat(starts.values, n_chunks) + chunk_offsets
    ]
    remaining_bytes = (np.repeat(lengths, n_chunks) - chunk_offsets).view(np.uint64)
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        splitmix64(chunks ^ splitmix64(remaining_bytes * GOLDEN_RATIO)),
        out=prefix_sums[1:],
    )
    return Ragged(np.diff(prefix_sums[lengths_to_offsets(n_chunks)]), starts.offsets)


def lag_within_rows(rows: Ragged, default: int | np.ndarray = 0) -> np.ndarray:
    """Return each value's predecessor within its row, or `default` at the start of a row."""
    shifted = np.roll(rows.values, 1)
    non_empty = rows.lengths > 0
    shifted[rows.offsets[:-1][non_empty]] = (
        default[non_empty] if isinstance(default, np.ndarray) else default
    )
    return shifted


def ngram_hashes(words: Ragged, max_order: int) -> Iterator[Ragged]:
    """For n from 1 to `max_order`, yield the hashes of the n-grams ending at each word. Texts are left-padded."""
    yield (ngrams := words)
    for padding in splitmix64(np.arange(1, max_order, dtype=np.uint64)):
        yield (
            ngrams := Ragged(
                splitmix64(
                    lag_within_rows(ngrams, padding) * GOLDEN_RATIO + words.values
                ),
                words.offsets,
            )
        )
