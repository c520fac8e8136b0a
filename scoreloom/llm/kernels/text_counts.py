"""Text statistics used by the quality rules. Words and lines are compared exactly, never by hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.kernels.arrays import Ragged, factorize
from scoreloom.llm.kernels.words import SLICE_BYTES, find_words, is_word_byte

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"


def count_texts(texts: pa.Array) -> pa.Array:
    """Return a struct with the `COUNT_COLUMNS` fields for each text."""
    parts = [
        np.empty((len(COUNT_COLUMNS), 0), np.int64),
        *map(_count_slice, Ragged.of_binary(texts).slices(SLICE_BYTES)),
    ]
    return pa.StructArray.from_arrays(list(np.hstack(parts)), COUNT_COLUMNS)


def _count_slice(texts: Ragged) -> np.ndarray:
    data = texts.values
    starts, lengths = find_words(texts)
    words = Ragged.of_lengths(data[is_word_byte(data)], lengths)
    word_chars = np.diff(words.offsets[starts.offsets]) - _count_true_per_row(
        data & 0xC0 == 0x80, texts.offsets
    )
    n_symbols = _count_true_per_row(
        np.any([data == symbol for symbol in SYMBOLS], axis=0), texts.offsets
    )
    repeat_mask = _repeated_trigram_mask(
        _factorize_pairs(starts.row_numbers(), factorize(words.to_binary()))
    )
    n_repeat_words = _count_true_per_row(repeat_mask, starts.offsets)
    return np.array(
        [
            starts.lengths,
            word_chars,
            n_symbols,
            _count_duplicate_lines(texts),
            n_repeat_words,
        ]
    )


def _count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return factorize(first * (second.max(initial=0) + 1) + second)


def _repeated_trigram_mask(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated trigram.

    Word codes are never shared between texts, so a trigram that crosses a text boundary never counts as repeated.
    """
    trigrams = _factorize_pairs(
        _factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(word_codes), bool)
    mask[repeat_starts[:, None] + np.arange(3)] = True
    return mask


def _count_duplicate_lines(texts: Ragged) -> np.ndarray:
    lines = pc.split_pattern(texts.to_binary(), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    row_ids = lines.value_parent_indices().filter(has_word).to_numpy()
    _, first_seen = np.unique(
        _factorize_pairs(row_ids, factorize(lines.flatten().filter(has_word))),
        return_index=True,
    )
    return np.bincount(np.delete(row_ids, first_seen), minlength=texts.n_rows)
