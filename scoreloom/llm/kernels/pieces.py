"""Cached tokenization that encodes each distinct word only once.

Subword tokenizers pre-tokenize on whitespace and punctuation and never merge across those boundaries. A text can
therefore be split into pieces there and encoded by concatenating the token ids of the pieces. Most pieces in a
batch are duplicates, and most of the distinct ones are already cached from an earlier batch.
"""

from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoreloom.llm.kernels.arrays import Ragged

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 9 << 20
_CACHE_BYTES = 96 << 20
_PIECES_PER_BATCH = 1 << 14
_PIECES_PER_CALL = 256
_SEPARATOR = " ~"
_PROBE_TEXT = (
    "It's 10 o'clock,  don't\n\nwait... Ünïcode 文字, a\tb.c \n x!? e.g. this. "
)


def _byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# The UTF-8 encoding of each whitespace character, as a big-endian integer.
_UTF8_WHITESPACE = np.array(
    [
        int.from_bytes(chr(point).encode())
        for point in range(0x3001)
        if chr(point).isspace()
    ]
)
_WHITESPACE_LAST_BYTE = _byte_lookup_table(_UTF8_WHITESPACE & 0xFF)
_ASCII_LETTER = _byte_lookup_table(
    value for value in range(128) if chr(value).isalpha()
)


class PieceCache:
    """Encodes texts piece by piece, calling `encode_pieces` on cache misses. Ids use the smallest dtype that fits."""

    def __init__(
        self, encode_pieces: Callable[[pa.Array], Ragged], added_tokens: Iterable[str]
    ):
        self._encode_pieces = encode_pieces
        added_token_bytes = set("".join(added_tokens).encode())
        self._cuts = [
            (_ends_non_whitespace_char, set(b" \n") - added_token_bytes),
            (_is_ascii_letter, set(b".,!?;:") - added_token_bytes),
        ]
        self._known = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))

    def encode(self, texts: Ragged) -> Ragged:
        parts = [self._encode_slice(part) for part in texts.slices(_SLICE_BYTES)]
        return (
            Ragged.concatenate(parts)
            if parts
            else Ragged(np.empty(0, ID_TYPE), texts.offsets)
        )

    def _encode_slice(self, texts: Ragged) -> Ragged:
        bounds = self._piece_bounds(texts)
        pieces = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices.to_numpy())
        pa.default_memory_pool().release_unused()
        return Ragged(
            ids.values.astype(ID_TYPE),
            ids.offsets[np.searchsorted(bounds, texts.offsets)],
        )

    def _piece_bounds(self, texts: Ragged) -> np.ndarray:
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        for can_split_after, delimiters in self._cuts:
            precedes_delimiter = np.zeros(len(data[1:]), bool)
            for delimiter in delimiters:
                precedes_delimiter |= data[1:] == delimiter
            candidates = np.flatnonzero(precedes_delimiter)
            is_boundary[candidates[can_split_after(data, candidates)] + 1] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> Ragged:
        piece_indices = (
            pc.index_in(self._known, value_set=pieces).fill_null(len(pieces)).to_numpy()
        )
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[piece_indices] = np.arange(len(piece_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if misses.size:
            cache_indices[misses] = len(piece_indices) + np.arange(len(misses))
            uncached = pieces.take(misses)
            batches = (
                uncached.slice(i, _PIECES_PER_BATCH).cast(pa.string())
                for i in range(0, len(uncached), _PIECES_PER_BATCH)
            )
            self._ids = Ragged.concatenate(
                [
                    self._ids,
                    *(_downcast_ids(self._encode_pieces(batch)) for batch in batches),
                ]
            )
            self._known = pa.concat_arrays([self._known, uncached])
        ids = self._ids.take(cache_indices[:-1])
        if (
            self._known.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > _CACHE_BYTES
        ):
            self._known, self._ids = pieces, ids
        return ids


class LibraryEncoder:
    """Encodes texts with the `tokenizers` library, without adding special tokens, truncating or padding.

    Falls back to encoding whole texts if the tokenizer does not split at the boundaries that `PieceCache` uses.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._separator = self._encode_each([_SEPARATOR]).values
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._cache = PieceCache(
            self._encode_pieces, [token.content for token in added_tokens]
        )
        probe_ids = self._cache.encode(Ragged.of_binary(pa.array([_PROBE_TEXT])))
        is_context_sensitive = any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        if is_context_sensitive or not np.array_equal(
            probe_ids.values, self._encode_each([_PROBE_TEXT]).values
        ):
            self._cache = None

    def encode(self, texts: pa.Array | pa.ChunkedArray, eos_id: int) -> Ragged:
        """Return the token ids of each text, with `eos_id` appended."""
        ids = (
            self._cache.encode(Ragged.of_binary(texts))
            if self._cache
            else self._encode_each(texts.to_pylist())
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            ids.offsets + np.arange(ids.n_rows + 1),
        )

    def _encode_each(self, texts: list[str]) -> Ragged:
        # Encode one text per call so the library only uses the single core that Spark allocated to the task.
        rows = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(rows), ID_TYPE), [len(row) for row in rows]
        )

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode pieces, joining ordinary words with a single-token separator to amortize the per-call overhead."""
        is_word = pc.match_substring_regex(pieces, r"^[ \n][^\s\pZ\pC~]+$").to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_word).to_numpy(zero_copy_only=False).tolist()
        groups = (
            words[start : start + _PIECES_PER_CALL]
            for start in range(0, len(words), _PIECES_PER_CALL)
        )
        joined_ids = self._encode_each(
            [_SEPARATOR.join([*group, ""]) for group in groups]
        ).values
        sep_positions = np.flatnonzero(np.isin(joined_ids, self._separator))
        if len(self._separator) != 1 or len(sep_positions) != len(words):
            return self._encode_each(pieces.to_pylist())
        word_ids = Ragged(
            np.delete(joined_ids, sep_positions),
            np.append(0, sep_positions - np.arange(len(words))),
        )
        ids = Ragged.concatenate(
            [word_ids, self._encode_each(pieces.filter(~is_word).to_pylist())]
        )
        return ids.take(
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )


def _ends_non_whitespace_char(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose byte ends a non-whitespace UTF-8 character.

    Many letters, such as é and ß, share their last byte with a whitespace character, so the preceding
    bytes are checked to disambiguate.
    """
    is_space = _WHITESPACE_LAST_BYTE[data[positions]]
    candidates = np.flatnonzero(is_space)
    trailing_bytes = np.zeros(len(candidates), np.int64)
    confirmed = np.zeros(len(candidates), bool)
    for lookback in range(3):
        trailing_bytes |= (
            data.take(positions[candidates] - lookback, mode="clip").astype(np.int64)
            << 8 * lookback
        )
        confirmed |= np.isin(trailing_bytes, _UTF8_WHITESPACE)
    is_space[candidates] = confirmed
    return ~is_space


def _is_ascii_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _ASCII_LETTER[data[positions]]


def _downcast_ids(ids: Ragged) -> Ragged:
    return Ragged(
        ids.values.astype(np.min_scalar_type(ids.values.max(initial=0))), ids.offsets
    )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> LibraryEncoder:
    """Return the worker's encoder for a tokenizer JSON definition, reusing it and its cache across tasks."""
    return LibraryEncoder(definition)
