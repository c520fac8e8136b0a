"""Byte-level BPE (Sennrich et al. 2016; Radford et al. 2019), with merges vectorized across words."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from scoreloom.llm.kernels.arrays import Ragged, find_sorted, concat_ranges, run_offsets
from scoreloom.llm.kernels.pieces import ID_TYPE, PieceCache

_SLICE_SIZE = 1 << 18
_NO_MERGE = np.iinfo(np.int32).max

# The byte-level BPE pre-tokenization pattern, applied after mapping each character to an ASCII placeholder for its
# character class. NUL separates texts and is never part of a word.
_PRETOKENIZE_PATTERN = re.compile(
    rb"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9\0]+|\s+(?![^\s\0])|\s+"
)
_CHAR_CLASS_PLACEHOLDERS = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\t"}


class BytePairModel:
    """A plain byte-level BPE model, built from the vocabulary and merges in a `tokenizers` JSON definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _validate_byte_level_spec(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet])

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._spellings = _build_token_bytes(vocabulary | self._added, alphabet)
        self._cache = PieceCache(self._encode_pieces, self._added)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode UTF-8 texts as token ids. Text matching an added token, such as EOS, is encoded as that token."""
        return self._cache.encode(texts)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        parts = [pa.array([], pa.string())]
        for part in ids.slices(_SLICE_SIZE):
            token_bytes = self._spellings.take(
                np.minimum(part.values, self._spellings.n_rows - 1)
            )
            texts = Ragged(
                token_bytes.values, token_bytes.offsets[part.offsets]
            ).to_binary()
            parts.append(
                pa.array(
                    [text.decode(errors="replace") for text in texts.to_pylist()],
                    pa.string(),
                )
            )
        return pa.concat_arrays(parts)

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        return Ragged.concatenate(
            [
                self._encode_slice(part)
                for part in Ragged.of_binary(pieces).slices(_SLICE_SIZE)
            ]
        )

    def _encode_slice(self, texts: Ragged) -> Ragged:
        separators = texts.offsets[1:] + np.arange(texts.n_rows)
        data = np.insert(texts.values, texts.offsets[1:], 0)
        joined = data.tobytes().decode()
        byte_positions = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        char_classes = _to_ascii_placeholders(joined)
        char_classes[np.searchsorted(byte_positions, separators)] = 0

        symbols = self._byte_ids[data]
        is_word_start = np.zeros(len(data), bool)
        is_symbol = np.ones(len(data), bool)
        is_symbol[separators] = False
        for token in self._added_pattern.finditer(joined):
            start, stop = byte_positions[list(token.span())]
            char_classes[token.start() : token.end()] = 0
            symbols[start], is_word_start[start], is_symbol[start + 1 : stop] = (
                self._added[token[0]],
                True,
                False,
            )
        is_word_start[
            byte_positions[
                [
                    word.start()
                    for word in _PRETOKENIZE_PATTERN.finditer(char_classes.tobytes())
                ]
            ]
        ] = True

        word_starts = np.maximum.accumulate(
            np.where(is_word_start, np.arange(len(data)), 0)
        )
        ids, word_starts = self._merge(symbols[is_symbol], word_starts[is_symbol])
        return Ragged(
            ids.astype(ID_TYPE), np.append(0, np.searchsorted(word_starts, separators))
        )

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the concatenated symbols of all words, which are identified by ascending `word_ids`.

        Each iteration merges the lowest-ranked pairs in every word and sets aside words with no merges left. Ranks
        are recomputed only for pairs adjacent to a merge.
        """
        finished = [(symbols[:0], word_ids[:0])]
        ranks = self._ranks_at(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != _NO_MERGE
            finished.append((symbols[~active], word_ids[~active]))

            # When pairs overlap, as in "aaa", merge every other pair starting from the left.
            to_merge = np.flatnonzero(active & (ranks == min_ranks))
            to_merge = to_merge[
                concat_ranges(
                    0, np.diff(run_offsets(to_merge - np.arange(len(to_merge))))
                )
                % 2
                == 0
            ]
            symbols[to_merge], active[to_merge + 1], ranks[to_merge] = (
                self._merged_ids[ranks[to_merge]],
                False,
                -1,
            )
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero((ranks < 0) | np.roll(ranks < 0, -1))
            ranks[stale] = self._ranks_at(symbols, word_ids, stale)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs starting at `left_idx` by binary search over the sorted pair keys."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        ranks = self._pair_ranks[
            find_sorted(self._pair_keys, symbols[left_idx] << 32 | symbols[right_idx])
        ]
        ranks[(word_ids[left_idx] != word_ids[right_idx]) | (left_idx == right_idx)] = (
            _NO_MERGE
        )
        return ranks


@lru_cache(maxsize=1)
def byte_pair_model(definition: str) -> BytePairModel:
    """Return the model for a tokenizer definition. Each worker reuses the model and its cache across tasks."""
    return BytePairModel(definition)


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix, suffix or dropout"
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, else the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _build_token_bytes(vocabulary: dict[str, int], alphabet: list[str]) -> Ragged:
    """Build a lookup table from token id to bytes, with a trailing empty row for out-of-range ids."""
    char_to_byte = {char: value for value, char in enumerate(alphabet)}
    token_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return Ragged.of_binary(pa.array(token_bytes))


def _to_ascii_placeholders(text: str) -> np.ndarray:
    """Map each character to one ASCII byte of the same character class.

    Characters are classified with the `tokenizers` regex engine so that the Unicode version matches that library's.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_classes = np.where(
        (code_points > 0) & (code_points < 128), code_points, ord("!")
    ).astype(np.uint8)
    non_ascii = "".join(map(chr, np.unique(code_points[code_points >= 128])))
    for class_pattern, placeholder in _CHAR_CLASS_PLACEHOLDERS.items():
        matched = Replace(Regex(f"[^{class_pattern}]+"), "").normalize_str(non_ascii)
        char_classes[
            np.isin(code_points, np.frombuffer(matched.encode("utf-32-le"), "<u4"))
        ] = ord(placeholder)
    return char_classes
