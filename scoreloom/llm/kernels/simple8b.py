"""Simple-8b word-aligned encoding (Anh and Moffat 2010) of unsigned 32-bit ids, in independent blocks.

The top 4 bits of each 64-bit word are a selector that determines how the other 60 are divided into equal-width slots,
least significant slot first. A slot stores an id plus 1. A slot value of 0 is an escape: the id is read from a separate
list, so that one large id does not widen the neighbouring slots. Every block starts on a new word and records its word
and escape offsets, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from scoreloom.llm.kernels.arrays import lengths_to_offsets

# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // SLOTS

_SAMPLE_IDS = 1 << 14


class PackedIds(NamedTuple):
    """Simple-8b encoded ids. Both offset arrays have one entry per block, followed by the total count."""

    n_ids: int
    block_ids: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @property
    def n_bytes(self) -> int:
        return self.words.nbytes + self.escapes.nbytes


def pack(
    ids: np.ndarray, block_size: int = 1024, widest: int | None = None
) -> PackedIds:
    """Encode ids, escaping those that need more than `widest` bits.

    `widest` defaults to the bit width that compresses the first few blocks best.
    """
    if widest is None:
        widest = min(
            (8, 12, 15, 20, 30),
            key=lambda bits: pack(ids[:_SAMPLE_IDS], block_size, bits).n_bytes,
        )
    is_escaped = ids >= (1 << widest) - 1
    slots = np.where(is_escaped, 0, ids + 1).astype(np.uint32)
    selectors = _densest_selectors(slots, block_size)
    starts = _find_word_starts(selectors, block_size)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        group_starts = starts[word_indices]
        group_words = words[word_indices]
        for slot in range(SLOTS[selector] if BITS[selector] else 0):
            group_words |= slots[slot:][group_starts].astype(np.uint64) << int(
                slot * BITS[selector]
            )
        words[word_indices] = group_words

    bounds = np.append(np.arange(0, len(ids), block_size), len(ids))
    escapes = ids[is_escaped]
    offsets = np.searchsorted(starts, bounds), np.searchsorted(
        np.flatnonzero(is_escaped), bounds
    )
    return PackedIds(
        len(ids),
        block_size,
        *offsets,
        words,
        escapes.astype(np.min_scalar_type(escapes.max(initial=0)))
    )


def unpack(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode `ids[start:stop]`, reading only the blocks in that range. Decoding is vectorized per selector."""
    stop = packed.n_ids if stop is None else stop
    start_block = start // packed.block_ids
    stop_block = -(-stop // packed.block_ids)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(SLOTS[selectors])
    ids = np.zeros(offsets[-1], "<u4")
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(BITS[selector])
        group_starts = offsets[word_indices]
        group_words = words[word_indices]
        for slot in range(SLOTS[selector] if bits else 0):
            ids[slot:][group_starts] = group_words >> slot * bits & (1 << bits) - 1
    is_escaped = ids == 0
    ids -= 1
    ids[is_escaped] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return ids[
        start - start_block * packed.block_ids : stop - start_block * packed.block_ids
    ]


def _densest_selectors(slots: np.ndarray, block_size: int) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    n_blocks = -(-len(slots) // block_size)
    widths = np.full(n_blocks * block_size, 255, np.uint8)
    widths[: len(slots)] = np.frexp(slots)[1]
    widths = widths.reshape(n_blocks, block_size)
    selectors = np.full(widths.shape, len(SLOTS) - 1, np.uint8)
    window_size = 1
    for count, bits in zip(SLOTS[-2::-1].tolist(), BITS[-2::-1].tolist()):
        widths = np.maximum(
            widths[:, : window_size - count], widths[:, count - window_size :]
        )
        window_size = count
        selectors[:, : widths.shape[1]] -= widths <= bits
    return selectors.ravel()[: len(slots)]


def _find_word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the start position of each word, advancing through all blocks one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), block_size)
    while positions.size:
        is_word_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[
            (positions % block_size > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_word_start)
