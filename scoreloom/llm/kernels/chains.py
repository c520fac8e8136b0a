"""Packing documents from a shared pool into multiple chains of windows, so that seed searches can be batched."""

import itertools
from collections.abc import Callable, Iterable

import numpy as np

from scoreloom.llm.kernels.arrays import Ragged, lengths_to_offsets

# Takes the seeds and a mask of used documents, and returns each seed's top unused neighbours, best first.
SearchFn = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


def build_chains(
    lengths: np.ndarray, window: int, n_chains: int, search_fn: SearchFn
) -> Ragged:
    """Assign documents to chains and return each chain's documents in concatenation order.

    A window's seed is the document that starts it or overflows into it. Chains are filled round-robin, each appending
    its seed's best unused neighbours until the window is full. A seed that runs out of neighbours is queried again, so
    the best remaining document is always chosen, regardless of how many results a search returns.
    """
    n_docs = len(lengths)
    used = np.zeros(n_docs, bool)
    chain_ids = np.zeros(n_docs, np.int32)
    positions = np.zeros(n_docs, np.int64)
    seeds = [None] * n_chains
    chain_lengths = [0] * n_chains
    evenly_spaced = range(0, n_docs, max(1, n_docs // n_chains))
    seed_candidates = (
        doc for doc in itertools.chain(evenly_spaced, range(n_docs)) if not used[doc]
    )

    def append_doc(chain: int, doc: int) -> bool:
        used[doc], chain_ids[doc], positions[doc] = True, chain, chain_lengths[chain]
        n_completed, remainder = divmod(
            chain_lengths[chain] % window + int(lengths[doc]), window
        )
        chain_lengths[chain] += int(lengths[doc])
        if n_completed or seeds[chain] is None:
            seeds[chain] = doc if remainder else None
        return n_completed > 0

    while True:
        for chain in range(n_chains):
            while (
                seeds[chain] is None
                and (doc := next(seed_candidates, None)) is not None
            ):
                append_doc(chain, doc)
        if used.all():
            return Ragged.of_lengths(
                np.lexsort((positions, chain_ids)),
                np.bincount(chain_ids, minlength=n_chains),
            )
        for chain, neighbours in enumerate(search_fn(np.array(seeds), used)):
            for doc in neighbours[~used[neighbours]]:
                if append_doc(chain, doc):
                    break


def split_chains(
    chains: Ragged, lengths: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Split chains into sequences and return the `(doc, start, length, sequence_id, offset)` columns of all segments.

    Each full window becomes a sequence. Partial windows are concatenated at the end and split into sequences again.
    """
    doc_offsets = lengths_to_offsets(lengths[chains.values])
    chain_offsets = doc_offsets[chains.offsets]
    n_full, remainders = np.divmod(np.diff(chain_offsets), window)
    src_starts = np.append(chain_offsets[:-1], chain_offsets[1:] - remainders)
    sizes = np.append(n_full * window, remainders)
    src_starts = src_starts[sizes > 0]
    dst_offsets = lengths_to_offsets(sizes[sizes > 0])

    src_order = np.argsort(src_starts)
    span_indices = src_order[
        np.searchsorted(src_starts[src_order], doc_offsets[:-1], "right") - 1
    ]
    doc_starts = doc_offsets[:-1] - src_starts[span_indices] + dst_offsets[span_indices]
    split_points = np.unique(
        np.concatenate([doc_starts, dst_offsets, np.arange(0, dst_offsets[-1], window)])
    )
    span_indices = np.searchsorted(dst_offsets, split_points[:-1], "right") - 1
    src_positions = (
        split_points[:-1] - dst_offsets[span_indices] + src_starts[span_indices]
    )
    doc_indices = np.searchsorted(doc_offsets, src_positions, "right") - 1
    return {
        "doc": chains.values[doc_indices],
        "start": src_positions - doc_offsets[doc_indices],
        "length": np.diff(split_points),
        "sequence_id": split_points[:-1] // window,
        "offset": split_points[:-1] % window,
    }
