"""Suffix and LCP array construction by external induced sorting, after Bingmann, Fischer and Osipov (ALENEX 2013).

A suffix is *L-type* if it sorts after the suffix starting one symbol later, and *S-type* otherwise. An *LMS* suffix
is an S-type suffix preceded by an L-type one. The sorted LMS suffixes induce the order of the L-type suffixes in an
ascending pass over a priority queue, and those induce the order of the S-type suffixes in a descending pass. The LMS
suffixes are sorted recursively, on a reduced text with one symbol per LMS substring (one LMS position to the next).

Each queue entry packs a suffix's position and its longest common prefix (LCP) with the previous entry. Queues spill
to disk and every array that grows with the text is memory-mapped, so only batches and buffers are held in memory.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np

from scoreloom.llm.kernels.arrays import run_start_mask, stable_argsort
from scoreloom.llm.kernels.spill import BucketQueue, SpillableArray, Workspace

_SYMBOLS_PER_STEP = 5
_PREFIX_BITS = 16
MAX_LCP = (1 << _PREFIX_BITS) - 1

# Among suffixes with the same first symbol, an induction pass visits these kinds in this order.
_QUEUED, _CHAINED, _SEED = range(3)

Suffixes = tuple[np.ndarray, np.ndarray]


def build_suffix_array(
    text: np.ndarray, max_lcp: int, workspace: Workspace
) -> Suffixes:
    """Return the suffix array and LCP array of a byte text, with LCP values capped at `max_lcp`."""
    if not len(text):
        return np.empty(0, np.int64), np.empty(0, np.uint16)
    return _sort_suffixes(_RecursionLevel(text, np.arange(256), max_lcp, workspace))


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level. Less than a batch of its symbols lie strictly between adjacent `splitters`."""

    text: np.ndarray
    splitters: np.ndarray
    limit: int
    workspace: Workspace

    @property
    def index_type(self) -> type:
        return np.int32 if len(self.text) < 2**31 - 1 else np.int64

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison, up to `max_lcp` symbols."""
        max_lcp = np.minimum(max_lcp, len(self.text) - np.maximum(left, right))
        lcps = np.maximum(max_lcp, 0)
        pairs = np.flatnonzero(lcps)
        left, right, max_lcp, depth = (
            left.take(pairs),
            right.take(pairs),
            max_lcp.take(pairs),
            0,
        )
        while pairs.size:
            is_equal = np.ones(len(pairs), bool)
            n_matched = np.zeros(len(pairs), np.uint8)
            for step in range(depth, min(depth + _SYMBOLS_PER_STEP, len(self.text))):
                is_equal &= self.text[step:].take(left, mode="clip") == self.text[
                    step:
                ].take(right, mode="clip")
                n_matched += is_equal
            lcps[pairs] = np.minimum(n_matched.astype(np.int64) + depth, max_lcp)
            depth += _SYMBOLS_PER_STEP
            active = np.flatnonzero(is_equal & (max_lcp > depth))
            pairs, left, right, max_lcp = (
                values.take(active) for values in (pairs, left, right, max_lcp)
            )
        return lcps


def _sort_suffixes(level: _RecursionLevel) -> Suffixes:
    lms_positions = _find_lms_positions(level)
    seeds = _sort_lms_suffixes(level, lms_positions) if len(lms_positions) > 1 else ()
    return _reverse_suffixes(
        level,
        ((positions, lcps) for positions, lcps, _ in _induce_suffixes(level, seeds)),
    )


def _find_lms_positions(level: _RecursionLevel) -> np.ndarray:
    """Return the LMS positions, followed by the text length as a sentinel."""
    lms_positions = SpillableArray(level.workspace, level.index_type)
    run_starts = np.empty(0, np.int64)
    is_descent = np.empty(0, bool)
    for batch in level.workspace.batches(len(level.text) - 1):
        symbols = level.text[batch]
        next_symbols = level.text[1:][batch]
        changes = np.flatnonzero(symbols != next_symbols)
        run_starts = np.append(run_starts[-1:], changes + (batch.start + 1))
        is_descent = np.append(is_descent[-1:], (next_symbols < symbols)[changes])
        lms_positions.append(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
    lms_positions.append([len(level.text)])
    return lms_positions.finish()


def _sort_lms_suffixes(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> Iterator[Suffixes]:
    """Yield sorted batches of LMS suffixes. LCPs from the recursion count whole LMS substrings and are extended."""
    reduced, order, all_distinct = _name_lms_substrings(level, lms_positions)
    order, reduced_lcps = (
        (order, level.workspace.array(len(order), np.uint16))
        if all_distinct
        else _sort_suffixes(reduced)
    )
    prev_position = len(level.text)
    for batch in level.workspace.batches(len(order)):
        positions = lms_positions[order[batch]].astype(np.int64)
        lcps = lms_positions[order[batch] + reduced_lcps[batch]] - positions
        neighbours = np.append(prev_position, positions[:-1])
        lcps += level.common_prefix(
            neighbours + lcps, positions + lcps, level.limit - lcps
        )
        yield positions, np.minimum(lcps, level.limit)
        prev_position = positions[-1]


def _name_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> tuple[_RecursionLevel, np.ndarray, bool]:
    """Rank the LMS substrings. Return the reduced text of ranks, their sort order, and whether all are distinct."""
    workspace = level.workspace
    text = level.text
    n_lms = len(lms_positions) - 1
    lms_indices = workspace.array(len(text) // 2 + 1, level.index_type)
    for batch in workspace.batches(n_lms):
        lms_indices[lms_positions[batch] >> 1] = np.arange(batch.start, batch.stop)

    # Inducing from LMS suffixes in any order sorts them by their LMS substring.
    seeds = (
        (lms_positions[batch], np.zeros(batch.stop - batch.start, np.int64))
        for batch in workspace.batches(n_lms)
    )
    descending = SpillableArray(workspace, level.index_type)
    for positions, _, is_seed in _induce_suffixes(replace(level, limit=0), seeds):
        s_positions = positions[~is_seed & (positions > 0)]
        descending.append(
            lms_indices[s_positions[text[s_positions - 1] > text[s_positions]] >> 1]
        )
    order = descending.finish()[::-1]

    names = workspace.array(n_lms, level.index_type)
    splitters = [0]
    n_distinct = 1
    for batch in workspace.batches(n_lms - 1):
        substring_ids = order[batch.start : batch.stop + 1].astype(np.int64)
        starts = lms_positions[substring_ids].astype(np.int64)
        lengths = lms_positions[substring_ids + 1] - starts + 1
        compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        is_new = (
            level.common_prefix(starts[:-1], starts[1:], compare_lengths) < lengths[1:]
        )
        ranks = np.where(
            is_new, np.arange(batch.start + 1, batch.stop + 1), names[substring_ids[0]]
        )
        names[substring_ids[1:]] = np.maximum.accumulate(ranks)
        splitters.append(ranks.max())
        n_distinct += np.count_nonzero(is_new)
    return (
        _RecursionLevel(names, np.unique(splitters), (level.limit + 1) // 2, workspace),
        order,
        n_distinct == n_lms,
    )


def _induce_suffixes(
    level: _RecursionLevel, lms_batches: Iterable[Suffixes]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Return batches of all suffixes in descending order, with their LCPs and a mask of the L-type suffixes."""
    ascending = _InductionPass(level, descending=False).run(lms_batches)
    positions, lcps = _reverse_suffixes(
        level, ((pos[~is_seed], lcp[~is_seed]) for pos, lcp, is_seed in ascending)
    )
    l_type_batches = (
        (positions[batch], lcps[batch])
        for batch in level.workspace.batches(len(positions))
    )
    return _InductionPass(level, descending=True).run(l_type_batches)


def _reverse_suffixes(level: _RecursionLevel, batches: Iterable[Suffixes]) -> Suffixes:
    """Materialize sorted suffixes and reverse their order, shifting each LCP to the other suffix of its pair."""
    positions = SpillableArray(level.workspace, level.index_type)
    lcps = SpillableArray(level.workspace, np.uint16)
    for batch_positions, batch_lcps in batches:
        positions.append(batch_positions)
        lcps.append(batch_lcps)
    lcps.append([0])
    return positions.finish()[::-1], lcps.finish()[:0:-1]


class _InductionPass:
    """One pass over the priority queue, which induces the order of the suffixes preceding a sequence of sorted seeds.

    The splitters partition the alphabet into buckets, and a suffix's priority is the bucket of its first symbol. An
    odd bucket holds a single splitter: its suffixes arrive sorted and are popped in batches, so it can be any size.
    An even bucket holds the symbols between two splitters: it fits in one batch and is sorted in memory.
    """

    def __init__(self, level: _RecursionLevel, descending: bool):
        self._level = level
        self._text = level.text
        self._descending = descending
        self._edges = np.column_stack([level.splitters, level.splitters + 1]).ravel()
        self._queue = BucketQueue(level.workspace)

    def run(self, seeds: Iterable[Suffixes]) -> Iterator[tuple[np.ndarray, ...]]:
        with closing(self._queue):
            for positions, lcps in seeds:
                symbols = self._text.take(positions)
                order = (
                    np.argsort(symbols, kind="stable")
                    if self._descending
                    else stable_argsort(symbols)
                )
                self._push(
                    symbols.take(order),
                    positions.take(order),
                    lcps.take(order),
                    is_seed=True,
                )
            prev_position = len(self._text)
            if not self._descending:
                self._push(
                    self._text[-1:], np.array([prev_position - 1]), 0, is_seed=False
                )
            while self._queue:
                positions, lcps, is_seed, inducing = self._pop()
                if self._level.limit:
                    # An entry has LCP 0 if its neighbour was unknown when it was pushed, so recompute those.
                    unknown = np.flatnonzero(lcps == 0)
                    neighbours = np.where(
                        unknown > 0, positions[unknown - 1], prev_position
                    )
                    lcps[unknown] = self._level.common_prefix(
                        neighbours, positions[unknown], self._level.limit
                    )
                self._push_predecessors(positions, lcps, np.flatnonzero(inducing))
                prev_position = positions[-1]
                yield positions, lcps, is_seed

    def _push(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray | int,
        is_seed: bool,
    ) -> None:
        entries = positions.astype(np.int64, copy=False) << _PREFIX_BITS | lcps
        offsets = np.concatenate(
            [[0], np.searchsorted(symbols, self._edges), [len(symbols)]]
        )
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._queue.push(
                2 * (-bucket if self._descending else bucket) + is_seed,
                entries[offsets[bucket] : offsets[bucket + 1]],
            )

    def _push_predecessors(
        self, positions: np.ndarray, lcps: np.ndarray, inducing: np.ndarray
    ) -> None:
        """Enqueue the predecessors of the inducing suffixes.

        The LCP of two predecessors with the same first symbol is one more than that of the suffixes that induced them.
        """
        if not inducing.size:
            return
        predecessors = positions.take(inducing) - 1
        symbols = self._text.take(predecessors)
        order = stable_argsort(symbols)
        symbols = symbols.take(order)
        induced_lcps = np.zeros(len(inducing), np.uint16)
        if self._level.limit:
            pairs = np.flatnonzero(symbols[1:] == symbols[:-1])
            range_bounds = inducing.take(order) + 1
            min_lcps = _range_minima(
                lcps, range_bounds.take(pairs), range_bounds[1:].take(pairs)
            )
            induced_lcps[1:][pairs] = np.minimum(min_lcps, self._level.limit - 1) + 1
        self._push(symbols, predecessors.take(order), induced_lcps, is_seed=False)

    def _pop(self) -> tuple[np.ndarray, ...]:
        """Pop the next sorted suffixes with their LCPs, a seed mask and a mask of those with a predecessor to push."""
        bucket, is_seed = divmod(self._queue.lowest, 2)
        if bucket % 2 == 0:
            return self._pop_mixed_band(bucket)
        entries = self._queue.pop(self._level.workspace.batch)
        positions = entries >> _PREFIX_BITS
        inducing = self._induces(
            positions,
            self._text[positions[0]],
            self._text.take(positions - 1),
            bool(is_seed),
        )
        return (
            positions,
            entries.astype(np.uint16),
            np.full(len(entries), bool(is_seed)),
            inducing,
        )

    def _induces(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        prev_symbols: np.ndarray,
        is_seed: np.ndarray | bool,
    ) -> np.ndarray:
        sorts_later = (
            prev_symbols < symbols if self._descending else prev_symbols > symbols
        )
        return (sorts_later | ((prev_symbols == symbols) & np.logical_not(is_seed))) & (
            positions > 0
        )

    def _pop_mixed_band(self, bucket: int) -> tuple[np.ndarray, ...]:
        """Pop and sort all suffixes of an even bucket, including the chains of predecessors in the same bucket."""
        popped = [np.empty(0, np.int64)] * 2
        while self._queue and self._queue.lowest // 2 == bucket:
            is_seed = self._queue.lowest % 2
            popped[is_seed] = self._queue.pop(self._level.workspace.batch)
        entries = np.concatenate(popped)
        low, high = np.concatenate([[0], self._edges, [len(self._text)]])[
            abs(bucket) : abs(bucket) + 2
        ].tolist()

        positions = entries >> _PREFIX_BITS
        parents = np.arange(len(entries))
        kinds = np.repeat(np.uint8([_QUEUED, _SEED]), [len(part) for part in popped])
        generations, size = [], 0
        while positions.size:
            symbols = self._text.take(positions)
            prev_symbols = self._text.take(positions - 1)
            inducing = self._induces(positions, symbols, prev_symbols, kinds == _SEED)
            in_bucket = inducing & (prev_symbols >= low) & (prev_symbols < high)
            generations.append(
                (positions, symbols, kinds, parents, inducing & ~in_bucket)
            )
            chained = np.flatnonzero(in_bucket)
            parents = chained + size
            size = size + len(positions)
            positions = positions.take(chained) - 1
            kinds = np.full(len(chained), _CHAINED, np.uint8)

        positions, symbols, kinds, parents, inducing = map(
            np.concatenate, zip(*generations)
        )
        order = _order_chains(
            high - symbols if self._descending else symbols - low, kinds, parents
        )
        lcps = np.append(
            entries.astype(np.uint16), np.zeros(size - len(entries), np.uint16)
        )
        return (
            positions.take(order),
            lcps.take(order),
            kinds.take(order) == _SEED,
            inducing.take(order),
        )


def _order_chains(
    symbols: np.ndarray, kinds: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Argsort suffixes by symbol and kind, breaking ties by arrival order or, if chained, by their parents' order."""
    keys = 3 * symbols.astype(np.int64) + kinds
    order = stable_argsort(keys)
    is_group_start = run_start_mask(keys[order]) | (kinds[order] != _CHAINED)
    ranks = np.empty_like(order)
    tied = np.arange(len(order))
    while True:
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not tied.size:
            return order
        members = order[tied]
        keys = ranks[members] * len(order) + ranks[parents[members]]
        by_parent = stable_argsort(keys)
        order[tied], is_group_start, parents = (
            members[by_parent],
            run_start_mask(keys[by_parent]),
            parents[parents],
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute `values[start:stop].min()` for each range using a sparse table. Ranges must be non-empty."""
    powers = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        n_valid = len(values) - (1 << power) + 1
        np.minimum(
            table[power - 1, :n_valid],
            table[power - 1, half : half + n_valid],
            out=table[power, :n_valid],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << powers)),
    )
