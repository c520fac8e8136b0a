"""The tasks of substring deduplication. `scoreloom.llm.substring_dedup` tells how they fit together."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreloom.llm.kernels.arrays import (
    GOLDEN_RATIO,
    Ragged,
    sliding_uint64_view,
    find_sorted,
    splitmix64,
    concat_ranges,
    rebatch_by_size,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from scoreloom.llm.kernels.induced_sort import build_suffix_array
from scoreloom.llm.kernels.spill import SpillableArray, Workspace

ANCHORS_SCHEMA = (
    "bucket long, block long, hashes binary, holders binary, sections binary"
)
ROUTES_SCHEMA = "block long, bucket long, hashes binary, routes binary"
FRAGMENTS_SCHEMA = (
    "block long, route long, bytes binary, first_doc long, last_doc long, "
    "places array<struct<doc_id: long, text_key: long, start: long>>"
)
PARTS_SCHEMA = "fragment binary, offset long, route long, bytes binary, first_doc long, last_doc long"
RUNS_SCHEMA = "digest binary, start long, stop long, first_doc long"
SPANS_SCHEMA = (
    "doc_id long, text_key long, spans array<struct<start: long, stop: long>>"
)

_NO_ROUTE = -1
_NUM_SECTIONS = 256
_FRAGMENT_WINDOWS = 4096
_CACHED_WINDOWS = 1 << 15
_BYTES_PER_SPLIT = 1 << 18
_ANCHOR_BUCKETS = 1 << 31
_NO_DOC = np.iinfo(np.int64).max
_DIGEST_DTYPE = np.dtype("V20")


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. An anchor packs a minimizer's bucket and 32 more hash bits."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray


def extract_anchors(block: pa.Table, window_size: int, n_buckets: int) -> pa.Table:
    """Return a block's distinct anchors, each with its document count and the block section where it first occurs."""
    texts = Ragged.of_binary(block["text"])
    runs = _find_anchor_runs(texts, window_size, n_buckets)
    order = stable_argsort(runs.anchors)
    order = order[run_start_mask(runs.anchors[order], runs.rows[order])]
    anchor_offsets = run_offsets(runs.anchors[order])
    first_runs = order[anchor_offsets[:-1]]
    anchors = runs.anchors[first_runs]
    sections = runs.starts[first_runs] * _NUM_SECTIONS // max(len(texts.values), 1)
    bucket_offsets = run_offsets(anchors >> 32)
    return pa.table(
        {
            "bucket": anchors[bucket_offsets[:-1]] >> 32,
            "block": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
            "hashes": Ragged(anchors.astype("<u4"), bucket_offsets).to_binary(),
            "holders": Ragged(
                np.diff(anchor_offsets).astype("<u4"), bucket_offsets
            ).to_binary(),
            "sections": Ragged(sections.astype("u1"), bucket_offsets).to_binary(),
        }
    )


def route_anchors(bucket: pa.Table, hot_key_threshold: int) -> pa.Table:
    """Return, for each block, the routes (partition keys) of its anchors that occur in more than one document.

    An anchor's route is the section where it first occurs. An anchor found in at least `hot_key_threshold` documents
    gets a dedicated, negative route instead.
    """
    hashes = Ragged.of_binary(bucket["hashes"], "<u4")
    order = stable_argsort(hashes.values)
    blocks = np.repeat(bucket["block"].to_numpy(), hashes.lengths)[order]
    offsets = run_offsets(hashes.values[order])
    doc_counts = np.add.reduceat(
        Ragged.of_binary(bucket["holders"], "<u4").values[order],
        offsets[:-1],
        dtype=np.int64,
    )
    routes = np.minimum.reduceat(
        blocks * _NUM_SECTIONS + Ragged.of_binary(bucket["sections"]).values[order],
        offsets[:-1],
    )
    dedicated_routes = (
        _NO_ROUTE - 1 - (bucket["bucket"][0].as_py() << 32 | np.arange(len(routes)))
    )
    routes = np.where(doc_counts >= hot_key_threshold, dedicated_routes, routes)

    shared_idx = np.flatnonzero(np.repeat(doc_counts > 1, np.diff(offsets)))
    shared_idx = shared_idx[stable_argsort(blocks[shared_idx])]
    block_offsets = run_offsets(blocks[shared_idx])
    return pa.table(
        {
            "block": blocks[shared_idx[block_offsets[:-1]]],
            "bucket": np.full(len(block_offsets) - 1, bucket["bucket"][0].as_py()),
            "hashes": Ragged(
                hashes.values[order[shared_idx]], block_offsets
            ).to_binary(),
            "routes": Ragged(
                np.repeat(routes, np.diff(offsets))[shared_idx], block_offsets
            ).to_binary(),
        }
    )


def extract_fragments(
    block: pa.Table, anchor_routes: pa.Table, window_size: int, n_buckets: int
) -> pa.Table:
    """Return a block's distinct fragments and their occurrences.

    A fragment is the bytes covered by consecutive windows with the same route.
    """
    texts = Ragged.of_binary(block["text"])
    anchors, starts, stops, rows = _find_anchor_runs(texts, window_size, n_buckets)
    hashes = Ragged.of_binary(anchor_routes["hashes"], "<u4")
    shared_anchors = (
        np.repeat(anchor_routes["bucket"].to_numpy(), hashes.lengths) << 32
        | hashes.values
    )
    order = stable_argsort(shared_anchors)
    routes = np.append(
        Ragged.of_binary(anchor_routes["routes"], "<i8").values[order], _NO_ROUTE
    )
    routes = routes[find_sorted(shared_anchors[order], anchors)]

    starts_in_doc = starts - texts.offsets[rows]
    fragment_offsets = run_offsets(rows, starts_in_doc // _FRAGMENT_WINDOWS, routes)
    has_route = routes[fragment_offsets[:-1]] != _NO_ROUTE
    first_runs, last_runs = (
        fragment_offsets[:-1][has_route],
        fragment_offsets[1:][has_route] - 1,
    )
    lengths = stops[last_runs] - starts[first_runs] + window_size - 1
    spans = zip(starts[first_runs].tolist(), lengths.tolist())
    fragments = pa.array(
        [texts.values[start : start + size].tobytes() for start, size in spans],
        pa.binary(),
    )
    fragments = fragments.dictionary_encode()

    order = stable_argsort(fragments.indices.to_numpy())
    group_offsets, first_runs = (
        run_offsets(fragments.indices.to_numpy()[order]),
        first_runs[order],
    )
    doc_ids, text_keys = (
        block[name].to_numpy()[rows[first_runs]] for name in ("doc_id", "text_key")
    )
    occurrences = pa.StructArray.from_arrays(
        [doc_ids, text_keys, starts_in_doc[first_runs]], ["doc_id", "text_key", "start"]
    )
    return pa.table(
        {
            "block": np.full(len(group_offsets) - 1, block["block"][0].as_py()),
            "route": routes[first_runs[group_offsets[:-1]]],
            "bytes": fragments.dictionary,
            "first_doc": np.minimum.reduceat(doc_ids, group_offsets[:-1]),
            "last_doc": np.maximum.reduceat(doc_ids, group_offsets[:-1]),
            "places": Ragged(occurrences, group_offsets).to_lists(),
        }
    )


def split_at_anchors(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Split fragments into parts whose windows share one anchor, and use that anchor as the part's route."""
    for fragments in rebatch_by_size(batches, "bytes", _BYTES_PER_SPLIT):
        texts = Ragged.of_binary(fragments["bytes"])
        anchors, starts, stops, rows = _find_anchor_runs(
            texts, window_size, _ANCHOR_BUCKETS
        )
        lengths = stops - starts + window_size - 1
        yield pa.record_batch(
            {
                "fragment": fragments["digest"].take(rows).combine_chunks(),
                "offset": starts - texts.offsets[rows],
                "route": anchors,
                "bytes": Ragged.of_lengths(
                    texts.values[concat_ranges(starts, lengths)], lengths
                ).to_binary(),
                "first_doc": fragments["first_doc"].to_numpy()[rows],
                "last_doc": fragments["last_doc"].to_numpy()[rows],
            }
        )


def find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window_size: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Find the first document containing each window, using a suffix array over a shard's fragments.

    Yields runs of a fragment's windows with the same first document. A run is omitted if the fragment does not occur
    in any later document.
    """
    buffers = [
        SpillableArray(workspace, dtype)
        for dtype in (np.uint8, np.int64, np.int64, np.int64, _DIGEST_DTYPE)
    ]
    buffers[1].append([size := 0])
    for batch in batches:
        fragments = Ragged.of_binary(batch["bytes"])
        digests = Ragged.of_binary(batch["digest"], _DIGEST_DTYPE)
        columns = (
            fragments.values,
            fragments.offsets[1:] + size,
            batch["first_doc"],
            batch["last_doc"],
            digests.values,
        )
        for buffer, column in zip(buffers, columns):
            buffer.append(column)
        size += len(fragments.values)
    text, offsets, first_docs, last_docs, digests = (
        buffer.finish() for buffer in buffers
    )

    def get_full_windows(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        positions = np.arange(chunk.start, chunk.stop)
        fragment_ids = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + window_size <= offsets[fragment_ids + 1]
        return positions[in_bounds], fragment_ids[in_bounds]

    codes, n_codes = _factorize_windows(text, window_size, workspace)
    first_doc_by_code = workspace.array(n_codes, np.int64)
    first_doc_by_code.fill(_NO_DOC)
    for positions, fragment_ids in map(get_full_windows, workspace.batches(size)):
        np.minimum.at(first_doc_by_code, codes[positions], first_docs[fragment_ids])
    for positions, fragment_ids in map(get_full_windows, workspace.batches(size)):
        window_first_docs = first_doc_by_code[codes[positions]]
        run_bounds = run_offsets(fragment_ids, window_first_docs)
        is_duplicate = (
            window_first_docs[run_bounds[:-1]]
            < last_docs[fragment_ids[run_bounds[:-1]]]
        )
        run_starts = run_bounds[:-1][is_duplicate]
        lengths = np.diff(run_bounds)[is_duplicate]
        starts = positions[run_starts] - offsets[fragment_ids[run_starts]]
        run_digests = Ragged(
            digests[fragment_ids[run_starts]], np.arange(len(run_starts) + 1)
        ).to_binary()
        yield pa.record_batch(
            {
                "digest": run_digests,
                "start": starts,
                "stop": starts + lengths,
                "first_doc": window_first_docs[run_starts],
            }
        )


def merge_spans(fragments: pa.Table, window_size: int) -> pa.Table:
    """Merge the windows that also occur in an earlier document into maximal byte spans for each document of a block."""
    occurrences, runs = (
        fragments[name].combine_chunks() for name in ("places", "runs")
    )
    fragment_ids = np.repeat(np.arange(len(occurrences)), occurrences.value_lengths())
    runs = runs.take(fragment_ids)
    occurrences = occurrences.flatten().take(
        np.repeat(np.arange(len(runs)), runs.value_lengths())
    )
    doc_ids, text_keys, fragment_starts = (
        field.to_numpy() for field in occurrences.flatten()
    )
    starts, stops, first_docs = (field.to_numpy() for field in runs.flatten().flatten())
    starts = fragment_starts + starts
    stops = fragment_starts + stops + window_size - 1

    order = np.lexsort((starts, text_keys, doc_ids))
    order = order[(first_docs < doc_ids)[order]]
    doc_ids = doc_ids[order]
    text_keys = text_keys[order]
    starts = starts[order]
    stops = stops[order]
    is_span_start = run_start_mask(doc_ids, text_keys) | (starts > np.roll(stops, 1))
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], stops[np.roll(is_span_start, -1)]], ["start", "stop"]
    )
    doc_ids = doc_ids[is_span_start]
    text_keys = text_keys[is_span_start]
    offsets = run_offsets(doc_ids, text_keys)
    return pa.table(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "text_key": text_keys[offsets[:-1]],
            "spans": Ragged(spans, offsets).to_lists(),
        }
    )


def _factorize_windows(
    text: np.ndarray, window_size: int, workspace: Workspace
) -> tuple[np.ndarray, int]:
    """Assign each position an integer code, equal for two positions iff the same `window_size` bytes start at both."""
    suffix_array, lcps = build_suffix_array(text, window_size, workspace)
    codes = workspace.array(len(text), suffix_array.dtype)
    n_codes = 0
    for batch in workspace.batches(len(text)):
        dense_ranks = n_codes + np.cumsum(lcps[batch] < window_size)
        codes[suffix_array[batch]], n_codes = dense_ranks - 1, dense_ranks[-1]
    return codes, int(n_codes)


def _find_anchor_runs(texts: Ragged, window_size: int, n_buckets: int) -> _AnchorRuns:
    n_windows = np.maximum(texts.lengths - window_size + 1, 0)
    n_parts = -(-n_windows // _FRAGMENT_WINDOWS)
    text_starts = texts.offsets[:-1]
    window_stops = texts.offsets[:-1] + n_windows
    force_split = np.zeros(len(texts.values) + 1, bool)
    force_split[
        np.repeat(text_starts, n_parts) + concat_ranges(0, n_parts) * _FRAGMENT_WINDOWS
    ] = True
    force_split[window_stops] = True

    total_windows = max(len(texts.values) - window_size + 1, 0)
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    prev_minimizer = np.uint64(0)
    for offset in range(0, total_windows, _CACHED_WINDOWS):
        minimizers = _minimizers(
            texts.values[offset : offset + _CACHED_WINDOWS + window_size - 1],
            window_size,
        )
        is_run_start = run_start_mask(minimizers)
        is_run_start[0], prev_minimizer = (
            minimizers[0] != prev_minimizer,
            minimizers[-1],
        )
        run_starts = np.flatnonzero(
            is_run_start | force_split[offset : offset + len(minimizers)]
        )
        starts.append(run_starts + offset)
        hashes.append(splitmix64(minimizers[run_starts]))
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    anchors = ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts < window_stops[rows]
    return _AnchorRuns(
        anchors[in_bounds],
        starts[in_bounds],
        np.append(starts, total_windows)[1:][in_bounds],
        rows[in_bounds],
    )


def _minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's minimizer: the minimum hash of its k-grams (for example, k = 32 for 50-byte windows)."""
    hashes = sliding_uint64_view(data) * GOLDEN_RATIO
    n_covered = 8
    while 3 * n_covered <= window_size:
        hashes = (hashes ^ hashes >> 29)[:-n_covered] * GOLDEN_RATIO + hashes[
            n_covered:
        ]
        n_covered *= 2
    n_kgrams = 1
    while n_covered < window_size:
        step = min(n_kgrams, window_size - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
        n_kgrams = n_kgrams + step
    return hashes
