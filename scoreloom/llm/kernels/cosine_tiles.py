"""Cosine similarity threshold search between two tiles of vectors, using upper bounds to prune most pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from scoreloom.llm.kernels.arrays import Ragged

LINKS_SCHEMA = "node long, other long, n_links long"

_NUM_STEPS = 4
_MAX_MATRIX_CELLS = 1 << 20
# Bounds are computed in single precision, so allow a margin to keep rounding errors from pruning a matching pair.
_BOUND_TOLERANCE = 1e-3


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two so that squaring it does not overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def group_by_dimension(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group a vector column by dimension, yielding each group's row indices and matrix of vectors."""
    vectors = Ragged.of_lists(column)
    for dim in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dim)
        yield rows, vectors.take(rows).values.reshape(len(rows), dim)


def compare_tiles(table: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's count of matching rows and its connected component's root within this tile pair."""
    vectors, rotated = (
        Ragged.of_lists(table[name]).values.reshape(len(table), -1)
        for name in ("vector", "turned")
    )
    vectors = rescale_rows(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    nodes, copy_counts, tiles = (
        table[name].to_numpy() for name in ("node", "copies", "tile")
    )
    left_rows, right_rows = (
        np.flatnonzero(tiles == tile) for tile in table["tiles"][0].as_py()
    )

    n_links = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for left, right in find_candidate_pairs(
        rotated, left_rows, right_rows, threshold - _BOUND_TOLERANCE
    ):
        is_match = (
            np.einsum("ij,ij->i", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        roots = _union_components(roots, left, right)
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def find_candidate_pairs(
    vectors: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `(left, right)` row pairs of unit vectors whose cosine upper bound reaches the threshold.

    The bound is the dot product over the leading dimensions plus, by Cauchy-Schwarz, the product of the norms over the
    remaining ones. The first block of dimensions is multiplied for the whole tile, and each later block only for the
    pairs not yet pruned.
    """
    head, *tail_blocks = blocks = [
        np.ascontiguousarray(block)
        for block in np.array_split(vectors, _NUM_STEPS, axis=1)
    ]
    squared_norms = np.array([np.square(block).sum(axis=1) for block in blocks])
    suffix_norms = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1])
    bound_vectors = np.column_stack([head, suffix_norms[0]])
    same_tile = np.array_equal(left_rows, right_rows)
    for rows in _chunks(left_rows, len(right_rows)):
        is_candidate = bound_vectors[rows] @ bound_vectors[right_rows].T >= threshold
        if same_tile:
            is_candidate &= rows[:, None] < right_rows
        for flat_indices in _chunks(np.flatnonzero(is_candidate), vectors.shape[1]):
            left = rows[flat_indices // len(right_rows)]
            right = right_rows[flat_indices % len(right_rows)]
            dot_products = np.einsum("ij,ij->i", head[left], head[right])
            for block, suffix_norm in zip(tail_blocks, suffix_norms[1:]):
                dot_products += np.einsum("ij,ij->i", block[left], block[right])
                keep_mask = (
                    dot_products + suffix_norm[left] * suffix_norm[right] >= threshold
                )
                left = left[keep_mask]
                right = right[keep_mask]
                dot_products = dot_products[keep_mask]
            yield left, right


def _chunks(items: np.ndarray, cells_per_item: int) -> list[np.ndarray]:
    return np.array_split(items, 1 + len(items) * cells_per_item // _MAX_MATRIX_CELLS)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges using union-find with pointer jumping, and return the lowest row index in each row's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
