"""BM25 retrieval over document shards, and retrieval-based ordering for sequence packing."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scoreloom.llm.kernels.arrays import (
    Ragged,
    value_counts_per_row,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
)

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75

_DENSE_TERM_FRACTION = 1 / 16
_COMMON_TERM_FRACTION = 1 / 64
_POSTINGS_PER_STEP = 1 << 15
_SEEDS_PER_GROUP = 1 << 8

# Accumulating one posting costs about as much as this many multiply-adds in a dense matrix multiplication.
_PRODUCTS_PER_POSTING = 1 << 7


class CorpusStatistics(NamedTuple):
    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_docs: int, n_tokens: int
    ) -> "CorpusStatistics":
        return cls(
            np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
            n_tokens / max(n_docs, 1),
        )


def compute_term_weights(
    docs: Ragged, corpus_stats: CorpusStatistics
) -> tuple[Ragged, np.ndarray]:
    """Return each document's distinct terms and their BM25 weights."""
    terms, term_freqs = value_counts_per_row(docs)
    length_norm = K1 * (1 - B + B * docs.lengths / corpus_stats.mean_length)
    weights = (
        corpus_stats.idf[terms.values]
        * term_freqs
        * (K1 + 1)
        / (term_freqs + length_norm[terms.row_numbers()])
    )
    return terms, weights.astype(np.float32)


def quantize_weights(weights: Ragged) -> np.ndarray:
    """Round each document's weights to the precision of their total, so sums do not depend on summation order."""
    step_sizes = np.repeat(np.spacing(2 * score_upper_bounds(weights)), weights.lengths)
    return np.rint(weights.values / step_sizes) * step_sizes


def score_upper_bounds(weights: Ragged) -> np.ndarray:
    """Return each document's maximum possible score for any seed. Every document must have at least one term."""
    return np.add.reduceat(weights.values, weights.offsets[:-1])


class Bm25Index:
    """An inverted index that scores all documents against one seed (query document) at a time.

    Postings of frequent terms are stored as dense rows over all documents, which are faster to sum.
    """

    def __init__(self, tokens: Ragged, corpus_stats: CorpusStatistics):
        docs, weights = compute_term_weights(tokens, corpus_stats)
        self._terms = docs
        terms = docs.values
        doc_ids = docs.row_numbers()
        doc_freqs = np.bincount(terms, minlength=len(corpus_stats.idf))
        is_frequent = doc_freqs > _DENSE_TERM_FRACTION * docs.n_rows
        self._dense_rows = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        self._dense = np.zeros((np.count_nonzero(is_frequent), docs.n_rows), np.float32)
        is_dense = is_frequent[terms]
        self._dense[self._dense_rows[terms[is_dense]], doc_ids[is_dense]] = weights[
            is_dense
        ]

        postings = np.flatnonzero(~is_dense)
        postings = postings[stable_argsort(terms[postings])]
        self._holders = doc_ids[postings]
        self._weights = weights[postings]
        self._sizes = np.where(is_frequent, 0, doc_freqs)
        self._starts = lengths_to_offsets(self._sizes)

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the seed's distinct terms as the query."""
        terms = self._terms.row(seed)
        dense_rows = self._dense_rows[terms]
        postings = concat_ranges(self._starts[terms], self._sizes[terms])
        sparse_scores = np.bincount(
            self._holders[postings], self._weights[postings], self._dense.shape[1]
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


class SeedIndex:
    """An inverted index of the seeds' distinct terms that scores batches of documents against all seeds at once.

    Terms that are frequent in both the seeds and the current batch are scored by dense matrix multiplication.
    """

    def __init__(self, seeds: Ragged, vocab_size: int):
        terms = seeds.values
        seed_ids = seeds.row_numbers()
        self._n_seeds = seeds.n_rows
        self._holders = seed_ids[stable_argsort(terms)]
        # Row n holds each term's document frequency over the first n groups of seeds.
        groups = np.split(terms, seeds.offsets[:-1:_SEEDS_PER_GROUP])
        self._sizes = np.cumsum(
            [np.bincount(group, minlength=vocab_size) for group in groups], axis=0
        )
        self._starts = lengths_to_offsets(self._sizes[-1])

        is_common = self._sizes[-1] > _COMMON_TERM_FRACTION * seeds.n_rows
        self._common_terms = np.flatnonzero(is_common)
        common_mask = is_common[terms]
        self._holds = np.zeros((len(self._common_terms), seeds.n_rows), np.uint8)
        self._holds[
            np.cumsum(is_common)[terms[common_mask]] - 1, seed_ids[common_mask]
        ] = 1

    def scores(
        self, terms: Ragged, weights: np.ndarray, limits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a seed-by-document score matrix, given the documents' output from `compute_term_weights`.

        `limits` gives the number of leading seeds to score for each document. Scores past a document's limit may be
        left at 0, and rows past every limit may be omitted. This is fastest when documents are sorted by limit.
        """
        docs = terms.row_numbers()
        term_ids = terms.values.astype(np.intp)
        n_groups = -(
            -(np.full(terms.n_rows, self._n_seeds) if limits is None else limits)
            // _SEEDS_PER_GROUP
        )
        n_seeds = min(n_groups.max() * _SEEDS_PER_GROUP, self._n_seeds)
        n_pairs = self._sizes[n_groups.max()] * np.bincount(
            term_ids, minlength=self._sizes.shape[1]
        )
        dense_rows = np.flatnonzero(
            n_pairs[self._common_terms] > n_seeds * terms.n_rows / _PRODUCTS_PER_POSTING
        )

        # Map rare terms to an extra last column, which is excluded from the matrix multiplication.
        term_to_column = np.full(len(n_pairs), len(dense_rows))
        term_to_column[self._common_terms[dense_rows]] = np.arange(len(dense_rows))
        columns = term_to_column[term_ids]
        doc_matrix = np.zeros((terms.n_rows, len(dense_rows) + 1), np.float32)
        doc_matrix.ravel()[docs * (len(dense_rows) + 1) + columns] = weights
        seed_matrix = self._holds[dense_rows, :n_seeds].astype(np.float32)
        scores = np.zeros((terms.n_rows, n_seeds), np.float32)
        for start, stop in pairwise(run_offsets(n_groups).tolist()):
            width = n_groups[start] * _SEEDS_PER_GROUP
            np.matmul(
                doc_matrix[start:stop, :-1],
                seed_matrix[:, :width],
                out=scores[start:stop, :width],
            )

        # Long documents match tens of millions of postings, so accumulate them in cache-sized chunks.
        rare_indices = np.flatnonzero(columns == len(dense_rows))
        docs = docs[rare_indices]
        term_ids = term_ids[rare_indices]
        weights = weights[rare_indices]
        starts = self._starts[term_ids]
        sizes = self._sizes[n_groups[docs], term_ids]
        for start, stop in pairwise(
            run_offsets(np.cumsum(sizes) // _POSTINGS_PER_STEP).tolist()
        ):
            chunk = slice(start, stop)
            flat_indices = self._holders[
                concat_ranges(starts[chunk], sizes[chunk])
            ] + np.repeat(docs[chunk] * n_seeds, sizes[chunk])
            np.add.at(
                scores.ravel(), flat_indices, np.repeat(weights[chunk], sizes[chunk])
            )
        return scores.T


def order_by_retrieval(
    docs: Ragged, corpus_stats: CorpusStatistics, window: int, filled: int
) -> np.ndarray:
    """Return the order in which to concatenate documents, given that `filled` tokens are already packed.

    A window's seed is the document that starts it or overflows into it. The seed's highest-scoring unused neighbours
    are appended until the window is full, with ties going to the earlier document. If nothing overflows into a window,
    the earliest unused document becomes its seed.
    """
    index = Bm25Index(docs, corpus_stats)
    lengths = docs.lengths.tolist()
    order = []
    used = np.zeros(docs.n_rows, bool)
    scores = None
    for _ in range(docs.n_rows):
        doc = int(used.argmin() if scores is None else scores.argmax())
        order.append(doc)
        used[doc] = True
        n_completed, filled = divmod(filled % window + lengths[doc], window)
        if not filled:
            scores = None
        elif n_completed or scores is None:
            scores = np.where(used, -np.inf, index.scores(doc))
        else:
            scores[doc] = -np.inf
    return np.array(order)
