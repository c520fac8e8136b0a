"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, TKDE 2020)."""

from typing import NamedTuple

import numpy as np

from scoreloom.llm.kernels.arrays import (
    GOLDEN_RATIO,
    Ragged,
    value_counts_per_row,
    factorize,
    splitmix64,
    concat_ranges,
    run_offsets,
)
from scoreloom.llm.kernels.words import ngram_hashes, word_hashes

_ARRIVALS_PER_STEP = 1 << 12
_MATRIX_CELLS = 1 << 21


class Shingles(NamedTuple):
    """The sorted hashes of each text's distinct shingles, weighted by sublinear term frequency (1 + ln tf)."""

    hashes: Ragged
    weights: Ragged

    @classmethod
    def of(cls, texts: Ragged, shingle_size: int) -> "Shingles":
        """Build the shingles of each text. A text with fewer than `shingle_size` words, even none, has one shingle."""
        words = word_hashes(texts)
        *_, ngrams = ngram_hashes(words, shingle_size)
        n_shingles = np.maximum(words.lengths - shingle_size + 1, 1)
        starts = np.where(
            words.lengths > 0, words.offsets[1:] - n_shingles, len(words.values)
        )
        hashes, term_freqs = value_counts_per_row(
            Ragged.of_lengths(
                np.append(ngrams.values, GOLDEN_RATIO)[
                    concat_ranges(starts, n_shingles)
                ],
                n_shingles,
            )
        )
        return cls(hashes, Ragged(1 + np.log(term_freqs), hashes.offsets))

    def similarity(self, row_x: int, row_y: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        This is the sum of `1 / Σ_j max(x_j / x_i, y_j / y_i)` over the shared shingles `i`.
        """
        _, x_idx, y_idx = np.intersect1d(
            self.hashes.row(row_x), self.hashes.row(row_y), True, return_indices=True
        )
        x_weights = self.weights.row(row_x)
        y_weights = self.weights.row(row_y)
        # In ascending order of x / y, the max is the y term for shingles before `i` and the x term for the rest.
        order = np.argsort(x_weights[x_idx] / y_weights[y_idx])
        x = x_weights[x_idx[order]]
        y = y_weights[y_idx[order]]
        x_suffix_sum = x_weights.sum() - np.cumsum(x) + x
        y_prefix_sum = y_weights.sum() - y.sum() + np.cumsum(y) - y
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def similarity_bounds(self) -> np.ndarray:
        """Return an upper bound on the similarity of every pair of texts, which is exact when all weights are equal.

        Merging all shared shingles into one can only increase the similarity. If they account for fractions `a` and
        `b` of the two texts' total weights, the resulting similarity is `ab / (a + b - ab)`.
        """
        n_texts = self.hashes.n_rows
        codes = factorize(self.hashes.values)
        is_shared = np.bincount(codes) > 1
        shared_idx = np.flatnonzero(is_shared[codes])
        rows = self.hashes.row_numbers()[shared_idx]
        weights = self.weights.values[shared_idx]
        chunks, columns = np.divmod(
            (np.cumsum(is_shared) - 1)[codes[shared_idx]],
            max(1, _MATRIX_CELLS // n_texts),
        )
        overlap = np.zeros((n_texts, n_texts))
        for chunk in range(chunks.max(initial=-1) + 1):
            in_chunk = chunks == chunk
            matrix = np.zeros((n_texts, columns[in_chunk].max() + 1))
            matrix[rows[in_chunk], columns[in_chunk]] = weights[in_chunk]
            overlap += matrix @ np.sign(matrix).T
        overlap /= np.add.reduceat(self.weights.values, self.weights.offsets[:-1])[
            :, None
        ]
        product = overlap * overlap.T
        return np.divide(
            product, overlap + overlap.T - product, out=product, where=product > 0
        )

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute each text's ProbMinHash signature: the shingle with the earliest arrival time in each slot.

        Each shingle drives a Poisson process seeded by its hash, with its weight as the rate, and every arrival is
        assigned to a random slot. Two texts then match in a slot with probability equal to their similarity. A shingle
        is dropped once its arrival time exceeds all of its text's per-slot minima, which usually takes one draw.
        """
        min_times = np.full((self.hashes.n_rows, n_slots), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        shingles = self.hashes.values
        weights = self.weights.values
        rows = self.hashes.row_numbers()
        elapsed, n_drawn = np.zeros(len(shingles)), 0
        while shingles.size:
            n_draws = max(1, _ARRIVALS_PER_STEP // len(shingles))
            random_bits = splitmix64(
                shingles
                + np.arange(n_drawn, n_drawn + n_draws, dtype=np.uint64)[:, None]
                * GOLDEN_RATIO
            )
            interarrivals = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / weights
            )
            interarrivals[0] += elapsed
            arrivals = (
                np.cumsum(interarrivals, axis=0) if n_draws > 1 else interarrivals
            )
            cells = (
                rows * n_slots
                + ((random_bits & 0xFFFFFF) * n_slots >> 24).view(np.int64)
            ).ravel()
            np.minimum.at(min_times.ravel(), cells, arrivals.ravel())
            earliest = np.flatnonzero(min_times.ravel()[cells] == arrivals.ravel())
            signatures.ravel()[cells[earliest]] = shingles[earliest % len(shingles)]

            offsets = run_offsets(rows)
            active = np.flatnonzero(
                arrivals[-1]
                < np.repeat(min_times[rows[offsets[:-1]]].max(axis=1), np.diff(offsets))
            )
            shingles = shingles[active]
            weights = weights[active]
            rows = rows[active]
            elapsed = arrivals[-1, active]
            n_drawn += n_draws
        return signatures

    def band_keys(self, n_bands: int, slots_per_band: int) -> np.ndarray:
        """Return one hash key per LSH band of each text's signature."""
        bands = self.signatures(n_bands * slots_per_band).reshape(
            -1, n_bands, slots_per_band
        )
        keys = np.arange(n_bands, dtype=np.uint64)
        for slot in range(slots_per_band):
            keys = splitmix64(keys * GOLDEN_RATIO + bands[:, :, slot])
        return keys.view(np.int64)
