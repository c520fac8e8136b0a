"""Exact BM25 search over a sharded corpus, for a batch of seed documents at a time.

Each seed is first assigned a score threshold that some unused documents are known to reach. Its top neighbours cannot
score below that threshold, so documents whose term weights sum to less are pruned without being scored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.llm.kernels.arrays import (
    Ragged,
    concat_ranges,
    rebatch_by_size,
    stable_argsort,
)
from scoreloom.llm.kernels.bm25 import (
    CorpusStatistics,
    SeedIndex,
    quantize_weights,
    compute_term_weights,
    score_upper_bounds,
)
from scoreloom.llm.runtime import MaterializeFn, setting

_SHARDS_SCHEMA = "shard long, rows binary, lengths binary, offsets binary, terms binary, weights binary"
_HITS_SCHEMA = "offsets binary, hits binary"
_HITS_PER_SEARCH = 1 << 21
_DOCS_PER_BLOCK = 1 << 10
_BATCH_BYTES = 1 << 20
_FLOOR_RANK, _MOST_PROBES = 16, 1 << 11

# A hit packs the score into the high 32 bits and the document index, inverted so the lower one wins ties, into the low 32.
_DOC_ID_MASK = (1 << 32) - 1


class ShardedIndex:
    """A term weight index over `(task, row, terms)` documents, stored as one row per shard.

    Documents are indexed from 0 in input order. The driver collects only their `rows` and `lengths`, plus the weights
    of a bounded sample used to compute score thresholds. Every search scans `shards` twice, so callers that run many
    searches should cache it.
    """

    def __init__(
        self,
        docs: DataFrame,
        corpus_stats: CorpusStatistics,
        term_dtype: np.dtype,
        shard_tokens: int,
        materialize_fn: MaterializeFn,
    ):
        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_idx, shard in enumerate(
                rebatch_by_size(batches, "terms", shard_tokens * term_dtype.itemsize)
            ):
                tokens = Ragged.of_binary(shard["terms"], term_dtype)
                terms, weights = compute_term_weights(tokens, corpus_stats)
                weights = quantize_weights(Ragged(weights, terms.offsets))
                arrays = (
                    shard["row"].to_numpy(),
                    tokens.lengths,
                    terms.offsets,
                    terms.values,
                    weights,
                )
                columns = [
                    [shard["task"][0].as_py() << 40 | shard_idx],
                    *([array.tobytes()] for array in arrays),
                ]
                yield pa.record_batch(
                    columns, ["shard", "rows", "lengths", "offsets", "terms", "weights"]
                )

        self._context = docs.sparkSession.sparkContext
        self._term_type = term_dtype
        self._n_terms = len(corpus_stats.idf)
        self.shards = materialize_fn(
            docs.mapInArrow(build_shards, _SHARDS_SCHEMA)
        ).coalesce(self._context.defaultParallelism)
        shard_metadata = (
            self.shards.select("shard", "rows", "lengths").toArrow().sort_by("shard")
        )
        self.n_shards = shard_metadata.num_rows
        self.rows, shard_offsets = Ragged.of_binary(shard_metadata["rows"], np.int64)
        self.lengths = Ragged.of_binary(shard_metadata["lengths"], np.int64).values
        self._firsts = dict(
            zip(shard_metadata["shard"].to_pylist(), shard_offsets.tolist())
        )
        self._probes: tuple[np.ndarray, Ragged, Ragged] | None = None

    def search(self, seeds: np.ndarray, used_mask: np.ndarray) -> list[np.ndarray]:
        """Return each seed's top unused neighbours (at least one) across the whole corpus, by descending score."""
        n_seeds = len(seeds)
        top_k = min(
            max(1, _HITS_PER_SEARCH // len(seeds)), np.count_nonzero(~used_mask)
        )
        shard_offsets = self._firsts
        term_dtype = self._term_type
        n_terms = self._n_terms
        (seed_terms,) = self._look_up(seeds, terms=term_dtype)
        seed_thresholds = self._floors(seed_terms, used_mask, top_k)
        seed_order = np.argsort(seed_thresholds, kind="stable")
        query_broadcast = self._context.broadcast(
            (seed_terms.take(seed_order), seed_thresholds[seed_order], used_mask)
        )

        def iter_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[Ragged]:
            queries, thresholds, is_used = query_broadcast.value
            index = SeedIndex(queries, n_terms)
            for shard in _iter_single_rows(batches):
                terms = _unpack_ragged(shard, "terms", term_dtype)
                weights = _unpack_ragged(shard, "weights", np.float32)
                yield from _search_shard(
                    index,
                    thresholds,
                    terms,
                    weights,
                    shard_offsets[shard["shard"][0].as_py()],
                    is_used,
                )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _top_k_hits(iter_hits(batches), n_seeds, top_k)

        def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _top_k_hits(
                (
                    _unpack_ragged(row, "hits", np.int64)
                    for row in _iter_single_rows(batches)
                ),
                n_seeds,
                top_k,
            )

        merged = _collect(
            self.shards.mapInArrow(search_partition, _HITS_SCHEMA)
            .repartition(1)
            .mapInArrow(merge_hits, _HITS_SCHEMA)
        )
        query_broadcast.destroy()
        top_hits = _unpack_ragged(merged, "hits", np.int64)
        return [
            ~np.sort(top_hits.row(position))[::-1] & _DOC_ID_MASK
            for position in np.argsort(seed_order)
        ]

    def _floors(
        self, seed_terms: Ragged, used_mask: np.ndarray, top_k: int
    ) -> np.ndarray:
        """Compute each seed's score threshold from a sample. Roughly `2 * top_k` or more documents should reach it."""
        if self._probes is None:
            sample_size = min(
                -(-len(used_mask) * _FLOOR_RANK // (2 * top_k)),
                len(used_mask),
                _MOST_PROBES,
            )
            sampled_docs = np.random.default_rng(0).choice(
                len(used_mask), sample_size, replace=False
            )
            self._probes = sampled_docs, *self._look_up(
                sampled_docs, terms=self._term_type, weights=np.float32
            )
        sampled_docs, terms, weights = self._probes
        unused = np.flatnonzero(~used_mask[sampled_docs])
        if len(unused) < _FLOOR_RANK:
            return np.zeros(seed_terms.n_rows, np.float32)
        scores = SeedIndex(seed_terms, self._n_terms).scores(
            terms.take(unused), weights.take(unused).values
        )
        return np.partition(scores, -_FLOOR_RANK)[:, -_FLOOR_RANK].copy()

    def _look_up(self, doc_indices: np.ndarray, **dtypes: np.dtype) -> list[Ragged]:
        """Fetch the given documents' values for each column named in `dtypes`."""
        shard_offsets = self._firsts

        def fetch_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_single_rows(batches):
                columns = [
                    _unpack_ragged(shard, name, dtype) for name, dtype in dtypes.items()
                ]
                local_indices = doc_indices - shard_offsets[shard["shard"][0].as_py()]
                in_shard = np.flatnonzero(
                    (local_indices >= 0) & (local_indices < columns[0].n_rows)
                )
                values = [
                    column.take(local_indices[in_shard]).to_binary()
                    for column in columns
                ]
                yield pa.record_batch([in_shard, *values], ["number", *dtypes])

        schema = ", ".join(["number long", *(f"{name} binary" for name in dtypes)])
        result = _collect(
            self.shards.select("shard", "offsets", *dtypes).mapInArrow(
                fetch_docs, schema
            )
        ).sort_by("number")
        return [Ragged.of_binary(result[name], dtype) for name, dtype in dtypes.items()]


def _collect(df: DataFrame) -> pa.Table:
    """Collect to an Arrow table, capping the batch size so Python workers receive about one shard or hit list at a time.

    Each such row is megabytes in size. By default Spark would batch many together, and both Spark and Python copy a batch.
    """
    with setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    ):
        return df.toArrow()


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _unpack_ragged(
    row: pa.RecordBatch | pa.Table, name: str, dtype: np.dtype
) -> Ragged:
    """Return a zero-copy ragged view of a single row's binary column, split at the row's `offsets`."""
    values, offsets = (row[column][0].as_buffer() for column in (name, "offsets"))
    return Ragged(np.frombuffer(values, dtype), np.frombuffer(offsets, np.int64))


def _search_shard(
    index: SeedIndex,
    thresholds: np.ndarray,
    terms: Ragged,
    weights: Ragged,
    shard_offset: int,
    used_mask: np.ndarray,
) -> Iterator[Ragged]:
    """Yield, per block, the unused documents that reach each seed's threshold. Seeds must be in ascending threshold order."""
    seed_counts = np.searchsorted(thresholds, score_upper_bounds(weights), "right")
    candidates = np.flatnonzero(
        (seed_counts > 0) & ~used_mask[shard_offset : shard_offset + terms.n_rows]
    )
    candidates = candidates[stable_argsort(seed_counts[candidates])]
    for start in range(0, len(candidates), _DOCS_PER_BLOCK):
        docs = candidates[start : start + _DOCS_PER_BLOCK]
        postings = concat_ranges(terms.offsets[docs], terms.lengths[docs])
        block = Ragged.of_lengths(terms.values.take(postings), terms.lengths[docs])
        scores = index.scores(block, weights.values.take(postings), seed_counts[docs]).T
        doc_idx, seed_idx = np.divmod(
            np.flatnonzero(scores >= thresholds[: scores.shape[1]]), scores.shape[1]
        )
        hits = (
            scores[doc_idx, seed_idx].view(np.int32).astype(np.int64) << 32
            | (shard_offset + docs[doc_idx]) ^ _DOC_ID_MASK
        )
        yield Ragged.of_lengths(
            hits[stable_argsort(seed_idx)],
            np.bincount(seed_idx, minlength=len(thresholds)),
        )


def _top_k_hits(
    hit_batches: Iterable[Ragged], n_seeds: int, top_k: int
) -> pa.RecordBatch:
    """Merge per-block hits or partial top-k results into one row with up to `top_k` best hits per seed, unsorted."""
    capacity = top_k + max(top_k, _DOCS_PER_BLOCK)
    buffer, counts = np.empty((n_seeds, capacity), np.int64), np.zeros(
        n_seeds, np.int64
    )
    starts = np.arange(n_seeds) * capacity

    def prune_to_top_k(is_full: np.ndarray) -> None:
        for seed in np.flatnonzero(is_full):
            buffer[seed, :top_k] = np.partition(buffer[seed, : counts[seed]], -top_k)[
                -top_k:
            ]
        counts[is_full] = top_k

    for hits in hit_batches:
        prune_to_top_k(counts + hits.lengths > capacity)
        buffer.put(concat_ranges(starts + counts, hits.lengths), hits.values)
        counts += hits.lengths
    prune_to_top_k(counts > top_k)
    top_hits = Ragged.of_lengths(buffer.take(concat_ranges(starts, counts)), counts)
    return pa.record_batch(
        {"offsets": [top_hits.offsets.tobytes()], "hits": [top_hits.values.tobytes()]}
    )
