"""Test BM25 scoring against the reference formula, and sequence packing with round trips."""

import math
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.kernels.arrays import Ragged
from scoreloom.llm.kernels.bm25 import (
    Bm25Index,
    CorpusStatistics,
    SeedIndex,
    order_by_retrieval,
    compute_term_weights,
)
from scoreloom.llm.kernels.chains import split_chains, build_chains
from scoreloom.llm.packing import pack_documents, build_training_sequences
from scoreloom.llm.retrieval import ShardedIndex, _collect, _search_shard
from scoreloom.llm.runtime import interim_tables, ship_library
from scoreloom.llm.tokenizer_files import WORD_LEVEL_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_sorted

TOPICS = ["sea ship sail wave ", "bread flour oven salt ", "star moon orbit sky "]
WINDOW = 128
TOPIC_ROWS = [
    (n, generate_text(n, 12, [f"{word} " for word in TOPICS[n % 3].split()]))
    for n in range(90)
]
ROWS = [
    *TOPIC_ROWS,
    *enumerate(EDGE_CASE_TEXTS, 100),
    (200, generate_text(0, 700)),
    (None, "no id"),
    (300, "twice"),
    (300, "twice"),
]


def build_corpus_index(docs: list[list[int]]) -> tuple[Ragged, CorpusStatistics]:
    terms = Ragged.of_lengths(
        np.concatenate(docs).astype(np.uint16), [len(doc) for doc in docs]
    )
    doc_freqs = np.bincount([term for doc in docs for term in set(doc)])
    return terms, CorpusStatistics.of(doc_freqs, len(docs), len(terms.values))


def test_scores_match_bm25_formula():
    rng = np.random.default_rng(3)
    docs = [
        np.minimum(rng.zipf(1.3, rng.integers(1, 40)), 500).tolist() for _ in range(80)
    ]
    doc_freqs = Counter(term for doc in docs for term in set(doc))
    avg_doc_length = np.mean([len(doc) for doc in docs])

    def bm25_weight(term: int, doc: list[int]) -> float:
        idf = math.log(
            1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))
        )

    index = Bm25Index(*build_corpus_index(docs))
    terms, weights = compute_term_weights(*build_corpus_index(docs))
    batch_scores = SeedIndex(terms, 501).scores(terms, weights)
    for seed in range(0, 80, 9):
        expected = [
            sum(bm25_weight(term, doc) for term in set(docs[seed])) for doc in docs
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)
        assert batch_scores[seed] == pytest.approx(expected, rel=1e-5)


def test_scoring_long_documents_does_not_materialize_all_postings():
    docs = [list(range(n % 16 * 1000, (n % 16 + 1) * 1000)) for n in range(1024)]
    terms, weights = compute_term_weights(*build_corpus_index(docs))
    index = SeedIndex(terms, 16_000)
    block = terms.take(np.arange(64))
    tracemalloc.start()
    scores = index.scores(block, weights[:64_000])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 << 20
    assert scores[:, 0] == pytest.approx(
        [weights[:1000].sum() * (n % 16 == 0) for n in range(1024)], rel=1e-4
    )


def test_search_prunes_documents_that_cannot_reach_seed_score_threshold(monkeypatch):
    monkeypatch.setattr("scoreloom.llm.kernels.bm25._SEEDS_PER_GROUP", 1)
    terms, weights = compute_term_weights(
        *build_corpus_index([[0, *range(1, 4)], [0], [0, *range(4, 40)], [0], [0]])
    )
    index = SeedIndex(terms.take(np.array([0, 2])), 40)
    score_counts = []
    thresholds = index.scores(terms, weights).max(axis=1) * 0.99

    def scores_spy(*args):
        scores = SeedIndex.scores(index, *args)
        score_counts.append(np.count_nonzero(scores))
        return scores

    monkeypatch.setattr(index, "scores", scores_spy)
    (hits,) = _search_shard(
        index, thresholds, terms, Ragged(weights, terms.offsets), 0, np.zeros(5, bool)
    )
    assert [(~hits.row(seed)).astype(np.uint32).tolist() for seed in range(2)] == [
        [0],
        [2],
    ]
    assert score_counts == [3]


def test_scoring_skips_seeds_pruned_for_entire_block():
    rng = np.random.default_rng(6)
    terms, weights = compute_term_weights(
        *build_corpus_index(
            [np.minimum(rng.zipf(1.2, 40), 900).tolist() for _ in range(1000)]
        )
    )
    index = SeedIndex(terms, 901)
    block = terms.take(np.arange(50))
    weights = weights[: len(block.values)]
    scores = index.scores(block, weights, np.full(50, 200))
    assert 200 <= len(scores) <= 256
    np.testing.assert_allclose(
        scores[:200], index.scores(block, weights)[:200], rtol=1e-5
    )


@pytest.mark.parametrize("depth", [1, 20, 3000])
def test_pruning_preserves_top_k_and_duplicates_tie_across_shards(
    spark, monkeypatch, depth
):
    rng = np.random.default_rng(5)
    seeds = np.arange(0, 3000, 5)
    docs = [
        np.minimum(rng.zipf(1.2, rng.integers(1, 80)), 900).tolist()
        for _ in range(3000)
    ]
    docs[::2] = [list(range(1, 30))] * 1500
    tokens, corpus_stats = build_corpus_index(docs)
    used = rng.random(3000) < 0.05
    used[seeds] = True
    monkeypatch.setattr("scoreloom.llm.retrieval._HITS_PER_SEARCH", depth * len(seeds))
    ship_library(spark)
    terms_df = spark.createDataFrame(
        pa.table({"task": [0] * 3000, "row": range(3000), "terms": tokens.to_binary()})
    )
    with interim_tables(spark) as store:
        results = ShardedIndex(
            terms_df.coalesce(1), corpus_stats, tokens.values.dtype, 80_000, store
        ).search(seeds, used)

    reference_index = Bm25Index(tokens, corpus_stats)
    unused = np.flatnonzero(~used)
    for seed, neighbours in zip(seeds, results, strict=True):
        scores = reference_index.scores(seed)
        duplicates = neighbours[neighbours % 2 == 0]
        assert (
            min(depth, 16)
            <= len(np.intersect1d(neighbours, unused))
            == len(neighbours)
            <= depth
        )
        top_scores = np.sort(scores[unused])[::-1][: len(neighbours)]
        np.testing.assert_allclose(scores[neighbours], top_scores, rtol=1e-5, atol=1e-4)
        assert (
            duplicates.tolist() == unused[unused % 2 == 0][: len(duplicates)].tolist()
        )


def test_collect_sends_large_rows_in_single_row_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    shards_df = spark.range(4, numPartitions=1).selectExpr(
        "binary(repeat(string(id), 2000000)) AS terms"
    )
    assert (
        _collect(shards_df.mapInArrow(get_batch_sizes, "rows long"))["rows"].to_pylist()
        == [1] * 4
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_top_unused_neighbours_fill_window_and_overflow_document_seeds_next_window():
    docs = [[1, 2, 3], [7, 8, 9], [3, 5, 6], [1, 2, 4], [5, 6, 0]]
    assert order_by_retrieval(
        *build_corpus_index(docs), window=8, filled=0
    ).tolist() == [0, 3, 2, 4, 1]


@pytest.fixture(scope="module")
def packed(spark):
    return pack_documents(
        documents(spark, ROWS),
        tokenizer_path(WORD_LEVEL_TOKENIZER),
        WINDOW,
        shard_tokens=1200,
    )


def test_every_token_is_packed_exactly_once(packed):
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, chunk.start + position, token)
        for chunk in packed.collect()
        for position, token in enumerate(unpack_token_ids(chunk.ids))
    )
    expected = [
        (doc_id, [*reference_token_ids(WORD_LEVEL_TOKENIZER, text), 2])
        for doc_id, text in ROWS
    ]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in expected
        for entry in enumerate(ids)
    )


def test_sequences_are_contiguous_mostly_full_and_grouped_by_topic(packed):
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(packed.collect(), key=lambda chunk: chunk.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    sequences = build_training_sequences(packed, WINDOW, pad_id=7).collect()
    for sequence_id, n_tokens, ids in sequences:
        chunks = chunks_by_sequence[sequence_id]
        assert [*(c.offset for c in chunks), n_tokens] == list(
            accumulate((c.length for c in chunks), initial=0)
        )
        padding = [] if n_tokens.bit_count() == 1 else [7] * (WINDOW - n_tokens)
        assert (
            n_tokens <= WINDOW
            and unpack_token_ids(ids)
            == unpack_token_ids(b"".join(chunk.ids for chunk in chunks)) + padding
        )
    assert sum(row.n_tokens < WINDOW for row in sequences) <= math.ceil(
        sum(row.n_tokens for row in sequences) / 1200
    )

    adjacent_pairs = [
        (a.doc_id, b.doc_id)
        for chunks in chunks_by_sequence.values()
        for a, b in pairwise(chunks)
    ]
    assert (
        np.mean(
            [
                a % 3 == b % 3
                for a, b in adjacent_pairs
                if a in range(90) and b in range(90)
            ]
        )
        > 0.9
    )


def test_packing_is_independent_of_input_order(spark, packed):
    docs_df = documents(spark, ROWS[::-1]).coalesce(1)
    assert collect_sorted(
        pack_documents(
            docs_df, tokenizer_path(WORD_LEVEL_TOKENIZER), WINDOW, shard_tokens=1200
        )
    ) == collect_sorted(packed)


def test_packing_retrieves_top_unused_neighbours_across_shards(spark, monkeypatch):
    monkeypatch.setattr("scoreloom.llm.retrieval._HITS_PER_SEARCH", 4)
    rows = [(n, generate_text(n, 10)) for n in range(24)]
    index = Bm25Index(
        *build_corpus_index(
            [[*reference_token_ids(WORD_LEVEL_TOKENIZER, text), 2] for _, text in rows]
        )
    )
    chunks_df = pack_documents(
        documents(spark, rows),
        tokenizer_path(WORD_LEVEL_TOKENIZER),
        2 * WINDOW,
        shard_tokens=150,
    )
    unused = set(range(len(rows)))
    for chunk in sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ):
        if chunk.offset == 0:
            scores = index.scores(chunk.doc_id)
        else:
            assert scores[chunk.doc_id] == pytest.approx(
                scores[list(unused)].max(), rel=1e-5
            )
        unused.discard(chunk.doc_id)
    assert not unused


def test_index_is_cached_during_searches_and_unpersisted_afterwards(
    spark, monkeypatch, capsys
):
    collected_dfs = []

    def explain_and_collect(df):
        collected_dfs.append(df)
        df.explain()
        return _collect(df)

    monkeypatch.setattr("scoreloom.llm.retrieval._collect", explain_and_collect)
    pack_documents(
        documents(spark, TOPIC_ROWS[:24]),
        tokenizer_path(WORD_LEVEL_TOKENIZER),
        WINDOW,
        shard_tokens=150,
    )
    assert capsys.readouterr().out.count("InMemoryTableScan") == len(collected_dfs) > 3
    collected_dfs[-1].select("*").explain()
    assert "InMemoryTableScan" not in capsys.readouterr().out


@pytest.mark.parametrize("n_chains", [1, 7, 100])
def test_chains_with_overlapping_neighbours_assign_each_token_once(n_chains):
    lengths = np.random.default_rng(4).integers(1, 20, 60)
    chains = build_chains(
        lengths,
        8,
        n_chains,
        lambda seeds, used: np.tile(np.flatnonzero(~used)[:2], (len(seeds), 1)),
    )
    tokens, positions = [], []
    for doc, start, length, sequence, offset in zip(
        *split_chains(chains, lengths, 8).values()
    ):
        assert offset + length == 8 or (
            offset + length < 8 and start + length == lengths[doc]
        )
        tokens += [(doc, start + n) for n in range(length)]
        positions += [8 * sequence + offset + n for n in range(length)]
    assert sorted(tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert positions == list(range(lengths.sum()))
