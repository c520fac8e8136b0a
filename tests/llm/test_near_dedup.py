"""Test ProbMinHash and embedding deduplication against brute-force pairwise comparison."""

import math
from collections import Counter
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreloom.llm.embedding_dedup import find_embedding_duplicates
from scoreloom.llm.kernels.cosine_tiles import find_candidate_pairs, normalize_rows
from scoreloom.llm.kernels.probminhash import Shingles
from scoreloom.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_ragged,
    documents,
    replace_words,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_sorted

TEXTS = [
    *EDGE_CASE_TEXTS,
    # A transitive chain with dissimilar endpoints, and near-duplicates of a text that is not in the corpus.
    *(
        replace_words(generate_text("chain", 200), *range(5, 5 + 20 * step, 7))
        for step in range(8)
    ),
    *(
        replace_words(generate_text("star", 150), 5 * n, 149 - 3 * n, word=f"w{n}")
        for n in range(25)
    ),
    # A shared passage too short to reach the similarity threshold, a pair exactly at it, and a pair just below it.
    *(f"{generate_text('passage', 70)} {generate_text(n, 15)}" for n in range(35)),
    *[
        generate_text("tie", 44),
        generate_text("tie", 54),
        generate_text("below", 43),
        generate_text("below", 54),
    ],
    *[
        generate_text("long", 3000),
        replace_words(generate_text("long", 3000), 9),
        "a b  c",
        "a b c\n",
        "a b",
        "ha " * 90,
        "ha " * 7,
    ],
]


def shingle_weights(text: str | None) -> dict[tuple, float]:
    words = split_on_whitespace(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(left: dict, right: dict) -> float:
    x, y = np.array([(left.get(key, 0), right.get(key, 0)) for key in left | right]).T
    return sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))


def reference_component_ids(ids: list, has_edge: Callable[[int, int], bool]) -> list:
    components = [{node} for node in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            for node in (merged := components[i] | components[j]):
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def test_similarity_upper_bound_and_estimate_agree_with_exact_jaccard():
    texts = [
        f"{'la di da ' * repeats} {generate_text(0, 9)} {generate_text(repeats, 3)}"
        for repeats in (2, 5, 300)
    ] + ["", "la di"]
    shingles = Shingles.of(as_ragged(texts), 5)
    signatures = shingles.signatures(4000)
    bounds = shingles.similarity_bounds()
    for i, j in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            shingle_weights(texts[i]), shingle_weights(texts[j])
        )
        assert shingles.similarity(i, j) == pytest.approx(exact)
        assert bounds[i, j] >= exact - 1e-12
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(exact, abs=0.03)


def test_signatures_are_independent_of_batching():
    batch_signatures = Shingles.of(as_ragged(TEXTS), 5).signatures(125)
    assert np.array_equal(
        batch_signatures,
        [Shingles.of(as_ragged([text]), 5).signatures(125)[0] for text in TEXTS],
    )


@pytest.mark.parametrize("tile_bytes", [3000, 1])
def test_clusters_match_brute_force(spark, tile_bytes):
    rows = [
        *((37 * n % 211, text) for n, text in enumerate(TEXTS)),
        *((300 + n, TEXTS[8]) for n in range(20)),
    ]
    rows += [
        (None, TEXTS[9]),
        (None, "alone"),
        (400, "twice"),
        (400, "twice"),
        (400, "same id"),
    ]
    ids = [doc_id for doc_id, _ in rows]
    weights = [shingle_weights(text) for _, text in rows]
    cluster_ids = reference_component_ids(
        ids, lambda i, j: probability_jaccard(weights[i], weights[j]) > 0.8 - 1e-9
    )
    actual = collect_sorted(
        cluster_near_duplicates(documents(spark, rows), tile_bytes=tile_bytes).drop(
            "text_digest"
        )
    )
    assert Counter(actual) == Counter(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in zip(ids, cluster_ids)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 100)
    unique_rows = [(1, text), (5, None), (None, "alone")]
    docs_df = documents(
        spark,
        [
            *unique_rows,
            *unique_rows,
            (2, replace_words(text, 50)),
            (None, text),
            (6, " "),
        ],
    )
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(
        documents(spark, unique_rows)
    )


def test_leading_dimensions_prune_most_pairs_without_false_negatives():
    vectors = normalize_rows(
        np.random.default_rng(0).normal(size=(400, 32)) / np.arange(1, 33)
    ).astype(np.float32)
    indices = np.arange(len(vectors))
    candidate_pairs = {
        pair
        for batch in find_candidate_pairs(vectors, indices, indices, 0.929)
        for pair in zip(*batch)
    }
    similar_pairs = set(zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.93, 1))))
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 2 * len(similar_pairs)
    )


def test_embedding_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(6, 12))
    vectors = [
        ((centroids[n % 6] + 0.33 * rng.normal(size=12)).tolist(), n % 4 // 3)
        for n in range(200)
    ]
    vectors += [vectors[0]] * 30 + [
        (vectors[0][0], None),
        (vectors[0][0], 7),
        ([1e300, 1e299], 0),
        ([1e-300, 0.0], 0),
    ]
    vectors += [
        ([1.0] * 1100, 0),
        ([1.0] * 1099 + [2.0], 0),
        ([1.0] * 1024 + [-1.0] * 76, 0),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (7 * n % 499, *row)
        for n, row in enumerate(vectors + [(vector, 0) for vector in invalid])
    ]
    rows += [rows[1], (None, *vectors[2])]

    def has_edge(i: int, j: int) -> bool:
        (id_a, a, label_a), (id_b, b, label_b) = rows[i], rows[j]
        if (
            None in (id_a, id_b, label_a)
            or label_a != label_b
            or a in invalid
            or b in invalid
            or len(a) != len(b)
        ):
            return False
        return (
            np.dot(np.divide(a, math.hypot(*a)), np.divide(b, math.hypot(*b))) >= 0.93
        )

    ids = [row[0] for row in rows]
    degrees = [
        sum(has_edge(i, j) for j in range(len(rows)) if j != i)
        for i in range(len(rows))
    ]
    expected = [
        (*row, row[0] == row[2])
        for row in zip(ids, degrees, reference_component_ids(ids, has_edge))
    ]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<double>, label int", rows
    ).withColumn("node", F.lit("mine"))
    assert Counter(
        collect_sorted(find_embedding_duplicates(embeddings_df, tile_rows=40))
    ) == Counter(expected)
