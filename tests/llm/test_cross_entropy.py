"""Test cross-entropy difference against a pure-Python reference implementation of the two n-gram models."""

import math
from collections import Counter

import pytest

from scoreloom.llm.cross_entropy import cross_entropy_difference
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_sorted

FORMAL = ["ba", "re", "mi"]
CASUAL = ["mi", "to", "lu"]
ROWS = [
    *((n, generate_text(n, 60, CASUAL if n % 2 else FORMAL)) for n in range(30)),
    *enumerate(EDGE_CASE_TEXTS, 100),
]
ROWS += [
    (None, "ba re"),
    (200, "re ba"),
    (200, "re ba"),
    (200, "ba ba"),
    (300, generate_text(0, 3000)),
]
TARGET_IDS = [0, 2, 4, 6, 8, 8, 10, 12, 101, 200, 999, None]


def reference_cross_entropy(order: int, prior: float) -> list[tuple]:
    docs = [
        (doc_id, split_on_whitespace(text), doc_id in TARGET_IDS[:-1])
        for doc_id, text in dict.fromkeys(ROWS)
    ]
    word_counts = Counter(
        word for _, words, in_target in docs if in_target for word in words
    )
    vocab_size = sum(count >= 2 for count in word_counts.values()) + 2
    tokens = [
        [*(word if word_counts[word] >= 2 else " unknown" for word in words), " end"]
        for _, words, _ in docs
    ]
    windows = [
        [
            tuple(([" start"] * (order - 1) + row)[i : i + order])
            for i in range(len(row))
        ]
        for row in tokens
    ]

    def train(doc_indices: list[int]) -> tuple[Counter, Counter]:
        ngrams = [
            window[offset:]
            for i in doc_indices
            for window in windows[i]
            for offset in range(order)
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def compute_loss(
        doc_index: int, ngram_counts: Counter, context_counts: Counter, scale: float
    ) -> float:
        def probability(ngram: tuple) -> float:
            weight, lower_order_prob = (
                (vocab_size, 1 / vocab_size)
                if len(ngram) == 1
                else (prior, probability(ngram[1:]))
            )
            return (scale * ngram_counts[ngram] + weight * lower_order_prob) / (
                scale * context_counts[ngram[:-1]] + weight
            )

        return -sum(
            math.log2(probability(window)) for window in windows[doc_index]
        ) / len(windows[doc_index])

    results = []
    for doc_index, (doc_id, _, _) in enumerate(docs):
        train_indices = [i for i in range(len(docs)) if i != doc_index]
        target = train([i for i in train_indices if docs[i][2]])
        background = train(train_indices)
        losses = compute_loss(doc_index, *target, 1), compute_loss(
            doc_index, *background, target[1][()] / background[1][()]
        )
        results.append(
            (
                doc_id,
                len(tokens[doc_index]),
                tokens[doc_index].count(" unknown"),
                *losses,
                losses[0] - losses[1],
            )
        )
    return sorted(results, key=lambda result: (result[0] is not None, result))


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_leave_one_out_reference(spark, order):
    target = make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in TARGET_IDS])
    scores = collect_sorted(
        cross_entropy_difference(documents(spark, ROWS), target, order, prior=20.0)
    )
    assert scores == [
        pytest.approx(row) for row in reference_cross_entropy(order, 20.0)
    ]
    held_out_scores = {row[0]: row[-1] for row in scores if row[0] in range(14, 30)}
    assert all(
        (score < 0) == (doc_id % 2 == 0) for doc_id, score in held_out_scores.items()
    )


def test_empty_target_returns_zero_scores(spark):
    scores = cross_entropy_difference(
        documents(spark, ROWS[28:33]), make_df(spark, "doc_id bigint", [])
    )
    assert collect_sorted(scores, "score") == [(0.0,)] * 5
