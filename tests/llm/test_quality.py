"""Test quality metrics against brute force, sketches against exact quantiles, and adaptive thresholds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.llm import quantile_sketch
from scoreloom.llm.jobs import adaptive_quality, read_corpus_table
from scoreloom.llm.kernels.text_counts import count_texts
from scoreloom.llm.quality import filter_quality, build_quality_report
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import sample_data_dir, collect_sorted


def generate_code_text(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", " <", 40)


FRAGMENTS = ["a ", "a\n", "b ", *"é#\n\r\t\xa0\x1c "]
LONG_WORDS = ["schaft", "keitlich", "ungsver", "zeugnis", "strecken", "wirtsch"]
CLEAN_ROWS = [
    *((n, generate_text(n, 80), "en", "news") for n in range(200)),
    *((200 + n, generate_code_text(n), "en", "forum") for n in range(60)),
    *((300 + n, generate_text(n, 80, LONG_WORDS), None, None) for n in range(60)),
    *[
        (400, generate_text(0, 50), "en", "tiny"),
        (400, generate_text(0, 50), "en", "tiny"),
        (None, generate_text(1, 2000), "xx", "tiny"),
    ],
    (401, generate_text(0, 80, LONG_WORDS), None, "tiny"),
]
OUTLIER_ROWS = [
    (500, generate_code_text(0), "en", "news"),
    (501, generate_code_text(0), "en", "tiny"),
    (502, generate_text(0, 80, LONG_WORDS), "en", "news"),
]
BASE_FAILURES = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 49),
            generate_text(0, 13) + " " + generate_text(0, 38),
            "ha " * 200_000,
        ],
        600,
    )
]


def reference_quality_metrics(text: str) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_text_counts_match_brute_force(texts):
    actual = count_texts(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(counts.values()) for counts in actual] == [
        reference_quality_metrics(text) for text in texts
    ]


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 900), np.zeros(100))
    values_df = make_df(
        spark,
        "part int, value double",
        [(0, None), *((n % 7, value) for n, value in enumerate(values))],
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, ["part"], F.col("value")), []
    )
    probabilities = {"low": 0.1, "middle": 0.5, "top": 1.0}
    count, *estimates = quantile_sketch.quantiles(merged_df, [], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_thresholds_use_most_specific_group_with_enough_documents(spark):
    docs_df = documents(spark, CLEAN_ROWS + OUTLIER_ROWS + BASE_FAILURES)
    report = build_quality_report(docs_df).collect()
    assert Counter(row.doc_id for row in report if row.kept) == Counter(
        row[0] for row in CLEAN_ROWS
    )
    assert {row.doc_id for row in report if row.base_failed} == {
        row[0] for row in BASE_FAILURES
    }
    rejected = {
        row.doc_id: row.outliers
        for row in report
        if not row.kept and not row.base_failed
    }
    assert rejected == {
        500: ["symbol_rate"],
        501: ["symbol_rate"],
        502: ["word_length"],
    }
    assert collect_sorted(filter_quality(docs_df)) == collect_sorted(
        documents(spark, CLEAN_ROWS)
    )


def test_adaptive_filter_agrees_with_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.01")
    report_df = adaptive_quality(spark, data_dir).filter("NOT base_failed")
    report_df = report_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    assert (
        np.mean(
            [
                prediction == label
                for prediction, label in collect_sorted(report_df, "kept", "quality")
            ]
        )
        > 0.98
    )
