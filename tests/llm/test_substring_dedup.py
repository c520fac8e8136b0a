"""Test suffix array construction and substring deduplication against brute force."""

import os
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.llm.kernels.induced_sort import build_suffix_array
from scoreloom.llm.kernels.repeats import split_at_anchors
from scoreloom.llm.kernels.spill import BucketQueue, Workspace
from scoreloom.llm.substring_dedup import (
    attach_spans,
    kept_bytes,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import collect_sorted

SKEW_TEST_OPTIONS = {"common_from": 3, "block_bytes": 30_000, "shard_bytes": 2500}
PASSAGE = generate_text("passage", 60)
PASSAGE_50_BYTES = "0123456789" * 4 + "abcdefghij"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(('before', n), 20)} {PASSAGE} {generate_text(('after', n), 20)}"
        for n in range(60)
    ),
    *(replace_words(generate_text("near", 200), 17 * n, 17 * n + 5) for n in range(3)),
    *[
        f"<{PASSAGE_50_BYTES}>",
        f"[{PASSAGE_50_BYTES}]",
        f"({PASSAGE_50_BYTES[:49]})",
        PASSAGE_50_BYTES[:25],
        PASSAGE_50_BYTES[25:],
        PASSAGE_50_BYTES * 2,
    ],
    *[
        "a" * 9000,
        "a" * 70,
        "ab" * 300,
        "ba" * 30,
        generate_text("twice", 30) * 2,
        generate_text("long", 9000),
        generate_text("long", 900),
    ],
    *["é" + "文字" * 12 + "é", "ǩ" + "文字" * 12 + "è"],
]
ROWS = [
    *((7 * n % 101 - 50, text) for n, text in enumerate(TEXTS)),
    (None, PASSAGE),
    (90, PASSAGE),
    (90, PASSAGE),
]
ROWS += [
    (91, generate_text("same id", 30)),
    (91, generate_text("same id", 40)),
    (2**63 - 1, PASSAGE),
]


def reference_substring_dedup(rows: list[tuple], width: int) -> Counter:
    rows, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    results = Counter()
    for doc_id, data in rows:
        removed = np.zeros(len(data), bool)
        for start in range(0 if doc_id is None else len(data) - width + 1):
            removed[start : start + width] |= (
                min_id_by_window[data[start : start + width]] < doc_id
            )
        results[
            doc_id,
            sum(is_removed for is_removed, _ in groupby(removed)),
            np.frombuffer(data, "u1")[~removed].tobytes(),
        ] += 1
    return results


@settings(max_examples=120, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=70),
    st.integers(1, 3),
    st.sampled_from([1, 7, 300]),
    st.sampled_from([128, 1024, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    tmp_path_factory, symbols, repeats, max_lcp, buffer_bytes
):
    text = bytes(symbols) * repeats
    workspace = Workspace(str(tmp_path_factory.getbasetemp()), buffer_bytes)
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(text, np.uint8), max_lcp, workspace
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    assert lcp_array.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in pairwise([b"", *suffixes])
    ]


def test_external_sort_peak_memory_is_below_half_of_output_size(tmp_path):
    text = np.random.default_rng(1).integers(0, 4, 1 << 19, np.uint8)
    build_suffix_array(text[:99], 50, Workspace(None))
    tracemalloc.start()
    suffix_array, lcp_array = build_suffix_array(
        text, 50, Workspace(str(tmp_path), 1 << 17)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < (suffix_array.nbytes + lcp_array.nbytes) / 2
    assert all(
        map(
            np.array_equal,
            (suffix_array, lcp_array),
            build_suffix_array(text, 50, Workspace(None)),
        )
    )
    assert not list(tmp_path.iterdir())


def test_bucket_queue_preserves_order_when_spilling_to_disk(tmp_path):
    queue = BucketQueue(Workspace(str(tmp_path), buffer_bytes=24))
    for priority, items in [(5, [1, 2]), (-1, [3, 4]), (5, [5]), (-1, [6, 7])]:
        queue.push(priority, np.array(items))
    assert [queue.pop(batch_size).tolist() for batch_size in (1, 9, 9)] == [
        [3, 4],
        [6, 7],
        [1, 2, 5],
    ]
    assert not queue
    queue.close()


@pytest.mark.parametrize(
    "width, options", [(50, {}), (50, SKEW_TEST_OPTIONS), (13, {})]
)
def test_repeated_spans_match_brute_force(spark, width, options):
    docs_df = documents(spark, ROWS)
    annotated_df = attach_spans(
        docs_df, find_repeated_spans(docs_df, width, **options), "found"
    )
    results = annotated_df.select(
        "doc_id", F.size("found"), kept_bytes(F.col("found"))
    ).collect()
    assert Counter(map(tuple, results)) == reference_substring_dedup(ROWS, width)


def test_split_at_anchors_emits_few_chunks_and_colocates_identical_windows():
    texts = [
        replace_words(generate_text("near", 200), position).encode()
        for position in range(40)
    ]
    digests = [bytes([n]) for n in range(40)]
    ids = list(range(40))
    fragments = pa.record_batch(
        {"digest": digests, "bytes": texts, "first_doc": ids, "last_doc": ids}
    )
    chunks = pa.Table.from_batches(split_at_anchors([fragments], 50)).to_pylist()
    windows = [
        (
            chunk["first_doc"],
            chunk["offset"] + start,
            chunk["bytes"][start : start + 50],
            chunk["route"],
        )
        for chunk in chunks
        for start in range(len(chunk["bytes"]) - 49)
    ]
    expected = [
        (n, start, text[start : start + 50])
        for n, text in enumerate(texts)
        for start in range(len(text) - 49)
    ]
    assert [window[:3] for window in windows] == expected and len(chunks) < len(
        windows
    ) / 5
    assert len({window[2:] for window in windows}) == len(
        {window[2] for window in windows}
    )


def test_span_removal_preserves_schema_and_utf8_boundaries_and_drops_emptied_documents(
    spark,
):
    docs_df = documents(
        spark,
        [
            (1, TEXTS[-2]),
            (2, TEXTS[-1]),
            (3, TEXTS[-2]),
            (4, None),
            (5, ""),
            (None, TEXTS[-2]),
        ],
    )
    deduplicated_df = remove_repeated_spans(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (None, TEXTS[-2], 26),
        (1, TEXTS[-2], 26),
        (2, "ǩè", 2),
        (4, None, None),
        (5, "", 0),
    ]
    assert collect_sorted(deduplicated_df, "doc_id", "text", "n_chars") == expected
