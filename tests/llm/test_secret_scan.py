"""Test secret scanning against Python regular expressions. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scoreloom.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted

HEX = "9f86d081884c7d659a2feaa0c55ad015"
BASE64 = "q7Zp2XvK9mLw4TnB8cRd1YsH"
FRAGMENTS = [
    *"Token api_key APIKEY paſswd secret abcd 12.4 AKIA QWERTY12".split(),
    HEX[:16],
    *"\"' =:\n😀",
]
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtskapitaenswitwe",
    "getQuickBrownFoxJumpsOverLazyDog",
    "https://example.org/docs/v2/quick-brown-fox_jumps/7817",
    "123e4567-e89b-12d3-a456-426614174f0c",
    f"sha256-{BASE64}",
    f"{BASE64}EXAMPLE",
    "40685168925054687391",
    "Aa1" * 20,
    "word-" * 20_000,
]


def reference_secret_spans(text: str) -> list[tuple]:
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts: list, **options) -> list[list[tuple]]:
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", find_secret_spans(**options))
        .collect()
    )
    return [
        [(span.kind, span.start, span.stop) for span in spans]
        for _, spans in sorted(rows)
    ]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)),
        "é token=12345678 " * 3000,
    ]
    actual = [
        [span for span in spans if span[0] != "entropy"]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == [reference_secret_spans(text or "") for text in texts]


def test_max_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 6 * math.log2(count / 6) for count in Counter(window).values()
        )

    rng = random.Random(2)
    texts = ["".join(rng.choices("aaabbcdef", k=length)) for length in range(40)]
    actual = collect_sorted(
        documents(spark, list(enumerate(texts))),
        "doc_id",
        max_window_entropy(F.col("text"), 6),
    )
    expected = [
        max((entropy(text[i : i + 6]) for i in range(len(text) - 5)), default=None)
        for text in texts
    ]
    assert [max_entropy for _, max_entropy in actual] == pytest.approx(expected)


def test_entropy_scan_detects_keys_in_each_character_class_and_ignores_non_secrets(
    spark,
):
    rng = random.Random(3)
    alphabets = [
        string.digits + "ABCDEF",
        *(alphabet for alphabet, _, _ in CHARACTER_CLASSES[1:]),
    ]
    keys = [
        "é " + "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(50)
    ]
    results = scan_texts(
        spark, [*NON_SECRET_TEXTS, generate_text(0, 500), "0" * 60 + BASE64, *keys]
    )
    assert (
        not any(results[: len(NON_SECRET_TEXTS) + 1])
        and ("entropy", 0, 84) in results[len(NON_SECRET_TEXTS) + 1]
    )
    assert sum(
        ("entropy", 2, 42) in spans for spans in results[-len(keys) :]
    ) >= 0.97 * len(keys)


def test_entropy_is_evaluated_per_character_class_run_within_candidate(spark):
    prefixed_hex = f"key_{HEX[:24]}"
    prefixed_digits = "x1x_40685168925054687391"
    assert scan_texts(spark, [prefixed_hex], classes=CHARACTER_CLASSES[1:]) == [[]]
    assert scan_texts(spark, [prefixed_hex, prefixed_digits]) == [
        [("entropy", 0, len(prefixed_hex))],
        [],
    ]


def test_long_candidates_are_scanned_without_truncation(spark):
    texts = [BASE64 * 200_000, "Zz1" * 30_000 + BASE64]
    assert scan_texts(spark, texts) == [[("entropy", 0, len(text))] for text in texts]


def test_rejects_window_size_that_would_overflow_counters(spark):
    with pytest.raises(ValueError, match="127"):
        max_window_entropy(F.col("text"), 128)


def test_allow_list_suppresses_only_entropy_findings(spark):
    assert scan_texts(spark, [f"{HEX} {BASE64}"], allow_list=["^9f86"]) == [
        [("hex", 0, 32), ("entropy", 33, 57)]
    ]


def test_redaction_merges_overlapping_spans_without_python_udf_or_shuffle(
    spark, capsys
):
    cases = {
        f'\ufeff😀 token="{HEX}"\ufeff{BASE64}==': '\ufeff😀 token="[REDACTED]"\ufeff[REDACTED]',
        HEX: "[REDACTED]",
    }
    cases |= {f"secret: x.{HEX}.{HEX}.y z": "secret: [REDACTED] z"} | {
        text: text for text in EDGE_CASE_TEXTS
    }
    redacted_df = redact_secrets(documents(spark, [(None, text) for text in cases] * 2))
    assert collect_sorted(redacted_df) == collect_sorted(
        documents(spark, [(None, text) for text in cases.values()] * 2)
    )
    redact_secrets(
        spark.range(3).select(F.col("id").cast("string").alias("text"))
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
