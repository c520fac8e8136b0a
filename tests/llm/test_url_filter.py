"""Test curated and mined URL filtering rules. All URLs and labels are synthetic."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from scoreloom.llm.jobs import URL_RULES
from scoreloom.llm.url_filter import (
    RuleMiningConfig,
    create_curated_rules,
    classify_urls,
    mine_rules,
)
from tests.builders import make_df
from tests.llm.corpus import generate_text
from tests.support import collect_sorted

CURATED_URL_CASES = {
    "http://A.Example.NET/en/X?q=/de/#f": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
    "x?://É.org/fr/://b.net/": ("É.org", "/fr/://b.net/", "org/fr/", "allow"),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
    "http://casino.org/de/": ("casino.org", "/de/", None, "block"),
    "http://example.net?a=/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "casino.net/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def generate_labelled_urls(seed: int, count: int) -> dict[str, tuple[set[str], bool]]:
    """Map random URLs to (tokens, blocked). A URL is blocked if it contains "casino", or both "free" and "pills"."""
    rng, urls = random.Random(seed), {}
    for i in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        path = rng.choice(["pills", "books", "maps"])
        tokens = {f"host:{host}", "host:test", f"path:{path}"}
        urls[f"https://{host}.test/{path}/{seed}-{i}"] = (
            tokens,
            host == "casino" or host + path == "freepills",
        )
    return urls


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        (url, blocked) for url, (_, blocked) in generate_labelled_urls(1, 400).items()
    ]
    edge_cases = [
        (None, True),
        ("https://wiki.test/maps", None),
        *[("https://rare.test/", True)] * 30,
    ]
    return mine_rules(
        make_df(spark, "url string, blocked boolean", rows + edge_cases).withColumn(
            "tokens", F.lit(1)
        )
    )


def test_mining_finds_minimal_rules_meeting_support_and_confidence(mined):
    examples = generate_labelled_urls(1, 400).values()
    valid_rules = {}
    for rule in {
        rule
        for tokens, _ in examples
        for size in (1, 2, 3)
        for rule in combinations(sorted(tokens), size)
    }:
        labels = [blocked for tokens, blocked in examples if tokens >= set(rule)]
        if sum(labels) >= max(10, 0.9 * len(labels)):
            valid_rules[rule] = sum(labels), sum(labels) / len(labels)
    minimal_rules = {
        rule: stats
        for rule, stats in valid_rules.items()
        if not any(set(other) < set(rule) for other in valid_rules)
    }
    assert {
        tuple(row.tokens): (row.n_blocked, row.confidence) for row in mined.collect()
    } == minimal_rules
    assert minimal_rules.keys() == {("host:casino",), ("host:free", "path:pills")}


def test_curated_rules_take_precedence_and_mined_rules_classify_unseen_urls(
    spark, mined
):
    unseen_urls = generate_labelled_urls(2, 100)
    rows = list(enumerate([*CURATED_URL_CASES, *unseen_urls]))
    pages_df = make_df(
        spark,
        "page_id bigint, url string",
        [*rows, (None, rows[0][1]), (None, rows[0][1])],
    )
    classified_df = classify_urls(
        pages_df.withColumn("host", F.lit(1)),
        create_curated_rules(spark, URL_RULES),
        mined,
    )
    results = [row[1:5] for row in collect_sorted(classified_df)]
    assert results[0] == results[1] == results[2] and results[
        2 : 2 + len(CURATED_URL_CASES)
    ] == list(CURATED_URL_CASES.values())
    assert [row[-1] == "block" for row in results[-len(unseen_urls) :]] == [
        blocked for _, blocked in unseen_urls.values()
    ]


def test_mining_scales_to_long_urls_with_identical_tokens(spark):
    rows = [(f"https://spam.test/{generate_text(0, 300)}/{i}", True) for i in range(12)]
    rules_df = mine_rules(
        make_df(spark, "url string, blocked boolean", rows),
        RuleMiningConfig(longest_rule=4),
    )
    tokens = {
        "host:spam",
        "host:test",
        *(f"path:{word}" for word in generate_text(0, 300).split()),
    }
    assert sorted(row.tokens for row in rules_df.collect()) == [
        [token] for token in sorted(tokens)
    ]


def mine_path_rules(
    spark,
    examples: list[tuple[list[str], bool]],
    config: RuleMiningConfig = RuleMiningConfig(),
):
    rows = [
        (f"https://{i}/{'/'.join(words)}", blocked)
        for i, (words, blocked) in enumerate(examples)
    ]
    return mine_rules(make_df(spark, "url string, blocked boolean", rows), config)


def normalize_rules(rules_df) -> list[tuple]:
    rows = rules_df.collect()
    return sorted(
        (
            tuple(t.removeprefix("path:") for t in row.tokens),
            row.n_blocked,
            row.confidence,
        )
        for row in rows
    )


def test_mining_matches_brute_force_with_many_frequent_tokens(spark):
    rng = random.Random(5)
    labels_by_rule = defaultdict(list)
    paths = [
        sorted(rng.sample("abcdefghijklmnop", rng.randint(10, 11))) for _ in range(150)
    ]
    examples = [
        (words, {"a", "b", "c"} <= set(words) or rng.random() < 0.4) for words in paths
    ]
    for words, blocked in examples:
        for rule in (
            rule
            for size in range(1, len(words) + 1)
            for rule in combinations(words, size)
        ):
            labels_by_rule[rule].append(blocked)
    valid_rules = {
        rule: labels
        for rule, labels in labels_by_rule.items()
        if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.9
    }
    minimal_rules = [
        (rule, sum(labels), sum(labels) / len(labels))
        for rule, labels in valid_rules.items()
        if not any(
            subset in valid_rules
            for size in range(1, len(rule))
            for subset in combinations(rule, size)
        )
    ]
    assert len(minimal_rules) > 20 and normalize_rules(
        mine_path_rules(spark, examples)
    ) == sorted(minimal_rules)


def test_rule_length_is_unbounded_unless_configured(spark):
    words = list("abcdefgh")
    examples = [(words, True)] * 10 + [
        (list(subset), False) for subset in combinations(words, 7)
    ] * 2
    rules_df = mine_path_rules(spark, examples)
    assert normalize_rules(rules_df) == [(tuple(words), 10, 1.0)]
    pages_df = make_df(
        spark,
        "page_id bigint, url string",
        [(n, f"https://new.test/{'/'.join(words[n:])}") for n in (0, 1)],
    )
    classified_df = classify_urls(
        pages_df, create_curated_rules(spark, URL_RULES), rules_df
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]
    assert (
        normalize_rules(
            mine_path_rules(spark, examples, RuleMiningConfig(longest_rule=2))
        )
        == []
    )


def test_mining_scales_to_many_shared_tokens_that_also_occur_individually(spark):
    words = ["".join(letters) for letters in product("abcdefg", repeat=2)]
    examples = [(words, True)] * 10 + [([word], False) for word in words] * 2
    assert normalize_rules(mine_path_rules(spark, examples)) == [
        (pair, 10, 1.0) for pair in combinations(words, 2)
    ]
