"""URL filtering with curated rules and with association rules mined from labelled URLs by FP-growth.

Everything runs in the JVM. Both rule sets are DataFrames matched with equi-joins, so Spark uses a broadcast join while
they are small and falls back to a shuffle join otherwise.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.runtime import MaterializeFn, interim_tables
from scoreloom.operators.frames import union_by_name
from scoreloom.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least `least_urls` blocked URLs, and these must make up at least the fraction `support` of all
    labelled URLs. All tokens of a URL are candidates. Rule length is unlimited unless `longest_rule` is set.
    """

    support: float = 0.001
    least_urls: int = 10
    confidence: float = 0.9
    longest_rule: int | None = None


def url_host(url: Column | str = "url") -> Column:
    """Extract the text from the first `://` up to a `/`, `?` or `#`, ASCII-lowercased. Empty if there is no `://`."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column | str = "url") -> Column:
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str = "url") -> Column:
    """Tokenize a URL into distinct lowercase letter sequences, prefixed with their URL part, e.g. `host:casino`."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            _extract_url_part(url, group_index), F.lit(r"\p{L}+"), 0
        )
        return F.transform(
            words, lambda word: F.concat(F.lit(f"{prefix}:"), F.lower(word))
        )

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def create_curated_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from `(verdict, host, path)` tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def match_curated_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `(url, rule, verdict)` for each distinct URL that matches a curated rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by longer host and then block over allow. Rules containing a null are ignored.
    """
    rules = rules.select("verdict", "host", "path").dropna()
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parsed_urls = urls.select(
        "url", url_host().alias("url_host"), url_path().alias("url_path")
    )
    suffixes = F.array(
        *(
            F.substring_index("url_host", ".", -depth)
            for depth in range(1, max_depth + 1)
        )
    )
    candidates = parsed_urls.withColumn("host", F.explode(F.array_distinct(suffixes)))
    matches = candidates.join(rules, "host").filter(
        F.col("url_path").startswith(F.col("path"))
    )
    rule = F.concat("host", "path")
    best_match = F.max(
        F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine token sets that predict a block from `(url, blocked)` rows. Return `(tokens, key, n_blocked, confidence)`.

    URLs are deduplicated and count as blocked if any of their rows is blocked; rows containing a null are ignored.
    A rule is dropped if a subset of its tokens is also a rule. `key` is the rule's rarest token, used as its index key.
    """
    examples = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.bool_or("blocked").alias("blocked"))
    )
    with interim_tables(labelled_urls.sparkSession) as materialize_fn:
        examples = materialize_fn(examples.withColumn("url_tokens", url_tokens()))
        min_count = max(config.least_urls, config.support * examples.count())
        count_aggs = F.count("*").alias("n_urls"), F.count_if("blocked").alias(
            "n_blocked"
        )
        occurrences = examples.select(
            "url", "blocked", F.explode("url_tokens").alias("token")
        )
        frequent_tokens = materialize_fn(
            occurrences.groupBy("token")
            .agg(*count_aggs)
            .filter(F.col("n_blocked") >= min_count)
        )

        tokens_by_frequency = F.sort_array(
            F.collect_list(F.struct("n_urls", "token")), asc=False
        )["token"]
        baskets = (
            occurrences.join(frequent_tokens, "token")
            .groupBy("url", "blocked")
            .agg(tokens_by_frequency.alias("branch"))
        )
        rules = _grow_rules(
            materialize_fn(baskets.groupBy("branch").agg(*count_aggs)),
            min_count,
            config,
            materialize_fn,
        )
        tokens = F.sort_array("tokens").alias("tokens")
        rarest_token = F.col("tokens")[0].alias("key")
        return materialize(
            rules.select(tokens, rarest_token, "n_blocked", "confidence")
        )


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return `(page_id, host, path, rule, verdict, mined_rule, confidence)` for each `(page_id, url)` row.

    A matching curated `rule` takes precedence. Otherwise a URL is blocked if it contains all tokens of a mined rule,
    and the highest-confidence match is reported. A URL that is null or lacks `://` has no host, path or tokens, and
    is allowed.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = materialize(pages.select("url").distinct())
    best_match = F.max(
        F.struct(
            "confidence", "n_blocked", F.array_join("tokens", " ").alias("mined_rule")
        )
    )
    mined_matches = (
        _match_mined_rules(urls.withColumn("url_tokens", url_tokens()), mined_rules)
        .groupBy("url")
        .agg(best_match.alias("best"))
    )
    matches = materialize(
        match_curated_rules(urls, curated_rules).join(mined_matches, "url", "full")
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    url_parts = url_host().alias("host"), url_path().alias("path")
    joined = pages.join(matches, "url", "left")
    return joined.select(
        "page_id", *url_parts, "rule", verdict, "best.mined_rule", "best.confidence"
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _grow_rules(
    branches: DataFrame,
    min_count: float,
    config: RuleMiningConfig,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Mine minimal rules from `(branch, n_urls, n_blocked)` rows. Each rule's tokens are ordered rarest first.

    Runs the FP-growth recursion breadth-first, extending all patterns by one token per iteration. A conditional pattern
    base is a table of branches: the more frequent tokens of the URLs that contain the pattern, with identical branches
    merged. Spark's `FPGrowth` enumerates every frequent itemset, which is exponential in the number of tokens that URLs
    share. Here a pattern is no longer extended once it is a rule or cannot be part of a minimal one.
    """
    count_aggs = F.sum("n_urls").alias("n_urls"), F.sum("n_blocked").alias("n_blocked")
    meets_confidence = F.col("confidence") >= config.confidence
    extension_columns = {
        "tokens": F.array_append("tokens", F.col("token")),
        "branch": F.slice("branch", 1, F.col("place")),
    }
    pattern_bases = branches.withColumn("tokens", F.array().cast("array<string>"))
    frontier = None
    rules = []
    while True:
        extended = pattern_bases.select(
            "*", F.posexplode("branch").alias("place", "token")
        ).withColumns(extension_columns)
        patterns = (
            extended.groupBy("tokens")
            .agg(*count_aggs)
            .filter(F.col("n_blocked") >= min_count)
        )
        if frontier is not None:
            patterns = _prune_redundant_patterns(patterns, frontier)
        patterns = materialize_fn(
            patterns.withColumn("confidence", F.col("n_blocked") / F.col("n_urls"))
        )
        rules.append(patterns.filter(meets_confidence))
        frontier = patterns.filter(~meets_confidence)
        if len(rules) == config.longest_rule or frontier.isEmpty():
            return union_by_name(*rules)
        extendable = extended.filter(F.col("place") > 0).join(
            frontier, "tokens", "semi"
        )
        pattern_bases = materialize_fn(
            extendable.groupBy("tokens", "branch").agg(*count_aggs)
        )


def _prune_redundant_patterns(patterns: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep patterns for which removing any one token gives a `frontier` pattern that matches more allowed URLs.

    A token that excludes no allowed URL can only reduce the number of blocked matches. Any rule that contains such a
    pattern therefore also meets the thresholds without that token.
    """
    n_allowed = F.col("n_urls") - F.col("n_blocked")
    parent_patterns = frontier.select(
        F.col("tokens").alias("part"), n_allowed.alias("n_allowed_by_part")
    )
    subsets = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    improvements = (
        patterns.withColumn("part", subsets)
        .join(parent_patterns, "part")
        .filter(n_allowed < F.col("n_allowed_by_part"))
    )
    return (
        improvements.groupBy(*patterns.columns)
        .count()
        .filter(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up each URL token in the inverted index, and keep the rules whose tokens all occur in the URL."""
    candidates = urls.withColumn("key", F.explode("url_tokens")).join(rules, "key")
    return candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("url_tokens", token))
    )
